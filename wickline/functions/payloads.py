"""Strict JSON parsing."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
}
_END_MARKER = secrets.randbits(62)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters and columns use it.

    Catalyst inlines an expression into every filter on its result, which repeats expensive parsing. A generator acts
    as an optimization barrier, so the expression is wrapped in a single-element explode. Use it as a top-level column.
    """
    return explode_outer(array(expr))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse a string as exactly one JSON value. Inspect the result with `json_value` and `has_parse_error`.

    `from_json` stops after the first value and ignores trailing content. Wrapping the input in an array followed by
    a random end marker, which the input cannot forge, verifies that the entire string was consumed.
    """
    wrapped = concat(lit('{"items":['), text, lit(f',null],"end":{_END_MARKER}}}'))
    return evaluate_once(
        from_json(
            wrapped,
            f"items array<{data_type}>, end bigint, fault string",
            _STRICT_JSON_OPTIONS,
        )
    )


def json_value(parsed: Column) -> Column:
    """Extract the value from a `parse_json` result, or null if there is none. Mistyped object fields are null."""
    return when(
        (array_size(parsed["items"]) == 2) & (parsed["end"] == _END_MARKER),
        get(parsed["items"], 0),
    )


def has_parse_error(parsed: Column) -> Column:
    """Check whether `parse_json` encountered a syntax error or a type mismatch."""
    return parsed["fault"].isNotNull()


def json_object(*fields: Column | str) -> Column:
    """Serialize the given fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
