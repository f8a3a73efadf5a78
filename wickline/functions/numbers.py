"""Numeric parsing, cleaning and formatting."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    format_string,
    get,
    lit,
    nanvl,
    regexp_replace,
    rpad,
    substring_index,
    transform,
    translate,
    when,
)

# A plain cast also accepts Java literals such as "1d" and "0x1p3"; this pattern detects them.
_JAVA_LITERAL = "[dDfFxX]"
# Doubles of at least this magnitude are integers, and Java may print more digits than needed to round-trip them.
_LARGE_NUMBER_THRESHOLD = 1e16


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def all_finite(columns: Iterable[str]) -> Column:
    """Build a predicate matching rows where all the given columns are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinity."""
    return nanvl(value, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid."""
    return when(~text.rlike(_JAVA_LITERAL), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued string such as "12", "12.0" or "1.2e1" as a bigint, or return null if invalid."""
    # Even `try_cast` fails or hangs on an exponent in the millions.
    exact = when(~text.rlike(r"[eE][+-]?\p{Nd}{4}"), text).try_cast("decimal(38,19)")
    return when(text.rlike(r"\A\d+\z"), text.try_cast("bigint")).when(
        exact % 1 == 0, exact.try_cast("bigint")
    )


def format_display_number(value: Column, decimals: int) -> Column:
    """Format a number with thousands separators, e.g. "1,234.5".

    The shortest decimal representation is rounded to at most `decimals` places, with ties away from zero. Null, NaN,
    infinity and values that round to zero are formatted as "0".
    """
    rounded = F.round(value, decimals)
    return (
        when(finite_or_null(value).isNull(), "0")
        .when(
            F.abs(value) >= _LARGE_NUMBER_THRESHOLD,
            concat(
                when(value < 0, "-").otherwise(""), _format_large_number(F.abs(value))
            ),
        )
        .otherwise(
            call_function(
                "format_number", rounded, lit(f"#,##0.{'#' * decimals}".rstrip("."))
            )
        )
    )


def _format_large_number(magnitude: Column) -> Column:
    """Format with the coarsest rounding that round-trips to the same double. A bigint cast gives the exact digits."""

    def expand_scientific(scientific: Column) -> Column:
        digits = translate(substring_index(scientific, "e", 1), ".", "")
        return rpad(digits, substring_index(scientific, "e", -1).cast("int") + 1, "0")

    exact = magnitude.try_cast("bigint").cast("decimal(20,0)")
    rounded = array(*[F.round(exact, places).cast("string") for places in range(-4, 1)])
    scientific_forms = array(
        *[format_string(f"%.{places}e", magnitude) for places in (14, 15, 16)]
    )
    candidates = concat(rounded, transform(scientific_forms, expand_scientific))
    shortest = get(
        F.filter(candidates, lambda text: text.cast("double") == magnitude), 0
    )
    return regexp_replace(shortest, r"\B(?=(\d{3})+$)", ",")
