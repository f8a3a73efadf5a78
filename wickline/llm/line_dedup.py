"""Near-duplicate line removal using a deletion-neighbourhood join (FastSS, Bocek et al., 2007).

Two lines are within k edits only if deleting at most k characters from each leaves the same string. Each line therefore
emits a hash of every such variant, lines are joined on that hash, and the edit distance is verified.

A deletion either closes the gap or leaves a placeholder. A placeholder in both lines is one substitution, and a closed
gap in either is one insertion. A variant thus determines which of its lines are within k edits of each other, and each
line is paired only with its earliest match, which avoids an all-pairs join.

Since a line has about (2 * length)^k variants, two lossless pruning steps run first. Exact duplicates are merged, and
lines that share no segment with any other are skipped, because k edits leave at least one of k + 1 segments intact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from wickline.llm.arrays import mix64, counts_to_offsets, concat_ranges
from wickline.llm.tables import (
    select_texts_with_id,
    deduplicate_by_id,
    release_shuffles,
    rows_with_duplicate_key,
    temp_column_name,
    store,
)
from wickline.llm.tasks import Columns, map_chunks, with_computed_columns
from wickline.llm.text import WHITESPACE, code_points, sanitize_utf8
from wickline.session import get_shuffle_partitions
from wickline.sources.scratch import materialize

MAX_EDITS = 1
MIN_FUZZY_CHARS = 10

_PLACE = ["doc_id", "line_no"]
_HOLE = 0x110000  # Placeholder for a deleted character: the first value beyond the Unicode range.
_VARIANTS_AT_ONCE = 200_000


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per non-blank line, with surrounding whitespace trimmed."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter("line != ''")


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys for `line`. Lines within `max_edits` share at least one (Pass-Join, Li et al., 2011).

    For each possible length of a match no longer than `line`, hash the substrings at every position to which the
    edits could have shifted that match's segments.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = f"(n_chars - {length_diff})"
        segment_size = f"({length} div {max_edits + 1})"
        for segment in range(max_edits + 1):
            n_following = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_following),
                min(segment, length_diff + n_following) + 1,
            ):
                substring = f"substring(line, {segment} * {segment_size} + {shift + 1}, {segment_size})"
                keys.append(expr(f"xxhash64({length}, {segment}, {substring})"))
    return array(*keys)


def _first_occurrences(
    lines: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the first position of each distinct line, with its `segments` if it is long enough for fuzzy matching."""
    segments = when(col("n_chars") >= min_fuzzy_chars, _segment_keys(max_edits)).alias(
        "segments"
    )
    hashed = lines.withColumn("n_chars", F.length("line")).select(
        unhex(sha2("line", 256)).alias("digest"),
        struct(*_PLACE, segments).alias("line"),
    )
    return hashed.groupBy("digest").agg(F.min("line").alias("line")).select("line.*")


def _deletion_variants(
    max_edits: int, doc_ids: pa.Array, line_numbers: pa.Array, lines: pa.Array
) -> Iterator[Columns]:
    """Yield each line's variant hashes, with the number of `deletions` and how many of those `closed` the gap.

    A variant's hash is the sum of its (character, position) hashes, so it can be computed from prefix sums.
    """
    codes, offsets = code_points(lines)
    position = concat_ranges(0, np.diff(offsets))
    repeats_previous = np.append(False, codes[1:] == codes[:-1])

    def hash_chars(characters: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        return mix64((positions << 21) + characters)

    sums = [
        np.append(np.uint64(0), np.cumsum(hash_chars(codes, position - closed)))
        for closed in range(max_edits + 1)
    ]

    def expand(
        line: np.ndarray,
        start: np.ndarray,
        key: np.ndarray,
        deletions: int,
        closed: int,
    ) -> Iterator[Columns]:
        """Recursively extend the variant prefixes that have hash `key`, resuming at offset `start`."""
        end, prefix_sums = offsets[line + 1], sums[closed]
        hashes = (key + prefix_sums[end] - prefix_sums[start]).view(np.int64)
        yield doc_ids.take(line), line_numbers.take(line), hashes, *(
            np.full(len(line), n) for n in (deletions, closed)
        )
        if deletions == max_edits:
            return
        choice_offsets = counts_to_offsets(end - start)
        for batch_start in range(0, choice_offsets[-1], _VARIANTS_AT_ONCE):
            choices = np.arange(
                batch_start, min(batch_start + _VARIANTS_AT_ONCE, choice_offsets[-1])
            )
            parent = np.searchsorted(choice_offsets, choices, "right") - 1
            idx = start[parent] + choices - choice_offsets[parent]
            prefix = key[parent] + prefix_sums[idx] - prefix_sums[start[parent]]
            yield from expand(
                line[parent],
                idx + 1,
                prefix + hash_chars(_HOLE, position[idx] - closed),
                deletions + 1,
                closed,
            )
            # Closing the gap anywhere in a run of equal characters gives the same string, so emit it only once.
            unique = (idx == start[parent]) | ~repeats_previous[idx]
            yield from expand(
                line[parent[unique]],
                idx[unique] + 1,
                prefix[unique],
                deletions + 1,
                closed + 1,
            )

    yield from expand(
        np.arange(len(lines)), offsets[:-1], np.zeros(len(lines), np.uint64), 0, 0
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`. Runs in linear time for a small bound."""
    prefix_len = len(os.path.commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return any(within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def _verify_candidates(max_edits: int, *sides: pa.Array) -> Columns:
    lines = (sanitize_utf8(side).to_pylist() for side in sides)
    return [
        [
            within_edit_distance(left, right, max_edits)
            for left, right in zip(*lines, strict=True)
        ]
    ]


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the positions of those within `max_edits` of an earlier line."""
    repartitioned = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), *_PLACE
    )
    schema = "doc_id long, line_no int, variant long, deletions byte, closed byte"
    variants = map_chunks(repartitioned, partial(_deletion_variants, max_edits), schema)
    shared_variants = materialize(
        rows_with_duplicate_key(variants, "variant").drop("size")
    )
    position = struct(*_PLACE)
    earliest = array(
        *(
            F.min(when(col("closed") <= max_closed, position))
            for max_closed in range(max_edits + 1)
        )
    )
    # Both lines share the placeholders, so the edit count is a line's own deletions plus its match's closed gaps.
    match_pos = col("earliest")[max_edits - col("deletions")]
    matched = rows_with_duplicate_key(
        shared_variants, "variant", earliest.alias("earliest")
    ).filter(match_pos < position)
    pairs = matched.select(*_PLACE, match_pos.alias("partner")).distinct()
    match_lines = lines.select(
        position.alias("partner"), col("line").alias("partner_line")
    )
    text_pairs = pairs.join(lines, _PLACE).join(match_lines, "partner")
    verified = with_computed_columns(
        text_pairs,
        partial(_verify_candidates, max_edits),
        ["line", "partner_line"],
        "is_near boolean",
    )
    return verified.filter("is_near").select(*_PLACE)


def _filter_lines(texts: pa.Array, originals: pa.Array, exempt: pa.Array) -> Columns:
    filtered_texts, n_lines, n_removed = [], [], []
    columns = texts.cast(pa.large_binary()), originals, exempt
    for text, line_numbers, is_exempt in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        lines, to_keep = text.split(b"\n") if text else [], set(line_numbers or ())
        retained = [
            line
            for line_no, line in enumerate(lines)
            if line_no in to_keep or is_exempt or not line.strip()
        ]
        filtered_texts.append(
            text if len(retained) == len(lines) else b"\n".join(retained)
        )
        n_lines.append(len(lines))
        n_removed.append(len(lines) - len(retained))
    return pa.array(filtered_texts, pa.binary()), n_lines, n_removed


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Remove every line that is within `max_edits` character edits of an earlier line in the corpus.

    Lines are split on line feeds, ordered by `doc_id` and then by position, and trimmed for comparison. Matching uses
    the original input, including lines that get removed. Lines shorter than `min_fuzzy_chars` characters match only
    exact duplicates, and blank lines are always kept. Replaces `text`, and adds `n_lines` (before removal) and
    `n_removed`.

    A null or empty text has no lines and is unchanged, and lines are never truncated. Rows that share an id are
    deduplicated to the row whose text sorts last. A row with a null id is not compared and passes through unchanged.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = deduplicate_by_id(docs)
    texts = select_texts_with_id(docs)
    distinct_lines = materialize(
        _first_occurrences(_explode_lines(texts), max_edits, min_fuzzy_chars)
    )

    segments = distinct_lines.select(
        *_PLACE, explode(array_distinct("segments")).alias("segment")
    )
    candidates = store(
        rows_with_duplicate_key(segments, "segment").select(*_PLACE).distinct()
    ).as_lookup()
    candidate_lines = materialize(
        _explode_lines(texts.join(candidates, "doc_id", "semi")).join(
            candidates, _PLACE, "semi"
        )
    )
    near_duplicates = store(_find_near_duplicate_lines(candidate_lines, max_edits))
    release_shuffles(docs.sparkSession)

    keep_col = temp_column_name()
    retained = distinct_lines.join(near_duplicates.as_lookup(), _PLACE, "anti")
    joined = docs.join(
        retained.groupBy("doc_id").agg(collect_list("line_no").alias(keep_col)),
        "doc_id",
        "left",
    )
    inputs = ["text", keep_col, isnull("doc_id")]
    return with_computed_columns(
        joined, _filter_lines, inputs, "text string, n_lines long, n_removed long"
    ).drop(keep_col)
