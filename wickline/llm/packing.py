"""Pack tokenized documents into fixed-capacity sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its shortest piece is then replaced by the two unpacked pieces
that best fill the resulting gap, if that wastes less space. Pieces of equal length are interchangeable, so the
algorithm runs on a length histogram with at most `capacity` entries. The result matches a single pass over the whole
corpus, regardless of partitioning. Spark then assigns the pieces to the planned slots by rank.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from wickline.llm.arrays import segment_ids, concat_ranges
from wickline.llm.byte_bpe import encoder_for
from wickline.llm.tables import temp_column_name
from wickline.llm.tasks import Columns, map_chunks
from wickline.llm.text import binary_array
from wickline.operators.ordering import number_rows
from wickline.sources.scratch import materialize, create_local_df

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_PORTION_BYTES = 8 * 2**20
_SLOTS_SCHEMA = "length long, first_row long, last_row long, per_sequence long, first_sequence long, first_offset long"


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    ids, offsets = encoder_for(definition).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    sizes = np.diff(offsets)
    n_pieces = -(-sizes // capacity)
    doc_idx = segment_ids(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    start = np.maximum(sizes[doc_idx] - (n_pieces[doc_idx] - piece_idx) * capacity, 0)
    bounds = np.append(offsets[doc_idx] + start, len(ids))
    yield doc_ids.take(doc_idx), piece_idx, start, np.diff(bounds), binary_array(
        ids, bounds
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Only a document's first piece can be shorter than `capacity`. `tokenizer_file` is a
    `tokenizers` library file and defaults to `TOKENIZER_FILE` under $TOKENIZER_DIR.

    A null or empty text produces the single token `end_id`. Every row is processed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    tokenize_chunk = partial(_tokenize_and_split, definition, capacity, end_id)
    return map_chunks(
        docs.select("doc_id", "text"), tokenize_chunk, schema, _PORTION_BYTES
    )


def _best_fit_pair(unpacked: np.ndarray, gap: int) -> list[int]:
    """Return the two unpacked lengths with the largest sum that fits in `gap`, or an empty list if no pair fits.

    Ties are broken in favor of the pair with the longest piece.
    """
    lengths = np.flatnonzero(unpacked[:gap])
    candidates = np.repeat(lengths, np.minimum(unpacked[lengths], 2))
    longer_idx = np.searchsorted(candidates, gap - candidates, "right") - 1
    shorter_idx = np.flatnonzero(longer_idx > np.arange(len(candidates)))
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        np.argmax(candidates[shorter_idx] + candidates[longer_idx[shorter_idx]])
    ]
    return [int(candidates[longer_idx[best_idx]]), int(candidates[best_idx])]


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Run best-two-fit on a length histogram, yielding each packing pattern and the number of sequences that use it.

    A pattern counts the pieces of each length in one sequence. Each step nearly exhausts at least one length, so the
    number of steps depends on `capacity` rather than on the counts.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    while unpacked.any():
        pattern: Counter[int] = Counter()
        remaining, gap = unpacked.copy(), capacity
        while len(candidates := np.flatnonzero(remaining[: gap + 1])):
            length = int(candidates[-1])
            pattern[length] = int(min(remaining[length], gap // length))
            remaining[length] -= pattern[length]
            gap -= pattern[length] * length
        required, shortest = pattern, min(pattern)
        if (
            gap
            and pattern.total() > 1
            and sum(pair := _best_fit_pair(remaining, gap + shortest)) > shortest
        ):
            required = pattern + Counter(pair)
            pattern = required - Counter([shortest])
        # The pattern repeats while all pieces needed to build it, including any swapped-out piece, remain available.
        repeats = 1 + min(
            int(unpacked[length] - required[length]) // count
            for length, count in pattern.items()
        )
        unpacked[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _assign_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Map ranges of row numbers, ordered by descending piece length, to their sequences and offsets."""
    next_row, rows_before = {}, 0
    for length in sorted(counts, reverse=True):
        next_row[length], rows_before = rows_before + 1, rows_before + counts[length]
    sequence_id = 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_row[length], next_row[
                length
            ] + count * repeats - 1, count, sequence_id, offset
            next_row[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are preserved. Pieces of equal length are assigned
    in order of `doc_id` and `piece`, nulls first, and duplicate rows each get their own slot. Raises `ValueError` if
    a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    key_col = temp_column_name()
    slot_col = temp_column_name()
    keyed = materialize(
        pieces.withColumn(key_col, monotonically_increasing_id()), compression="zstd"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = create_local_df(
        pieces.sparkSession, list(_assign_slots(counts, capacity)), _SLOTS_SCHEMA
    )
    sort_cols = ["doc_id", "piece", key_col]
    numbered = number_rows(
        keyed.select("length", *sort_cols), [desc("length"), *sort_cols]
    ).rows
    matched = numbered.join(broadcast(slots), "length").filter(
        "row_no between first_row and last_row"
    )
    sequence_id = expr("first_sequence + (row_no - first_row) div per_sequence").alias(
        "sequence_id"
    )
    offset = expr("first_offset + (row_no - first_row) % per_sequence * length").alias(
        "offset"
    )
    packed = keyed.join(
        matched.select(key_col, struct(sequence_id, offset).alias(slot_col)), key_col
    )
    return packed.withColumns(
        {name: col(slot_col)[name] for name in ("sequence_id", "offset")}
    ).drop(key_col, slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and `pieces` (`offset`, `doc_id` structs)."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
