"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. A global sort assigns each distinct block an integer id, its "name". Sorting the
pairs of adjacent names yields names for blocks of twice the size, and so on until each document has a single name.
No hashing is involved, so different texts can't collide.

The text is shuffled once, and each later level has about half as many rows as the previous one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, when

from wickline.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from wickline.llm.tables import (
    join_group_aggregates,
    aggregate_groups,
    select_texts_with_id,
    deduplicate_by_id,
    store,
)
from wickline.llm.tasks import Columns, map_partitions, map_chunks
from wickline.llm.text import binary_array, flat_bytes, is_continuation, is_space
from wickline.sources.scratch import materialize

BLOCK_BYTES = 256

# At each level, a document of `n_chars` characters is split into `n_parts` parts, indexed by `place`.
_PART_COLUMNS = ("doc_id", "n_chars", "n_parts", "place")
_PART_SCHEMA = ", ".join(f"{name} long" for name in _PART_COLUMNS)


def _split_into_blocks(
    block_bytes: int, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    """Remove whitespace from each text and split it into blocks. An empty text yields one empty block."""
    data, offsets = flat_bytes(texts)
    n_chars = segment_sums(~is_continuation(data), offsets)
    non_space = ~is_space(data)
    sizes = segment_sums(non_space, offsets)
    n_parts = np.maximum(-(-sizes // block_bytes), 1)
    doc_idx = segment_ids(n_parts)
    block_idx = concat_ranges(0, n_parts)
    bounds = np.append(
        counts_to_offsets(sizes)[doc_idx] + block_idx * block_bytes, sizes.sum()
    )
    yield doc_ids.take(doc_idx), n_chars[doc_idx], n_parts[
        doc_idx
    ], block_idx, binary_array(data[non_space], bounds)


def _rank_range(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Dense-rank a sorted partition from 0, then emit a summary row with its distinct key count and boundary keys."""
    partition_id = TaskContext.get().partitionId()
    first_key, last_key, n_keys = None, None, 0
    for batch in batches:
        head = [batch[key][0].as_py() for key in keys]
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        ranks = (
            n_keys
            - 1
            + np.cumsum(
                np.append(head != last_key, key_changed.to_numpy(zero_copy_only=False))
            )
        )
        first_key = first_key or head
        last_key = [batch[key][-1].as_py() for key in keys]
        n_keys = int(ranks[-1]) + 1
        yield *(batch[name] for name in _PART_COLUMNS), np.full(
            len(ranks), partition_id
        ), ranks, pa.nulls(len(ranks))
    if n_keys:
        yield *([None] for _ in _PART_COLUMNS), [partition_id], [n_keys], [
            pickle.dumps((first_key, last_key))
        ]


def _assign_dense_ranks(
    parts: DataFrame, keys: Sequence[str], next_rank: int
) -> tuple[DataFrame, int]:
    """Set each part's `name` to the dense rank of its key, starting at `next_rank`. Also return the next unused rank.

    Rows are range-partitioned by key and position, so a hot key is spread over several tasks. One summary row per
    partition determines its rank offset, and whether its first key continues from the previous partition.
    """
    sorted_parts = parts.repartitionByRange(
        *keys, "doc_id", "place"
    ).sortWithinPartitions(*keys)
    schema = f"{_PART_SCHEMA}, range_no int, rank long, outer_keys binary"
    ranked = materialize(
        map_partitions(sorted_parts, partial(_rank_range, keys), schema)
    )
    summaries = (
        ranked.filter("outer_keys is not null")
        .select("range_no", "rank", "outer_keys")
        .collect()
    )
    offsets, previous_key = {}, None
    for partition_id, n_keys, boundary_keys in sorted(summaries):
        first_key, last_key = pickle.loads(boundary_keys)
        offsets[partition_id] = next_rank - (first_key == previous_key)
        next_rank = offsets[partition_id] + n_keys
        previous_key = last_key
    offsets_sql = ",".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    global_rank = expr(f"array({offsets_sql})[range_no] + rank")
    return (
        ranked.filter("outer_keys is null").select(
            *_PART_COLUMNS, global_rank.alias("name")
        ),
        next_rank,
    )


def _adjacent_pairs(ranked: DataFrame) -> DataFrame:
    """Pair adjacent parts to form the next level. An unpaired last part is padded with the sentinel -1."""
    is_left = col("place") % 2 == 0
    parent_cols = expr("(n_parts + 1) div 2").alias("n_parts"), expr(
        "place div 2"
    ).alias("place")
    return ranked.groupBy("doc_id", "n_chars", *parent_cols).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(is_left, -1).otherwise(col("name"))).alias("right"),
    )


def _compute_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's final rank as `identity`. Levels never share a rank, so equal ids imply equal texts."""
    blocks = map_chunks(
        texts, partial(_split_into_blocks, block_bytes), f"{_PART_SCHEMA}, block binary"
    )
    ranked, next_rank = _assign_dense_ranks(blocks, ["block"], 0)
    max_parts = ranked.agg(F.max("n_parts")).first()[0] or 1
    ids_by_level = []
    for level in count():
        ids_by_level.append(
            ranked.filter("n_parts = 1").select(
                "doc_id", "n_chars", col("name").alias("identity")
            )
        )
        if max_parts <= 2**level:
            break
        ranked, next_rank = _assign_dense_ranks(
            _adjacent_pairs(ranked.filter("n_parts > 1")), ["left", "right"], next_rank
        )
    return reduce(DataFrame.union, ids_by_level)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per document: `doc_id`, `keep_id` (the group member with the longest original text in code points,
    ties broken by smallest id), `group_size`, `kept`, and `identity`, an integer unique to the group. `identity`
    depends on the corpus, but not on its partitioning.

    Null, empty and blank texts form one group, and texts are never truncated. Rows that share an id count as one
    document, using the text that sorts last. A row with a null id is not compared: it is kept in a singleton group
    with null `keep_id` and `identity`. Other columns are ignored, and empty input returns no rows.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    content_ids = _compute_content_ids(
        deduplicate_by_id(select_texts_with_id(docs)), block_bytes
    )
    keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id")
    grouped = join_group_aggregates(
        content_ids,
        store(aggregate_groups(content_ids, "identity", keep_id)),
        "identity",
    )
    flagged = grouped.selectExpr(
        "doc_id",
        "keep_id",
        "size as group_size",
        "doc_id = keep_id as kept",
        "identity",
    )
    null_id_rows = docs.filter("doc_id is null").selectExpr(
        "1L as group_size", "true as kept"
    )
    return flagged.unionByName(null_id_rows, allowMissingColumns=True)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `exact_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = store(
        exact_duplicates(docs, block_bytes).filter("not kept").select("doc_id")
    )
    return docs.join(duplicate_ids.as_lookup(), "doc_id", "anti")
