"""Near-duplicate detection using MinHash LSH with banding (Broder, 1997; Indyk and Motwani, 1998).

Documents with identical shingle sets are deduplicated first. The rest are assigned to one bucket per signature band.
Within each bucket, sketches prune most pairs. Candidate edges are then verified against the full shingle sets, and
the large-star/small-star algorithm computes the connected components.

Components only need enough edges to stay connected, so a bucket never emits all its pairs:

1. Each block of a bucket emits a spanning forest of candidate edges. This takes linear work and already collapses
   very large near-duplicate clusters, because each band partitions a cluster into different blocks.
2. In multi-block buckets, documents with too many unique shingles are pruned, which empties the buckets caused by
   shared boilerplate. The blocks are then compared with each other, skipping pairs within the largest component.
3. A candidate edge that failed verification may have masked a true edge. If any failed, documents that could still
   match another component are compared again by full text, and each pair of blocks emits a forest of verified edges.

The result is equivalent to verifying every pair that shares a bucket and passes the signature filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from wickline.llm.arrays import segment_ids
from wickline.llm.components import connected_components
from wickline.llm.minhash import (
    SKETCH_SCHEMA,
    TILE_KEY,
    TILE_MEMBER_COLUMNS,
    MinHash,
    doubtful_members,
    propose_links,
    settle_links,
)
from wickline.llm.tables import (
    Checkpoint,
    join_group_aggregates,
    aggregate_groups,
    select_texts_with_id,
    deduplicate_by_id,
    rows_with_duplicate_key,
    store,
)
from wickline.llm.tasks import (
    Columns,
    map_partitions,
    map_chunks,
    with_computed_columns,
)
from wickline.session import get_shuffle_partitions
from wickline.sources.scratch import materialize, create_local_df

BLOCK_SIZE = 1024

# A document takes one extra slot in its block per this many shingles, which bounds the block's size in bytes.
_SHINGLES_PER_PLACE = 2_048
_EDGE_SCHEMA = "low long, high long"


def _relabel(df: DataFrame, column: str, components: Checkpoint) -> DataFrame:
    """Replace the node ids in `column` with their component ids, leaving unmatched ids unchanged."""
    joined = df.join(components.as_lookup().toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _explode_shingles(
    minhash: MinHash, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    shingles, offsets = minhash.shingle_sets(texts)
    doc_idx = segment_ids(np.diff(offsets))
    yield doc_ids.take(doc_idx), np.diff(offsets)[doc_idx], shingles.view(np.int64)


class _ComponentFinder:
    """Finds connected components of near-duplicates among documents with distinct shingle sets."""

    def __init__(
        self, texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_size: int
    ):
        self._minhash = minhash
        self._block_size = block_size
        self._tasks = get_shuffle_partitions(texts.sparkSession)
        n_slots = expr(f"1 + n_shingles div {_SHINGLES_PER_PLACE} as places")
        banded = sketches.select("doc_id", n_slots, explode("buckets").alias("bucket"))
        self._members = materialize(
            rows_with_duplicate_key(banded, "bucket", F.sum("places").alias("load"))
        )
        candidate_ids = store(self._members.select("doc_id").distinct()).as_lookup()
        self._texts = materialize(texts.join(candidate_ids, "doc_id", "semi"))
        self._sketches = sketches.drop("digest").join(candidate_ids, "doc_id", "semi")
        self._components = Checkpoint(
            create_local_df(texts.sparkSession, [], "node long, component long"), 0
        )

    def components(self) -> Checkpoint:
        """Compute the connected components in up to three passes, as described in the module docstring."""
        blocks = self._members.withColumn("block", expr(self._block_among("load")))
        diagonal_tiles = blocks.selectExpr(
            "*", "block as low_block", "block as high_block", "doc_id as component"
        )
        n_rejected = self._propose_and_confirm(diagonal_tiles)

        members = self._members
        is_oversized = col("load") > self._block_size
        if not members.filter(is_oversized).isEmpty():
            oversized = materialize(
                self._without_loners(self._unsettled(members.filter(is_oversized)))
            )
            n_rejected += self._propose_and_confirm(
                self._tiles(self._unsettled(oversized))
            )
            members = (
                members.filter(~is_oversized)
                .select(*oversized.columns)
                .union(oversized)
            )
        if n_rejected:
            self._settle(self._tiles(self._unsettled(members)))
        return self._components

    def _block_among(self, size_expr: str) -> str:
        return f"pmod(xxhash64(doc_id, bucket), ceil({size_expr} / {self._block_size}))"

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with each bucket's `load` and largest component (`main`)."""
        singletons = members.selectExpr(
            "bucket", "doc_id", "places", "doc_id as component"
        )
        labelled = _relabel(singletons, "component", self._components)
        totals = labelled.groupBy("bucket", "component").agg(
            count("*").alias("size"), F.sum("places").alias("share")
        )
        largest = F.max(struct("share", "component")).alias("main")
        buckets = totals.groupBy("bucket").agg(
            F.sum("size").alias("size"), F.sum("share").alias("load"), largest
        )
        return join_group_aggregates(
            labelled, store(buckets.filter("main.share < load")), "bucket"
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Drop documents that share too few shingles with all other members combined to match any of them."""
        texts = self._texts.join(members.select("doc_id").distinct(), "doc_id", "semi")
        schema = "doc_id long, n_shingles long, shingle long"
        shingles = map_chunks(texts, partial(_explode_shingles, self._minhash), schema)
        aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles")]
        unique_counts = (
            aggregate_groups(shingles, "shingle", *aggs)
            .filter("size = 1")
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        isolated_docs = unique_counts.filter(
            f"100 * (n_shingles - count) < {self._minhash.percent} * n_shingles"
        )
        return members.select("doc_id", "bucket", "places").join(
            isolated_docs, "doc_id", "anti"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate each member to every tile that includes its block.

        The largest component's blocks are numbered last and are never compared with each other.
        """
        with_counts = members.selectExpr(
            "*",
            "component = main.component as in_main",
            f"ceil((load - main.share) / {self._block_size}) as other_blocks",
            f"ceil(main.share / {self._block_size}) as main_blocks",
        )
        main_block = self._block_among("main.share")
        other_block = self._block_among("(load - main.share)")
        blocks = with_counts.selectExpr(
            "*", f"if(in_main, other_blocks + {main_block}, {other_block}) as block"
        )
        exploded = blocks.selectExpr(
            "*",
            "explode(sequence(0, other_blocks + if(in_main, 0, main_blocks) - 1)) as met",
        )
        return exploded.selectExpr(
            "*", "least(block, met) as low_block", "greatest(block, met) as high_block"
        )

    def _in_tiles(
        self, tiles: DataFrame, features: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        """Join tile members with `features`, partition and sort by tile, and apply `compare` to each partition."""
        members = tiles.select(*TILE_MEMBER_COLUMNS).join(features, "doc_id")
        ordered = members.repartition(self._tasks, *TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "block", "doc_id"
        )
        return map_partitions(ordered, partial(compare, self._minhash), schema)

    def _propose_and_confirm(self, tiles: DataFrame) -> int:
        """Generate candidate edges, merge components along the verified ones, and return the number rejected."""
        pairs = self._in_tiles(
            tiles, self._sketches.drop("buckets"), propose_links, _EDGE_SCHEMA
        ).distinct()
        for side in ("high", "low"):
            pairs = pairs.join(self._texts.toDF(side, f"{side}_text"), side)
        checked = with_computed_columns(
            pairs, self._minhash.confirm, ["low_text", "high_text"], "holds boolean"
        )
        results = materialize(checked.select("low", "high", "holds"))
        self._merge(results.filter("holds").drop("holds"))
        return results.filter("not holds").count()

    def _settle(self, tiles: DataFrame) -> None:
        """Merge the components connected by any near-duplicate pair in the tiles, using exact comparison."""
        member_schema = ", ".join(f"{name} long" for name in TILE_MEMBER_COLUMNS)
        candidates = self._in_tiles(
            tiles, self._sketches.drop("buckets"), doubtful_members, member_schema
        )
        edges = self._in_tiles(
            candidates,
            self._sketches.join(self._texts, "doc_id"),
            settle_links,
            _EDGE_SCHEMA,
        )
        self._merge(materialize(edges))

    def _merge(self, edges: DataFrame) -> None:
        if not edges.isEmpty():
            contracted = _relabel(
                _relabel(edges, "low", self._components), "high", self._components
            ).distinct()
            self._components = connected_components(
                contracted.union(self._components.rows)
            )


def _group_documents(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    if block_size < 1:
        raise ValueError("block_size must be positive")
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        with_computed_columns(texts, minhash.sketch, ["text"], SKETCH_SCHEMA).drop(
            "text"
        )
    )
    comparable = sketches.filter("doc_id is not null and n_shingles > 0")
    digests = comparable.select("doc_id", "digest")
    dup_groups = store(
        aggregate_groups(digests, "digest", F.min("doc_id").alias("first_id")).filter(
            "size > 1"
        )
    )
    exact_dups = store(
        join_group_aggregates(digests, dup_groups, "digest")
        .filter("doc_id != first_id")
        .select("doc_id", "digest")
    )
    representatives = comparable.join(exact_dups.as_lookup(), "doc_id", "anti")
    components = _ComponentFinder(
        select_texts_with_id(docs), representatives, minhash, block_size
    ).components()

    # Label exact duplicates through their group aggregates, since a huge group would be a skewed key in a plain join.
    labelled_groups = dup_groups._replace(
        rows=_relabel(dup_groups.rows, "first_id", components)
    )
    labelled_dups = join_group_aggregates(
        exact_dups.rows, labelled_groups, "digest"
    ).select("doc_id", "first_id")
    members = Checkpoint(
        components.rows.union(labelled_dups), components.size + exact_dups.size
    )
    grouped = _relabel(
        sketches.selectExpr("doc_id", "n_shingles", "doc_id as component_id"),
        "component_id",
        members,
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id as kept"
    )


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. Shingles are compared by 64-bit hash.
    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (true for the document with that id). A task compares at most two blocks at a time, each with about `block_size`
    documents, or fewer if they are long. `block_size` does not affect the result.

    A text with fewer words than a shingle produces one shingle. A null, empty or blank text produces none and never
    matches. Texts are never truncated, and the threshold is inclusive. Rows with the same id are deduplicated,
    keeping the text that sorts last. A row with a null id never matches and is kept, with a null `component_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    return _group_documents(
        deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_size
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the documents that `near_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = store(
        _group_documents(docs, minhash, block_size).filter("not kept").select("doc_id")
    )
    return docs.join(duplicate_ids.as_lookup(), "doc_id", "anti")
