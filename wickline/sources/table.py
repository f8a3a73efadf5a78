"""Parquet tables with atomic commits and idempotent writes.

Each write is staged in a hidden folder, then renamed to `commit=<number>-<rows>-<kind>`. A small manifest lists the
active commits and compaction limits their number, so reads and writes never scan the table's history. Like a
streaming checkpoint, this requires a file system with atomic renames and a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, substring_index
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wickline.functions.times import day_number
from wickline.operators.keys import deduplicate_by_max, semi_join, anti_join
from wickline.operators.lookups import (
    ALL_TIME,
    TimeSpan,
    get_covering_spans,
    build_span_filter,
)
from wickline.sources.files import VersionedDocument, ManagedFolder, exists
from wickline.sources.scratch import create_local_df

# Compaction starts at MAX_COMMITS small commits. Commits with at least SETTLED_ROWS rows are excluded to bound its cost.
MAX_COMMITS, SETTLED_ROWS = 30, 50_000_000

_DELETED, _DAY = "_deleted", "day_no"


class _Manifest(NamedTuple):
    """The active commits, the tag of the last tagged write, and the commits that were active before that write."""

    commits: Sequence[str] = ()
    tag: str = ""
    before_tag: Sequence[str] = ()


def _parse_commit_number(commit: str) -> int:
    return int(commit.removeprefix("commit=").split("-")[0])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. With a `time` column (epoch ms), rows are partitioned by day and sorted by time."""

    schema: str
    keys: tuple[str, ...] = ()
    time: str | None = None
    partition_by: tuple[str, ...] = ()

    def at(self, spark: SparkSession, path: str, retain: int | None = None) -> Table:
        """Return the table with this spec at `path`. The table is created on first write."""
        return Table(spark, path, self, retain)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` as a table with this spec, falling back to plain Parquet for externally written files."""
        table = self.at(spark, path)
        return table.read() if table.exists() else spark.read.parquet(path)


class Table:
    """A table stored as a folder of Parquet commits. Don't mix appends and upserts between calls to `replace`.

    A write may carry an idempotency `tag`, such as a micro-batch ID. Writing with the last tag again is a no-op, and
    `before=tag` reads the snapshot from before that write. A job that uses both can safely retry its last step after
    a failure at any point, even if it writes to several tables.

    Append commits are retained for `stream` after compaction. If `retain` is set, those written by this instance
    expire after that many commits, so a stream must not lag further behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: TableSpec,
        retain: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(store.schema)
        self.keys = list(store.keys)
        self.time = store.time
        self.partition_by = list(store.partition_by)
        self.retain = retain
        self._heads = VersionedDocument(spark, f"{self.path}/_head")
        self._written: dict[str, ManagedFolder] = {}

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits(before))

    def has_commit(self, tag: str) -> bool:
        """Return whether the last successful tagged write used this tag."""
        return bool(tag) and self._head().tag == tag

    def read(
        self, before: str | None = None, during: Sequence[TimeSpan] = ALL_TIME
    ) -> DataFrame:
        """Read a snapshot of the table, optionally filtered to time spans. Later writes don't affect the result."""
        commits = self._commits(before)
        base_commits = [
            commit
            for i, commit in enumerate(commits)
            if not (i and commit.endswith("upsert"))
        ]
        rows = self._live(self._scan(base_commits, during))
        if upsert_commits := commits[len(base_commits) :]:
            changes = self._scan(upsert_commits, during)
            return anti_join(rows, changes, self.keys).unionByName(
                self._live(self._newest(changes))
            )
        return rows

    def look_up(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, pruning by day and filtering before deduplication."""
        during = get_covering_spans(keys_df, self.time) if self.time else ALL_TIME
        return self._live(
            self._newest(
                semi_join(self._scan(self._commits(before), during), keys_df, self.keys)
            )
        )

    def last_write(self, before: str | None = None) -> DataFrame:
        """Return only the rows of the latest commit."""
        return self._scan(self._commits(before)[-1:]).select(self.schema.names)

    def stream(self) -> DataFrame:
        """Read appended rows as a stream. Each micro-batch contains whole commits, which preserves commit order."""
        file_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        return self.spark.readStream.schema(file_schema).parquet(
            f"{self.path}/commit=*-append", recursiveFileLookup=True
        )

    def append(self, rows: DataFrame, tag: str = "") -> int:
        """Append rows, creating the table if needed, and return the row count. Empty input creates no commit."""
        return self._write(self._conform(rows), "append", tag)

    def replace(self, rows: DataFrame, tag: str = "") -> int:
        """Overwrite the table with `rows` and return the row count."""
        return self._write(self._conform(rows), "replace", tag)

    def upsert(
        self, rows: DataFrame, tag: str = "", deleted: Column | None = None
    ) -> int:
        """Upsert rows by key, deleting those where `deleted` is true. Only these rows are written (merge-on-read)."""
        if not self.keys:
            raise ValueError(f"{self.path} has no key to upsert by")
        tombstone = (lit(False) if deleted is None else deleted).alias(_DELETED)
        return self._write(self._conform(rows, tombstone), "upsert", tag)

    def _head(self) -> _Manifest:
        """Load the current manifest. Manifests are written ahead, and only take effect once their commit is renamed."""
        manifests = (
            _Manifest(*fields)
            for fields in (self._heads.load() or {}).get("newest_first", ())
        )
        committed = (
            m
            for m in manifests
            if m.commits and exists(self.spark, f"{self.path}/{m.commits[-1]}")
        )
        return next(committed, _Manifest())

    def _commits(self, before: str | None = None) -> Sequence[str]:
        manifest = self._head()
        return (
            manifest.before_tag
            if before and before == manifest.tag
            else manifest.commits
        )

    def _scan(
        self, commits: Sequence[str], during: Sequence[TimeSpan] = ALL_TIME
    ) -> DataFrame:
        day_fields = [StructField(_DAY, LongType())] if self.time else []
        schema = StructType(
            [*self.schema, StructField(_DELETED, BooleanType()), *day_fields]
        ).add("commit", "string")
        if not commits:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*[f"{self.path}/{commit}" for commit in commits])
        if not self.time:
            return rows
        return rows.filter(
            build_span_filter(during, self.time)
            & build_span_filter([span.in_days() for span in during], _DAY)
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col(_DELETED).eqNullSafe(True)).select(self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        versioned_df = rows.withColumn(
            "commit", substring_index("commit", "-", 1).cast("bigint")
        )
        return deduplicate_by_max(versioned_df, self.keys, ["commit"])

    def _conform(self, rows: DataFrame, *extra: Column) -> DataFrame:
        casts = [
            f"cast(`{field.name}` as {field.dataType.simpleString()})"
            for field in self.schema
        ]
        typed_df = rows.select(*map(expr, casts), *extra)
        if not self.time:
            return typed_df
        partitioned_df = typed_df.withColumn(_DAY, day_number(col(self.time))).hint(
            "rebalance", _DAY
        )
        return partitioned_df.sortWithinPartitions(*self.partition_by, _DAY, self.time)

    def _write(self, rows: DataFrame, kind: str, tag: str) -> int:
        initial = manifest = self._head()
        if tag and tag == manifest.tag:
            return 0
        staging, size = self._draft(rows)
        if not size and kind != "replace":
            staging.remove()
            return 0
        manifest = manifest if kind == "replace" else self._merge(manifest)
        tagged = _Manifest(manifest.commits, tag, manifest.commits) if tag else manifest
        published = self._publish(
            staging,
            size,
            kind,
            manifest,
            tagged._replace(commits=()) if kind == "replace" else tagged,
        )
        if manifest != initial or kind == "replace":
            # Keep the commits this write supersedes for in-flight readers; clean up those superseded earlier.
            for commit in self._written.keys() - {
                *initial.commits,
                *published.commits,
                *published.before_tag,
            }:
                age = _parse_commit_number(
                    published.commits[-1]
                ) - _parse_commit_number(commit)
                if not commit.endswith("append") or (
                    self.retain is not None and age > self.retain
                ):
                    self._written.pop(commit).remove()
        return size

    def _merge(self, manifest: _Manifest) -> _Manifest:
        """Compact recent small commits once there are at least `MAX_COMMITS` of them.

        To limit write amplification, start from the oldest one that is no larger than all later commits combined.
        """
        sizes = (int(commit.split("-")[1]) for commit in reversed(manifest.commits))
        small_sizes = list(takewhile(lambda size: size < SETTLED_ROWS, sizes))
        if len(small_sizes) < MAX_COMMITS:
            return manifest
        merge_count = max(
            [
                2,
                *(
                    i + 1
                    for i, size in enumerate(small_sizes)
                    if size <= sum(small_sizes[:i])
                ),
            ]
        )
        kind = "upsert" if manifest.commits[-1].endswith("upsert") else "merged"
        rows = self._scan(manifest.commits[-merge_count:])
        rows = (
            self._newest(rows)
            if kind == "upsert"
            else rows.hint("rebalance", *self.partition_by)
        )
        staging, size = self._draft(self._conform(rows, col(_DELETED)))
        return self._publish(
            staging,
            size,
            kind,
            manifest,
            manifest._replace(commits=manifest.commits[:-merge_count]),
        )

    def _draft(self, rows: DataFrame) -> tuple[ManagedFolder, int]:
        staging = ManagedFolder(self.spark, self.path, "_draft")
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        )
        writer.partitionBy(*self.partition_by, *([_DAY] if self.time else [])).parquet(
            staging.path
        )
        return staging, observation.get["rows"]

    def _publish(
        self,
        staging: ManagedFolder,
        size: int,
        kind: str,
        previous: _Manifest,
        base: _Manifest,
    ) -> _Manifest:
        commit = f"commit={max(map(_parse_commit_number, previous.commits), default=0) + 1:010d}-{size}-{kind}"
        manifest = base._replace(commits=[*base.commits, commit])
        self._heads.save({"newest_first": [manifest, previous]})
        staging.publish_as(f"{self.path}/{commit}")
        self._written[commit] = staging
        return manifest
