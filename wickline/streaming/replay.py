"""Replay of an archived table through streaming jobs, e.g. for a backfill or a test run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from wickline.sources.scratch import create_scratch_folder
from wickline.sources.table import TableSpec, Table


class Resumable(Protocol):
    """A streaming job or pipeline that can resume from its last run."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""


def split_into_batches(
    archive: DataFrame, arrival_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split the archive into roughly equal batches by ranges of `arrival_col`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        archive.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        batch = archive if lower is None else archive.filter(col(arrival_col) > lower)
        batches.append(
            batch if upper is None else batch.filter(col(arrival_col) <= upper)
        )
    return batches


def create_landing_table(archive: DataFrame) -> Table:
    """Create an empty table with the archive's schema in a scratch directory, for use as a streaming source."""
    return TableSpec(archive.schema.toDDL()).at(
        archive.sparkSession, create_scratch_folder(archive.sparkSession, "inbox")
    )


def replay(batches: Sequence[DataFrame], *jobs: Resumable) -> None:
    """Append the batches to a landing table one at a time, running the jobs until caught up after each."""
    landing_table = create_landing_table(batches[0])
    for batch in batches:
        landing_table.append(batch)
        for job in jobs:
            job.catch_up(landing_table.stream())
