"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import chunk_slices
from wickline.llm.tables import temp_column_name
from wickline.sources.files import ManagedFolder, write_bytes
from wickline.sources.scratch import get_shared_root

# Vectorized code needs tens of bytes of working memory per byte of text.
PORTION_BYTES = 2**20
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size and ship the library to the executors.

    Several off-heap copies of a batch exist on its way to Python and back, and 10,000 documents take tens of
    megabytes. Batches are therefore capped in bytes, unless the session sets its own limit. Results are unaffected.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = ManagedFolder(spark, get_shared_root(spark), "wickline-code")
    folder.remove_at_exit()
    path = f"{folder.path}/{folder.path.rpartition('/')[2]}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = PORTION_BYTES
) -> Iterator[list[pa.Array]]:
    """Split the columns into chunks of about `chunk_bytes` bytes. An oversized row gets its own chunk."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (
        [column[row_slice] for column in columns]
        for row_slice in chunk_slices(row_sizes, chunk_bytes)
    )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def cast_column(
        column: np.ndarray | pa.Array | list, dtype: pa.DataType
    ) -> pa.Array:
        return (
            column.cast(dtype, safe=False)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    return pa.record_batch(
        [cast_column(*pair) for pair in zip(columns, schema.types, strict=True)], schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of column sets matching `output_schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (_as_batch(columns, arrow_schema) for columns in func(batches))
        # The worker is reused for other tasks, and NumPy can't use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    output_schema: str,
    chunk_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but call `func` with the columns of one chunk of rows at a time."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for columns in iter_chunks(batch.columns, chunk_bytes):
                yield from func(*columns)

    return map_partitions(df, process_chunks, output_schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    output_schema: str,
    chunk_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Add or replace the `output_schema` columns, computed per row from `input_cols`. Other columns stay in the JVM."""
    _prepare_session(df.sparkSession)
    return_type = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        parts = [
            _as_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in iter_chunks(columns, chunk_bytes)
        ]
        return pa.chunked_array(parts, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or Catalyst duplicates the call in every filter on its result.
    compute_udf = arrow_udf(compute_batch, return_type).asNondeterministic()
    result_col = temp_column_name()
    computed_df = df.withColumn(result_col, compute_udf(*input_cols))
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)
