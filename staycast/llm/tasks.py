"""Apply Python functions to whole texts in size-bounded batches."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import staycast
from staycast.llm.columns import text_bytes, temp_column_name
from staycast.llm.kernels import sizes_to_offsets, find_runs
from staycast.sources.files import SharedPath
from staycast.sources.scratch import scratch_path

BATCH_BYTES = 1 << 20


def batch_bounds(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices for consecutive batches that exceed `batch_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, size in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // batch_bytes)):
        yield slice(start, start + size)


def text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[list[bytes]]:
    """Rebatch a task's `text` column into lists of about `batch_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for text in batch["text"]:
            buffer.append(text.as_py())
            buffered_bytes += len(buffer[-1]) + 8
            if buffered_bytes >= batch_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema for building task results."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Iterable],
    schema: str,
    text: str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing any with the same names.

    `compute` receives a list of texts as bytes and one list for each of `extra_cols`. It returns
    the new columns in schema order.
    """
    ship_package(docs.sparkSession)
    fields = list(arrow_schema(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in batch_bounds(inputs[0], batch_bytes):
                columns = compute(*(column[row_slice].to_pylist() for column in inputs))
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or Spark would inline and rerun it in each filter on its result.
    compute_udf = arrow_udf(compute_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    computed = docs.withColumn(
        result_col, compute_udf(struct(text_bytes(text), *extra_cols))
    )
    return computed.withColumns({f.name: col(result_col)[f.name] for f in fields}).drop(
        result_col
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it even if it is not installed."""
    if spark.sparkContext not in _shipped_contexts:
        path = f"{scratch_path(spark)}.zip"
        SharedPath(spark, path).create(_build_package_archive())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


_shipped_contexts: set[SparkContext] = set()


@functools.cache
def _build_package_archive() -> bytes:
    package_dir = Path(staycast.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
