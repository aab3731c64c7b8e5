"""Intermediate results, stored on the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.session import is_local
from staycast.sources.files import TemporaryFolder

_COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_scratch_folder(spark.sparkContext, _shared_folder(spark))}/{uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a scratch path."""
    return output or scratch_path(spark)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` as Parquet to a new path and return a DataFrame backed by those files."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet in schema order, handling partition columns and names that need quoting."""
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return spark.read.schema(schema).parquet(path).select(*quoted_columns)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to scratch storage to compute them once and truncate their lineage.

    The written table survives executor loss and supports column pruning. Its size is also
    known, so Spark broadcasts it in a join only if it really is small.
    """
    return write_parquet(
        rows, scratch_path(rows.sparkSession), partition_by, _COMPRESSION
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class IterationState:
    """Materialized state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, invalidating any DataFrames that read an earlier iteration."""
        spark = rows.sparkSession
        folder = TemporaryFolder(
            spark, _scratch_folder(spark.sparkContext, _shared_folder(spark))
        )
        materialized_df = write_parquet(
            rows, f"{folder}/rows", compression=_COMPRESSION
        )
        if self._folder:
            self._folder.release()
        self._folder = folder
        return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate their lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_path(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@functools.cache
def _scratch_folder(application: SparkContext, shared_folder: str) -> str:
    return str(TemporaryFolder(application, shared_folder))
