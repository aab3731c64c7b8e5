"""Input helpers for corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from staycast.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
