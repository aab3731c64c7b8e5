"""Read and write HR score files in Parquet or CSV with a lossless round trip."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.functions.text import folder_name
from staycast.sources.tables import CSV_DIALECT

SITE_FOLDER = "site"

# An explicit line separator preserves carriage returns inside quoted values.
_CSV_OPTIONS = {**CSV_DIALECT, "lineSep": "\n"}


def partition_by_site(scores: DataFrame) -> DataFrame:
    """Add the site partition column and repartition for a partitioned write.

    `site_code` stays a data column: as partition values, empty and null would collide, as would
    'A01' and 'a01' on case-insensitive file systems. Range partitioning on (site, employee) gives
    most sites one file and spreads a large site over many tasks.
    """
    num_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_site_df = scores.withColumn(SITE_FOLDER, folder_name("site_code"))
    return with_site_df.repartitionByRange(num_partitions, SITE_FOLDER, "employee_id")


def write_scores(
    scores: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write scores to a new path. In CSV, null is an empty field and an empty string is `""`."""
    options = _CSV_OPTIONS if fmt == "csv" else {}
    scores.write.partitionBy(*partition_by).save(path, fmt, **options)


def read_score_files(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read score files written by `write_scores`."""
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid4().hex}
    options = {**_CSV_OPTIONS, **strict_options} if fmt == "csv" else {}
    return spark.read.load(path, fmt, schema, **options).select(*schema.names)
