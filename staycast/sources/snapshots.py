"""Snapshots of a feed's latest records, bucketed by employee.

Every job would otherwise shuffle a feed once to deduplicate it and again to partition it by
employee. Reading a snapshot avoids both shuffles. Jobs look for snapshots in the folder set by
the session config `spark.staycast.snapshots`, and ignore any whose source feed has since changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from staycast.sources.versions import committed_versions, new_version

SNAPSHOTS_SETTING = "spark.staycast.snapshots"


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int) -> int:
    """Return the bucket count for `bucket_bytes`, clamped to [shuffle partitions, `maxBuckets`]."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(-(-total_bytes // bucket_bytes), shuffle_partitions), max_buckets)


def write_snapshot(
    df: DataFrame, root: str, num_buckets: int, source_fingerprint: int | None
) -> DataFrame:
    """Commit `df` as one file per bucket, recording the source fingerprint in the metadata."""
    spark = df.sparkSession
    with new_version(spark, root) as version, _temporary_external_table(
        spark
    ) as table_name:
        writer = df.repartition(num_buckets, "employee_id").write.bucketBy(
            num_buckets, "employee_id"
        )
        writer.sortBy("employee_id").saveAsTable(
            table_name, "parquet", path=version.path("rows")
        )
        version.schemas["rows"] = df.schema.jsonValue()
        version.notes.update(buckets=num_buckets, source=source_fingerprint)
    return version.read("rows")


def read_snapshot(spark: SparkSession, feed: str, source_path: str) -> DataFrame | None:
    """Return the feed's snapshot, or None if it is missing or stale relative to `source_path`."""
    folder = spark.conf.get(SNAPSHOTS_SETTING, None)
    version = (
        next(committed_versions(spark, f"{folder}/{feed}"), None) if folder else None
    )
    if version is None or version.notes["source"] != fingerprint(spark, source_path):
        return None
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({version.read('rows').schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (employee_id) INTO {version.notes['buckets']} BUCKETS"
            " LOCATION {location}",
            location=version.path("rows"),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark reads bucket specs only from its catalog.

    The table is dropped on exit. Dropping an external table does not delete its files.
    """
    table_name = f"staycast_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
