"""Detect Parquet files with missing columns by reading only their footers."""

from __future__ import annotations

import logging
from collections.abc import Collection
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)

_FILES_PER_TASK = 200


def find_file_missing_columns(
    df: DataFrame, columns: Collection[str]
) -> tuple[str, list[str]] | None:
    """Return the path and actual columns of an input file missing any of `columns`, or None.

    Spark infers the schema from a single file, so for multi-file tables the footers are checked on
    the executors. Partition columns in the path count as present.
    """

    def read_footers(batches):
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                uri = quote(path, safe=":/@%").replace("s3a://", "s3://", 1)
                filesystem, file_path = fs.FileSystem.from_uri(uri)
            except (OSError, ValueError) as exc:
                yield pa.record_batch([[str(exc)], [None]], result_schema)
                return
            partition_columns = (
                part.partition("=")[0]
                for part in unquote(path).split("/")
                if "=" in part
            )
            present = [
                *pq.read_schema(file_path, filesystem=filesystem).names,
                *partition_columns,
            ]
            if not set(columns) <= set(present):
                yield pa.record_batch([[path], [present]], result_schema)
                return

    paths = df.inputFiles()
    if len(paths) < 2:
        return None
    result_schema = pa.schema({"path": pa.string(), "present": pa.list_(pa.string())})
    paths_df = df.sparkSession.createDataFrame(pa.table({"path": paths}))
    coalesced_df = paths_df.coalesce(len(paths) // _FILES_PER_TASK + 1)
    # Each task returns at most one row.
    results = coalesced_df.mapInArrow(
        read_footers, "path string, present array<string>"
    ).collect()
    for reason in {reason for reason, present in results if present is None}:
        _log.warning(
            "checked one file's columns only, as Arrow cannot open the rest: %s", reason
        )
    return min((tuple(row) for row in results if row.present is not None), default=None)
