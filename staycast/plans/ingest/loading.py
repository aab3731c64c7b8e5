"""Load yearly records from the personnel system, from subsidiaries and from branch offices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from staycast.operators import cleaning, csv_lines
from staycast.operators.relational import (
    distinct_years,
    latest_per_key,
    null_safe_join,
    create_small_df,
)
from staycast.plans.inputs import FEEDS, read_panel
from staycast.session import map_concurrently, run_concurrently
from staycast.settings import PANEL_KEY, PANEL_VALUES
from staycast.sources.files import SharedPath
from staycast.sources.schemas import PANEL_SCHEMA
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.snapshots import bucket_count, fingerprint, write_snapshot
from staycast.sources.tables import read_lines, read_table, table_path
from staycast.sources.versions import Version, committed_versions, new_version
from staycast.sources.yearly_table import YearlyTable

# Sort order for deduplicating branch lines: the last line per employee and year is kept.
_LINE_ORDER = ("line_id", "file_name")


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record per employee and year, failing if a required column is missing."""
    return read_panel(spark, data_dir, *PANEL_VALUES)


def snapshot_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bucket_bytes: int = 128 << 20,
) -> DataFrame:
    """Snapshot the latest panel, score and timesheet records so other jobs can skip deduplication.

    Run after each load and set `spark.staycast.snapshots` to `output`. Returns each feed's row
    counts before and after deduplication.
    """
    output = output_folder(spark, output)
    fingerprints = {
        feed: fingerprint(spark, table_path(data_dir, feed)) for feed in FEEDS
    }
    raw_counts = {feed: read_table(spark, data_dir, feed).count() for feed in FEEDS}
    # Use the same bucket count for all feeds so they can also be joined without a shuffle.
    max_feed_bytes = max(
        SharedPath(spark, table_path(data_dir, feed)).size() for feed in FEEDS
    )
    num_buckets = bucket_count(spark, max_feed_bytes, bucket_bytes)

    def snapshot_feed(feed: str) -> dict:
        key, version_col = FEEDS[feed]
        latest = latest_per_key(read_table(spark, data_dir, feed), key, [version_col])
        snapshot = write_snapshot(
            latest, f"{output}/{feed}", num_buckets, fingerprints[feed]
        )
        return {
            "feed": feed,
            "delivered_rows": raw_counts[feed],
            "current_rows": snapshot.count(),
        }

    schema = "feed string, delivered_rows bigint, current_rows bigint"
    return create_small_df(spark, map_concurrently(spark, snapshot_feed, FEEDS), schema)


def clean_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean manually entered subsidiary records into a typed panel, one row per employee-year.

    Writes `panel` partitioned by year. Raw rows with an unparseable key go to `quarantine`.
    """
    with new_version(spark, output) as version:
        return clean_extracts(
            data_dir, version, lambda df: version.write("panel", df, ["yr"])
        )


def clean_extracts(
    data_dir: str,
    version: Version,
    write_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    by_employee: bool = False,
) -> DataFrame:
    """Clean the manually entered records, pass them to `write_fn` and return its result.

    Rows without a valid key are written concurrently to the version's `quarantine`, with all source
    columns. Set `by_employee` to partition by employee if the next step processes their histories.
    """
    spark = version.spark
    raw = read_table(spark, data_dir, "staff_extracts", ["seq", *PANEL_SCHEMA.names])
    raw_all_columns = spark.read.parquet(table_path(data_dir, "staff_extracts"))
    cleaned, _ = run_concurrently(
        spark,
        lambda: write_fn(
            cleaning.clean_panel(raw, cluster_by="employee_id" if by_employee else None)
        ),
        lambda: version.write("quarantine", cleaning.rows_without_key(raw_all_columns)),
    )
    return cleaned


def clean_branch_lines(data_dir: str, version: Version) -> DataFrame:
    """Return the latest valid branch line per employee-year; write rejects to `refused_lines`."""
    _, parsed = _parse(read_table(version.spark, data_dir, "export_lines"))
    version.write("refused_lines", _rejected_lines(parsed))
    return latest_per_key(_valid_lines(parsed), PANEL_KEY, _LINE_ORDER)


def load_panel_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load branch office CSV lines, assign each a validation status and cast the valid ones.

    Valid lines are written by year to `<output>/panel`. `<output>/refused` holds rejected `lines`
    with their raw text, and `files` with invalid headers and the offending columns. Reloading a
    file replaces its previous rows, so loads are idempotent and corrected files can be reingested.

    Reads the files at `csv_path` if given, otherwise the `export_lines` table.
    """
    output = output_folder(spark, output)
    if csv_path:
        lines = materialize(read_lines(spark, csv_path))
    else:
        lines = read_table(spark, data_dir, "export_lines")
    headers, parsed = _parse(lines)
    run_concurrently(
        spark,
        lambda: _write_valid_lines(
            YearlyTable(spark, f"{output}/panel"), parsed, headers
        ),
        lambda: _write_rejects(spark, f"{output}/refused", parsed, headers),
    )
    return parsed.drop("refused_text")


def _parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = materialize(csv_lines.parse_file_headers(lines))
    return headers, materialize(csv_lines.parse_lines(lines, headers))


def _valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == "ok").select(
        *_LINE_ORDER, *PANEL_SCHEMA.names
    )


def _rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") != "ok").select(
        *_LINE_ORDER, "status", "refused_text"
    )


def _write_valid_lines(
    table: YearlyTable, parsed: DataFrame, headers: DataFrame
) -> None:
    df, years = _valid_lines(parsed), []
    if table.exists():
        existing = table.read()
        files = headers.select("file_name")
        superseded = null_safe_join(existing, files, ["file_name"], "left_semi")
        years = distinct_years(df.unionByName(superseded))
        unchanged = null_safe_join(
            existing.filter(col("yr").isin(years)), files, ["file_name"], "left_anti"
        )
        df = df.unionByName(unchanged)
    table.replace_years(df, years, versioned_by=_LINE_ORDER)


def _write_rejects(
    spark: SparkSession, root: str, parsed: DataFrame, headers: DataFrame
) -> None:
    rejects = {
        "lines": _rejected_lines(parsed),
        "files": headers.filter(size("faults") > 0).select("file_name", "faults"),
    }
    prev_version = next(committed_versions(spark, root), None)
    with new_version(spark, root) as version:
        for name, df in rejects.items():
            if prev_version:
                files = headers.select("file_name")
                df = df.union(
                    null_safe_join(
                        prev_version.read(name), files, ["file_name"], "left_anti"
                    )
                )
            version.write(name, df)
