"""Apply corrections to stored tables.

Each table is committed with a fingerprint of its source and is reloaded when that fingerprint
changes. Only the affected year partitions are rewritten, each time in a single commit, so jobs can
be safely interrupted and rerun.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, to_date

from staycast.operators import changes, ledger
from staycast.operators.history import CHANGE_FEATURES
from staycast.operators.relational import distinct_years
from staycast.plans.inputs import panel_fingerprint, read_history, read_panel
from staycast.settings import (
    HISTORY_INPUTS,
    LABEL,
    LAST_ENDED_YEAR,
    PANEL_KEY,
    PANEL_VALUES,
)
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.snapshots import fingerprint
from staycast.sources.tables import read_table, table_path
from staycast.sources.versions import committed_versions, publish_table
from staycast.sources.yearly_table import YearlyTable

# Arrival timestamp column for each feed.
_ARRIVAL_TIME_COLUMNS = {
    "staff_years": "loaded_at",
    "panel_changes": "received_at",
    "exit_notices": "received_at",
}


def merge_panel_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored panel.

    Returns the non-deleted rows of `<output>/panel`, each marked 'kept', 'updated' or 'inserted'.
    Changes from earlier runs are reapplied on top of later loads. Changes with a missing key or an
    unknown operation are added to `<output>/quarantine`.
    """
    output = output_folder(spark, output)
    table = YearlyTable(spark, f"{output}/panel")
    panel = read_panel(spark, data_dir, *PANEL_VALUES)
    source_df = (
        changes.reapply_tracked_changes(table.read(), panel)
        if table.exists()
        else changes.add_tracking_columns(panel)
    )
    table.follow(panel_fingerprint(spark, data_dir), source_df)

    feed = read_table(spark, data_dir, "panel_changes", changes.CHANGE_COLUMNS)
    _quarantine_invalid_changes(feed, output)
    latest_changes = materialize(changes.get_latest_changes(feed))
    pending = materialize(changes.pending_changes(table.read(), latest_changes))
    table.rewrite_years(
        distinct_years(pending), lambda df: changes.merge_changes(df, pending)
    )
    return changes.drop_tombstones(table.read())


def refresh_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute performance and leave-rate change features for rows affected by corrections.

    A change affects its own year and the next two. Upserts the affected rows into
    `<output>/features`, removes deleted ones, and returns the upserted rows. The feed must contain
    all changes missing from the panel, not just those since the last run.
    """
    table = YearlyTable(spark, f"{output_folder(spark, output)}/features")
    source_df = read_history(spark, data_dir).select(*PANEL_KEY, *CHANGE_FEATURES)
    table.follow(panel_fingerprint(spark, data_dir), source_df)

    feed = read_table(spark, data_dir, "panel_changes", changes.CHANGE_COLUMNS)
    latest_changes = materialize(changes.get_latest_changes(feed))
    affected_panel = read_panel(spark, data_dir, *HISTORY_INPUTS, only=latest_changes)
    refreshed_df = materialize(
        changes.recompute_affected_features(affected_panel, latest_changes)
    )
    stale_keys = changes.affected_keys(latest_changes)
    table.rewrite_years(
        distinct_years(stale_keys),
        lambda df: df.join(stale_keys, list(PANEL_KEY), "left_anti").unionByName(
            refreshed_df
        ),
    )
    return refreshed_df


def close_year_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_ended_year: int = LAST_ENDED_YEAR,
) -> DataFrame:
    """Backfill null labels from exit notices once their outcome year has ended.

    Merges the new labels into the copy of the panel in `<output>/panel` and returns them with their
    notices. Source labels are never overwritten, but a late notice updates a backfilled label.
    """
    table = YearlyTable(spark, f"{output_folder(spark, output)}/panel")
    panel = read_panel(spark, data_dir, *TABLE_SCHEMAS["staff_years"].names)
    if not table.exists():
        table.replace_years(panel)

    needs_label = isnull(LABEL) & (col("yr") < last_ended_year)
    notices = read_table(spark, data_dir, "exit_notices", changes.NOTICE_COLUMNS)
    unlabelled_df = read_panel(spark, data_dir, LABEL).filter(needs_label)
    labels = materialize(changes.labels_from_notices(unlabelled_df, notices))
    notices_fingerprint = fingerprint(spark, table_path(data_dir, "exit_notices"))
    source_fingerprint = [
        panel_fingerprint(spark, data_dir),
        notices_fingerprint,
        last_ended_year,
    ]
    table.follow(source_fingerprint, changes.fill_labels(panel, labels))
    return labels


def take_in_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str,
    last_ended_year: int = LAST_ENDED_YEAR,
) -> DataFrame:
    """Ingest records, changes and notices into the training history in `<output>/history`.

    `data_dir` only needs to contain new data. Returns the history's non-deleted rows.
    """
    feeds = (read_table(spark, data_dir, feed) for feed in _ARRIVAL_TIME_COLUMNS)
    return update_history(output, *feeds, last_ended_year)


def roll_year_forward(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: tuple[str, ...] = ("2026-01-01", "2026-12-01"),
    last_ended_year: int = LAST_ENDED_YEAR,
) -> DataFrame:
    """Build the training history incrementally, with one batch per run date and one for the rest.

    Each run ingests the new years and corrections that arrived before its date, finalizes labels
    for the years that had ended by then and refreshes the change features. The result matches a
    single full load.
    """
    output = output_folder(spark, output)
    pending_feeds = [
        read_table(spark, data_dir, feed).withColumn("arrived", to_date(arrival_col))
        for feed, arrival_col in _ARRIVAL_TIME_COLUMNS.items()
    ]
    for run_date in sorted(map(date.fromisoformat, run_dates)):
        has_arrived = coalesce(col("arrived") < run_date, lit(False))
        batch = (df.filter(has_arrived) for df in pending_feeds)
        update_history(output, *batch, min(run_date.year - 1, last_ended_year))
        pending_feeds = [df.filter(~has_arrived) for df in pending_feeds]
    return update_history(output, *pending_feeds, last_ended_year)


def update_history(
    output: str,
    records: DataFrame,
    feed: DataFrame,
    notices: DataFrame,
    last_ended_year: int,
) -> DataFrame:
    """Merge one batch into the ledger in `<output>/history` and return its non-deleted rows.

    Only employees in the batch are recomputed, and replaying a batch writes nothing.
    """
    _quarantine_invalid_changes(feed, output)
    table = YearlyTable(records.sparkSession, f"{output}/history")
    new_entries = materialize(ledger.build_ledger_entries(records, feed, notices))
    if table.exists():
        stored = table.read()
        keys = materialize(new_entries.select("employee_id").distinct())
        existing = stored.join(keys, "employee_id", "left_semi").select(
            *ledger.ENTRY_COLUMNS
        )
        merged = materialize(
            ledger.merge_ledger_entries(existing.unionByName(new_entries))
        )
        ledger_df = merged.union(
            stored.join(keys, "employee_id", "left_anti")[merged.columns]
        )
    else:
        ledger_df = ledger.merge_ledger_entries(new_entries)
    table.become(ledger.with_labels(ledger_df, last_ended_year))
    return table.read().filter("alive").select(*ledger.HISTORY_COLUMNS)


def _quarantine_invalid_changes(feed: DataFrame, output: str) -> None:
    """Add the feed's invalid changes to the quarantine table, skipping those already in it."""
    root = f"{output}/quarantine"
    invalid = changes.invalid_changes(feed[[*changes.CHANGE_COLUMNS]])
    if previous_version := next(committed_versions(feed.sparkSession, root), None):
        quarantined = previous_version.read("changes")
        new_invalid = invalid.join(quarantined, "change_id", "left_anti")
        if new_invalid.isEmpty():
            return
        invalid = quarantined.unionByName(new_invalid)
    publish_table(invalid, root, "changes")
