"""Apply change data capture (CDC) records and late-arriving labels to the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    try_add,
    when,
    year,
)

from staycast.operators.history import CHANGE_FEATURES, HISTORY_YEARS, history_features
from staycast.operators.relational import latest_per_key
from staycast.settings import LABEL, PANEL_KEY, PANEL_VALUES

# Changes arrive out of order, so they are ordered by event time, with the ID as a tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = (*PANEL_KEY, *CHANGE_ORDER, "op", *PANEL_VALUES)
NOTICE_COLUMNS = ("notice_id", "employee_id", "exit_type", "exit_date", "noticed_at")


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change, or null if it is valid."""
    is_missing_key = col("employee_id").isNull() | col("yr").isNull()
    is_unknown_op = col("op").isNull() | ~col("op").isin("upsert", "delete")
    return when(is_missing_key, "missing_key").when(is_unknown_op, "unknown_op")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, with the rejection reason in `fault`."""
    validated_df = changes.withColumn("fault", change_rejection_reason())
    return validated_df.filter(col("fault").isNotNull()).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each employee and year."""
    return latest_per_key(
        changes.filter(change_rejection_reason().isNull()), PANEL_KEY, CHANGE_ORDER
    )


def add_tracking_columns(panel: DataFrame) -> DataFrame:
    """Add metadata columns that track the last change merged into each row."""
    return panel.select(
        *PANEL_KEY,
        *PANEL_VALUES,
        lit(None).cast("string").alias("op"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit(True).alias("in_source"),
    )


def reapply_tracked_changes(tracked_df: DataFrame, panel: DataFrame) -> DataFrame:
    """Reapply the changes and tombstones in `tracked_df` to a newer `panel` snapshot."""
    snapshot = add_tracking_columns(panel)
    changes = tracked_df.filter(isnotnull("op")).drop("in_source")
    joined_df = changes.join(
        snapshot.select(*PANEL_KEY, "in_source"), list(PANEL_KEY), "left"
    )
    return merge_changes(snapshot, joined_df.fillna(False, ["in_source"]))


def pending_changes(tracked_df: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return changes newer than the last one applied to their key, in the tracked panel's schema.

    Deleted rows are kept as tombstones so that a late-arriving older upsert cannot restore them.
    Merging feeds is therefore idempotent and order-independent.
    """
    change_version = struct(*CHANGE_ORDER)
    matched_df = tracked_df.join(latest_changes, list(PANEL_KEY), "left_semi")
    applied_versions = matched_df.select(
        *PANEL_KEY, "in_source", change_version.alias("last_seen")
    )
    return (
        latest_changes.join(applied_versions, list(PANEL_KEY), "left")
        .filter(isnull("last_seen.change_id") | (change_version > col("last_seen")))
        .fillna(False, ["in_source"])
        .select(*tracked_df.columns)
    )


def merge_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `df` by panel key. A small change set needs no shuffle."""
    return df.join(changes, list(PANEL_KEY), "left_anti").unionByName(
        changes[df.columns]
    )


def drop_tombstones(tracked_df: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a tracked panel, with their `origin`."""
    origin = (
        when(col("op").isNull(), "kept")
        .when(col("in_source"), "updated")
        .otherwise("inserted")
    )
    active_df = tracked_df.filter(~col("op").eqNullSafe("delete"))
    return active_df.select(*PANEL_KEY, *PANEL_VALUES, origin.alias("origin"))


def affected_keys(latest_changes: DataFrame) -> DataFrame:
    """Return the employee-year keys whose history features depend on a changed row."""
    year_offset = explode(sequence(lit(0), lit(HISTORY_YEARS)))
    exploded_df = latest_changes.select(*PANEL_KEY, year_offset.alias("ahead"))
    return exploded_df.select(
        "employee_id", try_add("yr", "ahead").alias("yr")
    ).distinct()


def recompute_affected_features(
    panel: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Recompute change features for affected, non-deleted rows from their `panel` history."""
    merged_df = merge_changes(
        panel.withColumn("op", lit("kept")), latest_changes
    ).filter("op != 'delete'")
    features = history_features(merged_df).select(*PANEL_KEY, *CHANGE_FEATURES)
    return features.join(affected_keys(latest_changes), list(PANEL_KEY), "left_semi")


def notices_by_year(notices: DataFrame) -> DataFrame:
    """Drop notices with no employee or exit date, and add the label year `yr` (exit year - 1)."""
    valid_notices = notices.dropna(subset=["employee_id", "exit_date"])
    return valid_notices.withColumn("yr", year("exit_date").cast("bigint") - 1)


def labels_from_notices(df: DataFrame, notices: DataFrame) -> DataFrame:
    """Label each employee-year using the latest notice for an exit in the following year.

    The label is 0 if there is no notice or the exit is not a resignation.
    """
    latest_notices = latest_per_key(
        notices_by_year(notices), PANEL_KEY, ["noticed_at", "notice_id"]
    )
    label = col("exit_type").eqNullSafe("resignation").cast("int")
    joined_df = df.join(latest_notices, list(PANEL_KEY), "left")
    return joined_df.select(
        *df.drop(LABEL).columns, label.alias(LABEL), "notice_id", "exit_date"
    )


def fill_labels(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Backfill null labels in the panel, leaving all other values unchanged."""
    label_lookup = labels.select(*PANEL_KEY, col(LABEL).alias("found_label"))
    joined_df = panel.join(label_lookup, list(PANEL_KEY), "left")
    return joined_df.withColumn(LABEL, coalesce(LABEL, "found_label")).select(
        *panel.columns
    )
