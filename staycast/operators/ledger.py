"""Maintain the training history as a ledger with idempotent, order-independent merges.

Each employee-year stores its highest-ranked `record` and the latest exit `notice` for the following
year, even if the key has no active (`alive`) row. Labels and change features are derived from
these, so late-arriving data updates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from staycast.operators.changes import change_rejection_reason, notices_by_year
from staycast.operators.history import CHANGE_FEATURES, history_features
from staycast.settings import CATEGORIES, HISTORY_INPUTS, LABEL, PANEL_KEY, PANEL_VALUES

ENTRY_COLUMNS = (*PANEL_KEY, "record", "notice")
HISTORY_COLUMNS = (*PANEL_KEY, *CATEGORIES, *CHANGE_FEATURES, LABEL, "label_filled")


def build_ledger_entries(
    records_df: DataFrame, changes_df: DataFrame, notices_df: DataFrame
) -> DataFrame:
    """Union `staff_years`, valid `panel_changes` and dated `exit_notices` into a common schema."""
    loaded_df = records_df.withColumns({"op": lit("load"), "change_id": col("seq")})
    versions_df = loaded_df.unionByName(
        changes_df.filter(change_rejection_reason().isNull()), allowMissingColumns=True
    )
    rank = struct((col("op") != "load").alias("is_change"), "changed_at", "change_id")
    record = struct(rank.alias("rank"), "op", *PANEL_VALUES).alias("record")
    notice = struct("noticed_at", "notice_id", "exit_type").alias("notice")
    return versions_df.select(*PANEL_KEY, record).unionByName(
        notices_by_year(notices_df).select(*PANEL_KEY, notice), allowMissingColumns=True
    )


def merge_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Merge entries to one row per key and add change features, given all entries per employee."""
    latest_df = entries_df.groupBy(*PANEL_KEY).agg(
        max_by("record", "record.rank").alias("record"), F.max("notice").alias("notice")
    )
    is_active = coalesce(col("record.op") != "delete", lit(False))
    values = {
        name: when(is_active, col("record")[name])
        for name in (*CATEGORIES, *HISTORY_INPUTS)
    }
    features_df = history_features(
        latest_df.withColumns({**values, "alive": is_active})
    )
    return features_df.select(*ENTRY_COLUMNS, "alive", *CATEGORIES, *CHANGE_FEATURES)


def with_labels(ledger_df: DataFrame, last_ended_year: int) -> DataFrame:
    """Add the record's label, filling nulls from the exit notice once the outcome year ends."""
    record_label = col("record")[LABEL]
    should_fill = record_label.isNull() & (col("yr") < last_ended_year)
    notice_label = col("notice.exit_type").eqNullSafe("resignation").cast("int")
    label = when(should_fill, notice_label).otherwise(record_label)
    return ledger_df.withColumns({LABEL: label, "label_filled": should_fill})
