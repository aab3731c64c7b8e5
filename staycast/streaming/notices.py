"""Streaming jobs over exit notices: sliding-window resignation counts and live recall."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
)

from staycast.functions.scoring import is_flagged, is_valid_score
from staycast.operators.audits import is_resignation_notice
from staycast.operators.relational import null_safe_join
from staycast.sources.scratch import cached, output_folder
from staycast.sources.tables import stream_table
from staycast.streaming.runner import TriggerConfig, run_stream
from staycast.streaming.sinks import IncrementalTotals, UpsertTable

# Lookback window before a notice in which a flag counts as a warning.
WARNING_DAYS = 365

_EMPLOYEE_KEY = ("employee_id",)
_SPAN_KEY = ("employee_id", "span")

_WINDOWS_SCHEMA = "department string, window_start date, leavers bigint, sites bigint"
_SPANS_SCHEMA = (
    "employee_id bigint, span bigint, first_flag timestamp_ntz, last_flag timestamp_ntz"
)
_NOTICES_SCHEMA = "employee_id bigint, notice_id bigint, site_code string, noticed_at timestamp_ntz, warned int"
_RECALL_SCHEMA = "month_start date, site_code string, notices bigint, warned bigint, recall_score double"


def stream_resignation_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count distinct resigning employees and sites per department in four-week sliding windows.

    A window starts every Monday. The counts in `<output>/windows` are exact: an employee who
    gives notice twice is counted once.
    """
    output = output_folder(spark, output)
    columns = ["employee_id", "site_code", "department", "exit_type", "noticed_at"]
    notices_df = stream_table(spark, data_dir, "exit_notices", columns, pace.max_files)
    # Windows are aligned to the Unix epoch, a Thursday, so offset by four days to start on Monday.
    window = F.window("noticed_at", "28 days", "7 days", "4 days")
    group_keys = ["department", "window_start"]
    members_df = (
        notices_df.filter(is_resignation_notice())
        .select(
            "department",
            window["start"].cast("date").alias("window_start"),
            col("employee_id").cast("string").alias("leavers"),
            col("site_code").alias("sites"),
        )
        .unpivot(group_keys, ["leavers", "sites"], "counted_in", "member")
        .filter(isnotnull("member"))
    )
    members_table = UpsertTable(
        spark,
        f"{output}/members",
        members_df.schema.toDDL(),
        members_df.columns,
        period="window_start",
    )
    windows_table = UpsertTable(spark, f"{output}/windows", _WINDOWS_SCHEMA, group_keys)
    indicators = {
        name: (col("counted_in") == name).cast("int") for name in ("leavers", "sites")
    }
    aggregator = IncrementalTotals(
        rows=members_table,
        totals=windows_table,
        measures=list(indicators),
        contribution=lambda df: df.withColumns(indicators),
    )
    run_stream(members_df, aggregator.absorb, output, pace)
    return windows_table.read()


def stream_live_recall(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the share of resignations flagged by any scorer in the prior year, by month and site.

    Recall is written to `<output>/recall` without waiting for year-end labels. A late-arriving
    flag still counts, even if its notice has already been processed.
    """
    output = output_folder(spark, output)
    notice_columns = [
        "notice_id",
        "employee_id",
        "site_code",
        "exit_type",
        "noticed_at",
    ]
    score_columns = ["employee_id", "score", "scored_at"]
    notices_df = stream_table(
        spark, data_dir, "exit_notices", notice_columns, pace.max_files
    )
    scores_df = stream_table(
        spark, data_dir, "outside_scores", score_columns, pace.max_files
    )
    events_df = notices_df.filter(is_resignation_notice()).unionByName(
        scores_df.filter(is_valid_score() & is_flagged()), allowMissingColumns=True
    )

    spans_table = UpsertTable(
        spark,
        f"{output}/flag_spans",
        _SPANS_SCHEMA,
        _SPAN_KEY,
        located_by=_EMPLOYEE_KEY,
    )
    aggregator = _recall_totals(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            flagged_ids_df = _upsert_flag_spans(
                spans_table, batch_df.filter(isnull("notice_id")), batch_id
            )
            # A new flag can only change `warned` from 0 to 1, so skip notices already warned.
            stored_notices_df = aggregator.rows.read(batch_id, matching=flagged_ids_df)
            unwarned_df = stored_notices_df.filter(col("warned") == 0).drop("warned")
            pending_df = unwarned_df.union(
                batch_df.filter(isnotnull("notice_id")).select(*unwarned_df.columns)
            )
            spans_df = spans_table.read(
                matching=batch_df.select("employee_id").distinct()
            )
            aggregator.absorb(_with_warned(pending_df, spans_df), batch_id)

    run_stream(events_df, process_batch, output, pace)
    return aggregator.totals.read()


def _recall_totals(spark: SparkSession, output: str) -> IncrementalTotals:
    """Build an aggregator that stores each notice's `warned` status and totals by month and site."""
    notice_key = ["employee_id", "notice_id"]
    month = trunc(col("noticed_at").cast("date"), "month")
    return IncrementalTotals(
        rows=UpsertTable(
            spark,
            f"{output}/notices",
            _NOTICES_SCHEMA,
            notice_key,
            ["warned"],
            located_by=_EMPLOYEE_KEY,
        ),
        totals=UpsertTable(
            spark, f"{output}/recall", _RECALL_SCHEMA, ["month_start", "site_code"]
        ),
        measures=["notices", "warned"],
        contribution=lambda df: df.withColumns(
            {"month_start": month, "notices": lit(1)}
        ),
        finish=lambda totals_df: totals_df.withColumn(
            "recall_score", try_divide("warned", "notices")
        ),
    )


def _span_index(timestamp_column: str) -> Column:
    return floor(unix_date(col(timestamp_column).cast("date")) / WARNING_DAYS)


def _upsert_flag_spans(
    spans_table: UpsertTable, flags_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert each employee's first and last flag per `WARNING_DAYS` span and return their IDs."""
    incoming_df = flags_df.select(
        "employee_id",
        _span_index("scored_at").alias("span"),
        col("scored_at").alias("first_flag"),
        col("scored_at").alias("last_flag"),
    )
    merged_df = (
        spans_table.read(batch_id, matching=incoming_df.select(*_SPAN_KEY).distinct())
        .union(incoming_df)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.min("first_flag").alias("first_flag"),
            F.max("last_flag").alias("last_flag"),
        )
    )
    return spans_table.upsert(merged_df, batch_id).select("employee_id")


def _with_warned(notices_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add `warned` using two lookups per notice, avoiding a join to all of the employee's flags.

    A qualifying flag either precedes the notice in the same span, or falls in the previous span
    within `WARNING_DAYS` of the notice.
    """
    same_span_df = spans_df.select(*_SPAN_KEY, "first_flag")
    previous_span_df = spans_df.select(
        "employee_id", (col("span") + 1).alias("span"), "last_flag"
    )
    keyed_df = notices_df.withColumn("span", _span_index("noticed_at"))
    joined_df = null_safe_join(
        null_safe_join(keyed_df, same_span_df, _SPAN_KEY), previous_span_df, _SPAN_KEY
    )
    noticed_at = col("noticed_at")
    lookback_start = noticed_at - timedelta(days=WARNING_DAYS)
    is_warned = (col("first_flag") < noticed_at) | (col("last_flag") >= lookback_start)
    return joined_df.withColumn("warned", when(is_warned, 1).otherwise(0))
