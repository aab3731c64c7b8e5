"""Maintain a top-N risk watchlist per department from the score and exit notice streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from staycast.functions.scoring import is_valid_score
from staycast.operators.relational import latest_per_key
from staycast.operators.retention import (
    high_risk_employees,
    last_exit_years,
    exclude_leavers,
)
from staycast.sources.scratch import cached, output_folder
from staycast.sources.tables import stream_table
from staycast.streaming.runner import TriggerConfig, run_stream
from staycast.streaming.sinks import UpsertTable

_SCORER_EMPLOYEE_KEY = ("scorer", "employee_id")
_WATCHLIST_KEY = ("scorer", "department")
_MEMBER_KEY = (*_WATCHLIST_KEY, "employee_id")
_RECENCY_ORDER = ("yr", "score_id")

# Secondary index of every employee ever scored in a department, for lookups by department.
_MEMBERS_SCHEMA = "scorer string, department string, employee_id bigint"
_EXITS_SCHEMA = "employee_id bigint, exit_year int"
_WATCHLIST_SCHEMA = "scorer string, employee_id bigint, department string, risk_rank int, yr bigint, score double"


def stream_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    size: int = 5,
) -> DataFrame:
    """Maintain the highest-risk employees per scorer and department in `<output>/watchlist`.

    Employees are ranked by their latest score, and excluded if it is invalid or they have since
    given notice. Updated employees are ranked against the existing watchlist. The rest of a
    department is re-ranked only when a listed employee is updated, since only then can a position
    open up.
    """
    output = output_folder(spark, output)
    score_columns = [*_SCORER_EMPLOYEE_KEY, *_RECENCY_ORDER, "department", "score"]
    notice_columns = ["employee_id", "exit_date"]
    scores = stream_table(
        spark, data_dir, "outside_scores", score_columns, trigger.max_files
    )
    notices = stream_table(
        spark, data_dir, "exit_notices", notice_columns, trigger.max_files
    )

    layout = scores.schema.toDDL(), _SCORER_EMPLOYEE_KEY, _RECENCY_ORDER
    latest_scores = UpsertTable(
        spark, f"{output}/standings", *layout, located_by=["employee_id"]
    )
    members = UpsertTable(
        spark,
        f"{output}/members",
        _MEMBERS_SCHEMA,
        _MEMBER_KEY,
        located_by=_WATCHLIST_KEY,
    )
    exits = UpsertTable(
        spark, f"{output}/exits", _EXITS_SCHEMA, ["employee_id"], order_by=["exit_year"]
    )
    watchlist = UpsertTable(
        spark, f"{output}/watchlist", _WATCHLIST_SCHEMA, _SCORER_EMPLOYEE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_scores = latest_per_key(
                batch_df.filter(isnotnull("score_id")),
                _SCORER_EMPLOYEE_KEY,
                _RECENCY_ORDER,
            )
            score_updates = latest_scores.upsert(new_scores, batch_id)
            exit_updates = exits.upsert(last_exit_years(batch_df), batch_id)
        members.upsert(score_updates, batch_id)
        updated_ids = score_updates.select("employee_id").union(
            exit_updates.select("employee_id")
        )

        previous_df = watchlist.read(before=batch_id).drop("risk_rank")
        affected_keys = previous_df.join(
            updated_ids, "employee_id", "left_semi"
        ).select(*_WATCHLIST_KEY)
        rerank_ids = updated_ids.union(
            members.read(matching=affected_keys).select("employee_id")
        ).distinct()
        with cached(rerank_ids):
            # Materialize the cache so Spark has size statistics to decide on a broadcast join.
            rerank_ids.count()
            valid_scores = latest_scores.read(matching=rerank_ids).filter(
                is_valid_score()
            )
            eligible_df = exclude_leavers(valid_scores, exits.read(matching=rerank_ids))
            unchanged_df = previous_df.join(rerank_ids, "employee_id", "left_anti")
            candidates_df = unchanged_df.unionByName(
                eligible_df.select(*previous_df.columns)
            )
            watchlist.replace(
                high_risk_employees(candidates_df, size, by=_WATCHLIST_KEY), batch_id
            )

    run_stream(
        scores.unionByName(notices, allowMissingColumns=True),
        process_batch,
        output,
        trigger,
    )
    return watchlist.read()
