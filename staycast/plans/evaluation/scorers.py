"""Audit scorer agreement, fairness and warning lead time before HR relies on the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from staycast.operators import audits
from staycast.plans.inputs import read_labelled_scores
from staycast.sources.tables import read_table


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scorers on the same employees: agreement and true positives unique to each."""
    return audits.compare_scorers(
        read_labelled_scores(spark, data_dir, by_employee=True)
    )


def fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flag rates and error rates by sex and by ten-year age band."""
    employees = read_table(
        spark, data_dir, "employees", ["employee_id", "sex", "birth_year"]
    )
    scores = read_labelled_scores(spark, data_dir, by_employee=True)
    scores = scores.join(employees, "employee_id", "left")
    age_decade = 10 * floor((col("yr") - col("birth_year")) / 10)
    return audits.fairness_by_group(
        scores, {"sex": col("sex"), "age_decade": age_decade}
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores as of each resignation notice, with their lead times.

    Superseded scores are included for point-in-time correctness: they are what HR could see then.
    """
    notice_columns = ["employee_id", "exit_type", "exit_date", "noticed_at"]
    score_columns = ["score_id", "scorer", "employee_id", "score", "scored_at"]
    return audits.latest_scores_before_notice(
        read_table(spark, data_dir, "exit_notices", notice_columns),
        read_table(spark, data_dir, "outside_scores", score_columns),
    )
