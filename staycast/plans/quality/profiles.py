"""Column profiling for the yearly records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import profiling
from staycast.plans.inputs import read_labelled_panel
from staycast.settings import CATEGORIES, Split
from staycast.sources.schemas import PANEL_SCHEMA
from staycast.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact data quality statistics for each column of the raw extracts, before cleaning."""
    columns = [*PANEL_SCHEMA.names, "remark"]
    raw_df = read_table(spark, data_dir, "staff_extracts", columns)
    return profiling.profile_columns(raw_df, columns)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each year's load in one scan to detect empty columns and cardinality spikes."""
    id_columns = ["employee_id", "manager_id"]
    columns = [
        *id_columns,
        *CATEGORIES,
        "job_family",
        "monthly_pay",
        "training_hours",
        "remark",
    ]
    staff_years = read_table(spark, data_dir, "staff_years", ["yr", *columns])
    return profiling.sketch_columns(staff_years, columns, by=["yr"])


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Estimate percentiles of numeric features in the training set, for bin edges and bounds."""
    features = [
        "perf_score",
        "leave_days",
        "monthly_pay",
        "overtime_hours",
        "commute_km",
    ]
    train_df = read_labelled_panel(spark, data_dir, *features).filter(split.train)
    return profiling.percentile_edges(train_df, features)
