"""Export score files for HR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.scoring import is_flagged
from staycast.operators.relational import null_safe_join, has_same_rows
from staycast.plans.inputs import SCORE_KEY, read_current_scores, read_scores
from staycast.settings import CATEGORIES
from staycast.sources import score_files
from staycast.sources.score_files import SITE_FOLDER
from staycast.sources.tables import read_table
from staycast.sources.versions import new_version


def write_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Export all valid scores, partitioned by year, and return the data read back from the files."""
    scores = read_scores(spark, data_dir, *CATEGORIES)
    with new_version(spark, output) as version:
        score_files.write_scores(scores, version.path("scores"), fmt, ["yr"])
    return score_files.read_score_files(
        spark, version.path("scores"), scores.schema, fmt
    )


def publish_risk_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the current year's employee scores as `parquet` and `csv`, partitioned by site.

    Both formats are read back and compared. The new version is committed only if they match.
    """
    sites = read_table(spark, data_dir, "sites", ["site_code", "site_name"])
    enriched_df = null_safe_join(
        read_current_scores(spark, data_dir, *CATEGORIES), sites, ["site_code"]
    )
    prediction = is_flagged().cast("int").alias("prediction")
    risk_lists = score_files.partition_by_site(
        enriched_df.select(
            *SCORE_KEY, "site_code", "site_name", "department", "score", prediction
        )
    )
    with new_version(spark, output) as version:
        parquet_df = version.write("parquet", risk_lists, [SITE_FOLDER])
        score_files.write_scores(parquet_df, version.path("csv"), "csv", [SITE_FOLDER])
        csv_df = score_files.read_score_files(
            spark, version.path("csv"), risk_lists.schema, "csv"
        )
        if not has_same_rows(parquet_df, csv_df):
            raise OSError(f"the CSV and Parquet lists in {version.path('')} disagree")
    return parquet_df.drop(SITE_FOLDER)
