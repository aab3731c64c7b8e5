"""Streaming jobs over yearly records: panel upserts, target encoding and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, when

from staycast.functions.scoring import is_flagged
from staycast.models.features import CORE
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel
from staycast.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_ORDER,
    change_rejection_reason,
)
from staycast.operators.encoding import category_counts, with_encoded_rate
from staycast.operators.history import HISTORY_YEARS, history_features
from staycast.plans.inputs import read_training_rows, with_employee_attributes
from staycast.settings import (
    CATEGORIES,
    LABEL,
    PANEL_KEY,
    PANEL_VALUES,
    SMOOTHING,
    Split,
)
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.scratch import cached, output_folder
from staycast.sources.tables import stream_table
from staycast.sources.versions import current_version, has_version, new_version
from staycast.streaming.runner import TriggerConfig, run_stream
from staycast.streaming.sinks import IncrementalTotals, UpsertTable
from staycast.streaming.state import stream_latest_per_key, with_recent_periods

_YEARS_PER_STATE = 4

_ENCODINGS_SCHEMA = (
    "feature string, category string, n bigint, leavers bigint, encoded double"
)
_SCORES_SCHEMA = "employee_id bigint, yr bigint, seq bigint, resigned int, score double, prediction int"


def stream_panel_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply a change feed of out-of-order upserts and deletes to `<output>/panel`.

    Deleted rows remain as tombstones (`op` = 'delete'), so an older upsert cannot restore them.
    Changes with a missing key or an unknown operation are deduplicated and written to
    `<output>/quarantine`.
    """
    output = output_folder(spark, output)
    feed_df = stream_table(
        spark, data_dir, "panel_changes", CHANGE_COLUMNS, pace.max_files
    )
    validated_df = feed_df.withColumn("fault", change_rejection_reason())
    panel_table = UpsertTable(
        spark, f"{output}/panel", feed_df.schema.toDDL(), PANEL_KEY
    )
    quarantine_table = UpsertTable(
        spark, f"{output}/quarantine", validated_df.schema.toDDL(), ["change_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.drop("faulty_id")) as changes_df:
            panel_table.upsert(changes_df.filter(isnull("fault")), batch_id)
            quarantine_table.upsert(changes_df.filter(isnotnull("fault")), batch_id)

    # Give each invalid change its own deduplication key so it never supersedes a valid one.
    keyed_df = validated_df.withColumn(
        "faulty_id", when(isnotnull("fault"), col("change_id"))
    )
    run_stream(
        stream_latest_per_key(keyed_df, [*PANEL_KEY, "faulty_id"], CHANGE_ORDER),
        process_batch,
        output,
        pace,
    )
    active_df = panel_table.read().filter(col("op") == "upsert")
    return active_df.select(*PANEL_KEY, "change_id", *PANEL_VALUES)


def stream_target_encoding(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Maintain the site and department target encodings in `<output>/encodings`.

    A corrected record retracts the previous version's contribution to the label and category counts.
    """
    output = output_folder(spark, output)
    columns = [*PANEL_KEY, "seq", *CATEGORIES, LABEL]
    records_df = stream_table(spark, data_dir, "staff_years", columns, pace.max_files)
    panel_table = UpsertTable(
        spark,
        f"{output}/panel",
        records_df.schema.toDDL(),
        PANEL_KEY,
        order_by=["seq"],
        period="yr",
    )
    encodings_table = UpsertTable(
        spark, f"{output}/encodings", _ENCODINGS_SCHEMA, keys=["feature", "category"]
    )
    aggregator = IncrementalTotals(
        rows=panel_table,
        totals=encodings_table,
        measures=["n", "leavers"],
        contribution=lambda df: category_counts(df, CATEGORIES),
        finish=lambda counts_df: with_encoded_rate(counts_df, smoothing),
    )
    run_stream(records_df, aggregator.absorb, output, pace)
    return encodings_table.read()


def stream_score_staff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Score incoming records from after the training period and upsert into `<output>/scores`.

    A late or corrected record also rescores the next two years, whose lag features depend on it.
    The features used for each score are stored in `<output>/features`.

    The model is loaded from `model_path`. If omitted, the first run trains and saves a model that
    all runs reuse. Switching models requires a new `output`. Attributes from `employees` are read
    as of scoring time.
    """
    output = output_folder(spark, output)
    model = RiskModel.load(
        spark, model_path or _ensure_stream_model(spark, data_dir, output, split, trees)
    )
    attribute_columns = [
        name
        for name in model.features.columns
        if name in TABLE_SCHEMAS["staff_years"].names
    ]
    value_columns = list(dict.fromkeys(["seq", *PANEL_VALUES, *attribute_columns]))
    records_df = stream_table(
        spark, data_dir, "staff_years", [*PANEL_KEY, *value_columns], pace.max_files
    )
    recent_df = records_df.filter(col("yr") > split.train_end - HISTORY_YEARS)
    history_df = with_recent_periods(
        recent_df, "yr", "seq", value_columns, HISTORY_YEARS, _YEARS_PER_STATE
    )
    feature_schema = history_features(records_df).schema.toDDL()
    features_table = UpsertTable(spark, f"{output}/features", feature_schema, PANEL_KEY)
    scores_table = UpsertTable(spark, f"{output}/scores", _SCORES_SCHEMA, PANEL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Join the stored copy, as Spark cannot split a skewed department join in a stateful batch.
        features_df = features_table.upsert(_derive_features(batch_df), batch_id)
        scored_df = model.score(
            with_employee_attributes(features_df, data_dir, model.features.columns)
        )
        scores_table.upsert(scored_df.withColumn("prediction", is_flagged()), batch_id)

    run_stream(history_df.filter(split.after_train), process_batch, output, pace)
    return scores_table.read()


def _ensure_stream_model(
    spark: SparkSession, data_dir: str, output: str, split: Split, trees: BoostedTrees
) -> str:
    root = f"{output}/training"
    if not has_version(spark, root):
        model = RiskModel.fit(
            read_training_rows(spark, data_dir, split.train_end), CORE, trees
        )
        with new_version(spark, root) as version:
            model.save(version.path("model"))
    return current_version(spark, root).path("model")


def _derive_features(history_df: DataFrame) -> DataFrame:
    """Explode each year's recent history and derive features with the same logic as training."""
    exploded_df = (
        history_df.select(
            "employee_id", col("yr").alias("scored_yr"), posexplode("recent")
        )
        .filter(isnotnull("col"))
        .withColumn("yr", col("scored_yr") - col("pos"))
        .select(*PANEL_KEY, "scored_yr", "col.*")
    )
    features_df = history_features(exploded_df, key=["employee_id", "scored_yr"])
    return features_df.filter(col("yr") == col("scored_yr"))
