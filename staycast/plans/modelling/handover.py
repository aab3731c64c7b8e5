"""Benchmark the model against external scorers and publish its scores for downstream jobs.

Only years after the training period are scored, because in-sample scores overstate performance.
A model at `model_path` is therefore rejected if it was trained beyond `split.train_end`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_make_timestamp_ntz

from staycast.functions.scoring import rescale_around_cutoff
from staycast.models.features import CORE
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel, fit_with_cutoff
from staycast.operators.audits import head_to_head
from staycast.plans.inputs import read_features, read_scores, read_training_rows
from staycast.settings import BETA, CATEGORIES, LABEL, PANEL_KEY, Split
from staycast.sources.versions import new_version


def compare_model_with_scorers(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
    model_path: str | None = None,
) -> DataFrame:
    """Compare the model with each external scorer on the same employees.

    Labels come from the panel. The cutoff for each `side` is tuned on the validation year.
    """
    if model_path:
        model = RiskModel.load(spark, model_path, judged_after=split.train_end)
    else:
        model = RiskModel.fit(
            read_training_rows(spark, data_dir, split.train_end), CORE, trees
        )
    year_range = {"first_year": split.train_end + 1, "last_year": split.test_end}
    holdout_df = read_features(
        spark, data_dir, LABEL, features=model.features, **year_range
    )
    return head_to_head(
        model.score(holdout_df), read_scores(spark, data_dir), split, beta
    )


def publish_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
    model_path: str | None = None,
    scorer: str = "model",
) -> DataFrame:
    """Publish the model's `scores` as an additional scorer for evaluation and retention jobs.

    Those jobs include them once `spark.staycast.modelScores` is set to `output`. They use a
    threshold of 0.5, so scores are rescaled to map the model's cutoff to 0.5. `scored_at` is set to
    January 1 of the following year.
    """
    if model_path:
        model = RiskModel.load(spark, model_path, judged_after=split.train_end)
    else:
        labelled_df = read_training_rows(spark, data_dir, split.valid_end)
        model = fit_with_cutoff(labelled_df, split, CORE, trees, beta)
    holdout_df = read_features(
        spark,
        data_dir,
        *CATEGORIES,
        LABEL,
        features=model.features,
        first_year=split.train_end + 1,
    )
    next_year_start = try_make_timestamp_ntz(col("yr") + 1, *map(lit, (1, 1, 0, 0, 0)))
    scores = model.score(holdout_df).select(
        lit(scorer).alias("scorer"),
        *PANEL_KEY,
        *CATEGORIES,
        rescale_around_cutoff("score", model.cutoff).alias("score"),
        LABEL,
        next_year_start.alias("scored_at"),
    )
    with new_version(spark, output) as version:
        version.notes.update(scorer=scorer, cutoff=model.cutoff, model_path=model_path)
        return version.write("scores", scores, ["yr"])
