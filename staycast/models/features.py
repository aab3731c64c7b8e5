"""Model feature sets, and the preprocessing fitted on the training data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staycast.functions.hashing import fold_of
from staycast.functions.scoring import is_labelled
from staycast.models.boosting import TreeInputs
from staycast.operators.encoding import TargetEncoder
from staycast.operators.history import CHANGE_FEATURES
from staycast.operators.preparation import balanced_weight, fill_missing, fill_value
from staycast.settings import CATEGORIES, LABEL, PANEL_KEY
from staycast.sources.scratch import checkpoint

# Boosting runs a Spark job per tree level, so partition count and partition size both scale with
# the square root of the row count, until partitions reach the maximum size.
_SINGLE_TASK_ROWS = 10_000
_MAX_ROWS_PER_TASK = 2_000_000

# Optional column with a precomputed `fold_of()`, for rows reused across many training sets.
ENCODING_FOLD = "_encoding_fold"


class SingleClassError(ValueError):
    """Raised when the training data has no leavers or no stayers."""


@dataclass(frozen=True)
class FeatureSet:
    """Numeric feature columns, and categorical columns to be target encoded."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    def __add__(self, other: FeatureSet) -> FeatureSet:
        return FeatureSet(
            tuple(dict.fromkeys(self.numeric + other.numeric)),
            tuple(dict.fromkeys(self.categorical + other.categorical)),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The required input columns."""
        return self.numeric + self.categorical

    @property
    def names(self) -> tuple[str, ...]:
        """The model's feature names, in order."""
        return self.numeric + tuple(f"{name}_te" for name in self.categorical)


LEVELS = FeatureSet(numeric=("perf_score", "leave_rate"))
CHANGES = FeatureSet(numeric=CHANGE_FEATURES)
ENCODINGS = FeatureSet(categorical=CATEGORIES)
CORE = LEVELS + CHANGES + ENCODINGS

JOB = FeatureSet(
    numeric=(
        "tenure_years",
        "job_grade",
        "monthly_pay",
        "overtime_hours",
        "training_hours",
        "commute_km",
    ),
    categorical=("job_family",),
)
# Sex and age are deliberately excluded because HR acts on these scores.
BACKGROUND = FeatureSet(categorical=("education", "hire_channel"))
EXTENDED = CORE + JOB + BACKGROUND


@dataclass(frozen=True)
class Preprocessor:
    """The fitted target encoder and per-feature training means, also used to impute missing values.

    `last_year` is the latest year in the training data.
    """

    features: FeatureSet
    encoder: TargetEncoder
    means: Mapping[str, float]
    last_year: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Target encode the categorical columns and impute missing feature values."""
        return fill_missing(self.encoder.transform(df), self.means, mark=False)


@dataclass(frozen=True)
class TrainingSet:
    """Imputed, weighted training rows, with their fitted preprocessor and binned features."""

    rows: DataFrame
    preprocessor: Preprocessor
    tree_inputs: TreeInputs | None = None


def build_training_set(
    df: DataFrame, features: FeatureSet = CORE, fits: int = 1
) -> TrainingSet:
    """Prepare the labelled rows of `df` for training one or more models, `fits` at a time.

    Rows are target encoded out of fold and weighted to balance the classes. Partitioning and sort
    order depend only on the keys and row count, never on the cluster. This keeps sums and random
    sampling deterministic, so the same training data produces the same model on any cluster.
    """
    fold = col(ENCODING_FOLD) if ENCODING_FOLD in df.columns else fold_of()
    labelled_df = df.filter(is_labelled()).withColumn("fold", fold)
    encoder = TargetEncoder.fit(labelled_df, features.categorical, fold="fold")
    n_rows, n_leavers = encoder.n, encoder.leavers
    if not 0 < n_leavers < n_rows:
        raise SingleClassError(
            f"cannot train on {n_leavers} leavers and {n_rows - n_leavers} stayers"
        )

    encoded_df = checkpoint(
        encoder.transform(labelled_df, hold_out=col("fold"))
        .select(*PANEL_KEY, *features.names, LABEL)
        .repartition(_task_count(n_rows), *PANEL_KEY)
        .sortWithinPartitions(*PANEL_KEY)
    )
    last_year, *fill_values = encoded_df.agg(
        F.max("yr"), *map(fill_value, features.names)
    ).first()
    means = dict(zip(features.names, fill_values))
    imputed_df = fill_missing(encoded_df, means, mark=False)
    weighted_df = imputed_df.withColumn(
        "weight", balanced_weight(LABEL, n_rows, n_leavers)
    )
    tree_inputs = TreeInputs(weighted_df, features.names, LABEL, "weight", fits)
    return TrainingSet(
        weighted_df, Preprocessor(features, encoder, means, last_year), tree_inputs
    )


def _task_count(n_rows: int) -> int:
    return math.ceil(
        max(math.sqrt(n_rows / _SINGLE_TASK_ROWS), n_rows / _MAX_ROWS_PER_TASK)
    )
