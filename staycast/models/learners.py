"""Supported classifiers and their hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark import SparkContext
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staycast.models.binning import build_binning_stages
from staycast.models.boosting import TreeInputs, batch_score, fit_gbt
from staycast.settings import LABEL, SEED

# Only the probability column is used. An empty column name disables that output.
_OUTPUT_COL_PARAMS = {"predictionCol": "", "rawPredictionCol": ""}

# Early stopping triggers when a tree reduces the validation loss by less than this fraction.
MIN_IMPROVEMENT = 0.001

# Minimum row count for boosting on packed rows. Below it, Python task startup outweighs the gain.
_MIN_PACKED_ROWS = 200_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. Resignation labels are noisy, so a few shallow trees generalise best.

    `row_share` is the subsampling rate per tree, `max_bins` is the maximum number of bins per
    feature, and `min_leaf_share` is the minimum fraction of the sample weight in each leaf.
    """

    name: ClassVar[str] = "boosted_trees"
    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.3
    min_leaf_share: float = 0.01
    row_share: float = 1.0
    max_bins: int = 32
    seed: int = SEED

    def stages(self, n_features: int, label_col: str, weight: str) -> list[Estimator]:
        gbt = GBTClassifier(
            labelCol=label_col,
            weightCol=weight,
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.min_leaf_share,
            subsamplingRate=self.row_share,
            maxBins=self.max_bins + 1,
            seed=self.seed,
            predictionCol="",
        )
        return [gbt.setRawPredictionCol("")]


@dataclass(frozen=True)
class RandomForest:
    """Random forest of bagged decision trees."""

    name: ClassVar[str] = "random_forest"
    n_trees: int = 40
    max_depth: int = 6
    max_bins: int = 32
    seed: int = SEED

    def stages(self, n_features: int, label_col: str, weight: str) -> list[Estimator]:
        forest = RandomForestClassifier(
            labelCol=label_col,
            weightCol=weight,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins + 1,
            seed=self.seed,
            **_OUTPUT_COL_PARAMS,
        )
        return [forest]


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with L2 regularisation, by default on `standardised` coefficients."""

    name: ClassVar[str] = "logistic"
    penalty: float = 0.001
    standardised: bool = True

    def stages(self, n_features: int, label_col: str, weight: str) -> list[Estimator]:
        regression = LogisticRegression(
            labelCol=label_col,
            weightCol=weight,
            regParam=self.penalty,
            standardization=self.standardised,
            **_OUTPUT_COL_PARAMS,
        )
        return [regression]


@dataclass(frozen=True)
class NeuralNetwork:
    """Multilayer perceptron with one hidden layer.

    MLlib's implementation has no sample weights, so the cutoff compensates for class imbalance.
    """

    name: ClassVar[str] = "neural_network"
    hidden_units: int = 8
    iterations: int = 30
    seed: int = SEED

    def stages(self, n_features: int, label_col: str, weight: str) -> list[Estimator]:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        network = MultilayerPerceptronClassifier(
            featuresCol="scaled",
            labelCol=label_col,
            layers=[n_features, self.hidden_units, 2],
            maxIter=self.iterations,
            seed=self.seed,
            **_OUTPUT_COL_PARAMS,
        )
        return [scaler, network]


Learner = BoostedTrees | Logistic | RandomForest | NeuralNetwork
LEARNERS = {
    cls.name: cls for cls in (BoostedTrees, Logistic, RandomForest, NeuralNetwork)
}


def train_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str = LABEL,
    weight: str | None = None,
    learner: Learner = BoostedTrees(),
    stop_rows: DataFrame | None = None,
    n: int | None = None,
    shared: TreeInputs | None = None,
) -> PipelineModel:
    """Fit a binary classifier on numeric `feature_cols` with no missing values.

    `stop_rows` is an optional validation set for early stopping of boosted trees.
    Pass the training row count as `n`, if known, to avoid a count action.
    Fits on the same rows, label and weight can pass `shared` inputs so that binning runs once.
    """
    if not (shared and shared.covers(feature_cols)):
        shared = TreeInputs(train_df, feature_cols, label_col, weight)
    if isinstance(learner, BoostedTrees | RandomForest):
        bins = shared.bins(feature_cols, learner.max_bins)
        feature_stages = build_binning_stages(bins)
    else:
        feature_stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        ]
    stages = learner.stages(len(feature_cols), label_col, weight or "")
    if stop_rows is not None:
        stages[-1].setParams(
            validationIndicatorCol="_stop", validationTol=MIN_IMPROVEMENT
        )
    # MLlib's row sampling cannot be reproduced outside it, so subsampled fits always use MLlib.
    if isinstance(learner, BoostedTrees) and learner.row_share == 1:
        if (n := n or train_df.count()) >= _MIN_PACKED_ROWS:
            packed = shared.packed(feature_cols, learner.max_bins, n)
            holdout = (
                None
                if stop_rows is None
                else shared.pack(stop_rows, bins, stop_rows.count())
            )
            return PipelineModel(
                [*feature_stages, fit_gbt(stages[-1], bins, packed, holdout)]
            )
    if stop_rows is not None:
        holdout_df = stop_rows.select(*train_df.columns, lit(True))
        train_df = train_df.withColumn("_stop", lit(False)).union(holdout_df)
    return Pipeline(stages=[*feature_stages, *stages]).fit(train_df)


def truncate_ensemble(classifier: PipelineModel, n_trees: int) -> PipelineModel:
    """Return a copy of a boosted classifier with only its first `n_trees`, without refitting."""
    *feature_stages, gbt_model = classifier.stages
    # Keep a reference: the JVM object is only reachable while its Python wrapper is alive.
    model_copy = gbt_model.copy({gbt_model.maxIter: n_trees})
    java_model = model_copy._to_java()
    ml = SparkContext._jvm.org.apache.spark.ml
    trees = java_model.trees()[:n_trees]
    weights = java_model.treeWeights()[:n_trees]
    truncated = ml.classification.GBTClassificationModel(
        java_model.uid(),
        trees,
        weights,
        java_model.numFeatures(),
        java_model.numClasses(),
    )
    java_model.copyValues(truncated, ml.param.ParamMap())
    return PipelineModel(
        [*feature_stages, GBTClassificationModel._from_java(truncated)]
    )


def with_score(
    classifier: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the positive-class probability as `output_col`, computed in the JVM."""
    score = vector_to_array("probability")[1]
    return classifier.transform(df).select(*df.columns, score.alias(output_col))


def with_scores(
    classifiers: Mapping[str, PipelineModel], df: DataFrame, n: int
) -> DataFrame:
    """Add one probability column per classifier, named after its key, in a single pass.

    Boosted trees use batch scoring if the training row count `n` justifies Python task startup.
    """
    for name, classifier in classifiers.items():
        first_stage = classifier.stages[0]
        last_stage = classifier.stages[-1]
        if isinstance(last_stage, GBTClassificationModel) and n >= _MIN_PACKED_ROWS:
            df = df.withColumn(name, batch_score(first_stage, last_stage))
        else:
            df = with_score(classifier, df, name)
    return df
