"""Resignation risk model, bundled with the encodings, imputation values and cutoff for scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from staycast.functions.scoring import score_bucket
from staycast.models.features import (
    CORE,
    FeatureSet,
    Preprocessor,
    TrainingSet,
    build_training_set,
)
from staycast.models.learners import (
    LEARNERS,
    BoostedTrees,
    Learner,
    truncate_ensemble,
    train_classifier,
    with_score,
)
from staycast.operators.encoding import TargetEncoder
from staycast.operators.metrics import (
    best_threshold,
    evaluate,
    threshold_sweep,
    with_flag_all_fbeta,
)
from staycast.settings import BETA, DEFAULT_CUTOFF, Split
from staycast.sources.files import SharedPath
from staycast.sources.tables import require_columns

_log = logging.getLogger(__name__)

# `model.json` is written last, so a partial save is never mistaken for a complete model.
_REQUIRED_ARTIFACTS = (
    "classifier/metadata",
    "classifier/stages",
    "encodings/categories",
    "encodings/encoder.json",
    "model.json",
)


class IncompleteModelError(FileNotFoundError):
    """Raised when a saved model is missing a required artifact."""


class TemporalLeakageError(ValueError):
    """Raised when a model would be evaluated on a training year, inflating its metrics."""


@dataclass(frozen=True)
class RiskModel:
    """Model that ranks employees by resignation risk.

    Class weights inflate the scores, so they are not calibrated probabilities.
    """

    preprocessor: Preprocessor
    learner: Learner
    classifier: PipelineModel
    cutoff: int = DEFAULT_CUTOFF
    beta: float = BETA

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: FeatureSet = CORE,
        learner: Learner = BoostedTrees(),
    ) -> RiskModel:
        """Fit the preprocessor and classifier on the labelled rows of `train_df`."""
        return cls.fit_prepared(build_training_set(train_df, features), learner)

    @classmethod
    def fit_prepared(
        cls,
        train_set: TrainingSet,
        learner: Learner = BoostedTrees(),
        inputs: Sequence[str] = (),
    ) -> RiskModel:
        """Fit on a shared training set, using the `inputs` columns (all features by default)."""
        inputs = inputs or train_set.preprocessor.features.names
        n = train_set.preprocessor.encoder.n
        tree_inputs = train_set.tree_inputs
        classifier = train_classifier(
            train_set.rows,
            inputs,
            weight="weight",
            learner=learner,
            n=n,
            shared=tree_inputs,
        )
        return cls(train_set.preprocessor, learner, classifier)

    @property
    def features(self) -> FeatureSet:
        return self.preprocessor.features

    @property
    def inputs(self) -> list[str]:
        """The classifier's input columns, in order."""
        return self.classifier.stages[0].getInputCols()

    @property
    def train_rows(self) -> int:
        return self.preprocessor.encoder.n

    def with_first_trees(self, n_trees: int) -> RiskModel:
        """Return a copy truncated to the first `n_trees` boosted trees."""
        learner = replace(self.learner, n_trees=n_trees)
        return replace(
            self,
            learner=learner,
            classifier=truncate_ensemble(self.classifier, n_trees),
        )

    def with_best_cutoff(
        self, validation_df: DataFrame, beta: float = BETA
    ) -> RiskModel:
        """Return a copy with the cutoff that maximises F-beta on held-out data."""
        return self.tuned_on(self.score(validation_df), beta)[0]

    def tuned_on(
        self, scores: DataFrame, beta: float = BETA
    ) -> tuple[RiskModel, dict[str, float]]:
        """Tune the cutoff on held-out `scores` and return the model with its validation metrics."""
        best = with_flag_all_fbeta(
            best_threshold(threshold_sweep(scores, beta=beta)), beta
        ).first()
        if best is None:
            _log.warning(
                "no labelled validation rows; the cutoff stays at %d", self.cutoff
            )
        tuned = replace(self, cutoff=best.cutoff if best else self.cutoff, beta=beta)
        metrics = best or tuned.measure(tuned.flag(scores)).first()
        return tuned, tuned._results(metrics, "valid")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `score` and the model inputs, keeping rows with nulls or unseen categories."""
        require_columns(rows.columns, self.features.columns, "the rows to score")
        return with_score(self.classifier, self.preprocessor.transform(rows))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `score`, `cutoff` and `prediction`, which is 1 for a predicted resignation."""
        return self.flag(self.score(rows))

    def flag(self, scores: DataFrame) -> DataFrame:
        """Add `cutoff` and `prediction` to rows that have a `score`."""
        flagged = score_bucket() >= self.cutoff
        return scores.withColumns(
            {"cutoff": lit(self.cutoff), "prediction": flagged.cast("int")}
        )

    def measure(self, predictions: DataFrame) -> DataFrame:
        """Compute prediction metrics and the flag-all baseline, using this model's beta."""
        return with_flag_all_fbeta(evaluate(predictions, beta=self.beta), self.beta)

    def test(self, rows: DataFrame, period: str = "test") -> dict[str, float]:
        """Evaluate on labelled rows and return confusion counts, metrics and sample sizes."""
        return self.test_scores(self.score(rows), period)

    def test_scores(self, scores: DataFrame, period: str = "test") -> dict[str, float]:
        """Return the same metrics as `test` for rows already scored by this model."""
        return self._results(self.measure(self.flag(scores)).first(), period)

    def _results(self, metrics: Row, period: str) -> dict[str, float]:
        return {
            "train_rows": self.train_rows,
            f"{period}_rows": metrics.tp + metrics.fp + metrics.fn + metrics.tn,
            f"{period}_leavers": metrics.tp + metrics.fn,
            "cutoff": self.cutoff,
            **metrics.asDict(),
        }

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        encoder = self.preprocessor.encoder
        self.classifier.save(f"{path}/classifier")
        encoder.save(f"{path}/encodings")
        SharedPath(encoder.counts.sparkSession, f"{path}/model.json").create_json(
            {
                "learner": self.learner.name,
                "settings": asdict(self.learner),
                "numeric": self.features.numeric,
                "categorical": self.features.categorical,
                "means": self.preprocessor.means,
                "last_train_year": self.preprocessor.last_year,
                "cutoff": self.cutoff,
                "beta": self.beta,
            }
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, judged_after: int | None = None
    ) -> RiskModel:
        """Load a saved model, raising `IncompleteModelError` if an artifact is missing.

        Raises `TemporalLeakageError` if it was trained on years later than `judged_after`.
        """
        for artifact in _REQUIRED_ARTIFACTS:
            if not SharedPath(spark, f"{path}/{artifact}").exists():
                raise IncompleteModelError(f"the model at {path} lacks {artifact}")
        metadata = SharedPath(spark, f"{path}/model.json").read_json()
        last_year = metadata["last_train_year"]
        if judged_after is not None and last_year > judged_after:
            raise TemporalLeakageError(
                f"the model at {path} was trained through {last_year}"
                f" and cannot be judged from {judged_after + 1} on"
            )
        features = FeatureSet(
            tuple(metadata["numeric"]), tuple(metadata["categorical"])
        )
        encoder = TargetEncoder.load(spark, f"{path}/encodings")
        return cls(
            preprocessor=Preprocessor(features, encoder, metadata["means"], last_year),
            learner=LEARNERS[metadata["learner"]](**metadata["settings"]),
            classifier=PipelineModel.load(f"{path}/classifier"),
            cutoff=metadata["cutoff"],
            beta=metadata["beta"],
        )


def fit_with_cutoff(
    rows: DataFrame,
    split: Split = Split(),
    features: FeatureSet = CORE,
    learner: Learner = BoostedTrees(),
    beta: float = BETA,
) -> RiskModel:
    """Fit on the training years and tune the cutoff on the validation years."""
    model = RiskModel.fit(rows.filter(split.train), features, learner)
    return model.with_best_cutoff(rows.filter(split.valid), beta)
