"""Score document toxicity with multiple-instance learning and locate the offending sentences.

A document is a bag of sentences and is toxic if any of them is. A logistic model scores each
sentence from its words and their stems, and a noisy-OR (Maron and Lozano-Perez, 1998) combines the
scores. Only documents are labelled; the sentence model is trained through the noisy-OR.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from staycast.llm.columns import text_bytes
from staycast.llm.kernels import GroupIndex, SubstringHashes, find_runs
from staycast.llm.letters import SEPARATOR_CODE, to_code_points, fold
from staycast.llm.tasks import batch_bounds, ship_package, with_computed_columns
from staycast.settings import SEED
from staycast.sources.files import SharedPath
from staycast.sources.scratch import materialize

THRESHOLD = 0.5

_SENTENCE_ENDS = [ord(mark) for mark in "\n.!?。！？"]
_STEM_CHARS = 5
_PREFILTER_BITS = 22
# A feature must pass a G-test at p < 0.001 and be at least twice as frequent in toxic texts.
_MIN_G, _MIN_LIFT = 10.83, 2
_STEPS, _STEP_SIZE = 400, 0.6
# Log odds of a sentence with no known features: low enough that a million of them stay non-toxic.
_BIAS = -16.0
# Training starts from a higher bias, where zero weights still have a gradient, and anneals it.
_FIRST_BIAS, _BIAS_STEP = -6.0, 0.1
# Fraction of features dropped per step, so co-occurring words each become predictive on their own.
_DROPOUT = 0.3


class _SentenceFeatures:
    """Spans and hashed word features for a batch's sentences, excluding those with no words."""

    def __init__(self, texts: list[bytes]) -> None:
        codes, offsets = to_code_points(texts)
        folded = fold(codes)
        separators = np.flatnonzero(folded == SEPARATOR_CODE)
        token_starts = np.append(0, separators[:-1] + 1)
        starts = token_starts[token_starts < separators]
        ends = separators[token_starts < separators]
        is_end = np.isin(codes[separators], _SENTENCE_ENDS)
        first_word, n_words = find_runs(
            (np.cumsum(is_end) - is_end)[token_starts < separators]
        )

        self.text = np.searchsorted(offsets, starts[first_word], "right") - 1
        self.start = starts[first_word] - offsets[self.text]
        self.end = ends[first_word + n_words - 1] - offsets[self.text]

        hashes = SubstringHashes(folded)
        has_stem = ends - starts >= _STEM_CHARS
        stem_hashes = ~hashes.between(starts[has_stem], starts[has_stem] + _STEM_CHARS)
        sentence_idx = np.repeat(np.arange(len(first_word)), n_words)
        self.features = np.append(hashes.between(starts, ends), stem_hashes)
        self.feature_sentence = np.append(sentence_idx, sentence_idx[has_stem])

    def entries(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of every match in the sorted `vocab`."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[vocab >> (64 - _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(prefilter[self.features >> (64 - _PREFILTER_BITS)])
        feature_idx = np.searchsorted(vocab, self.features[candidates]).clip(
            max=len(vocab) - 1
        )
        is_match = vocab[feature_idx] == self.features[candidates]
        return self.feature_sentence[candidates[is_match]], feature_idx[is_match]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model holding sorted feature hashes, their weights and the `leak` log odds.

    The leak is the probability that a document is toxic even though no sentence explains it.
    Weights are non-negative, so padding a text cannot lower its score.
    """

    features: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_documents: int = 50_000,
        max_features: int = 50_000,
        max_entries: int = 2_000_000,
        l1: float = 0.1,
    ) -> ToxicityModel:
        """Train on a hash-based sample of at most `max_documents` labelled documents.

        Spark scans the sampled texts in full and selects the top `max_features` features.
        Training loads at most `max_entries` feature occurrences, using fewer documents if
        necessary. `l1` is the L1 regularization strength, which prunes redundant features.

        Null ids and labels other than 0 and 1 are ignored. Texts are deduplicated, and conflicting
        labels resolve to 1. With no labels, every text gets a low score.
        """
        ship_package(docs.sparkSession)
        doc_labels = labels.select(col(id_col).alias("id"), col(label).alias("toxic"))
        doc_labels = (
            doc_labels.filter(col("toxic").isin(0, 1)).groupBy("id").agg(_any_toxic())
        )
        sampled_labels = doc_labels.orderBy(xxhash64("id")).limit(max_documents)
        texts = docs.select(col(id_col).alias("id"), text_bytes(text).alias("text"))
        sample = materialize(
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("text")
            .agg(_any_toxic())
        )

        features = _select_features(sample, max_features)
        params = _fit(
            _SentenceBags(sample, features, max_documents, max_entries),
            len(features),
            l1,
        )
        weights, leak = params[:-1], float(params[-1])
        return cls(features[weights > 0], weights[weights > 0], leak)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the `score`, `predicted` and `offending` columns.

        `predicted` is 1 when the score is at least 0.5. For those texts, `offending` lists the
        sentences that score at least 0.5 on their own, or else the highest-scoring one, with
        zero-based `start` and `end` character offsets. Null, empty and wordless texts get the leak
        probability, and identical texts get identical scores.
        """
        spans_type = "array<struct<start: int, end: int, score: double>>"
        schema = f"score double, predicted int, offending {spans_type}"
        return with_computed_columns(docs, self._score_texts, schema, text)

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, preserving the input columns."""
        wrapped = docs.select(struct("*").alias("row"), col(text).alias("text"))
        return self.score(wrapped).filter(col("predicted") == 0).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        content = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        SharedPath(spark, path).create_json(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        saved = SharedPath(spark, path).read_json()
        features = np.array(saved["features"], np.uint64)
        weights = np.array(saved["weights"])
        return cls(features, weights, saved["leak"])

    def _score_texts(self, texts: list[bytes]) -> list:
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.entries(self.features)
        hazards = _softplus(
            _BIAS + _sums(sentence_idx, self.weights[feature_idx], len(sentences.text))
        )
        scores = -np.expm1(
            -_softplus(self.leak) - _sums(sentences.text, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        thresholds = np.where(
            scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        offending = [[] for _ in texts]
        for i in np.flatnonzero(sentence_scores >= thresholds[sentences.text]):
            span = sentences.start[i], sentences.end[i], sentence_scores[i]
            offending[sentences.text[i]].append(span)
        return [scores, (scores >= THRESHOLD).astype(np.int32), offending]


def _any_toxic() -> Column:
    return F.max("toxic").cast("int").alias("toxic")


def _softplus(log_odds):
    """Convert log odds to -log P(non-toxic), which is additive under a noisy-OR."""
    return np.logaddexp(0, log_odds)


def _sums(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(float)


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic texts by G-test and return sorted hashes."""
    n_toxic, n_clean = sample.agg(
        *[count_if(col("toxic") == y) for y in (1, 0)]
    ).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(
        _count_document_frequencies, "feature long, toxic long, texts long"
    )
    counts = counts.groupBy("feature").agg(
        *[F.sum(x).alias(x) for x in ("toxic", "texts")]
    )

    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    per_class_loglik = _log_likelihood(toxic, n_toxic) + _log_likelihood(clean, n_clean)
    g_stat = 2 * (per_class_loglik - _log_likelihood(col("texts"), n_toxic + n_clean))
    significant = counts.filter(
        (toxic * n_clean >= _MIN_LIFT * clean * n_toxic) & (g_stat >= _MIN_G)
    )
    top_features = (
        significant.orderBy(g_stat.desc(), "feature").limit(max_features).toArrow()
    )
    return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _log_likelihood(hits: Column, trials: int) -> Column:
    terms = (
        when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
    )
    return sum(terms)


def _count_document_frequencies(batches):
    for batch in batches:
        for rows in batch_bounds(batch["text"]):
            sentences = _SentenceFeatures(batch["text"][rows].to_pylist())
            doc_idx = sentences.text[sentences.feature_sentence]
            unique_idx = GroupIndex(sentences.features + doc_idx.view(np.uint64)).first
            groups = GroupIndex(sentences.features[unique_idx])
            toxic = groups.reduce(
                batch["toxic"][rows].to_numpy()[doc_idx[unique_idx]].astype(np.int64)
            )
            counts = {
                "feature": groups.keys.view(np.int64),
                "toxic": toxic,
                "texts": groups.sizes,
            }
            yield pa.record_batch(counts)


class _SentenceBags:
    """Training documents as bags of sentences; those with no selected feature are only counted."""

    def __init__(
        self,
        sample: DataFrame,
        features: np.ndarray,
        max_documents: int,
        max_entries: int,
    ) -> None:
        def featurize(texts: list[bytes]) -> list:
            sentences = _SentenceFeatures(texts)
            sentence_idx, feature_idx = sentences.entries(features)
            order = np.argsort(sentence_idx, kind="stable")
            offsets = np.searchsorted(
                sentences.text[sentence_idx[order]], np.arange(1, len(texts))
            )
            entries = (
                np.split(x[order], offsets)
                for x in (sentences.start[sentence_idx], feature_idx)
            )
            return [np.bincount(sentences.text, minlength=len(texts)), *entries]

        schema = "n_sentences long, sentence array<long>, feature array<long>"
        featurized = with_computed_columns(sample, featurize, schema, "text")
        bags = materialize(featurized.withColumn("draw", xxhash64("text")).drop("text"))
        sizes = (
            bags.orderBy("draw")
            .limit(max_documents)
            .select(size("feature"))
            .toArrow()[0]
        )
        n_bags = np.count_nonzero(np.cumsum(sizes.to_numpy()) <= max_entries)
        table = bags.orderBy("draw").limit(int(n_bags)).toArrow()

        starts, feature_idx = (
            table[name].combine_chunks() for name in ("sentence", "feature")
        )
        bag_idx = starts.value_parent_indices().to_numpy().astype(np.int64)
        first_entry, n_entries = find_runs(bag_idx << 32 | starts.flatten().to_numpy())
        self.toxic = table["toxic"].to_numpy() == 1
        self.feature = feature_idx.flatten().to_numpy()
        self.sentence = np.repeat(np.arange(len(first_entry)), n_entries)
        self.bag = bag_idx[first_entry]
        self.n_plain = table["n_sentences"].to_numpy() - np.bincount(
            self.bag, minlength=len(table)
        )

    def gradient(
        self, params: np.ndarray, bias: float, keep_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient for the weights in `keep_mask` and the leak."""
        weights = params[:-1] * keep_mask
        leak = params[-1]
        hazards = _softplus(
            bias + _sums(self.sentence, weights[self.feature], len(self.bag))
        )
        totals = _sums(self.bag, hazards, len(self.toxic))
        totals += _softplus(leak) + self.n_plain * _softplus(bias)

        grad_total = np.where(self.toxic, np.exp(-totals) / np.expm1(-totals), 1.0)
        grad_sentence = grad_total[self.bag] * -np.expm1(-hazards)
        grad_weight = _sums(self.feature, grad_sentence[self.sentence], len(weights))
        return np.append(
            grad_weight * keep_mask, grad_total.sum() * -np.expm1(-_softplus(leak))
        )


def _fit(bags: _SentenceBags, n_features: int, l1: float) -> np.ndarray:
    """Fit non-negative weights and the leak using Adam with linear learning rate decay."""
    params = np.append(np.zeros(n_features), _FIRST_BIAS / 2)
    penalty = np.append(np.full(n_features, l1), 0)
    avg_grad, avg_sq_grad = np.zeros((2, len(params)))
    rng = np.random.default_rng(SEED)
    for step in range(_STEPS):
        bias = max(_FIRST_BIAS - step * _BIAS_STEP, _BIAS)
        gradient = (
            bags.gradient(params, bias, rng.random(n_features) >= _DROPOUT) + penalty
        )
        avg_grad += 0.2 * (gradient - avg_grad)
        avg_sq_grad += 0.1 * (gradient**2 - avg_sq_grad)
        params -= (
            _STEP_SIZE * (1 - step / _STEPS) * avg_grad / (np.sqrt(avg_sq_grad) + 1e-3)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params
