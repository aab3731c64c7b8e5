import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from staycast.llm import packing
from staycast.llm.hash_arrays import ShardedHashTable
from staycast.llm.language_model import KneserNeyModel
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    executed_plan,
    with_clashing_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(word for text in texts for word in tokens(text))
        raw_counts = Counter()
        for sentence in (("start", *tokens(text)) for text in texts):
            for end in range(2, len(sentence) + 1):
                raw_counts.update(
                    sentence[start:end] for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        count_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts[len(ngram) - 1, count] += 1
        self.discounts = [
            self.estimate(*(count_of_counts[n, k] for k in (1, 2, 3, 4)))
            for n in range(order)
        ]

    @staticmethod
    def estimate(n1, n2, n3, n4):
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = counts.get(word, 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def scores(self, text):
        doc_tokens = tokens(text)
        history = ("start", *tokens(text))
        contexts = (
            history[max(i - self.order + 2, 0) : i + 1] for i in range(len(doc_tokens))
        )
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(doc_tokens),
            sum(word in self.words for word in doc_tokens),
            sum(
                math.log10((self.words[word] + 1) / smoothed_total)
                for word in doc_tokens
            ),
            sum(math.log10(self.chance(*pair)) for pair in zip(contexts, doc_tokens)),
        )


def skewed_texts(rng, count):
    def sample_word():
        return f"{rng.choice('wW')}{int(rng.paretovariate(0.8))}"

    return [
        " ".join(sample_word() for _ in range(rng.randrange(25))) for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(packing, "MAX_CELLS", 3 if order == 2 else packing.MAX_CELLS)
    rng = random.Random(order)
    train_rows = [
        *enumerate(skewed_texts(rng, 400)),
        *edge_case_rows(rng, long_words=10),
    ]
    train_rows.append((1, " ".join(skewed_texts(rng, 500))))
    model = KneserNeyModel.train(
        make_docs_df(spark, train_rows), order=order, shard_bytes=8000
    )
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    assert model.n_shards > 3
    assert (model.n_tokens, model.n_types) == (
        reference.words.total(),
        len(reference.words),
    )
    assert np.allclose(model.discounts, reference.discounts)

    rows = [*train_rows[-40:], *enumerate(skewed_texts(rng, 60))]
    reloaded = KneserNeyModel.load(spark, model.folder)
    scored = reloaded.score(with_clashing_columns(make_docs_df(spark, rows))).collect()
    assert len(scored) == len(rows)
    for row in scored:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(row.text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(skewed_texts(random.Random(1), 300), 3)
    for context in [("start",), (b"w1", b"w1"), (b"unseen", b"w2")]:
        probabilities = [
            model.chance(context, word) for word in [*model.words, b"unseen"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_model_trained_on_empty_corpus_scores_without_shuffle(spark):
    model = KneserNeyModel.train(make_docs_df(spark, []))
    scored = model.score(spark.sql("SELECT 'two words' AS text"))
    assert scored.first()[1:] == (3, 0, 0.0, 0.0, 1.0)
    assert "Exchange" not in executed_plan(scored)
    assert model.score(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize("whole_keys", [False, True])
def test_sharded_hash_table_finds_only_stored_keys(tmp_path, whole_keys):
    rng = np.random.default_rng(1)
    keys = np.union1d(
        rng.integers(0, 2**64, 40_000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    values = rng.integers(1, 2**40, (2, len(keys))) * (rng.random(len(keys)) < 0.5)
    table = ShardedHashTable(str(tmp_path), 3, 2, whole_keys)
    for shard in range(3):
        shard_mask = (table.shard_of(keys) == shard) & (values[0] > 0)
        table.write(shard, keys[shard_mask], list(values[:, shard_mask]))
    assert np.array_equal(table.find(keys[::-1]), values[:, ::-1])
