"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above it. Every step pre-aggregates before the shuffle and partitions by the hash of the full n-gram,
so frequent words and contexts do not cause skew. The model is not pruned. Shards are stored as
sorted hash arrays, which workers memory-map to score texts without a shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staycast.llm.columns import text_bytes
from staycast.llm.hash_arrays import ShardedHashTable
from staycast.llm.kernels import (
    GroupIndex,
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    stable_argsort,
    word_hashes,
)
from staycast.llm.packing import (
    PACKED_SCHEMA,
    RecordPartitioner,
    partition_count_for_texts,
    unpack,
)
from staycast.llm.task_files import downcast_unsigned, unique_dir_path
from staycast.llm.tasks import ship_package, text_batches, with_computed_columns
from staycast.sources.files import SharedPath
from staycast.sources.scratch import materialize, releasing_shuffles

ORDER = 3
SHARD_BYTES = 6 << 20

# The end-of-sequence (EOS) token is hashed as whitespace, which can never be a word.
_EOS_HASH = np.array([xxh3_64_intdigest(b"\n")], np.uint64)
# Word ids: 0 is the unknown word, 1 is the start token, and vocabulary ids begin at 2.
_START, _FIRST_WORD = 1, 2
# Discounts for counts 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Context statistics per n-gram: the total count of its continuations, and the number of
# continuations with count 1, 2 and 3+.
_CONTEXT_COLUMNS = 4


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, holding the location of its shards and their shared global statistics.

    Text is split on ASCII whitespace, with A-Z lowercased and one EOS token appended.
    """

    folder: str
    order: int
    route: RecordPartitioner
    n_tokens: int = 0
    n_types: int = 0
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text: str = "text",
        order: int = ORDER,
        output: str | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> KneserNeyModel:
        """Train on all of `docs` and write the model to a new directory under `output`.

        There is one shard per `shard_bytes` of text. Null or empty text contributes only an EOS
        token, and duplicate rows are counted each time. A model trained on an empty table has an
        empty vocabulary and assigns probability 1 to every token.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        ship_package(spark)
        texts = docs.select(text_bytes(text).alias("text"))
        model = cls(
            unique_dir_path(spark, output),
            order,
            RecordPartitioner(partition_count_for_texts(texts, shard_bytes)),
        )

        def map_text_batches(count_fn) -> DataFrame:
            def count_batches(record_batches):
                partition_id = TaskContext.get().partitionId()
                return (
                    count_fn(partition_id, batch)
                    for batch in text_batches(record_batches, shard_bytes)
                )

            return texts.mapInArrow(count_batches, PACKED_SCHEMA)

        def apply_per_shard(packed: DataFrame, store_fn, schema: str) -> DataFrame:
            shards = model.route.deliver(packed, every_part=True)
            return shards.applyInArrow(
                lambda key, table: store_fn(key[0].as_py(), table), schema
            )

        vocab_stats = apply_per_shard(
            map_text_batches(model._count_words),
            model._store_words,
            "n long, types long",
        )
        packed = map_text_batches(model._count_ngrams)
        for length in range(order, 0, -1):
            packed = apply_per_shard(
                packed, functools.partial(model._store_ngrams, length), PACKED_SCHEMA
            )
        with releasing_shuffles(spark):
            # The vocabulary query must run first: n-gram counting reads the word ids it writes.
            n_tokens, n_types = materialize(
                vocab_stats.agg(F.sum("n"), F.sum("types"))
            ).first()
            materialize(packed)

        count_stats = model._census(spark)
        total, n1, n2, _, _, n3_plus = count_stats[0]
        model = replace(
            model,
            n_tokens=n_tokens,
            n_types=n_types,
            discounts=[_estimate_discounts(*counts[1:5]) for counts in count_stats],
            empty_context=[total, n1, n2, n3_plus],
        )
        SharedPath(spark, f"{model.folder}/model.json").create_json(asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model that a completed `train` run wrote to `folder`."""
        metadata = SharedPath(spark, f"{folder}/model.json").read_json()
        overrides = {
            "folder": SharedPath(spark, folder).qualified(),
            "route": RecordPartitioner(**metadata["route"]),
        }
        return cls(**metadata | overrides)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `score` (the text's log10 probability) and `perplexity` to every row.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10
        probability under a unigram model with add-one smoothing. Existing columns with these names
        are replaced. Null or empty text is scored as a single EOS token.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return with_computed_columns(
            docs, self._score_texts, schema, text, batch_bytes=4 << 20
        )

    @property
    def n_shards(self) -> int:
        return self.route.n_parts

    @property
    def _vocabulary(self) -> ShardedHashTable:
        """The lookup table from word hash to word id and count."""
        return ShardedHashTable(
            f"{self.folder}/words", self.n_shards, 2, whole_keys=True
        )

    def _ngrams(self, length: int) -> ShardedHashTable:
        """Return one order's table of Kneser-Ney counts, with context statistics for lower orders."""
        width = 1 + _CONTEXT_COLUMNS * (length < self.order)
        return ShardedHashTable(f"{self.folder}/{length}-grams", self.n_shards, width)

    def _count_words(self, partition_id: int, texts: list[bytes]) -> pa.RecordBatch:
        words, _ = _tokenize(texts)
        shards = self._vocabulary.shard_of(words.keys)
        return self.route.pack(partition_id, shards, [words.keys, words.sizes])

    def _store_words(self, shard: int, packed: pa.Table) -> pa.Table:
        """Write a vocabulary shard, giving frequent words small ids so that they pack compactly."""
        hashes, counts = unpack(packed, 2)
        words = GroupIndex(hashes.view(np.uint64))
        counts = words.reduce(counts)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        word_ids = _FIRST_WORD + ranks * self.n_shards + shard
        self._vocabulary.write(shard, words.keys, [word_ids, counts])
        return pa.table({"n": [int(counts.sum())], "types": [len(counts)]})

    def _count_ngrams(self, partition_id: int, texts: list[bytes]) -> pa.RecordBatch:
        words, lengths = _tokenize(texts)
        padded, positions = self._pad(
            words.spread(self._vocabulary.find(words.keys)[0]), lengths
        )
        ngrams = [padded[positions - lag] for lag in reversed(range(self.order))]
        return self._partial_sums(
            partition_id, ngrams, [np.ones(len(positions), np.int64)]
        )

    def _pad(
        self, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with `order - 1` start tokens. Return padded ids and word positions."""
        offsets = sizes_to_offsets(lengths + self.order - 1)
        positions = concat_ranges(offsets[:-1] + self.order - 1, lengths)
        padded = np.full(offsets[-1], _START)
        padded[positions] = word_ids
        return padded, positions

    def _partial_sums(
        self,
        source_partition: int,
        ngrams: Sequence[np.ndarray],
        values: Sequence[np.ndarray | None],
    ) -> pa.RecordBatch:
        """Sum values by n-gram (None means zeros) and pack them per shard, sorted by first word."""
        groups = GroupIndex(hash_columns(ngrams))
        sort_order = stable_argsort(ngrams[0][groups.first])
        first_indices = groups.first[sort_order]
        zeros = np.zeros(len(sort_order), np.uint8)
        sums = [
            zeros if value is None else groups.reduce(value)[sort_order]
            for value in values
        ]
        shards = self._ngrams(len(ngrams)).shard_of(groups.keys[sort_order])
        return self.route.pack(
            source_partition,
            shards,
            [*(words[first_indices] for words in ngrams), *sums],
        )

    def _store_ngrams(self, length: int, shard: int, packed: pa.Table) -> pa.Table:
        """Write one n-gram shard and return its partial counts for the next lower order."""
        ngrams, counts = self._merge(length, shard, packed)
        if length == 1:
            return packed[:0]
        # Each n-gram adds 1 to its suffix's continuation count. One that begins with two start tokens
        # is only a padded form of its suffix, which no word can precede, so the raw count is kept.
        is_valid = ngrams[1] != _START
        suffix_values = [np.where(is_valid, 1, counts), *[None] * _CONTEXT_COLUMNS]
        counts = counts[is_valid]
        context_values = [None, counts, counts == 1, counts == 2, counts > 2]
        suffixes = self._partial_sums(shard, ngrams[1:], suffix_values)
        contexts = self._partial_sums(
            shard, [words[is_valid] for words in ngrams[:-1]], context_values
        )
        return pa.Table.from_batches([suffixes, contexts])

    def _merge(
        self, length: int, shard: int, packed: pa.Table
    ) -> tuple[list, np.ndarray]:
        """Merge partial sums and write the shard. Return the word ids and counts of its n-grams."""
        table = self._ngrams(length)
        columns = unpack(packed, length + table.width)
        ngrams = [next(columns) for _ in range(length)]
        groups = GroupIndex(hash_columns(ngrams))
        sums = [groups.reduce(values) for values in columns]
        is_valid = ngrams[1][groups.first] != _START if length > 1 else slice(None)
        table.write(
            shard,
            groups.keys[is_valid],
            [downcast_unsigned(values[is_valid]) for values in sums],
        )
        has_count = sums[0] > 0
        return [words[groups.first[has_count]] for words in ngrams], sums[0][has_count]

    def _census(self, spark: SparkSession) -> list[tuple[int, ...]]:
        """Return each order's total count and its number of n-grams with count 1, 2, 3, 4 and 3+."""
        column_names = [
            "length",
            "total",
            "once",
            "twice",
            "thrice",
            "four_times",
            "more",
        ]

        def compute_shard_stats(length: int, shard: int) -> dict[str, int]:
            records, ngrams_per_record = self._ngrams(length).records(shard)
            counts = records[0].astype(np.int64)
            measures = [
                counts,
                counts == 1,
                counts == 2,
                counts == 3,
                counts == 4,
                counts > 2,
            ]
            return dict(
                zip(
                    column_names,
                    [
                        length,
                        *(np.array(measures) @ ngrams_per_record.astype(np.int64)),
                    ],
                )
            )

        def iter_shard_stats(batches):
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    [compute_shard_stats(n + 1, shard) for n in range(self.order)]
                )

        schema = ", ".join(f"{name} long" for name in column_names)
        shard_stats = spark.range(self.n_shards).mapInArrow(iter_shard_stats, schema)
        return [
            row[1:]
            for row in sorted(
                shard_stats.groupBy("length").sum(*column_names[1:]).collect()
            )
        ]

    def _score_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        words, lengths = _tokenize(texts)
        word_ids, counts = self._vocabulary.find(words.keys)
        unigram_log_probs = np.log10(
            (counts + 1.0) / (self.n_tokens + self.n_types + 1)
        )
        log_probs = np.log10(
            self._probabilities(*self._pad(words.spread(word_ids), lengths))
        )
        per_token = words.spread(counts > 0), words.spread(unigram_log_probs), log_probs
        n_known, base_score, score = (
            np.add.reduceat(x, sizes_to_offsets(lengths)[:-1]) for x in per_token
        )
        return [lengths, n_known, base_score, score, 10 ** (-score / lengths)]

    def _probabilities(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return token probabilities, interpolating from the uniform distribution up by order."""
        probs = np.full(len(positions), 1 / (self.n_types + 1))
        context_stats = np.array(self.empty_context)[:, None]
        for length, discounts in enumerate(map(np.array, self.discounts), 1):
            n_ngrams = len(padded) - length + 1
            groups = GroupIndex(
                hash_columns(padded[i : i + n_ngrams] for i in range(length))
            )
            records = self._ngrams(length).find(groups.keys)
            record_indices = groups.spread(np.arange(len(groups.keys)))

            counts = records[0][record_indices[positions - length + 1]]
            total, n1, n2, n3_plus = context_stats
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probs
            )
            np.divide(smoothed_counts, total, out=probs, where=total > 0)
            context_stats = records[1:].take(record_indices[positions - length], axis=1)
        return probs


def _tokenize(texts: list[bytes]) -> tuple[GroupIndex, np.ndarray]:
    """Return all tokens grouped by hash, and each text's token count including EOS."""
    hashes_per_text = [word_hashes(text) for text in texts]
    tokens = np.concatenate(
        [chunk for hashes in hashes_per_text for chunk in (hashes, _EOS_HASH)]
    )
    return GroupIndex(tokens), np.array([len(hashes) + 1 for hashes in hashes_per_text])


def _estimate_discounts(*count_of_counts: int) -> list[float]:
    """Estimate one order's discounts from the number of n-grams with each count from 1 to 4."""
    if all(count_of_counts):
        base_discount = count_of_counts[0] / (
            count_of_counts[0] + 2 * count_of_counts[1]
        )
        estimates = [
            k - (k + 1) * base_discount * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return list(_FALLBACK_DISCOUNTS)
