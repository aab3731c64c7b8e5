"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Spark computes the document frequency of each distinct line hash. Each shard of those hashes gets a
minimal perfect hash (Limasset et al., 2017) of about four bits per line, which indexes arrays of
fingerprints, counts and keepers (the id of the document that retains the line). Tasks then look up
lines directly in the memory-mapped arrays, which avoids shuffling text or joining on lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count_distinct, explode, substring
from xxhash import xxh3_128_digest

from staycast.llm.kernels import GroupIndex, mix64, sizes_to_offsets
from staycast.llm.packing import group_by_partition, get_shuffle_partitions
from staycast.llm.task_files import (
    map_arrays,
    downcast_unsigned,
    unique_dir_path,
    save_arrays,
)
from staycast.llm.tasks import with_computed_columns
from staycast.sources.scratch import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 1 << 20
_SLOTS_PER_KEY = 2


class PerfectHash:
    """Minimal perfect hash from n 128-bit keys (uint64 pairs) to unique indices in [0, n).

    Each level is a bit array. A key that hashes to a slot without colliding sets that bit, and
    colliding keys move to the next level. A key's index is its rank: the number of set bits before
    its own.
    """

    def __init__(self, bits: np.ndarray, ranks: np.ndarray, levels: np.ndarray) -> None:
        self.bits = bits
        self.ranks = ranks
        self.levels = levels

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            n_slots = -(-len(keys) * _SLOTS_PER_KEY // 64) * 64
            slots = cls._slots(keys, len(levels), n_slots)
            levels.append(np.bincount(slots, minlength=n_slots) == 1)
            keys = keys[~levels[-1][slots]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        bits = np.packbits(flags, bitorder="little").view("<u8")
        ranks = downcast_unsigned(sizes_to_offsets(np.bitwise_count(bits)))
        return cls(bits, ranks, sizes_to_offsets([len(level) for level in levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_slots in enumerate(np.diff(self.levels).tolist()):
            if not len(pending):
                break
            slots = self.levels[level] + self._slots(keys[pending], level, n_slots)
            words = self.bits[slots >> 6]
            bit_mask = 1 << (slots & 63).astype(np.uint64)
            is_set = words & bit_mask != 0
            ranks = self.ranks[slots >> 6].astype(np.int64) + np.bitwise_count(
                words & (bit_mask - 1)
            )
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return indices

    @staticmethod
    def _slots(keys: np.ndarray, level: int, n_slots: int) -> np.ndarray:
        return (mix64(keys[:, 0] + mix64(keys[:, 1] + level)) % n_slots).astype(
            np.int64
        )


@dataclass(frozen=True)
class LineIndex:
    """Index from each corpus line to its document count and the largest document id it occurs in."""

    folder: str
    n_shards: int
    min_chars: int
    fingerprint: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        min_chars: int = MIN_CHARS,
        output_dir: str | None = None,
        shard_lines: int = SHARD_LINES,
        min_documents: int = 1,
    ) -> LineIndex:
        """Index all lines of at least `min_chars` characters in a new directory under `output_dir`.

        Lines are compared after stripping surrounding ASCII whitespace and lowercasing A-Z. Ids
        must be integers. Rows sharing an id count as one document, and null ids are ignored.

        Excluding lines that occur in fewer than `min_documents` documents makes the index much
        smaller. Excluded lines get a count of 0, and fingerprints double in width to distinguish
        them from indexed lines.
        """

        def hash_distinct_lines(texts: list[bytes]):
            return [
                [
                    list({*_hash_lines(text.split(b"\n"), min_chars)} - {None})
                    for text in texts
                ]
            ]

        texts_df = docs.select(
            col(id_col).cast("long").alias("id"), col(text_col).alias("text")
        )
        texts_df = texts_df.dropna(subset="id")
        digests_df = with_computed_columns(
            texts_df, hash_distinct_lines, "all array<binary>", "text"
        )
        by_digest = digests_df.select("id", explode("all").alias("digest")).groupBy(
            "digest"
        )
        aggregations = count_distinct("id").alias("n"), F.max("id").alias("keeper")
        counts_df = materialize(
            by_digest.agg(*aggregations).filter(col("n") >= min_documents)
        )

        spark = docs.sparkSession
        n_shards = max(
            get_shuffle_partitions(spark), -(-counts_df.count() // shard_lines)
        )
        fingerprint_dtype = "uint64" if min_documents > 1 else "uint32"
        index = cls(
            unique_dir_path(spark, output_dir), n_shards, min_chars, fingerprint_dtype
        )
        digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
        shards = group_by_partition(
            counts_df.withColumn("part", (digest_prefix % n_shards).cast("int")),
            n_shards,
        )
        shard_sizes_df = shards.applyInArrow(
            lambda key, table: index._write(key, table), "lines long"
        )
        shard_sizes_df.agg(F.sum("lines")).first()
        return index

    def probe(self, digests: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Look up the document count and keeper id of each line hash. Unindexed lines count 0."""
        keys = _digests_to_keys(digests)
        counts, keeper_ids = np.zeros((2, len(keys)), np.int64)
        for shard, positions in GroupIndex((keys[:, 0] >> 32) % self.n_shards):
            arrays = map_arrays(f"{self.folder}/{shard}")
            perfect_hash = PerfectHash(
                arrays["bits"], arrays["ranks"], arrays["levels"]
            )
            indices = perfect_hash.numbers(keys[positions])
            positions = positions[indices >= 0]
            indices = indices[indices >= 0]
            is_match = arrays["fingerprints"][indices] == keys[positions, 1].astype(
                self.fingerprint
            )
            counts[positions[is_match]] = arrays["counts"][indices[is_match]]
            keeper_ids[positions[is_match]] = arrays["keepers"][indices[is_match]]
        return counts, keeper_ids

    def remove_common_lines(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        min_documents: int = MIN_DOCUMENTS,
    ) -> DataFrame:
        """Drop lines found in at least `min_documents` documents from all but the largest id.

        Adds `kept_text`, `n_lines` and `n_dropped` to every row, replacing columns of those names.
        Null or empty text counts as one empty line. Duplicate rows get identical results, and a row
        with a null id loses all common lines. The false positive rate for lines outside the index
        is at most one in 2^32.
        """

        def deduplicate_lines(texts: list[bytes], doc_ids: list[int | None]):
            lines_per_doc = [text.split(b"\n") for text in texts]
            digests_per_doc = [
                _hash_lines(lines, self.min_chars) for lines in lines_per_doc
            ]
            unique_digests = list(set().union(*digests_per_doc) - {None})
            counts, keeper_ids = self.probe(unique_digests)
            keeper_by_digest = {
                unique_digests[i]: int(keeper_ids[i])
                for i in np.flatnonzero(counts >= min_documents)
            }
            rows = []
            for lines, digests, doc_id in zip(lines_per_doc, digests_per_doc, doc_ids):
                kept_lines = [
                    line
                    for line, digest in zip(lines, digests)
                    if keeper_by_digest.get(digest, doc_id) == doc_id
                ]
                kept_text = b"\n".join(kept_lines).decode(errors="replace")
                rows.append((kept_text, len(lines), len(lines) - len(kept_lines)))
            return zip(*rows)

        schema = "kept_text string, n_lines long, n_dropped long"
        id_expr = col(id_col).cast("long")
        return with_computed_columns(
            docs, deduplicate_lines, schema, text_col, id_expr, batch_bytes=16 << 20
        )

    def _write(self, shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.drop_null()
        keys = _digests_to_keys(table["digest"].to_pylist())
        perfect_hash = PerfectHash.build(keys)
        order = np.argsort(perfect_hash.numbers(keys))
        save_arrays(
            f"{self.folder}/{shard_key[0].as_py()}",
            **vars(perfect_hash),
            fingerprints=keys[order, 1].astype(self.fingerprint),
            counts=downcast_unsigned(table["n"].to_numpy()[order]),
            keepers=table["keeper"].to_numpy()[order],
        )
        return pa.table({"lines": [len(keys)]})


def remove_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Build a `LineIndex` from `docs` and remove their common lines. Empty input yields no rows."""
    index = LineIndex.build(docs, id_col, text_col, min_chars)
    return index.remove_common_lines(docs, id_col, text_col, min_documents)


def _hash_lines(lines: list[bytes], min_chars: int) -> list[bytes | None]:
    """Return the 128-bit hash of each normalised line, or None if it is under `min_chars` long."""
    normalized_lines = (line.strip().lower() for line in lines)
    return [
        (
            xxh3_128_digest(line)
            if len(line.decode(errors="replace")) >= min_chars
            else None
        )
        for line in normalized_lines
    ]


def _digests_to_keys(digests: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64).reshape(-1, 2)
