import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm import frequencies, packing
from staycast.llm.kernels import stable_argsort, word_hashes
from staycast.llm.packing import PACKED_SCHEMA, RecordPartitioner, unpack
from tests.llm.corpus import make_docs_df, random_text


@pytest.mark.parametrize("bits", [3, 40, 64])
def test_stable_argsort_matches_numpy(bits):
    keys = np.random.default_rng(1).integers(0, 2**bits, 500, np.uint64)
    keys = np.concatenate([keys ^ 1, keys, keys])
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@pytest.mark.parametrize("max_cells", [4, 50])
def test_partitioner_routes_records_in_order_within_max_cells(spark, max_cells):
    partitioner = RecordPartitioner(50, max_cells)
    partition_ids, values = np.random.default_rng(2).integers(
        0, [[49], [2**62]], (2, 3000)
    )
    cells = partitioner.pack(7, partition_ids, [values, np.zeros(3000, int)])
    assert len(cells) <= max_cells

    def unpack_partition(key, table):
        return pa.table({"part": [key[0]], "values": [sum(unpack(table, 2))]})

    grouped = partitioner.deliver(
        spark.createDataFrame(pa.table(cells), PACKED_SCHEMA), every_part=True
    )
    actual = dict(
        grouped.applyInArrow(unpack_partition, "part int, values array<long>").collect()
    )
    assert actual == {
        partition_id: values[partition_ids == partition_id].tolist()
        for partition_id in range(50)
    }


def test_frequency_levels_match_counts_with_multi_stage_shuffle_and_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_CELLS", 2)
    monkeypatch.setattr(frequencies, "PART_BYTES", 1000)
    rng = random.Random(3)
    rows = [(n, random_text(rng, 5, 300)) for n in range(100)] + [(None, "again")] * 256

    def extract_features(texts):
        return word_hashes(b" ".join(texts))

    def get_word_levels(texts, lookup_levels):
        words = b" ".join(texts).decode().split()
        return [
            (0, len(texts), *pair)
            for pair in zip(words, lookup_levels(extract_features(texts)).tolist())
        ]

    schema = "texts long, word string, level int"
    docs = make_docs_df(spark, rows)
    result = frequencies.map_with_frequencies(
        docs, extract_features, get_word_levels, schema, "doc_id", "text"
    )
    actual = result.collect()
    counts = Counter(word for _, text in rows for word in text.split())
    assert Counter(row.word for row in actual) == counts
    assert all(row.level == int(4 * np.log2(counts[row.word])) for row in actual)
    assert max(row.texts for row in actual) < 200
