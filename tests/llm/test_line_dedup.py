import random
from collections import defaultdict

import numpy as np
import pytest

from staycast.llm.line_dedup import LineIndex, PerfectHash, remove_common_lines
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    executed_plan,
    random_text,
    with_clashing_columns,
)


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(1).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * size + 256


def test_line_removal_matches_brute_force_with_edge_cases(spark):
    rng = random.Random(2)
    line_pool = [random_text(rng, rng.randrange(1, 7)) for _ in range(250)]
    line_pool += ["é" * 19, "é" * 20, "É" * 20] * 9
    formatters = [str, str.upper, " {}\t\r".format, " {}".format]
    lines = (
        [rng.choice(formatters)(line) for line in rng.choices(line_pool, k=7)]
        for _ in range(150)
    )
    rows = [*enumerate(map("\n".join, lines)), *edge_case_rows(rng), (None, "é" * 20)]
    docs = with_clashing_columns(make_docs_df(spark, rows), "kept_text", "all")
    result = remove_common_lines(docs).select(
        "doc_id", "kept_text", "n_lines", "n_dropped"
    )
    expected = sorted_tuples(brute_force(rows))
    assert sorted_tuples(result.collect()) == expected
    assert sum(row[3] for row in expected) > 100
    small_index_result = LineIndex.build(docs, min_documents=3).remove_common_lines(
        docs
    )
    assert sorted_tuples(small_index_result[result.columns].collect()) == expected


def test_index_lookup_for_new_documents_avoids_shuffle(spark):
    footer = "All rights reserved by the publisher."
    docs = make_docs_df(spark, [(n, f"{footer}\n{n:030}") for n in range(90)])
    index = LineIndex.build(docs, shard_lines=9)
    assert index.n_shards > 10
    new_docs = spark.range(100, 400).selectExpr(
        "id doc_id", f"lpad(id, 30, 'x') || '\n{footer}' text"
    )
    deduplicated = index.remove_common_lines(new_docs, min_documents=1)
    assert {(row.n_dropped, row.kept_text[0]) for row in deduplicated.collect()} == {
        (1, "x")
    }
    assert "Exchange" not in executed_plan(deduplicated)


def test_empty_table(spark):
    assert remove_common_lines(make_docs_df(spark, [])).count() == 0
