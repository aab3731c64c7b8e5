import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from staycast.llm import jaccard
from staycast.llm.components import connected_components
from staycast.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels = [labels[a] if x == labels[b] else x for x in labels]
    for (doc_id, _), component, shingle_set in zip(rows, labels, shingle_sets):
        member_ids = [
            row[0]
            for row, x in zip(rows, labels)
            if x == component and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicates(seed):
    """Generate texts of varied length by chaining small edits, so many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for size in [1, 2, 3, 4, 7, 11, 12, 13, 21, 30, 45, 60, 100, 150, 300]:
        variants = [words(rng, size, vocabulary=40)]
        for _ in range(14):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, size, rng.randrange(size)])
            edited[pos : pos + rng.randrange(2)] = words(
                rng, rng.randrange(3), vocabulary=40
            )
            variants.append(edited)
        texts += [rng.choice([" ", "\n"]).join(tokens) for tokens in variants]
    rng.shuffle(texts)
    return [(n, text.upper() if n % 7 == 0 else text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("boundary", [0, 28, 10_000])
def test_similar_pairs_match_brute_force_for_any_size_cutoff(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(jaccard, "_LIST_SLICE", 3)
    rows, set_ids = make_near_duplicates(1), {}
    for doc_id, text in rows:
        set_ids.setdefault(shingles(text, 3), doc_id)
    expected = [
        (set_ids[a], set_ids[b], len(a & b) / len(a | b))
        for a, b in itertools.combinations(set_ids, 2)
        if is_similar(a, b, 0.8)
    ]
    edges, members = JaccardJoin(3, 0.8, boundary=boundary).links(
        make_docs_df(spark, rows)
    )
    assert len(expected) > 300 and any(edge[2] == 0.8 for edge in expected)
    assert sorted_tuples(edges.collect()) == sorted_tuples(expected)
    expected_members = {
        n: set_ids[shingles(text, 3)] if text else n for n, text in rows
    }
    assert dict(members.collect()) == expected_members


@pytest.mark.parametrize("width, threshold, crowd", [(3, 0.9, 16), (5, 0.8, 2)])
def test_components_match_brute_force_with_edge_case_rows(
    spark, width, threshold, crowd
):
    rows = make_near_duplicates(width) + edge_case_rows(random.Random(2))
    docs = with_clashing_columns(make_docs_df(spark, rows), "n_shingles")
    result = JaccardJoin(width, threshold, crowd=crowd).components(docs).collect()
    assert sorted_tuples(result) == sorted_tuples(
        brute_force_components(rows, width, threshold)
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_doc(spark, monkeypatch):
    base = words(random.Random(3), 200)
    rows = [
        (n, " ".join([*base[: n % 200], f"own{n}", *base[n % 200 :]]))
        for n in range(600)
    ]
    # A truncated copy has no unique shingle, so it is picked as the first pivot but matches nothing.
    rows.append((600, " ".join(base[:120])))
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, sets)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    docs = with_clashing_columns(
        make_docs_df(spark, [*rows, rows[0], (700, None), (701, "")])
    )
    deduplicated_df = JaccardJoin().drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 600, 700, 701]
    assert sum(pair_counts) < 3 * len(rows)


def test_size_cutoff_is_chosen_by_cost(spark):
    def make_postings(size, n_tokens, length, in_main_group=False):
        column_values = {
            "node": size,
            "size": size,
            "length": length,
            "in_main_group": in_main_group,
        }
        return spark.range(n_tokens).withColumns(
            {k: lit(v) for k, v in column_values.items()}
        )

    few_subsets = make_postings(10, 3, 500)
    short_lists = make_postings(1000, 100, 2)
    assert jaccard._choose_size_cutoff(few_subsets.union(short_lists)) == 10
    assert (
        jaccard._choose_size_cutoff(few_subsets.union(make_postings(1000, 100, 5000)))
        == 1000
    )
    assert (
        jaccard._choose_size_cutoff(
            few_subsets.union(make_postings(1000, 100, 5000, True))
        )
        == 10
    )
    assert jaccard._choose_size_cutoff(short_lists) == 0


def test_empty_table(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).count() == 0


def test_shuffled_path_graph_is_one_component(spark):
    nodes = random.Random(4).sample(range(40), 40)
    pairs = [*itertools.pairwise(nodes), (51, 50), (60, 60)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
    }
