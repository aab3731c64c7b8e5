import random

import pytest

from staycast.llm.decontamination import BenchmarkIndex, MatchRule
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    executed_plan,
    random_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text`, using the full DP table."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def brute_force(rows, items, rule):
    matches = {}
    for item_id, item in items:
        windows = [
            item[start : start + rule.window] for start in rule.window_starts(len(item))
        ]
        for doc_id, text in rows if windows else ():
            edits = min(substring_edit_distance(window, text) for window in windows)
            if edits <= rule.edit_budget(len(windows[0])):
                matches[doc_id, item_id] = edits
    return matches


def apply_random_edits(rng, text, n_edits, alphabet):
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("alphabet", ["abc", "abcdéfg漢"])
def test_qgram_filter_and_banded_alignment_match_brute_force(spark, alphabet):
    rng = random.Random(1)
    rule = MatchRule(window=24, step=4, error_rate=0.17, q=3, min_chars=12)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    items = list(
        enumerate([*map(random_string, [8, 14, 23, 24, 25, 40, 110]), "ab" * 15])
    )
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)[1]
        passage = item[rng.randrange(max(len(item) - 24, 1)) :][:30]
        padding = [random_string(rng.choice([0, 20])) for _ in range(2)]
        rows.append(
            (
                doc_id,
                apply_random_edits(rng, passage, rng.randrange(10), alphabet).join(
                    padding
                ),
            )
        )

    index = BenchmarkIndex.build(
        spark.createDataFrame(items, ITEMS_SCHEMA), rule, block_bytes=60
    )
    actual = {}
    for row in index.find(make_docs_df(spark, rows)).collect():
        for match in sorted(row.matches, key=lambda match: -match.edits):
            actual[row.doc_id, match.item_id] = match.edits
    assert index.n_blocks > 3
    assert actual == brute_force(rows, items, rule)
    assert set(actual.values()) == {0, 1, 2, 3, 4}


def test_locates_passages_ignoring_case_and_punctuation(spark):
    rng = random.Random(2)
    item = f"Ñu {random_text(rng, 40)}"
    null_id_item = random_text(rng, 20)
    items = [(7, item), (7, item), (8, None), (9, ""), (10, "w1"), (None, null_id_item)]
    index = BenchmarkIndex.build(
        with_clashing_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    )
    reformatted = item.upper().replace(" ", "!!\n")
    rows = [
        (1, f"🙂... {reformatted} and on"),
        (2, random_text(rng, 200_000) + item[50:150]),
        (3, null_id_item),
    ]
    rows += [(4, item[:45]), (5, item[45:90]), *edge_case_rows(rng)]
    docs = with_clashing_columns(make_docs_df(spark, rows, partitions=1), "matches")

    contaminated = {
        row.doc_id: row for row in index.find(docs).filter("contaminated").collect()
    }
    item_ids_by_doc = {
        doc_id: [match.item_id for match in row.matches]
        for doc_id, row in contaminated.items()
    }
    assert item_ids_by_doc == {1: [7], 2: [7], 3: [None]}
    [match] = contaminated[1].matches
    assert (contaminated[1].text[match.start : match.end], match.edits) == (
        reformatted,
        0,
    )

    clean_df = index.drop_contaminated(docs)
    assert (clean_df.dtypes, clean_df.count()) == (docs.dtypes, len(rows) - 3)
    assert "Exchange" not in executed_plan(index.find(spark.sql("SELECT 'a' AS text")))


def test_searches_repetitive_texts_in_chunks(spark):
    index = BenchmarkIndex.build(spark.createDataFrame([(1, "a" * 200)], ITEMS_SCHEMA))
    assert index.find(make_docs_df(spark, [(1, "a" * 30_000)])).first().matches == [
        (1, 0, 30_000, 0)
    ]


def test_empty_tables(spark):
    index = BenchmarkIndex.build(spark.createDataFrame([], ITEMS_SCHEMA))
    assert (
        index.drop_contaminated(
            make_docs_df(spark, [(1, "any text " * 20), (2, None)])
        ).count()
        == 2
    )
    assert index.find(make_docs_df(spark, [])).count() == 0
