import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staycast.llm.jobs import repeated_span_removal
from staycast.llm.repeats import RepeatFinder
from staycast.llm.suffix_array import LEFT_DIVERSE, find_maximal_repeats
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    random_text,
    with_clashing_columns,
)


def brute_force_removal(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for i in range(len(text) - min_length + 1):
            if ngram_counts[text[i : i + min_length]] > 1:
                keep_mask[i : i + min_length] = [False] * min_length
        boundaries = [
            i
            for i, (a, b) in enumerate(zip([True, *keep_mask], [*keep_mask, True]))
            if a != b
        ]
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(text, keep_mask)
        )


def brute_force_repeats(rows, min_length):
    occurrences = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        text = (text or "").encode()
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                context = (
                    text[:start][-1:] or row_index,
                    text[end : end + 1] or row_index,
                )
                occurrences[text[start:end]].append((doc_id, start, *context))
    for substring, matches in occurrences.items():
        if (
            len({match[2] for match in matches}) > 1
            and len({match[3] for match in matches}) > 1
        ):
            for doc_id, start, _, _ in matches:
                yield hashlib.sha256(substring).hexdigest(), len(
                    substring
                ), doc_id, start, len(matches)


def make_overlapping_texts(seed, count):
    """Return rows that mix substrings of a shared source with noise, plus some periodic texts."""
    rng = random.Random(seed)
    source = "".join(rng.choices("abcé", k=120))

    def make_fragment():
        start = rng.randrange(80)
        noise = rng.choices("abc", k=rng.randrange(8))
        return source[start : start + rng.randrange(10, 40)] + "".join(noise)

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(4))) for _ in range(count)
    ]
    return list(
        enumerate([*texts, *texts[:3], "z" * 40, "xy" * 30, "q" * 24, source[:12]])
    )


def collect_removals(finder, docs):
    rows = finder.remove(docs).collect()
    return sorted_tuples(
        (x.doc_id, list(map(tuple, x.removed)), bytes(x.kept_bytes)) for x in rows
    )


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=5), st.integers(LEFT_DIVERSE, 1)), max_size=12
    )
)
def test_find_maximal_repeats_yields_each_group_once(entries):
    suffixes = [text.encode() for text, _ in entries]
    left_contexts = [left for _, left in entries]
    expected = []
    for prefix in {
        os.path.commonprefix(pair) for pair in itertools.combinations(suffixes, 2)
    }:
        members = [i for i, suffix in enumerate(suffixes) if suffix.startswith(prefix)]
        distinct_contexts = {left_contexts[i] for i in members}
        if len(prefix) >= 2 and (
            len(distinct_contexts) > 1 or LEFT_DIVERSE in distinct_contexts
        ):
            expected.append((len(prefix), members))
    actual = [
        (length, sorted(members))
        for length, members in find_maximal_repeats(suffixes, left_contexts, 2)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("size, max_group", [(24, 10_000), (30, 3), (1, 10_000)])
def test_removal_matches_brute_force_with_edge_cases(spark, size, max_group):
    rows = make_overlapping_texts(size, 120) + edge_case_rows(
        random.Random(1), long_words=2000
    )
    docs = with_clashing_columns(make_docs_df(spark, rows), "removed")
    finder = RepeatFinder(size, max_group=max_group)
    assert collect_removals(finder, docs) == sorted_tuples(
        brute_force_removal(rows, size)
    )


def test_removal_handles_long_texts_and_min_length_boundary(spark):
    text = random_text(random.Random(2), 100_000)
    rows = [
        (1, text),
        (2, text[200_000:300_000]),
        (3, f"<{text[:399]}>"),
        (4, f"[{text[-400:]}]"),
    ]
    assert collect_removals(RepeatFinder(), make_docs_df(spark, rows)) == sorted_tuples(
        brute_force_removal(rows, 400)
    )


def test_job_reports_input_lengths_and_measures_spans_in_bytes(spark, tmp_path):
    # All of these synthetic passages have over 50 words, but one is under 400 bytes.
    rng = random.Random(4)
    short, cross_doc, within_doc, unique = (
        random_text(rng, count) for count in (60, 90, 90, 200)
    )
    cases = [
        (f"é({cross_doc})", "é()", 1),
        (f"[{cross_doc}]", "[]", 1),
        (f"({short})", f"({short})", 0),
        (f"[{short}]", f"[{short}]", 0),
        (f"<{within_doc}|{within_doc}>", "<|>", 2),
        (unique, unique, 0),
        (None, "", 0),
    ]
    rows, expected = [], []
    for doc_id, (text, kept_text, n_spans) in enumerate(cases):
        n_bytes = len((text or "").encode())
        kept_text = kept_text.encode()
        digest = hashlib.sha256(kept_text).hexdigest()
        rows.append((doc_id, text))
        expected.append((doc_id, n_bytes, n_bytes - len(kept_text), n_spans, digest))
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = repeated_span_removal(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted_tuples(result.collect()) == sorted_tuples(expected)


@pytest.mark.parametrize("max_group", [10_000, 5])
def test_maximal_repeats_include_all_occurrences(spark, max_group):
    rows = [*make_overlapping_texts(3, 60), (None, None), (None, "z" * 30)]
    actual = (
        RepeatFinder(20, max_group=max_group)
        .maximal_repeats(make_docs_df(spark, rows))
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(brute_force_repeats(rows, 20))
    assert max(row.n_occurrences for row in actual) > 10


def test_empty_table(spark):
    assert RepeatFinder().remove(make_docs_df(spark, [])).count() == 0
