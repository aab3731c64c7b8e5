import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from staycast.llm import exact_dedup
from staycast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    with_clashing_columns,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def two_letter_texts(count):
    rng = random.Random(1)
    return [(n, "".join(rng.choices("ab ", k=rng.randrange(14)))) for n in range(count)]


def test_groups_match_brute_force_across_multiple_levels(spark):
    rows = two_letter_texts(400)
    result = find_exact_duplicates(make_docs_df(spark, rows), block_bytes=2).collect()
    assert sorted_tuples(row[:5] for row in result) == sorted_tuples(brute_force(rows))
    assert max(row.identity.level for row in result) >= 3
    assert len({row.identity for row in result}) == len(
        {row.text_sha256 for row in result}
    )


def test_groups_are_unaffected_by_sort_key_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_lead", lambda value: pmod(xxhash64(value), lit(2))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    rows = two_letter_texts(200) + [(n, "abba baab") for n in range(200, 400)]
    result = find_exact_duplicates(make_docs_df(session, rows), block_bytes=4).collect()
    assert sorted_tuples(row[:5] for row in result) == sorted_tuples(brute_force(rows))


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = edge_case_rows(random.Random(2))
    rows += [(1, rows[3][1] + " "), (2, rows[3][1] + "x")]
    docs = with_clashing_columns(
        make_docs_df(spark, rows), "kept", "identity", "blocks"
    )
    result = find_exact_duplicates(docs, block_bytes=40_000).collect()
    assert sorted_tuples(row[:5] for row in result) == sorted_tuples(brute_force(rows))

    deduplicated_df = drop_exact_duplicates(docs, block_bytes=1 << 20)
    assert deduplicated_df.columns == docs.columns
    expected = [row[:1] for row in brute_force(rows) if row[3]]
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == sorted_tuples(
        expected
    )


def test_empty_table(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).count() == 0


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(make_docs_df(spark, []), block_bytes=0)
