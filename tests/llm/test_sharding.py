import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from staycast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    executed_plan,
    with_clashing_columns,
)


def split_one_bit_at_a_time(rows, max_bytes, prefix=""):
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
    assignments = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_rows = [row for row in rows if row[1].startswith(child_prefix)]
        assignments |= split_one_bit_at_a_time(child_rows, max_bytes, child_prefix)
    return assignments


def uneven_texts(count):
    rng = random.Random(1)
    return [(n, "é" * rng.choice([0, 3, 10, 40, 300, 700])) for n in range(count)]


def test_splits_only_oversized_buckets_and_preserves_prefixes_as_data_grows(spark):
    docs = make_docs_df(spark, uneven_texts(900))
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    hashed = docs.select("doc_id", hash_bits, octet_length("text")).collect()
    assigned = assign_shards(docs, 1000)
    shard_by_doc = dict(assigned.select("doc_id", "shard").collect())
    assert shard_by_doc == split_one_bit_at_a_time(hashed, 1000)
    assert len({len(name) for name in shard_by_doc.values()}) > 8
    assert not any(
        keyword in executed_plan(assigned) for keyword in ("Python", "Arrow", "Pandas")
    )

    subset_assignments = assign_shards(docs.where("doc_id < 40"), 1000).collect()
    assert all(
        shard_by_doc[row.doc_id].startswith(row.shard) for row in subset_assignments
    )


def test_write_shards_preserves_edge_case_rows_and_respects_size_limit(spark, tmp_path):
    rows = [
        *edge_case_rows(random.Random(2)),
        *[(5, "x" * 300)] * 10,
        *[(6, "y" * 2000)] * 2,
    ]
    rows += [(None, f"{n:0100}") for n in range(40)]
    docs = with_clashing_columns(make_docs_df(spark, rows), "shard", "slot", "bucket")
    shards, manifest = write_shards(docs, str(tmp_path), 1000)
    assert sorted_tuples(shards.select("doc_id", "text").collect()) == sorted_tuples(
        rows
    )
    assert shards.select("hash", "`dotted.name`").distinct().collect() == [
        ("hash", "dotted.name")
    ]

    sizes_by_shard = defaultdict(list)
    for row in shards.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert sorted_tuples(manifest.collect()) == sorted_tuples(
        (k, len(v), sum(v)) for k, v in sizes_by_shard.items()
    )
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("*/shards/*/*.parquet")
    )
    assert file_counts == {f"shard={name}": 1 for name in sizes_by_shard}


def test_single_row_and_empty_table(spark):
    assert assign_shards(make_docs_df(spark, [(1, "a")])).first()[2:] == ("s", 0, 1)
    assert [table.count() for table in write_shards(make_docs_df(spark, []))] == [0, 0]
