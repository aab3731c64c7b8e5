"""Partition documents into size-bounded shards with extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix. Starting from a single bucket, only those
over the byte limit are split on the next bit. A directory indexed by prefix then maps each row to
its bucket. All logic uses DataFrame expressions, and only hashes and sizes are shuffled until the
shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from staycast.llm.columns import text_bytes, temp_column_name
from staycast.operators.relational import null_safe_join, union_all, with_running_totals
from staycast.sources.scratch import materialize
from staycast.sources.versions import new_version

SHARD_BYTES = 16 << 20
_HASH_BITS = 62
# Extra bits in the first directory level beyond a uniform split, and bits added per later level.
_SPARE_BITS, _LEVEL_BITS = 2, 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each row's `shard`, its bucket's `depth` in bits, and `n_bytes`, the size of its text.

    A shard name is `s` followed by its prefix bits, so adding rows can only move a row to a shard
    whose name extends its old one. No shard exceeds `max_bytes` unless it is one oversized text.

    The hash covers both id and text, so frequent ids, null ids and duplicate texts do not cause
    skew. Rows with the same id and text cannot be split by hash; they fill overflow shards with
    suffixes `-1`, `-2` and so on. Null texts count as zero bytes. Existing columns with the added
    names are replaced, and empty input gives an empty result.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    row_hash = shiftrightunsigned(xxhash64(id_col, text_bytes(text)), 64 - _HASH_BITS)
    size = octet_length(text_bytes(text)).cast("long")
    levels = _build_hash_directory(
        docs.select(row_hash.alias("hash"), size.alias("bytes")), max_bytes
    )

    hash_col, bucket_col, slot_col, match_col = (temp_column_name() for _ in range(4))
    df = docs.withColumns({hash_col: row_hash, bucket_col: lit(None)})
    for depth, level in levels.items():
        entries = level.select("slot", "bucket").toDF(slot_col, match_col)
        df = df.join(
            entries, _hash_prefix(col(hash_col), depth) == col(slot_col), "left"
        )
        df = df.withColumn(bucket_col, coalesce(bucket_col, match_col)).drop(
            slot_col, match_col
        )

    page_col = temp_column_name()
    if union_all(levels.values()).filter("bucket.overflows").isEmpty():
        df = df.withColumn(page_col, lit(0))
    else:
        df = _assign_overflow_pages(
            df, col(bucket_col)["overflows"], hash_col, page_col, max_bytes / size
        )
    prefix_bits = substring(F.bin(col(bucket_col)["prefix"]), 2, _HASH_BITS)
    shard_name = concat_ws(
        "-", concat(lit("s"), prefix_bits), nullif(col(page_col), lit(0))
    )
    assigned = df.withColumns(
        {"shard": shard_name, "depth": length(prefix_bits), "n_bytes": size}
    )
    return assigned.drop(hash_col, bucket_col, page_col)


def write_shards(
    docs: DataFrame,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Commit and return the `shards` table (one Parquet file per shard) and the `manifest` table.

    The manifest lists each `shard` with its `shard_rows` and `shard_bytes`.
    """
    assigned = assign_shards(docs, max_bytes, id_col, text)
    with new_version(docs.sparkSession, output) as version:
        shards = version.write("shards", assigned.repartition("shard"), ["shard"])
        size_aggs = count("*").alias("shard_rows"), F.sum("n_bytes").alias(
            "shard_bytes"
        )
        return shards, version.write(
            "manifest", shards.groupBy("shard").agg(*size_aggs)
        )


def _hash_prefix(row_hash: Column, depth: int) -> Column:
    """Return the top `depth` bits of a hash, with a leading 1 to avoid collisions across depths."""
    return shiftright(row_hash, _HASH_BITS - depth) + lit(1 << depth)


def _build_hash_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Return the directory levels by depth. Each maps its resolved, non-empty slots to a `bucket`.

    Oversized slots are deferred to a deeper level, so a few large texts with a common hash prefix
    do not repeatedly double the whole directory.
    """
    pending = materialize(sizes)
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    levels = {}
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + _SPARE_BITS
    while True:
        row_slots = pending.withColumn("slot", _hash_prefix(col("hash"), max_depth))
        level = materialize(_split(row_slots, max_depth - min_depth, max_bytes))
        levels[max_depth] = level.filter(col("bucket").isNotNull())
        oversized = level.filter(col("bucket").isNull())
        if oversized.isEmpty():
            return levels
        pending = materialize(
            row_slots.join(oversized, "slot", "left_semi").drop("slot")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _LEVEL_BITS, _HASH_BITS)


def _split(row_slots: DataFrame, n_bits: int, max_bytes: int) -> DataFrame:
    """Return each slot's shortest prefix that needs no further split, or null if there is none.

    Up to `n_bits` trailing bits are dropped. Slot sizes roll up to the shorter prefixes, so one
    pass evaluates multiple splits.
    """
    slots = row_slots.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes = array(*[shiftright("slot", shift) for shift in range(n_bits + 1)])
    slot_prefixes = slots.withColumn("prefix", explode(prefixes))
    within_limit = F.sum("bytes") <= max_bytes
    buckets = slot_prefixes.groupBy("prefix").agg(
        (within_limit | (F.min("lowest") == F.max("highest"))).alias("final"),
        (~within_limit & (F.sum("rows") > 1)).alias("overflows"),
    )
    shortest = F.min(when(col("final"), struct("prefix", "overflows"))).alias("bucket")
    return (
        null_safe_join(slot_prefixes.select("slot", "prefix"), buckets, ["prefix"])
        .groupBy("slot")
        .agg(shortest)
    )


def _assign_overflow_pages(
    df: DataFrame, is_overflow: Column, hash_col: str, page_col: str, capacity: Column
) -> DataFrame:
    """Assign overflow page numbers to duplicate rows, which may not fit in a single task."""
    duplicates = df.filter(is_overflow).select(
        struct("*").alias("row"),
        col(hash_col).alias("hash"),
        monotonically_increasing_id().alias("copy"),
        greatest(floor(capacity), lit(1)).alias("capacity"),
        lit(1).alias("rows"),
    )
    running_counts = with_running_totals(
        materialize(duplicates), ["hash"], ["copy"], ["rows"]
    )
    paged = running_counts.select(
        "row.*", expr("(running_rows - 1) div capacity").alias(page_col)
    )
    return df.filter(~is_overflow).withColumn(page_col, lit(0)).unionByName(paged)
