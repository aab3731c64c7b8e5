"""Exact text deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each distinct block is assigned
an integer rank (the `name` column). Adjacent ranks are then paired and ranked in the same way until
each text has a single rank. Equality is therefore decided by comparing bytes, never by a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from staycast.llm.columns import row_key, select_rows_by_keys
from staycast.llm.tasks import with_computed_columns
from staycast.operators.relational import (
    first_row_per_group,
    null_safe_join,
    create_small_df,
    union_all,
)
from staycast.sources.scratch import materialize

BLOCK_BYTES = 2048
_ASCII_WHITESPACE = b" \t\n\v\f\r"
_RANK_BITS = 36


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one per group to keep.

    Returns one row per input row: the id, `keep_id`, `group_size`, `kept`, `text_sha256` of the
    normalized text, and `identity`, a (level, name) pair that uniquely identifies that text.

    Keeps the row with the most characters, breaking ties by smallest id (nulls last). Null, empty
    and blank texts are treated as equal. Duplicate rows are counted separately, but at most one is
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    marked = _mark_rows_to_keep(docs, id_col, text, block_bytes)
    output_cols = ["keep_id", "group_size", "kept", "text_sha256", "identity"]
    return marked.select(col("key.id").alias(id_col), *output_cols)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    keys_to_keep = (
        _mark_rows_to_keep(docs, id_col, text, block_bytes).filter("kept").select("key")
    )
    return select_rows_by_keys(docs, keys_to_keep, id_col, text)


def _mark_rows_to_keep(
    docs: DataFrame, id_col: str, text: str, block_bytes: int
) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")

    def split_and_hash(texts: list[bytes]):
        normalized = [text.translate(None, _ASCII_WHITESPACE) for text in texts]
        blocks = [
            [text[i : i + block_bytes] for i in range(0, len(text) or 1, block_bytes)]
            for text in normalized
        ]
        return blocks, [hashlib.sha256(text).hexdigest() for text in normalized]

    texts = docs.select(row_key(id_col, text).alias("key"), col(text).alias("text"))
    text_blocks = materialize(
        with_computed_columns(
            texts, split_and_hash, "blocks array<binary>, text_sha256 string", "text"
        ).select(
            monotonically_increasing_id().alias("row"),
            "key",
            coalesce(length("text"), lit(0)).alias("n_chars"),
            "text_sha256",
            size("blocks").alias("n_blocks"),
            "blocks",
        )
    )
    rows = materialize(
        text_blocks.drop("blocks").join(_assign_content_ids(text_blocks), "row")
    )

    sort_order = [desc("n_chars"), asc_nulls_last("key.id"), "key.variant", "row"]
    canonical_rows = first_row_per_group(rows, ["identity"], sort_order).select(
        "identity", col("key.id").alias("keep_id"), col("row").alias("keep_row")
    )
    group_sizes = rows.groupBy("identity").agg(count("*").alias("group_size"))
    joined = null_safe_join(
        rows, canonical_rows.join(group_sizes, "identity"), ["identity"]
    )
    return joined.withColumn("kept", col("row") == col("keep_row"))


def _assign_content_ids(texts: DataFrame) -> DataFrame:
    """Assign each `row` an `identity`. Equal texts have the same block count and final level."""
    max_blocks = texts.agg(F.max("n_blocks")).first()[0] or 1
    blocks = texts.select(
        "row",
        col("n_blocks").alias("n_names"),
        posexplode("blocks").alias("position", "value"),
    )
    ids_by_level = []
    for level in range((max_blocks - 1).bit_length() + 1):
        ranked = _rank_values(blocks)
        identity = struct(lit(level).alias("level"), "name").alias("identity")
        ids_by_level.append(ranked.filter(col("n_names") == 1).select("row", identity))
        blocks = _pair_adjacent_ranks(ranked.filter(col("n_names") > 1))
    return union_all(ids_by_level)


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Concatenate each text's adjacent ranks in pairs. An odd count leaves the last unpaired."""
    pair = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    value = unhex(concat_ws("", *[lpad(F.hex(rank), 16, "0") for rank in pair]))
    return ranked.groupBy(
        "row",
        shiftright("position", 1).alias("position"),
        shiftright(col("n_names") + 1, 1).alias("n_names"),
    ).agg(value.alias("value"))


def _rank_values(blocks: DataFrame) -> DataFrame:
    """Replace each distinct binary `value` with a unique integer rank, `name`.

    Range partitioning can split a run of equal values, which spreads skewed values across tasks.
    Partitions are ranked independently, then ranks are reconciled at partition boundaries.
    """
    shuffled = blocks.withColumn("lead", _lead("value")).repartitionByRange(
        "lead", "row", "position"
    )
    base_rank = shiftleft(spark_partition_id().cast("long"), _RANK_BITS)
    ordered = shuffled.sortWithinPartitions("lead", "value").withColumn(
        "name", base_rank
    )
    ranked = materialize(
        ordered.mapInArrow(_rank_partition, ordered.drop("lead").schema.toNullable())
    )

    boundaries = ranked.filter(col("value").isNotNull()).groupBy("value")
    conflicts = boundaries.agg(collect_list("name").alias("names")).filter(
        size("names") > 1
    )
    remaps = [
        {"name": rank, "agreed": ranks[0]}
        for [ranks] in conflicts.select(sort_array("names")).collect()
        for rank in ranks[1:]
    ]
    # Small enough to broadcast: at most one row per shuffle partition boundary.
    lookup = broadcast(
        create_small_df(blocks.sparkSession, remaps, "name long, agreed long")
    )
    joined = ranked.filter(col("value").isNull()).join(lookup, "name", "left")
    return joined.select(
        "row", "position", "n_names", coalesce("agreed", "name").alias("name")
    )


def _lead(value_col: str) -> Column:
    """Return a compact leading sort key, so range partitioning does not sample entire blocks."""
    return xxhash64(value_col)


def _rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign dense ranks within a sorted partition and set `value` to null.

    Also emits boundary rows that retain `value` for the first and last `lead` keys, since those
    keys may span partitions.
    """
    first_hash, prev_value, rank, boundary_rows = None, None, 0, []
    for batch in filter(len, batches):
        values = batch["value"]
        hashes = batch["lead"].to_numpy()
        differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(values[0].as_py() != prev_value, differs)
        ranks = rank + np.cumsum(is_new)
        first_hash = hashes[0] if prev_value is None else first_hash
        prev_value, rank = values[-1].as_py(), ranks[-1]

        ranked = _replace_column(
            batch.drop_columns("lead"), "name", pc.add(batch["name"], ranks)
        )
        boundary_hashes = (first_hash, hashes[-1])
        boundary_rows = [
            (key, row) for key, row in boundary_rows if key in boundary_hashes
        ]
        for i in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes)):
            boundary_rows.append((hashes[i], ranked.take([i])))
        yield _replace_column(ranked, "value", pa.nulls(len(ranked), values.type))
    yield from (_replace_column(row, "value", row["value"]) for _, row in boundary_rows)


def _replace_column(
    batch: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)
