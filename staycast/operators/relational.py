"""Relational operators that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.numbers import finite
from staycast.sources.scratch import materialize

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
_PROBE_BUCKETS = 256
_probe_cache: dict[tuple, list[int]] = {}


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to the window group limit threshold (1,000 by default), Spark applies the limit in
    each input task before the shuffle, so a skewed group sends at most `k` rows per task. For
    larger `k`, rows are ranked with a range-partitioned running count instead.
    """
    if k > 1 and k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        numbered = with_running_totals(
            rows.withColumn("_row", lit(1)), by, order, ["_row"]
        )
        rank = col("running__row")
        return numbered.where(rank <= k).select(
            *rows.columns, rank.cast("int").alias(rank_col)
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_row_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, using the pre-shuffle limit of `top_k_per_group`."""
    return top_k_per_group(rows, by, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by`. Nulls sort lowest."""
    return first_row_per_group(rows, keys, [desc(name) for name in order_by])


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether one value of `key` would add over 25% to an average shuffle partition.

    A single pass over the column counts rows per hash bucket. Unskewed keys fill the buckets
    evenly, so the largest bucket size minus the median estimates the hottest key's row count.
    Counts are cached by query plan and size statistics. They affect only plan choice, not results.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(key)
    cache_key = keys.semanticHash(), str(
        keys._jdf.queryExecution().optimizedPlan().stats()
    )
    if cache_key not in _probe_cache:
        buckets = keys.groupBy(pmod(F.hash(key), lit(_PROBE_BUCKETS))).count()
        _probe_cache[cache_key] = [size for _, size in buckets.collect()]
    sizes = sorted(_probe_cache[cache_key], reverse=True)
    sizes += [0] * (_PROBE_BUCKETS - len(sizes))
    return sizes[0] - sizes[_PROBE_BUCKETS // 2] > sum(sizes) / n_partitions / 4


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` so later windows and aggregates whose keys include it share a shuffle.

    Skewed input is returned unchanged, so each step can reduce the hot key before its own shuffle.
    """
    return rows if has_hot_key(rows, key) else rows.repartition(key)


def flag_first_row(
    results: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Flag the first row by `order`. Intended for small inputs, such as one row per setting."""
    return results.withColumn(name, F.row_number().over(Window.orderBy(*order)) == 1)


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` on `keys` using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup table if its measured size allows.
    Otherwise each side gets its own shuffle, which is the plan shape that adaptive query execution
    (AQE) needs to split a hot key of `rows` across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, by: Sequence[str], **totals: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would shuffle each group to a single task."""
    rows = materialize(rows)
    aggregates = [total.alias(name) for name, total in totals.items()]
    return null_safe_join(rows, rows.groupBy(*by).agg(*aggregates), by)


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<column>` and the group total `total_<column>`.

    Groups may be of any size. Rows are range-partitioned into blocks of similar size, each block
    is summed independently, and only a group's block sums are shuffled to a single task. `order`
    must be unique within a group, so aggregate ties first.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_block", spark_partition_id()
    )
    # Range bounds are sampled, so materialize to ensure both reads below see the same blocks.
    blocks = materialize(partitioned)

    offset_window = Window.partitionBy(*by).orderBy("_block")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = blocks.groupBy(*by, "_block").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = block_sums.select(
        *by,
        "_block",
        *[
            (F.sum(name).over(offset_window) - col(name)).alias(f"running_{name}")
            for name in columns
        ],
        *[F.sum(name).over(total_window).alias(f"total_{name}") for name in columns],
    )

    block_window = Window.partitionBy(*by, "_block").orderBy(*order)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(block_window)
        for name in columns
    }
    return (
        null_safe_join(blocks, offsets, [*by, "_block"])
        .withColumns(running_sums)
        .drop("_block")
    )


def stack_categories(
    rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` as strings into `feature` and `category`, retaining the `keep` columns."""
    as_strings = rows.select(*keep, *[col(name).cast("string") for name in cols])
    return as_strings.unpivot(list(keep), list(cols), "feature", "category")


def stack_numbers(
    rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values of `cols` into `feature` and `value`, retaining the `keep` columns."""
    finite_values = rows.select(*keep, *[finite(name).alias(name) for name in cols])
    unpivoted = finite_values.unpivot(list(keep), list(cols), "feature", "value")
    return unpivoted.where(col("value").isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, including duplicates, in any order."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_sign"))
    return count_diffs.where(col("_sign") != 0).isEmpty()


def distinct_years(rows: DataFrame) -> list[int]:
    """Return the sorted distinct years. Their low cardinality makes them safe to collect."""
    return sorted(rows.agg(collect_set("yr")).first()[0])


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory records. Keys not in `schema` are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
