"""Streaming aggregations with fixed-size state per key and partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    pmod,
    reverse,
    sequence,
    struct,
    when,
)


def stream_latest_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` seen so far for each key."""
    payload = struct(*[name for name in stream.columns if name not in keys])
    latest_row = max_by(payload, struct(*order_by)).alias("row")
    return stream.groupBy(*keys).agg(latest_row).select(*keys, "row.*")


def with_recent_periods(
    stream: DataFrame,
    period_col: str,
    version_col: str,
    value_cols: Sequence[str],
    lookback: int,
    block: int = 1,
) -> DataFrame:
    """Return the latest values per employee for each integer period and the `lookback` before it.

    `recent[k]` holds the `value_cols` from k periods earlier, or null. One state entry covers
    `block` consecutive periods plus their lookback window, so a late or corrected row updates every
    affected result. Larger blocks replicate fewer input rows but emit more unchanged results.
    """
    period = col(period_col)
    first_start, last_start = (
        p - pmod(p, lit(block)) for p in (period, period + lookback)
    )
    exploded_df = stream.withColumn(
        "start", explode(sequence(first_start, last_start, lit(block)))
    )
    latest_by_offset = [
        max_by(
            struct(*value_cols), when(period - col("start") == offset, col(version_col))
        )
        for offset in range(-lookback, block)
    ]
    blocks_df = exploded_df.groupBy("employee_id", "start").agg(
        array(*latest_by_offset).alias("slots")
    )
    return (
        blocks_df.withColumn("offset", explode(lit(list(range(block)))))
        .select(
            "employee_id",
            (col("start") + col("offset")).alias(period_col),
            reverse(F.slice("slots", col("offset") + 1, lookback + 1)).alias("recent"),
        )
        .filter(col("recent")[0].isNotNull())
    )
