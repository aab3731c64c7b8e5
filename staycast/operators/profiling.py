"""Profile columns for data quality, distribution and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    ln,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from staycast.functions.hashing import distinct_sketch, value_hash
from staycast.functions.numbers import smoothed_proportion, sum_or_zero
from staycast.functions.text import trim_whitespace
from staycast.operators.relational import (
    distinct_years,
    create_small_df,
    stack_categories,
    stack_numbers,
    with_group_totals,
)
from staycast.sources.scratch import materialize

# Approximate percentiles are within 1/accuracy of the true rank.
PERCENTILE_ACCURACY = 10_000


def profile_columns(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count each column's null, blank, whitespace-padded and distinct values, and find its mode.

    Value counts are aggregated first, so each distinct value is examined once. Ties for the mode
    go to the smallest value.
    """
    value_counts = stack_categories(rows, cols).groupBy("feature", "category").count()
    value, count = col("category"), col("count")
    trimmed = trim_whitespace(value)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count))

    profiles = value_counts.groupBy(col("feature").alias("column_name")).agg(
        F.sum(count).alias("n_rows"),
        count_where(value.isNull()).alias("n_null"),
        count_where(trimmed == "").alias("n_blank"),
        count_where((trimmed != "") & (trimmed != value)).alias("n_padded"),
        F.count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
    )
    column_records = [{"column_name": name} for name in cols]
    return (
        create_small_df(rows.sparkSession, column_records, "column_name string")
        .join(profiles, "column_name", "left")
        .fillna(0, ["n_rows", "n_null", "n_blank", "n_padded", "n_distinct"])
    )


def sketch_columns(
    rows: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute row, null and HyperLogLog distinct counts per column, without shuffling raw rows."""
    hashes = rows.select(*by, *[value_hash(name).alias(name) for name in cols])
    return (
        hashes.unpivot(list(by), list(cols), "column_name", "hash")
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(isnull("hash")).alias("n_null"),
            hll_sketch_estimate(distinct_sketch("hash")).alias("approx_distinct"),
        )
    )


def percentile_edges(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's finite values."""
    fractions = [pct / 100 for pct in range(1, 100)]
    edges = percentile_approx("value", fractions, PERCENTILE_ACCURACY)
    return (
        stack_numbers(rows, cols)
        .groupBy("feature")
        .agg(F.count("*").alias("n"), edges.alias("edges"))
        .select("feature", "n", posexplode("edges").alias("position", "edge"))
        .select("feature", (col("position") + 1).alias("pct"), "n", "edge")
    )


def population_stability(
    rows: DataFrame, bin_exprs: Mapping[str, Column], baseline_end: int
) -> DataFrame:
    """Compute the population stability index (PSI) per binned feature and post-baseline year.

    Nulls form their own bin. `unseen_rows` counts the rows in bins absent from the baseline.
    The result is empty if there are no baseline rows.
    """
    binned = rows.select("yr", *[expr.alias(name) for name, expr in bin_exprs.items()])
    unpivoted = stack_categories(binned, list(bin_exprs), ["yr"])
    counts = materialize(unpivoted.groupBy("yr", "feature", "category").count())

    # Replicate the baseline counts for each later year they are compared with.
    in_baseline = col("yr") <= baseline_end
    later_years = lit(distinct_years(counts.filter(~in_baseline))).cast("array<bigint>")
    comparison_years = when(in_baseline, later_years).otherwise(array("yr"))
    paired_counts = (
        counts.withColumn("compared_with", explode(comparison_years))
        .groupBy("compared_with", "feature", "category")
        .agg(
            sum_or_zero(when(in_baseline, col("count"))).alias("before"),
            sum_or_zero(when(~in_baseline, col("count"))).alias("now"),
        )
        .withColumnRenamed("compared_with", "yr")
    )

    totals = {
        "n_bins": F.count("*"),
        "all_before": F.sum("before"),
        "all_now": F.sum("now"),
    }
    p = smoothed_proportion("now", "all_now", "n_bins")
    q = smoothed_proportion("before", "all_before", "n_bins")
    return (
        with_group_totals(paired_counts, ["yr", "feature"], **totals)
        .filter(col("all_before") > 0)
        .groupBy("yr", "feature", "n_bins")
        .agg(
            F.sum((p - q) * ln(p / q)).alias("psi"),
            sum_or_zero(when(col("before") == 0, col("now"))).alias("unseen_rows"),
        )
    )
