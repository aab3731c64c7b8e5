"""Model-free analysis of resignation factors. Results show association, not causation."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    ln,
    product,
    size,
    stack,
    transform,
    try_divide,
    when,
)

from staycast.functions.numbers import (
    correlation,
    finite,
    smoothed_proportion,
    sum_or_zero,
)
from staycast.functions.scoring import is_labelled, label_counts
from staycast.operators.encoding import category_counts
from staycast.operators.relational import (
    create_small_df,
    stack_numbers,
    with_group_totals,
    with_running_totals,
)
from staycast.settings import LABEL
from staycast.sources.scratch import materialize


def factor_association(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each feature's mean for leavers and stayers, and its correlation with the label."""
    stats_df = (
        stack_numbers(df.filter(is_labelled(label)), features, [label])
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            avg(when(col(label) == 1, col("value"))).alias("mean_leavers"),
            avg(when(col(label) == 0, col("value"))).alias("mean_stayers"),
            correlation("value", label).alias("correlation"),
        )
    )
    features_df = create_small_df(
        df.sparkSession, [{"feature": f} for f in features], "feature string"
    )
    return features_df.join(stats_df, "feature", "left").fillna(0, ["n"])


def factor_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise feature correlations in a single pass, using rows that have both values."""
    pairs = [
        {"pair": pair_id, "feature_a": a, "feature_b": b}
        for pair_id, (a, b) in enumerate(itertools.combinations(features, 2))
    ]
    columns = [
        column
        for pair in pairs
        for column in (
            lit(pair["pair"]),
            col(pair["feature_a"]),
            col(pair["feature_b"]),
        )
    ]
    stats_df = (
        df.select(*[finite(name).alias(name) for name in features])
        .select(stack(lit(len(pairs)), *columns).alias("pair", "a", "b"))
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("n"), correlation("a", "b").alias("correlation"))
    )
    pairs_df = create_small_df(
        df.sparkSession, pairs, "pair int, feature_a string, feature_b string"
    )
    return pairs_df.join(stats_df, "pair", "left").fillna(0, ["n"]).drop("pair")


def information_value(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute resignation weight of evidence per category and information value per feature."""
    counts_df = category_counts(df.filter(is_labelled()), features)
    counts_df = counts_df.withColumn("stayers", col("n") - col("leavers"))
    totals = {
        "k": count("*"),
        "all_leavers": F.sum("leavers"),
        "all_stayers": F.sum("stayers"),
    }
    p = smoothed_proportion("leavers", "all_leavers", "k")
    q = smoothed_proportion("stayers", "all_stayers", "k")
    woe_df = with_group_totals(counts_df, ["feature"], **totals).withColumn(
        "woe", ln(p / q)
    )
    iv = F.sum((p - q) * col("woe"))
    return with_group_totals(woe_df, ["feature"], information_value=iv).select(
        "feature", "category", "leavers", "stayers", "woe", "information_value"
    )


def attrition_by_decile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the resignation rate per exact decile of each feature. Ties share a decile."""
    values_df = stack_numbers(df.filter(is_labelled()), features, [LABEL])
    counts_df = values_df.groupBy("feature", "value").agg(*label_counts())
    decile = expr("1 + 10 * (running_n - n) div total_n").cast("int")
    return (
        with_running_totals(counts_df, ["feature"], ["value"], ["n"])
        .groupBy("feature", decile.alias("decile"))
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum("n").alias("n"),
            F.sum("leavers").alias("leavers"),
        )
        .withColumn("attrition_rate", col("leavers") / col("n"))
    )


def change_band(change_col: str, threshold: float) -> Column:
    """Bucket a change as 'fell' or 'rose' beyond `threshold`, else 'steady' ('unknown' if null)."""
    return (
        when(isnull(change_col), "unknown")
        .when(col(change_col) < -threshold, "fell")
        .when(col(change_col) > threshold, "rose")
        .otherwise("steady")
    )


def attrition_by_bands(df: DataFrame, bands: Mapping[str, Column]) -> DataFrame:
    """Compute the resignation rate per combination of non-null bands, with 'all' for subtotals."""
    return (
        df.filter(is_labelled())
        .withColumns(dict(bands))
        .cube(*bands)
        .agg(*label_counts())
        .fillna("all", list(bands))
        .withColumn("attrition_rate", col("leavers") / col("n"))
    )


def frequent_leaver_itemsets(
    df: DataFrame, items: Sequence[Column], min_leavers: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets among leavers and their lift over the overall resignation rate.

    Each column in `items` yields one string item or null per row. Identical baskets are aggregated,
    and items below the minimum support are pruned before subsets are enumerated.
    """
    baskets_df = materialize(
        df.filter(is_labelled())
        .groupBy(array_compact(array(*items)).alias("items"))
        .agg(*label_counts())
    )
    total_rows, total_leavers = baskets_df.agg(
        sum_or_zero("n"), sum_or_zero("leavers")
    ).first()
    leavers = col("leavers")
    is_frequent = (leavers >= min_leavers) & (
        100 * leavers >= min_percent * total_leavers
    )

    def sum_counts_by(counts_df: DataFrame, key: Column) -> DataFrame:
        keyed_df = counts_df.select(key.alias("items"), "n", "leavers")
        return keyed_df.groupBy("items").agg(
            F.sum("n").alias("n"), F.sum(leavers).alias("leavers")
        )

    # Each item column has at most 100 / min_percent frequent values, which bounds the array size.
    frequent_df = (
        sum_counts_by(baskets_df, explode("items"))
        .filter(is_frequent)
        .agg(collect_list("items"))
    )
    pruned_df = sum_counts_by(
        baskets_df, array_intersect("items", frequent_df.scalar())
    )
    return (
        sum_counts_by(pruned_df, explode(_subsets("items")))
        .filter(is_frequent & (size("items") > 0))
        .select(
            array_join("items", "|").alias("combination"),
            size("items").alias("n_items"),
            "n",
            "leavers",
            try_divide(leavers / col("n") * total_rows, lit(total_leavers)).alias(
                "lift"
            ),
        )
    )


def life_table(
    df: DataFrame, by: Sequence[str], time_col: str = "tenure_years"
) -> DataFrame:
    """Compute the resignation hazard and survival probability for each whole year of tenure."""
    cumulative_window = Window.partitionBy(*by).orderBy(time_col)
    return (
        df.filter(is_labelled() & (col(time_col) >= 0))
        .groupBy(*by, time_col)
        .agg(*label_counts(total="at_risk"))
        .withColumn("hazard", col("leavers") / col("at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(cumulative_window))
    )


def _subsets(items_col: str) -> Column:
    """Return all subsets of a small array, preserving element order."""

    def extend_subsets(acc: Column, item: Column) -> Column:
        return concat(acc, transform(acc, lambda subset: array_append(subset, item)))

    return aggregate(
        items_col, array(array()).cast("array<array<string>>"), extend_subsets
    )
