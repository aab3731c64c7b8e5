"""Bin the features of a tree model using exact counts over all training rows.

By default, MLlib derives split candidates from a per-partition sample, so the same rows can yield
different trees when partitioned differently. With a few well-populated bins, every bin edge becomes
a split candidate regardless of the sample.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, ElementwiseProduct, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2

from staycast.operators.relational import stack_numbers

# Log-scale buckets are under 0.005% wide, so the float range bounds the bucket count per feature.
_BUCKETS_PER_DOUBLING = 1 << 14
# MLlib samples at least 10,000 rows, so it misses a bin of this size with probability about 2e-9.
_MIN_BIN_FRACTION = 0.002


def build_binning_stages(bucketizer: Bucketizer) -> list[Transformer]:
    """Build the stages that convert the bucketizer's inputs to a `features` vector of bin indices."""
    assembler = VectorAssembler(inputCols=bucketizer.getOutputCols(), outputCol="bins")
    # Multiplying by one strips the metadata that would make trees treat the bins as unordered.
    ones = [1.0] * len(bucketizer.getInputCols())
    metadata_stripper = ElementwiseProduct(
        scalingVec=ones, inputCol="bins", outputCol="features"
    )
    return [bucketizer, assembler, metadata_stripper]


def fit_quantile_bins(
    df: DataFrame, cols: Sequence[str], n_bins: int, weight_col: str | None = None
) -> Bucketizer:
    """Fit a Bucketizer that adds `<column>_bin`, a weighted quantile bin from 1 to at most `n_bins`.

    Bin 0 stays empty, because MLlib estimates the number of zeros instead of counting them.
    """
    weighted = df.withColumn("_weight", col(weight_col) if weight_col else lit(1))
    # Decimal sums are order-independent but slow, so pre-aggregate rows with equal weights.
    weight_sum = F.sum(col("_weight").cast("decimal(18,6)") * col("n")).cast(
        "decimal(28,6)"
    )
    value = col("value")
    log_bucket = floor(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    histogram = (
        stack_numbers(weighted, cols, ["_weight"])
        .groupBy(
            "feature",
            (value > 0).alias("positive"),
            log_bucket.alias("cell"),
            "_weight",
        )
        .agg(F.min(value).alias("low"), count("*").alias("n"))
        .groupBy("feature", "positive", "cell")
        .agg(F.min("low").alias("low"), F.sum("n").alias("n"), weight_sum.alias("mass"))
    )
    window = Window.partitionBy("feature")
    midpoint = F.sum("mass").over(window.orderBy("low")) - col("mass") / 2
    quantile = floor(
        n_bins * midpoint.cast("double") / F.sum("mass").over(window).cast("double")
    )
    bins = (
        histogram.withColumn("bin", quantile)
        .groupBy("feature", "bin")
        .agg(F.min("low"), F.sum("n"))
    )
    bin_stats = sorted(bins.collect())
    edges = [
        _compute_bin_edges([row[2:] for row in bin_stats if row.feature == name])
        for name in cols
    ]
    return _build_bucketizer(
        cols, [[-math.inf, -sys.float_info.max, *inner, math.inf] for inner in edges]
    )


def subset_bucketizer(bucketizer: Bucketizer, cols: Sequence[str]) -> Bucketizer:
    """Return a Bucketizer with the same splits, restricted to `cols` in the given order."""
    edges = dict(zip(bucketizer.getInputCols(), bucketizer.getSplitsArray()))
    return _build_bucketizer(cols, [edges[name] for name in cols])


def _build_bucketizer(cols: Sequence[str], edges: list[list[float]]) -> Bucketizer:
    output_cols = [f"{name}_bin" for name in cols]
    return Bucketizer(splitsArray=edges, inputCols=list(cols), outputCols=output_cols)


def _compute_bin_edges(bins: Sequence[tuple[float, int]]) -> list[float]:
    """Compute interior edges from (lower bound, row count) pairs, merging undersized bins."""
    remaining = sum(n for _, n in bins)
    edges = []
    bin_size = 0
    min_bin_size = remaining * _MIN_BIN_FRACTION
    for lower_bound, n in bins:
        if min(bin_size, remaining) >= min_bin_size:
            edges.append(lower_bound)
            bin_size = 0
        bin_size, remaining = bin_size + n, remaining - n
    # MLlib's binary search orders -0.0 before 0.0, so use -0.0 to keep both in the same bin.
    return [edge or -0.0 for edge in edges]
