"""Evaluate score calibration and convert scores to resignation probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
)

from staycast.functions.scoring import is_labelled, label_counts, score_bucket
from staycast.operators.metrics import bucket_counts
from staycast.operators.relational import null_safe_join
from staycast.settings import LABEL, SCORE_BINS

_HULL_VERTEX_TYPE = "struct<bucket: int, n: bigint, leavers: bigint, chance: double>"


def calibration_table(
    df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare mean score with observed rate per score `band`; a null `band` marks the total row."""
    residual = col("score") - col(LABEL)
    bands = (
        df.filter(is_labelled())
        .groupBy(*by, score_bucket(bins=bins).alias("band"))
        .agg(
            *label_counts(),
            F.sum("score").alias("expected"),
            F.sum(residual * residual).alias("error"),
        )
    )
    n = F.sum("n")
    return bands.groupingSets([[*by, "band"], list(by)], *by, "band").agg(
        n.alias("n"),
        (F.sum("expected") / n).alias("mean_score"),
        (F.sum("leavers") / n).alias("observed_rate"),
        (F.sum("error") / n).alias("brier"),
        (F.sum(F.abs(col("expected") - col("leavers"))) / n).alias("gap"),
    )


def fit_isotonic(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression mapping each score `bucket` to a non-decreasing `chance`.

    The least-squares fit is the slope of the lower convex hull of cumulative leavers against
    cumulative rows (Barlow et al., 1972). It uses bucket counts, so a group has at most 1,001
    points. An empty bucket is filled from the nearest non-empty one below it, or else the lowest.
    """
    window = Window.partitionBy(*by).orderBy("bucket")
    cumulative = [F.sum(name).over(window).alias(name) for name in ("n", "leavers")]
    end_bucket = lead("bucket", default=SCORE_BINS + 1).over(window) - 1
    points = bucket_counts(train_df, by=by).select(
        *by, struct(end_bucket.alias("bucket"), *cumulative).alias("point")
    )
    origin = struct(lit(-1), lit(0), lit(0), lit(-1.0)).cast(_HULL_VERTEX_TYPE)
    hull = aggregate(sort_array(collect_list("point")), array(origin), _extend_hull)

    bucket_range = sequence(lag("bucket", default=-1).over(window) + 1, col("bucket"))
    return (
        points.groupBy(*by)
        .agg(hull.alias("corners"))
        .select(*by, inline("corners"))
        .filter(col("n") > 0)
        .withColumn("covered", bucket_range)
        .select(*by, explode("covered").alias("bucket"), "chance")
    )


def apply_calibration(
    df: DataFrame, calibration: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `chance`, the calibrated probability from `fit_isotonic`; null for unseen groups."""
    bucketed_df = df.withColumn("bucket", score_bucket())
    return null_safe_join(bucketed_df, calibration, [*by, "bucket"]).drop("bucket")


def _extend_hull(corners: Column, point: Column) -> Column:
    """Append a point to the hull, dropping vertices where the slope would no longer increase."""

    def slope_from(vertex: Column) -> Column:
        return (point["leavers"] - vertex["leavers"]) / (point["n"] - vertex["n"])

    vertices = F.filter(corners, lambda vertex: vertex["chance"] < slope_from(vertex))
    return array_append(
        vertices, point.withField("chance", slope_from(element_at(vertices, -1)))
    )
