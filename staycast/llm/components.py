"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from staycast.operators.relational import null_safe_join
from staycast.sources.scratch import IterationState


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges (`a`, `b`).

    Roots have no output row. Each node's minimum neighbour is aggregated and joined back, so its
    edges never need to be collected in a single task. Paths shrink geometrically per iteration.
    """
    state = IterationState()
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = edges.filter(col("node") != col("root"))
    while True:
        edges = state.store(_small_star(edges))
        edges = state.store(_large_star(edges))
        if _is_star_forest(edges):
            return edges


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges, "node"), ["node"])
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(edges, _min_neighbours(edges, "root"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") == 1) & (col("degree") > 1)).count() == 0
