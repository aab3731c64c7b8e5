"""Roll up measures over a hierarchy that may contain unknown parents, self-references and cycles.

Uses pointer doubling (Wyllie, 1979): each node stores a `jump` pointer to its ancestor `span` hops
away, and each iteration doubles the span. A hierarchy of depth d takes about log2(d) iterations
over one row per parent. The transitive closure is never materialized, and there is no depth limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from staycast.operators.relational import null_safe_join
from staycast.sources.scratch import IterationState, materialize


def sum_descendants(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the non-null `measures` over all descendants of each node that has children.

    `nodes` has one row per `node_col` value within each `by` group, and edges never cross groups.
    `children` counts direct children, and `levels` is the maximum shortest-path distance from any
    descendant. Nodes in a cycle are descendants of each other, but never of themselves.
    """
    parent_id = nullif(col(parent_col), col(node_col))
    edges_df = materialize(
        nodes.select(
            *by, col(node_col).alias("id"), parent_id.alias("parent"), *measures
        )
    )
    return (
        _HierarchyAggregator(list(by), list(measures))
        .roll_up(edges_df)
        .withColumnRenamed("id", node_col)
    )


@dataclass(frozen=True)
class _HierarchyAggregator:
    """Implementation of `sum_descendants` for DataFrames keyed by `by` and `id`."""

    by: list[str]
    measures: list[str]

    @property
    def key(self) -> list[str]:
        return [*self.by, "id"]

    def roll_up(self, edges_df: DataFrame) -> DataFrame:
        output_cols = [*self.key, "children", "levels", *self.measures]
        parents_df = materialize(self._sum_children(edges_df))
        sums_df, cycle_node_count = self._sum_descendants(parents_df)
        acyclic_df = sums_df.filter(~col("reached"))
        if not cycle_node_count:
            return acyclic_df.select(*output_cols)
        cyclic_df = parents_df.join(sums_df.filter("reached"), self.key, "left_semi")
        return acyclic_df.select(*output_cols).union(
            self._sum_cycles(cyclic_df, acyclic_df).select(*output_cols)
        )

    def _sum_children(self, edges_df: DataFrame) -> DataFrame:
        """Aggregate direct children per parent. Leaves (most nodes) are excluded from here on."""
        sums_df = self._send(
            edges_df, "parent", count("*").alias("children"), *self._sums()
        )
        nodes_df = edges_df.select(
            *self.key, "parent", struct(*self.measures).alias("own")
        )
        return sums_df.join(nodes_df, self.key).withColumn(
            "levels", lit(1).cast("bigint")
        )

    def _sum_descendants(self, parents_df: DataFrame) -> tuple[DataFrame, int]:
        """Double the aggregated depth until only cycle nodes are still `reached` by a descendant.

        Returns the nodes and the number of cycle nodes. Sums are final except for cycle nodes.
        """
        active_parent = when(
            col("reached") & isnotnull("jump"), struct(*self.by, "parent")
        )
        convergence_aggs = [
            count("*"),
            count_if("reached"),
            count_distinct(active_parent),
        ]
        state_df = parents_df.withColumn("jump", col("parent"))
        span = 1
        expected_count = parents_df.count()
        iteration_state = IterationState()
        while True:
            merged_df = self._absorb(state_df, state_df, "jump", span)
            state_df = iteration_state.store(
                self._follow_jumps(merged_df, state_df).drop("ahead")
            )
            row_count, reached_count, parent_count = state_df.agg(
                *convergence_aggs
            ).first()
            if row_count != expected_count:
                raise ValueError("the hierarchy lists a node more than once")
            # If every reached node has a distinct parent among them, they can only form cycles.
            if reached_count == parent_count:
                return state_df, reached_count
            span *= 2

    def _sum_cycles(self, cyclic_df: DataFrame, acyclic_df: DataFrame) -> DataFrame:
        """Assign each cycle node the totals of its connected component, minus its own measures."""
        # One child of each cycle node is its predecessor in the cycle, which adds no level.
        initial_df = cyclic_df.withColumn(
            "levels", (col("children") > 1).cast("bigint")
        )
        traversed_df = self._tour_cycles(
            materialize(self._absorb(initial_df, acyclic_df, "parent", 1))
        )
        totals = struct(count("*").alias("length"), *self._sums()).alias("whole")
        cycles_df = null_safe_join(
            traversed_df,
            traversed_df.groupBy(*self.by, "cycle").agg(totals),
            [*self.by, "cycle"],
        )
        descendant_sums = {
            name: col("whole")[name] - col("own")[name] for name in self.measures
        }
        return cycles_df.withColumns(
            {**descendant_sums, "levels": col("whole.length") + col("excess")}
        )

    def _tour_cycles(self, cyclic_df: DataFrame) -> DataFrame:
        """Label each `cycle` with its minimum node ID and compute each node's `excess`.

        The deepest descendant of the cycle node s hops ahead is `levels + length - s` hops away,
        and `excess` is the maximum `levels - s`. Going beyond one full traversal only yields
        smaller values.
        """
        successors_df = cyclic_df.select(
            *self.by, col("id").alias("parent"), (col("levels") - 1).alias("excess")
        )
        state_df = null_safe_join(cyclic_df, successors_df, [*self.by, "parent"])
        span = 1
        state_df = state_df.withColumns({"jump": col("parent"), "cycle": col("parent")})
        # A cycle is fully traversed once its minimum ID has propagated back to that same node.
        completed_cycles = count_if(col("cycle") == col("id"))
        has_converged = completed_cycles == count_distinct(struct(*self.by, "cycle"))
        iteration_state = IterationState()
        while True:
            updates = {
                "cycle": least("cycle", "ahead.cycle"),
                "excess": greatest("excess", col("ahead.excess") - span),
            }
            state_df = self._follow_jumps(
                state_df, state_df, "cycle", "excess"
            ).withColumns(updates)
            state_df = iteration_state.store(state_df.drop("ahead"))
            if state_df.agg(has_converged).first()[0]:
                return state_df
            span *= 2

    def _absorb(
        self, df: DataFrame, descendants_df: DataFrame, pointer_col: str, span: int
    ) -> DataFrame:
        """Merge in the sums and levels of descendants pointing to `df` from `span` hops below."""
        message = struct(*self._sums(), (F.max("levels") + span).alias("levels"))
        messages_df = self._send(descendants_df, pointer_col, message.alias("below"))
        sums = {
            name: try_add(name, zeroifnull(f"below.{name}")) for name in self.measures
        }
        depth_cols = {
            "levels": greatest("levels", "below.levels"),
            "reached": isnotnull("below"),
        }
        return (
            df.join(messages_df, self.key, "left")
            .withColumns({**sums, **depth_cols})
            .drop("below")
        )

    def _follow_jumps(
        self, df: DataFrame, targets_df: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Advance each `jump` to its target's `jump`, with the target's `extra_cols` in `ahead`."""
        target_struct = struct("jump", *extra_cols).alias("ahead")
        lookup_df = targets_df.select(*self.by, target_struct, col("id").alias("jump"))
        return null_safe_join(df, lookup_df, [*self.by, "jump"]).withColumn(
            "jump", col("ahead.jump")
        )

    def _send(self, df: DataFrame, pointer_col: str, *aggregates: Column) -> DataFrame:
        linked_df = df.filter(isnotnull(pointer_col))
        return linked_df.groupBy(*self.by, col(pointer_col).alias("id")).agg(
            *aggregates
        )

    def _sums(self) -> list[Column]:
        # Cycle node sums, later discarded, double every iteration and must not raise on overflow.
        return [try_sum(name).alias(name) for name in self.measures]
