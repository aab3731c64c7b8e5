"""Parquet tables with exactly-once updates from micro-batches.

Every commit records its batch id and builds on the last commit of an earlier batch. A batch that
is replayed after a restart therefore starts from the same snapshot and replaces its first attempt.

The cost of a batch does not grow with the history. The writer lists a table's directory on startup
and then tracks its own commits. Rows are sorted by period and key hash and stored in small pages,
so a lookup reads only the pages around the requested keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructType

from staycast.operators.relational import (
    latest_per_key,
    null_safe_join,
    create_small_df,
)
from staycast.sources.versions import (
    Version,
    committed_versions,
    current_version,
    new_version,
)

# Every 8 batches are compacted into one part, every 64 again, and so on. Both read amplification
# (parts merged per read) and write amplification then grow logarithmically with the batch count.
MERGE_FACTOR = 8

# Maps each version directory of a table to the last batch id it contains.
Parts = dict[str, int]

# A row's slot is its sort key: the period followed by a 32-bit hash. A lookup covers its slots with
# at most `_MAX_RANGES` ranges, derived from the min and max slot in each hash bucket of a period.
_HASH_BITS, _CELL_BITS = 32, 8
_MAX_RANGES = 48
PAGE_ROWS = 1000


@dataclass
class UpsertTable:
    """A merge-on-read table. Batches append their rows, and reads return the latest row per key.

    Recency is determined by `order_by`, then by batch id. Lookups must provide the `located_by`
    key columns (all keys by default) and `period`, a key column of dates or years.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    period: str | None = None
    located_by: Sequence[str] = ()
    _own_commit: Version | None = field(default=None, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> UpsertTable:
        """Open the existing table at `root`. It is safe to read while a job is writing to it."""
        return cls(spark, root, **current_version(spark, root).notes["layout"])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        If given, `matching` filters the rows by a semi-join on a subset of the key columns.
        """
        parts = self._parts(before)
        rows = self._load(parts)
        if parts and matching is not None:
            pruned_df = rows.filter(_slot_range_filter(self._slot_ranges(matching)))
            rows = null_safe_join(pruned_df, matching, matching.columns, "left_semi")
        return (self._merge(rows) if len(parts) > 1 else rows).drop("batch_id", "slot")

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's rows, which must be unique by key, and return them as stored."""
        parts = self._compact(batch_id)
        return self._load(self._commit(rows, batch_id, parts, parts)).drop(
            "batch_id", "slot"
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch's rows."""
        self._commit(rows, batch_id, builds_on={}, replays_from=self._parts(batch_id))

    def _parts(self, before: int | None) -> Parts:
        commit = self._own_commit or (
            self._last_commit() if before is None else self._first_found
        )
        if commit is None:
            return {}
        if before is None or before > commit.notes["batch_id"]:
            return {**commit.notes["builds_on"], commit.name: commit.notes["batch_id"]}
        if before < commit.notes["batch_id"]:
            raise ValueError(
                f"{self.root} is past batch {before}; its checkpoint must be lost"
            )
        return commit.notes["replays_from"]

    def _last_commit(self) -> Version | None:
        return next(committed_versions(self.spark, self.root), None)

    @cached_property
    def _first_found(self) -> Version | None:
        """The last commit of previous runs. Safe to cache because the table has a single writer."""
        return self._last_commit()

    def _compact(self, before: int) -> Parts:
        """Return the parts preceding a batch, first compacting the recent ones if that is due."""
        parts, span = self._parts(before), 1
        while before and before % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        older_parts = {
            name: last_batch
            for name, last_batch in parts.items()
            if last_batch < before - span
        }
        recent_parts = parts.keys() - older_parts.keys()
        if len(recent_parts) < 2:
            return parts
        # Range partitioning gives each file one slot range, so a lookup opens few files.
        partitioned_df = self._load(recent_parts).repartitionByRange("slot", *self.keys)
        compacted_df = latest_per_key(
            partitioned_df, ["slot", *self.keys], [*self.order_by, "batch_id"]
        )
        return older_parts | self._commit(
            compacted_df, before - 1, older_parts, replays_from={}
        )

    def _load(self, parts: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint, slot bigint"
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{p}/rows" for p in parts]
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, [*self.order_by, "batch_id"])

    def _slot(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        lookup_cols = [
            col(name).cast(schema[name].dataType)
            for name in self.located_by or self.keys
        ]
        key_hash = shiftrightunsigned(xxhash64(*lookup_cols), 64 - _HASH_BITS)
        if not self.period:
            return key_hash
        is_date = isinstance(schema[self.period].dataType, DateType)
        period_number = unix_date(self.period) if is_date else col(self.period)
        return (
            shiftleft(zeroifnull(period_number).cast("bigint"), _HASH_BITS) + key_hash
        )

    def _slot_ranges(self, matching: DataFrame) -> list[tuple[int, int]]:
        """Cover the slots of `matching` with at most `_MAX_RANGES` ranges, split at the widest gaps."""
        slots = matching.select(self._slot().alias("slot"))
        buckets = slots.groupBy(shiftright("slot", _HASH_BITS - _CELL_BITS))
        # Safe to collect: the bucket count is bounded by the number of periods, not of rows.
        bounds = sorted(
            row[1:] for row in buckets.agg(F.min("slot"), F.max("slot")).collect()
        )
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        splits = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
        return [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in zip(splits, splits[1:])
        ]

    def _commit(
        self, rows: DataFrame, batch_id: int, builds_on: Parts, replays_from: Parts
    ) -> Parts:
        typed_cols = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        ]
        rows = rows.select(*typed_cols, lit(batch_id).cast("bigint").alias("batch_id"))
        rows = rows.withColumn("slot", self._slot()).sortWithinPartitions("slot")
        with new_version(self.spark, self.root, self._own_commit) as version:
            writer = rows.write.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.parquet(version.path("rows"))
            layout_fields = ("schema", "keys", "order_by", "period", "located_by")
            version.notes.update(
                batch_id=batch_id,
                builds_on=builds_on,
                replays_from=replays_from,
                layout={name: getattr(self, name) for name in layout_fields},
            )
        self._own_commit = version
        return {version.name: batch_id}


def _slot_range_filter(ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a `slot` predicate that can be pushed down to Parquet's page-level min/max statistics."""
    return expr(
        " OR ".join(f"(slot >= {lo}L AND slot <= {hi}L)" for lo, hi in ranges)
        or "false"
    )


@dataclass(frozen=True)
class IncrementalTotals:
    """Sums over the latest row per key, maintained incrementally as rows are corrected.

    Spark's streaming aggregates do not support retractions, so each batch looks up the previous
    rows for its keys, subtracts their contribution and adds that of the current rows. The history
    is never re-aggregated, and is not shuffled when the batch is small enough to broadcast.

    `contribution` maps rows to the keys of `totals` and to `measures`, the first of which is a row
    count. `finish` adds any columns derived from the sums.
    """

    rows: UpsertTable
    totals: UpsertTable
    measures: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, which may contain out-of-order, duplicate or stale rows."""
        keys = self.rows.keys
        order_by = self.rows.order_by or self.rows.keys
        incoming_df = self.rows.upsert(
            latest_per_key(batch_df, keys, order_by), batch_id
        )
        previous_df = self.rows.read(batch_id, matching=incoming_df.select(*keys))
        current_df = (
            latest_per_key(previous_df.unionByName(incoming_df), keys, order_by)
            if batch_id
            else incoming_df
        )

        def apply_sign(rows: DataFrame, sign: int) -> DataFrame:
            signed_measures = [(sign * col(name)).alias(name) for name in self.measures]
            return rows.select(*self.totals.keys, *signed_measures)

        totals_df = (
            apply_sign(self.totals.read(batch_id), 1)
            .union(apply_sign(self.contribution(current_df), 1))
            .union(apply_sign(self.contribution(previous_df), -1))
            .groupBy(*self.totals.keys)
            .agg(*[F.sum(name).alias(name) for name in self.measures])
            .filter(col(self.measures[0]) > 0)
        )
        self.totals.replace(self.finish(totals_df), batch_id)
