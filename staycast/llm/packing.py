"""Shuffle integer records as compressed blocks, one Spark row per source batch and partition.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times
the space of the text. The number of logical partitions (the `part` column) grows with the corpus,
so each one always fits in a task.

With millions of partitions, a batch would have only a record or two for each. A batch therefore
emits at most `MAX_CELLS` blocks, one per range of partitions, and a relay partition in each range
redistributes the records in the next shuffle stage.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from staycast.llm.kernels import GroupIndex, sizes_to_offsets
from staycast.llm.tasks import ship_package

PACKED_SCHEMA = "part int, size long, widths binary, planes binary"
MAX_CELLS = 2048

# Bytes of text whose words a task holds in NumPy arrays at one time.
PART_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_row_bytes() -> Column:
    """Estimate a row's size from its `text` column, plus a fixed overhead so empty rows count."""
    return octet_length("text") + _ROW_OVERHEAD_BYTES


def partition_count_for_bytes(
    spark: SparkSession, n_bytes: int, part_bytes: int = PART_BYTES
) -> int:
    """Return a partition count that uses every task and limits partitions to `part_bytes`."""
    return max(get_shuffle_partitions(spark), -(-n_bytes // part_bytes))


def partition_count_for_texts(texts: DataFrame, part_bytes: int) -> int:
    """Return `partition_count_for_bytes` for the estimated total size of the `text` column."""
    return partition_count_for_bytes(
        texts.sparkSession,
        texts.agg(F.sum(estimate_row_bytes())).first()[0] or 0,
        part_bytes,
    )


def group_by_partition(rows: DataFrame, n_required_partitions: int = 0) -> GroupedData:
    """Group rows by the integer `part` column, assigning partitions to tasks round-robin.

    Each partition id below `n_required_partitions` gets a placeholder row of nulls, so empty
    partitions are not skipped.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if n_required_partitions:
        placeholders_df = spark.range(n_required_partitions).select(
            col("id").cast("int").alias("part")
        )
        rows = rows.unionByName(placeholders_df, allowMissingColumns=True)
    return rows.repartitionById(get_shuffle_partitions(spark), "part").groupBy("part")


@dataclass(frozen=True)
class RecordPartitioner:
    """Routes records, stored as columns of non-negative integers, to `n_parts` partitions."""

    n_parts: int
    max_cells: int = field(default_factory=lambda: MAX_CELLS)

    def pack(
        self, source_id: int, parts: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records into `PACKED_SCHEMA` rows, preserving their order within each partition.

        `source_id` identifies the source partition or task. It alone determines the relay
        partitions, so a retried task routes each record the same way regardless of input order.
        """
        return self._pack(self._spans[0], source_id, parts, columns)

    def deliver(self, blocks_df: DataFrame, every_part: bool = False) -> GroupedData:
        """Shuffle blocks to their target partitions and group them for `unpack`.

        If `every_part` is set, empty partitions also get a group.
        """
        for span in self._spans[1:]:
            blocks_df = group_by_partition(blocks_df).applyInArrow(
                self._relay(span), PACKED_SCHEMA
            )
        return group_by_partition(blocks_df, self.n_parts * every_part)

    @property
    def _spans(self) -> list[int]:
        """The number of consecutive partitions that share a block at each shuffle stage."""
        n_stages = next(
            n for n in itertools.count(1) if self.max_cells**n >= self.n_parts
        )
        fan_out = math.ceil(self.n_parts ** (1 / n_stages))
        return [
            fan_out**remaining_stages for remaining_stages in reversed(range(n_stages))
        ]

    def _relay(self, span: int) -> Callable:
        def repack(partition_key, blocks):
            *columns, parts = unpack(blocks, len(blocks["widths"][0].as_py()))
            return pa.table(self._pack(span, partition_key[0].as_py(), parts, columns))

        return repack

    def _pack(
        self,
        span: int,
        source_id: int,
        parts: np.ndarray,
        columns: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        groups = GroupIndex(parts // span)
        range_starts = groups.keys.astype(np.int32) * span
        target_ids = range_starts + source_id % np.minimum(
            span, self.n_parts - range_starts
        )
        block_columns = _compress_columns(
            groups, [*columns, parts] if span > 1 else columns
        )
        names = ["part", "size", "widths", "planes"]
        return pa.record_batch([target_ids, groups.sizes, *block_columns], names)


def unpack(blocks: pa.Table, n_columns: int) -> Iterator[np.ndarray]:
    """Decompress the blocks and yield one array per column, preserving record order."""
    blocks = blocks.drop_null()
    offsets = sizes_to_offsets(blocks["size"].to_numpy()).tolist()
    decompressor = zstandard.ZstdDecompressor()
    decompressed = []
    for block, start, end in zip(blocks.to_pylist(), offsets, offsets[1:]):
        content = np.frombuffer(decompressor.decompress(block["planes"]), np.uint8)
        decompressed.append(
            (slice(start, end), block["widths"], iter(content.reshape(-1, end - start)))
        )
    for column_index in range(n_columns):
        value_bytes = np.zeros((offsets[-1], 8), np.uint8)
        for row_slice, widths, planes in decompressed:
            for byte_index in range(widths[column_index]):
                value_bytes[row_slice, byte_index] = next(planes)
        yield value_bytes.view("<i8")[:, 0]


def _compress_columns(
    groups: GroupIndex, columns: Sequence[np.ndarray]
) -> list[pa.Array]:
    """Return the column byte widths and the compressed byte planes for each group."""
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = []
    for column, width in zip(columns, widths):
        value_bytes = column[groups.order].astype("<u8").view(np.uint8).reshape(-1, 8)
        planes.extend(np.ascontiguousarray(value_bytes[:, :width].T))
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, size in zip(groups.starts.tolist(), groups.sizes.tolist()):
        stream = compressor.compressobj(size * len(planes))
        chunks = []
        for plane in planes:
            chunks.append(stream.compress(plane[start : start + size]))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        blocks.append(b"".join([*chunks, stream.flush()]))
    return [
        pa.array(values, pa.binary()) for values in ([widths] * len(blocks), blocks)
    ]
