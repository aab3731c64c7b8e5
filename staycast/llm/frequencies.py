"""Look up corpus-wide frequencies for each document's hashed features.

Documents are hash-partitioned by id and text. Each partition pre-aggregates its feature counts, so
even a very common feature produces only one record per partition. Global counts are returned in
request order, quantized to one byte each. Texts are shuffled once and features are never joined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staycast.llm.columns import row_key, text_bytes
from staycast.llm.kernels import GroupIndex, stable_argsort
from staycast.llm.packing import (
    PACKED_SCHEMA,
    PART_BYTES,
    RecordPartitioner,
    group_by_partition,
    partition_count_for_bytes,
    estimate_row_bytes,
    unpack,
)
from staycast.llm.tasks import arrow_schema
from staycast.sources.scratch import materialize, releasing_shuffles

UNIQUE = 0
_LEVELS_PER_DOUBLING = 4

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_with_frequencies(
    docs: DataFrame,
    features: Callable[[list[bytes]], np.ndarray],
    finish: Callable[[list[bytes], FrequencyLookup], list[tuple]],
    schema: str,
    id_col: str,
    text: str,
) -> DataFrame:
    """Call `finish` with each partition's texts and a frequency lookup for their `features`.

    The lookup takes all of the partition's features, in any order, and returns a log-scaled
    frequency level for each. Levels are consistent across partitions. Hash collisions affect about
    one feature in 3,000, so a level may be overestimated, but `UNIQUE` is always exact.

    `finish` returns tuples of a text's index followed by the columns of `schema`. The materialized
    result replaces that index with the text's `row_key`, in the `key` column.
    """
    texts = docs.select(
        row_key(id_col, text).alias("key"), text_bytes(text).alias("text")
    )
    partitioned, partitioner = _assign_partitions(texts)
    output_schema = StructType([texts.schema["key"], *StructType.fromDDL(schema)])
    output_arrow_schema = arrow_schema(output_schema)

    def group_by_bucket(hashes: np.ndarray) -> GroupIndex:
        return GroupIndex(
            (hashes >> 32) % partitioner.n_parts << 32 | hashes & 0xFFFFFFFF
        )

    def pack_records(
        key: tuple[pa.Scalar], targets: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        source = key[0].as_py()
        return pa.table(
            partitioner.pack(source, targets, [np.full(len(targets), source), *columns])
        )

    def count_features(key, rows):
        buckets = group_by_bucket(features(rows["text"].to_pylist()))
        return pack_records(
            key, buckets.keys >> 32, buckets.keys & 0xFFFFFFFF, buckets.sizes
        )

    def merge_counts(key, packed):
        sources, bucket_ids, counts = unpack(packed, 3)
        buckets = GroupIndex(bucket_ids)
        levels = (np.log2(buckets.reduce(counts)) * _LEVELS_PER_DOUBLING).astype(
            np.uint8
        )
        return pack_records(key, sources, buckets.spread(levels))

    def finalize_partition(rows, packed):
        sources, levels = unpack(packed, 2)
        levels = levels.astype(np.uint8)[stable_argsort(sources)]
        results = finish(
            rows["text"].to_pylist(),
            lambda hashes: group_by_bucket(hashes).spread(levels),
        )
        if not results:
            return output_arrow_schema.empty_table()
        positions, *columns = map(list, zip(*results))
        return pa.table(
            [rows["key"].take(positions), *columns], schema=output_arrow_schema
        )

    frequencies = partitioner.deliver(
        group_by_partition(partitioned).applyInArrow(count_features, PACKED_SCHEMA)
    ).applyInArrow(merge_counts, PACKED_SCHEMA)
    output = (
        group_by_partition(partitioned)
        .cogroup(partitioner.deliver(frequencies))
        .applyInArrow(finalize_partition, output_schema)
    )
    with releasing_shuffles(docs.sparkSession):
        return materialize(output)


def _assign_partitions(texts: DataFrame) -> tuple[DataFrame, RecordPartitioner]:
    """Assign each text a partition id, `part`, that is stable across recomputation."""
    sizes = texts.groupBy(xxhash64("key")).agg(
        F.sum(estimate_row_bytes()).alias("n"), count("*").alias("copies")
    )
    duplicate_bytes = when(col("copies") > 1, col("n"))
    total_bytes, max_dup_bytes = (
        sizes.agg(F.sum("n"), F.max(duplicate_bytes)).fillna(0).first()
    )
    n_parts = partition_count_for_bytes(texts.sparkSession, total_bytes)
    if max_dup_bytes <= PART_BYTES:
        return texts.withColumn(
            "part", pmod(F.hash("key"), lit(n_parts))
        ), RecordPartitioner(n_parts)
    # Duplicate rows differ only by position, which is nondeterministic, so materialize the result.
    partition_id = pmod(F.hash(monotonically_increasing_id()), lit(n_parts))
    return materialize(texts.withColumn("part", partition_id)), RecordPartitioner(
        n_parts
    )
