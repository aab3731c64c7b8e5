"""Run a streaming query with checkpointing."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval, such as '1 minute'.

    Without an `interval`, a job processes all available data and returns; with one it keeps running.
    """

    max_files: int = 1000
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    After a restart, the last batch may be replayed with the same ID.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _default_to_rocksdb(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, since unbounded state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
