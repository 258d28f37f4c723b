"""Helpers for starting Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import configured, get_fixed_shuffle_partitions

# State that grows with the feed is stored off-heap in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State with one row per calendar day is partially aggregated before the shuffle and needs few partitions.
CALENDAR_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID, which is stable across replays."""
    return _start(
        stream, stream.writeStream.foreachBatch(process_batch), output, interval, {}
    )


def start_complete_mode_query(
    daily_stats: DataFrame,
    publish: Callable[[DataFrame], object],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``publish`` with the complete result of a daily aggregation after each micro-batch.

    ``publish`` must consume all rows, even in a replayed batch, because consuming them updates the state store.
    """
    writer = daily_stats.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: publish(batch_df)
    )
    return _start(daily_stats, writer, output, interval, CALENDAR_STATE_CONF)


def append_to_files(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream exactly once to the Parquet files at :func:`result_location`.

    The number of state partitions is fixed when the query first starts.
    """
    writer = stream.writeStream.format("parquet").option(
        "path", result_location(output)
    )
    conf = {
        **LARGE_STATE_CONF,
        "spark.sql.shuffle.partitions": str(
            get_fixed_shuffle_partitions(stream.sparkSession)
        ),
    }
    return _start(stream, writer, output, interval, conf)


def result_location(output: str) -> str:
    """Return the path of the result table under a job's output directory."""
    return f"{output}/result"


def _start(
    stream: DataFrame,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    conf: dict[str, str],
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``1 minute``), or stops after the available data if None."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with configured(stream.sparkSession, conf):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
