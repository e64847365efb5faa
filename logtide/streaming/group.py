"""Lifecycle management for streaming queries that succeed or fail as a group."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtide.folders import list_names, read_text
from logtide.functions.times import EPOCH, timestamp_literal
from logtide.session import (
    SHUFFLE_PARTITIONS,
    is_local,
    session_options,
    filter_unset_options,
)
from logtide.sources.replay import stream_batches

log = logging.getLogger(__name__)

_CHANGELOG_CHECKPOINT_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Use RocksDB because Spark's default on-heap state store cannot hold billions of keys.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINT_CONF: "true",
    # Otherwise RocksDB preallocates 4 MB of disk per state partition, regardless of size, and again on every restart.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A query copies the session config on startup, so queries with different configs must not start concurrently.
_QUERY_START_LOCK = Lock()

BatchWriter = Callable[[DataFrame, str], None]


class StreamGroup:
    """A group of streaming queries, each with its own checkpoint under ``checkpoints``.

    Start queries inside a ``with`` block. On exit, the group waits for all of them to terminate; if one fails, it
    stops the others and raises. With ``catch_up``, queries terminate after processing the data available at startup;
    otherwise they trigger a micro-batch every ``interval_seconds``. ``counters`` accumulates their reported metrics.

    By default, each micro-batch checkpoints a state changelog, which must be replayed row by row on restart. With
    ``snapshots``, it checkpoints the new state files instead, which suits queries that restart often. Disabling
    ``count_state`` saves one lookup per row written, but Spark then reports the total number of state rows as 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoints: str,
        catch_up: bool = False,
        interval_seconds: int = 30,
        snapshots: bool = False,
        count_state: bool = True,
    ) -> None:
        self.spark = spark
        self.checkpoints = checkpoints
        self.catch_up = catch_up
        self.interval_seconds = interval_seconds
        self.snapshots = snapshots
        self.count_state = count_state
        self.queries: dict[str, StreamingQuery] = {}
        self.counters: Counter[str] = Counter()
        self._counted_batch: dict[str, int] = {}
        self._scan_options = ExitStack()

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            self._scan_options.close()
            self.stop()

    def start(
        self, name: str, writer: DataStreamWriter, output_mode: str = "append"
    ) -> None:
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = writer.outputMode(output_mode).trigger(**trigger)
        with _QUERY_START_LOCK, session_options(
            self.spark, self._query_options(output_mode)
        ):
            self.queries[name] = writer.start(
                checkpointLocation=f"{self.checkpoints}/{name}"
            )

    def for_each_batch(
        self, name: str, df: DataFrame, write_batch: BatchWriter
    ) -> None:
        """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and its label.

        The label is stable across replays of a micro-batch and unique across checkpoints.
        """

        def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"{query_id}-{batch_id}")

        self.start(name, df.writeStream.foreachBatch(write_with_label), "update")

    def append_by_day(self, name: str, df: DataFrame, folder: str) -> None:
        """Start a query that appends each row exactly once to a Parquet table partitioned by ``day``."""
        self.start(
            name,
            df.writeStream.format("parquet").partitionBy("day").option("path", folder),
        )

    def stage(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Materialize an expensive stream's backlog in ``folder`` and return it as a stream for multiple queries.

        Micro-batch and task sizes roughly match those of ``df``, but their boundaries are not preserved.
        """
        if not self.catch_up:
            raise ValueError("only a group that catches up can stage a stream")
        self.start(name, df.writeStream.format("parquet").option("path", folder))
        self.wait()
        num_files = len(self.spark.read.schema(df.schema).parquet(folder).inputFiles())
        files_per_batch = max(1, ceil(num_files / max(1, self._finished_batches(name))))
        # Each file holds a full task's output. The rows are narrow, so Spark would otherwise pack several files per task.
        num_tasks = max(files_per_batch, self.spark.sparkContext.defaultParallelism)
        self._scan_options.enter_context(
            session_options(
                self.spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
            )
        )
        return (
            self.spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder)
        )

    def saved_watermark(self, name: str) -> Column:
        """Return the checkpointed watermark that query ``name`` will resume with, or the epoch for a new query."""
        num_batches = self._finished_batches(name)
        if not num_batches:
            return timestamp_literal(EPOCH)
        commit = json.loads(
            read_text(
                self.spark, f"{self.checkpoints}/{name}/commits/{num_batches - 1}"
            ).splitlines()[-1]
        )
        return F.timestamp_millis(F.lit(commit["nextBatchWatermarkMs"]))

    def wait(self) -> None:
        while True:
            active_queries = [
                query for query in self.queries.values() if query.isActive
            ]
            for name, query in self.queries.items():
                if query not in active_queries:
                    query.awaitTermination()
                self._count_progress(name, query)
            if not active_queries:
                return
            active_queries[0].awaitTermination(1)

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _finished_batches(self, name: str) -> int:
        commits = list_names(self.spark, f"{self.checkpoints}/{name}/commits")
        return max(
            (int(batch_id) + 1 for batch_id in commits if batch_id.isdigit()), default=0
        )

    def _query_options(self, output_mode: str) -> dict[str, str]:
        defaults = dict(STATE_STORE_OPTIONS)
        if self.snapshots:
            defaults[_CHANGELOG_CHECKPOINT_CONF] = "false"
        if not self.count_state:
            defaults[_TRACK_STATE_ROWS_CONF] = "false"
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
            defaults[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return {
            **filter_unset_options(self.spark, defaults),
            # To support chained stateful operators, Spark drops late events using the previous micro-batch's
            # watermark. These queries have only one stateful operator, so windows can close exactly as configured.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            # No-data micro-batches emit newly closed windows in append mode, but never update a row.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ).lower(),
        }

    def _count_progress(self, name: str, query: StreamingQuery) -> None:
        last_counted_id = self._counted_batch.get(name, -1)
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= last_counted_id:
            return
        for progress in query.recentProgress:
            if (
                progress.batchId <= last_counted_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            metrics = {
                key: count
                for row in progress.observedMetrics.values()
                for key, count in row.asDict().items()
            }
            if num_dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                metrics["late_updates_dropped"] = num_dropped
            log.info(
                "%s, micro-batch %d: %d rows read %s",
                name,
                progress.batchId,
                progress.numInputRows,
                metrics,
            )
            self.counters.update(metrics)
            self._counted_batch[name] = progress.batchId


JobStarter = Callable[[StreamGroup, DataFrame], None]


def replay(
    batches: Iterable[DataFrame], folder: str, start_job: JobStarter
) -> Counter[str]:
    """Run a streaming job over ``batches``, one micro-batch each, restarting from its checkpoints between batches."""
    counters: Counter[str] = Counter()
    for stream in stream_batches(batches, f"{folder}/inbox"):
        with StreamGroup(
            stream.sparkSession, f"{folder}/checkpoints", catch_up=True, snapshots=True
        ) as group:
            start_job(group, stream)
        counters.update(group.counters)
    return counters
