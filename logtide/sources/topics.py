"""Topics of keyed messages, backed by Kafka or a folder.

Both backends accept binary ``msg_key`` and ``msg_value`` columns. Reads return these along with ``msg_partition``,
``msg_offset`` and ``received_at``, starting from the earliest message.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtide.folders import create_folder, exists, list_names
from logtide.session import session_options

DEFAULT_PARTITIONS = 3

# Maximum number of partition files a task writes concurrently. They share the memory budget of one row group.
MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 128 * 2**20

_FOLDER_SCHEMA = "msg_offset bigint, msg_key binary, msg_value binary, received_at timestamp, msg_partition int"
_STREAM_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per topic partition.

    A key always maps to the same partition. Each task writes its own files into the subfolders, so publishing
    needs no shuffle and a hot key stays distributed across tasks. Published messages have no offsets.

    A folder must be written either by batch publishing or by a single stream: once a stream has written to it,
    Spark reads only the files listed in that stream's metadata log.
    """

    folder: str
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        if exists(messages.sparkSession, f"{self.folder}/{_STREAM_METADATA_DIR}"):
            raise ValueError(
                f"{self.folder} is fed by a stream, which would hide these messages"
            )
        open_files = min(self.partitions, MAX_OPEN_FILES)
        writer = self._records(messages).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // open_files
        )
        # Spark buffers and sorts a task's messages by partition unless its open file count stays below this limit.
        with session_options(
            messages.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(open_files + 1)},
        ):
            writer.mode("append").partitionBy("msg_partition").parquet(self.folder)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        names = list_names(messages.sparkSession, self.folder)
        if names and _STREAM_METADATA_DIR not in names:
            raise ValueError(
                f"{self.folder} holds batch-published messages, which a stream would hide"
            )
        writer = self._records(messages).writeStream.format("parquet")
        return writer.partitionBy("msg_partition").option("path", self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_FOLDER_SCHEMA).parquet(self.folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        create_folder(spark, self.folder)
        return (
            spark.readStream.schema(_FOLDER_SCHEMA)
            .options(**self.options)
            .parquet(self.folder)
        )

    def _records(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("received_at"),
            F.pmod(F.hash("msg_key"), self.partitions).alias("msg_partition"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, partitioned by key. Requires the ``spark-sql-kafka`` package on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(
    uri: str,
    partitions: int = DEFAULT_PARTITIONS,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other ``uri``."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri, partitions, options or {})
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaTopic(servers, name, options or {})


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
        F.col("partition").alias("msg_partition"),
    )
