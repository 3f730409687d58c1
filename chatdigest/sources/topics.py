"""Message topics: Kafka, or a folder of Parquet files with Kafka's columns.

Every job that reads or writes a topic takes a ``Transport``.  The Kafka
transport uses Spark's Kafka source and sink (the connector must be on the
classpath).  The file transport stores each topic as a folder of Parquet files
with the columns a Kafka source produces (key, value, topic, partition,
offset, timestamp), so the same jobs run where no broker is available and so
exported topics can be replayed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare
from .tables import partition_values

# Offsets of one write start at batch_no * OFFSET_STRIDE, so offsets keep
# increasing within a partition across writes.
OFFSET_STRIDE = 1 << 33


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``kind`` is "files" (root folder) or "kafka"."""

    kind: str = "files"
    root: str = ""
    bootstrap_servers: str = ""
    options: dict = field(default_factory=dict)

    def topic_path(self, topic: str) -> str:
        """Folder (or single Parquet file) holding a file-transport topic."""
        return f"{self.root.rstrip('/')}/{topic}"


def file_transport(root: str) -> Transport:
    return Transport(kind="files", root=root)


def kafka_transport(bootstrap_servers: str, **options) -> Transport:
    return Transport(kind="kafka", bootstrap_servers=bootstrap_servers, options=options)


def kafka_read_options(transport: Transport, topic: str, start: str = "earliest") -> dict:
    """Options of Spark's Kafka source for one topic.

    ``startingOffsets`` (plural) is Spark's option name; a first run starts
    at ``start``, later runs of a stream resume from its checkpoint.
    """
    return {"kafka.bootstrap.servers": transport.bootstrap_servers, "subscribe": topic,
            "startingOffsets": start, **transport.options}


def kafka_write_options(transport: Transport, topic: str) -> dict:
    """Options of Spark's Kafka sink for one topic."""
    return {"kafka.bootstrap.servers": transport.bootstrap_servers, "topic": topic, **transport.options}


def read_topic(spark: SparkSession, transport: Transport, topic: str,
               start: str = "earliest", stream: bool = False) -> DataFrame:
    """Records of a topic, from the earliest offset unless told otherwise."""
    prepare(spark)
    if transport.kind == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").options(**kafka_read_options(transport, topic, start))
        return reader.load().select(*[f.name for f in schemas.TOPIC_RECORD.fields])
    path = transport.topic_path(topic)
    if stream:
        return spark.readStream.schema(schemas.TOPIC_RECORD).parquet(path)
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(path)


def next_batch(spark: SparkSession, transport: Transport, topic: str) -> int:
    """The first batch number that a topic kept in files has not used yet (0 for Kafka)."""
    if transport.kind == "kafka":
        return 0
    return 1 + max(map(int, partition_values(spark, transport.topic_path(topic), "batch")), default=-1)


def write_topic(records: DataFrame, transport: Transport, topic: str, batch_no: int = 0) -> None:
    """Publish (key, value) rows to a topic.

    Kafka: a batch write through the Kafka sink (at least once).  Files: every
    task writes the rows it has to a topic partition of its own, so nothing is
    shuffled and a busy channel is not gathered in one task; offsets count up
    within the partition.  Rewriting the same batch number replaces that batch
    instead of adding to it, which makes retried micro-batches idempotent.
    """
    if transport.kind == "kafka":
        (records.select("key", "value").write.format("kafka")
         .options(**kafka_write_options(transport, topic)).save())
        return
    task = F.spark_partition_id()
    row = F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)
    out = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        task.alias("partition"),
        (F.lit(batch_no * OFFSET_STRIDE).cast("long") + row).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("overwrite").parquet(f"{transport.topic_path(topic)}/batch={batch_no:012d}")
