"""The message queue: subscribing to records and publishing digests.

Kafka is the production transport. Its records carry ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``,
the same declared schema the offline record tables use, so every job runs
unchanged against either. Connection settings always come from the caller;
input and output topics are separate settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.schemas import WIRE_RECORDS
from tidings.sources.tables import stream_table

WIRE_COLUMNS = [field.name for field in WIRE_RECORDS.fields]


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "earliest", **kafka_options: str) -> DataFrame:
    """Streaming read of one Kafka topic; ``kafka_options`` pass through unchanged.

    Options may be given with or without the ``kafka.`` prefix for consumer
    properties; other reader options (``maxOffsetsPerTrigger`` and so on) go
    through as they are.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in kafka_options.items():
        reader = reader.option(key, value)
    return reader.load().select(*WIRE_COLUMNS)


def subscribe_files(spark: SparkSession, folder: str, table: str = "wire_records",
                    max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Offline stand-in for :func:`subscribe`: record files in a folder, same schema."""
    return stream_table(spark, folder, table, max_files_per_trigger, **options).select(*WIRE_COLUMNS)


def publish_stream(records: DataFrame, bootstrap_servers: str, topic: str,
                   checkpoint: str, **kafka_options: str):
    """Append a stream of ``value`` records to a Kafka topic under a checkpoint."""
    writer = (records.select("value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in kafka_options.items():
        writer = writer.option(key, value)
    return writer.start()


def publish_batch(records: DataFrame, bootstrap_servers: str, topic: str, **kafka_options: str) -> None:
    """Write a batch of ``value`` records, with their ``key`` if they have one, to a Kafka topic."""
    writer = (records.select(*[c for c in ("key", "value") if c in records.columns]).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for key, value in kafka_options.items():
        writer = writer.option(key, value)
    writer.save()


def published_batch(spark: SparkSession, bootstrap_servers: str, topic: str, **kafka_options: str) -> DataFrame:
    """What a Kafka topic holds now, as ``key`` and ``value``: the receipts of :func:`publish_batch`."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    for key, value in kafka_options.items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value")
