"""Message topics: a broker, or a landing folder of topic records.

A landing folder holds Parquet files of topic records in the broker layout
(partition, offset, timestamp, key, value); new files are new messages. It
is what a topic archiver writes and what a file source streams from with
exactly-once bookkeeping. The Kafka readers and writers need the Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.messages import rejection_reason
from revsense.operators.messages import ACCEPTED, REJECTED
from revsense.schemas import BROKER_RECORD


def read_message_folder(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic records of a landing folder, oldest files first.

    ``file_glob`` picks files by name (for example one table's file in a
    folder of tables).
    """
    reader = spark.readStream.schema(BROKER_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_outcome(spark: SparkSession, folder: str, accepted: bool = True) -> DataFrame:
    """What a stream job wrote for its accepted messages, or its rejected ones with reason and raw value."""
    rows = spark.read.parquet(folder)
    if accepted:
        return rows.filter(F.col("outcome") == ACCEPTED).drop("outcome", "reason", "raw_value")
    return rows.filter(F.col("outcome") == REJECTED).select("partition", "offset", "reason", F.col("raw_value").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; returns the broker layout."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select("partition", "offset", "timestamp", "key", "value"))


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Append the ``value`` column of a stream to a Kafka topic."""
    return (messages.select(F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append"))


def as_topic_records(values: DataFrame, timestamp=None) -> DataFrame:
    """Give message values the broker layout for a landing folder.

    Partition is the writing task's partition and offset the row's place in
    it, as a producer writing one partition per task would assign them.
    """
    ts = timestamp if timestamp is not None else F.current_timestamp()
    tagged = values.withColumn("_row", F.monotonically_increasing_id())
    return tagged.select(
        F.spark_partition_id().alias("partition"),
        F.expr("_row & 8589934591").alias("offset"),
        ts.alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))


def publish(values: DataFrame, topic_dir: str) -> None:
    """Append message values to a landing folder.

    Offsets continue after the highest one stored for their partition, so no
    two messages of the folder share a position. Publish to a folder from one
    job at a time.
    """
    spark = values.sparkSession
    # An empty append creates the folder on first use.
    spark.createDataFrame([], BROKER_RECORD).write.mode("append").parquet(topic_dir)
    stored = (spark.read.schema(BROKER_RECORD).parquet(topic_dir)
              .groupBy("partition").agg((F.max("offset") + 1).alias("next")))
    (as_topic_records(values).join(F.broadcast(stored), "partition", "left")
     .withColumn("offset", F.col("offset") + F.coalesce("next", F.lit(0)))
     .select(*BROKER_RECORD.fieldNames()).write.mode("append").parquet(topic_dir))


def publish_lines(spark: SparkSession, path: str, topic_dir: str,
                  quarantine_dir: str | None = None) -> None:
    """Publish a JSON Lines review file to a topic folder, one message per line.

    Each line that is one strict JSON object is sent unchanged (all fields
    kept); blank lines and lines that are not JSON objects are skipped, or
    written with their reason to ``quarantine_dir`` when given. The file is
    read in parallel splits; nothing passes through the driver.
    """
    lines = spark.read.text(path).select(F.col("value").cast("binary").alias("value"))
    checked = lines.withColumn("reason", rejection_reason(F.col("value")))
    good = checked.filter(F.col("reason").isNull()).select("value")
    publish(good, topic_dir)
    if quarantine_dir:
        checked.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)
