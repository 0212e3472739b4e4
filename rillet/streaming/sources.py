"""Streaming sources.

A stored topic or event table is a folder of Parquet files; read as a stream
it yields its files in order, ``max_files`` per micro-batch, with the schema
declared up front (streams never infer schemas).  A live broker is read with
Spark's Kafka source when its package is on the classpath; the message value
arrives as text in the same column layout the stored topic uses, so the same
decoders apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import use_utc


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files: int = 1) -> DataFrame:
    """Stream the Parquet files under ``path`` in file order, ``max_files`` per
    micro-batch, with the declared ``schema``."""
    use_utc(spark)
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(path))


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                starting: str = "earliest") -> DataFrame:
    """A Kafka topic as ``msg_partition, msg_offset, msg_time, msg_key,
    msg_value`` (value and key as UTF-8 text), from ``starting`` offsets.

    Consumer positions live in the query checkpoint, which replaces group
    offsets.  Needs the Spark Kafka connector on the classpath.
    """
    use_utc(spark)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .load())
    return raw.select(F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_time"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


def text_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Lines of the text files under ``path`` as a stream with ``line`` and an
    arrival time ``received_at`` (processing time of the micro-batch)."""
    use_utc(spark)
    return (spark.readStream.option("maxFilesPerTrigger", max_files).text(path)
            .select(F.col("value").alias("line"), F.current_timestamp().alias("received_at")))
