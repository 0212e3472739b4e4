"""Streaming sinks that stay correct when a micro-batch is replayed.

After a failure Spark re-runs the last micro-batch with the same batch id.
Every sink here writes a batch to a location named by its batch id, replacing
what is there, so a replay rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter

from rillet.functions.text import json_text
from rillet.sources.archive import append_once

BATCH = "batch_id"


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def upsert_messages(df: DataFrame, keys: Sequence[str], path: str,
                    checkpoint: str) -> DataStreamWriter:
    """Publish each micro-batch's changed rows as JSON key/value messages.

    ``df`` is an updating result (a streaming aggregate in update mode).  Each
    batch's rows become ``key`` (JSON of ``keys``) and ``value`` (JSON of the
    row) records under ``path/batch_id=<n>``; the last value of a key wins and
    a null value would delete it (see ``read_upserts``).  Start the returned
    writer with ``.start()``.
    """
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(json_text(*keys).alias("key"), json_text(*batch.columns).alias("value"))
         .write.mode("overwrite").json(_batch_path(path, batch_id)))

    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def read_upserts(spark: SparkSession, path: str, value_schema: str) -> DataFrame:
    """Compact upsert messages into the table they describe: the last value of
    each key by batch id; keys whose last value is null are absent."""
    msgs = spark.read.schema(f"key string, value string, {BATCH} long").json(path)
    last = (msgs.groupBy("key")
            .agg(F.max_by("value", F.col(BATCH)).alias("value")))
    return (last.where(F.col("value").isNotNull())
            .select(F.from_json("value", value_schema).alias("v")).select("v.*"))


def branch_writer(df: DataFrame, branches: Mapping[str, Callable[[DataFrame], DataFrame]],
                  path: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """Write several outputs from one pass over each micro-batch.

    ``branches`` maps an output name to a function of the batch; its rows go
    to ``path/<name>/batch_id=<n>``.  Used for good rows beside a quarantine of
    bad ones, or one folder per route.  The batch is cached while the branches
    read it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, fn in branches.items():
                fn(batch).write.mode("overwrite").format(fmt).save(
                    _batch_path(f"{path.rstrip('/')}/{name}", batch_id))
        finally:
            batch.unpersist()

    return (df.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def merge_writer(df: DataFrame, keys: Sequence[str], order: str, table_path: str,
                 checkpoint: str, is_delete: Callable[[DataFrame], object] | None = None,
                 ) -> DataStreamWriter:
    """Merge a change stream into a keyed table, insert, update and delete.

    Each micro-batch keeps, per key, the change with the largest ``order``
    among the stored state and the batch.  A key whose winning change is a
    delete stays in the state as a tombstone, so an older change replayed
    later can never bring it back; ``read_merged`` hides tombstones.  Batch
    ``n`` writes state version ``n`` from the latest version below ``n``, so a
    replayed batch rewrites the same version: applying a batch twice changes
    nothing.  Older versions are kept for readers and time travel.
    """
    keys = list(keys)
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch
        if is_delete is not None:
            incoming = incoming.withColumn("_deleted", is_delete(batch))
        previous = latest_version_before(spark, root, batch_id)
        if previous is not None:
            incoming = previous.unionByName(incoming)
        payload = [c for c in incoming.columns if c not in keys]
        merged = (incoming.groupBy(*keys)
                  .agg(F.max_by(F.struct(*payload), F.col(order)).alias("_row"))
                  .select(*keys, "_row.*"))
        merged.write.mode("overwrite").parquet(f"{root}/version={batch_id}")

    return (df.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def archive_writer(df: DataFrame, table: str, key: str, day: str,
                   checkpoint: str) -> DataStreamWriter:
    """Append each micro-batch to the named ``table``, stored by ``day``; a row whose
    ``key`` is there already adds nothing, so a replayed batch doesn't either."""
    return (df.writeStream.outputMode("append")
            .foreachBatch(lambda batch, _: append_once(batch, table, key, day))
            .option("checkpointLocation", checkpoint))


def sum_merge_writer(df: DataFrame, keys: Sequence[str], value: str, table_path: str,
                     checkpoint: str) -> DataStreamWriter:
    """Add each micro-batch's ``value`` per key to a stored table of sums.

    Batch ``n`` writes version ``n`` from the latest version below ``n``, so a
    replayed batch rewrites the same version instead of adding twice.  Keys
    whose sum falls to zero or below are kept in the state and hidden by
    ``read_merged`` callers filtering on the value.
    """
    keys = list(keys)
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy(*keys).agg(F.sum(value).alias(value))
        previous = latest_version_before(spark, root, batch_id)
        if previous is not None:
            delta = previous.unionByName(delta)
        total = delta.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
        total.write.mode("overwrite").parquet(f"{root}/version={batch_id}")

    return (df.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version_before(spark: SparkSession, root: str, n: int) -> DataFrame | None:
    """The stored table of the latest version below ``n`` under ``root``
    (``root/version=<k>`` folders), or None when there is none."""
    t = _versions(spark, root)
    if t is None:
        return None
    latest = t.where(F.col("version") < n).agg(F.max("version"))
    return t.where(F.col("version") == latest.scalar()).drop("version")


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table at its latest version, tombstones removed."""
    t = spark.read.parquet(table_path.rstrip("/"))
    t = t.where(F.col("version") == t.agg(F.max("version")).scalar()).drop("version")
    if "_deleted" in t.columns:
        t = t.where(~F.col("_deleted")).drop("_deleted")
    return t
