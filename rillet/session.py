"""Session settings the operators rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour, minute and day buckets of event time are defined in UTC; with any
    other session zone ``date_trunc`` and ``window`` would cut elsewhere.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Small tasks after each shuffle, and enough partitions to cut large tables that far.
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
              "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}


def use_small_tasks(spark: SparkSession) -> None:
    """Let the number of tasks after a shuffle grow with the table, not their size.

    Narrow event rows shrink to a few bytes in a shuffle and take fifty times that in the
    sorts and hash tables behind it, so Spark's default task size needs gigabytes of
    memory for them.  Settings that the session already has stay."""
    for name, value in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a cluster names a shared location there.  Raises when neither is set, so a
    job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running stateful jobs")
    return root.rstrip("/")
