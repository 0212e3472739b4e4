"""Loading the event tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (a local path or any Hadoop URI)."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
