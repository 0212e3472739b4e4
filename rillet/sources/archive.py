"""A table that grows by appends and holds every row once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_once(batch: DataFrame, table: str, key: str, day: str) -> None:
    """Append to the named ``table``, stored by ``day``, the rows whose ``key`` it lacks.

    Rows with equal ``key`` are copies of each other.  What is in the table is the only
    record of what was appended, so a batch that comes again, whole or after a stop
    halfway, adds just its missing rows, and written rows never change.  One writer at
    a time may append.

    Only the days of the batch are looked up, and in them only files whose keys overlap
    those of the batch: with keys that grow over time, the cost of an append does not
    grow with the table.  A row without ``key`` or ``day`` can't be told from its copies
    and is refused.
    """
    spark = batch.sparkSession
    span = batch.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.collect_set(day).alias("days"),
                     F.count_if(F.col(key).isNull() | F.col(day).isNull()).alias("bad")).first()
    if span.bad:
        raise ValueError(f"{span.bad} rows without {key} or {day}")
    rows = batch.dropDuplicates([day, key])
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
        known = spark.table(table).where(F.col(day).isin(span.days)
                                         & F.col(key).between(span.low, span.high))
        rows = rows.join(known.select(day, key), [day, key], "left_anti")
    # Evenly sized files, also where one day holds most of the rows.
    (rows.select(*batch.columns).hint("rebalance", day)
     .write.mode("append").format("parquet").partitionBy(day).saveAsTable(table))
