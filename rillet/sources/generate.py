"""Synthetic tables and streams with reproducible values.

Each field is a pure function of the row index, the seed and the field name
(``xxhash64``), so a batch table and a replayed stream with the same seed hold
the same rows, whatever the partitioning.  Batches come from ``spark.range``,
streams from the ``rate-micro-batch`` source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"


@dataclass(frozen=True)
class Field:
    """One generated column.

    ``kind`` is ``int`` (uniform in ``[low, high]``), ``string`` (``length``
    characters), ``choice`` (one of ``values``), ``strings`` (an array of 0 to
    ``length`` strings of ``width`` characters) or ``index`` (``fn`` of the row
    index column).
    """

    kind: str
    low: int = 0
    high: int = 0
    length: int = 0
    width: int = 4
    values: Sequence[object] = field(default_factory=tuple)
    fn: Callable[[Column], Column] | None = None


def _draw(idx: Column, seed: int, name: str, n: int, salt: int = 0) -> Column:
    h = F.xxhash64(idx, F.lit(seed), F.lit(name), F.lit(salt))
    return F.pmod(h, F.lit(n))


def _text(idx: Column, seed: int, name: str, length: int, salt: int = 0) -> Column:
    chars = [F.substring(F.lit(_ALPHABET), (_draw(idx, seed, name, len(_ALPHABET),
                                                  salt * 1000 + i) + 1).cast("int"), 1)
             for i in range(length)]
    return F.concat(*chars) if chars else F.lit("")


def _column(idx: Column, seed: int, name: str, spec: Field) -> Column:
    if spec.kind == "int":
        return (F.lit(spec.low) + _draw(idx, seed, name, spec.high - spec.low + 1)).cast("long")
    if spec.kind == "string":
        return _text(idx, seed, name, spec.length)
    if spec.kind == "choice":
        options = F.array(*[F.lit(v) for v in spec.values])
        return F.element_at(options, (_draw(idx, seed, name, len(spec.values)) + 1).cast("int"))
    if spec.kind == "strings":
        size = _draw(idx, seed, name, spec.length + 1)
        items = F.array(*[_text(idx, seed, name, spec.width, salt=i + 1)
                          for i in range(spec.length)])
        return F.slice(items, F.lit(1), size.cast("int"))
    if spec.kind == "index":
        return spec.fn(idx)
    raise ValueError(f"unknown field kind {spec.kind!r}")


def generate_table(spark: SparkSession, fields: Mapping[str, Field], rows: int,
                   seed: int = 0, partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` rows with an ``id`` column and the given fields."""
    idx = spark.range(0, rows, numPartitions=partitions)
    return idx.select("id", *[_column(F.col("id"), seed, n, s).alias(n) for n, s in fields.items()])


def generate_stream(spark: SparkSession, fields: Mapping[str, Field], rows_per_batch: int,
                    seed: int = 0) -> DataFrame:
    """An endless stream with the same rows as ``generate_table`` for the same
    seed: ``rows_per_batch`` rows per micro-batch, plus the source's
    ``timestamp`` as ``row_time``."""
    src = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", rows_per_batch).load())
    return src.select(F.col("value").alias("id"), F.col("timestamp").alias("row_time"),
                      *[_column(F.col("value"), seed, n, s).alias(n) for n, s in fields.items()])
