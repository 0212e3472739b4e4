"""Changelogs as data.

An updating result (a key's value that changes over time) is expressed as
rows with ``_op`` in ``+I`` (insert), ``-U``/``+U`` (withdraw the old value,
then add the new) and ``-D`` (delete), numbered per key by ``_seq``.  Any
aggregate of such a stream must honour withdrawals: counts and sums add the
signed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scan import Previous, ordered_scan, position


def to_changelog(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                 bucket: Column, drop_copies: bool = False) -> DataFrame:
    """Successive values of each key, in ``order``, as a changelog.

    The key's first row gives ``+I``; each later row gives ``-U`` carrying the
    previous value and ``+U`` carrying the new one.  ``_seq`` numbers a key's
    changelog rows 1, 2, 3, ...  Output: keys, ``_seq``, ``_op``, values.
    """
    keys = list(keys)
    cur = F.struct(*[F.col(v) for v in values])
    s = ordered_scan(df, keys, [F.col(order)], bucket,
                     running=[position("_pos")], previous=[Previous("_prev", cur)],
                     drop_copies=drop_copies)

    def row(seq: Column, op: str, val: Column) -> Column:
        return F.struct(seq.cast("long").alias("_seq"), F.lit(op).alias("_op"),
                        val.alias("_val"))

    pos = F.col("_pos")
    rows = (F.when(pos == 1, F.array(row(F.lit(1), "+I", cur)))
            .otherwise(F.array(row(pos * 2 - 2, "-U", F.col("_prev")),
                               row(pos * 2 - 1, "+U", cur))))
    return (s.select(*keys, F.explode(rows).alias("_r"))
            .select(*keys, "_r._seq", "_r._op",
                    *[F.col("_r._val")[v].alias(v) for v in values]))


def op_sign(op: Column) -> Column:
    """+1 for ``+I``/``+U``, -1 for ``-U``/``-D``."""
    return F.when(op.isin("+I", "+U"), F.lit(1)).when(op.isin("-U", "-D"), F.lit(-1))


def aggregate_changelog(changes: DataFrame, keys: Sequence[str], name: str,
                        op_col: str = "_op") -> DataFrame:
    """Net row count per key of a changelog, keeping keys whose count is positive."""
    return (changes.groupBy(*keys)
            .agg(F.sum(op_sign(F.col(op_col))).cast("long").alias(name))
            .where(F.col(name) > 0))


def value_counts(changes: DataFrame, keys: Sequence[str], value: str,
                 op_col: str = "_op") -> DataFrame:
    """Keys, ``value`` and ``_n``, how many rows hold the value after all withdrawals."""
    return changes.groupBy(*keys, value).agg(
        F.sum(op_sign(F.col(op_col))).cast("long").alias("_n"))


def stats_of_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys, ``rows``, ``total``, ``mean``, ``least`` and ``greatest`` of counted values.

    Keys without rows are absent; the last four are null where all values are null."""
    n, v = F.col("_n"), F.col(value)
    held = F.sum(F.when(v.isNotNull(), n))
    return counts.where(n > 0).groupBy(*keys).agg(
        F.sum(n).alias("rows"), F.sum(v * n).alias("total"),
        (F.sum(v * n) / held).alias("mean"), F.min(v).alias("least"), F.max(v).alias("greatest"))


def changelog_stats(changes: DataFrame, keys: Sequence[str], value: str,
                    op_col: str = "_op") -> DataFrame:
    """Number, sum, mean, minimum and maximum of ``value`` per key of a changelog.

    A withdrawn minimum or maximum gives way to the runner-up, because rows are
    counted by value first.  That step also spreads a large key over tasks."""
    return stats_of_counts(value_counts(changes, keys, value, op_col), keys, value)


def version_changes(versions: DataFrame, version: str, keys: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """What changed from each version of a whole table to the next.

    ``versions`` holds all rows of every version, numbered by ``version`` with any gaps.
    Returns ``version``, keys, ``op`` and values: ``c`` for a new row, ``u`` with the new
    values where one differs (two nulls are equal), ``d`` with nulls for a row that is
    gone.  The first version is compared with an empty table.

    Each row goes to its own version and, as the old one, to the next; both meet in
    one shuffle by version and key, without a join."""
    following = versions.select(version).distinct().select(
        version, F.lead(version).over(Window.orderBy(version)).alias("_next"))
    row = F.struct(*values)
    sides = versions.join(F.broadcast(following), version).select(*keys, F.explode(F.array(
        F.struct(F.col(version).alias("at"), row.alias("new"), F.lit(None).cast(
            versions.select(row.alias("r")).schema["r"].dataType).alias("old")),
        F.struct(F.col("_next").alias("at"), F.lit(None).alias("new"), row.alias("old")))).alias("_s"))
    both = (sides.where("_s.at is not null").groupBy(F.col("_s.at").alias(version), *keys)
            .agg(F.max("_s.new").alias("_new"), F.max("_s.old").alias("_old")))
    op = (F.when(F.col("_old").isNull(), "c").when(F.col("_new").isNull(), "d")
          .when(~F.col("_new").eqNullSafe(F.col("_old")), "u"))
    return both.withColumn("op", op).where("op is not null").select(
        version, *keys, "op", *(F.col("_new")[v].alias(v) for v in values))
