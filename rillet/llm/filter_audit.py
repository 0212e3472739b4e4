"""How text filters share the work of removing documents.

A filter's effect depends on those applied before it.  For a set S of filters let
``v(S)`` be the documents that at least one of S removes.  The Hart-Mas-Colell
potential of this game is 0 for no filter and otherwise

    P(S) = (v(S) + the sum of P(S without i) over all i in S) / |S|

and the Shapley value of a filter, its average removal over all orders, is the
potential of all filters minus the potential without it.  What a filter removes as
a step of one order is a difference of two values of ``v``.  So documents are read
once and counted by the set of filters that they fail; everything else comes from
those few counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut
from rillet.sources.tables import read_table

#: What separates words.
SPACE = r"[\x20\x09-\x0D]+"


def audit(counts: DataFrame, part: str, failed: str, names: str,
          measures: Mapping[str, str]) -> DataFrame:
    """Effect of every filter at every step of every order, per part.

    ``counts`` has one or more rows for a ``part`` and a set of failed filters:
    ``failed`` is a number whose bit i is set where filter i, the i-th letter of
    ``names``, removes the row.  Column ``n`` counts documents; ``measures`` maps
    further columns that count some of them to the names under which their
    removals are returned.

    Returns ``part``, ``filter_order``, ``step`` and, counted in documents, ``kept``,
    ``removed``, ``redundant`` (failing this filter, removed before), ``unique_fails``
    (failing no other), the measures, and ``shapley``: the filter's removals summed
    over all orders.  All orders are listed, so use it for up to seven filters.  No
    part gives no rows."""
    k = len(names)
    total, every = factorial(k), (1 << k) - 1
    values = ["n", *measures]

    def removed_by(column: str) -> Column:
        """``v`` of every coalition, in the order of its number."""
        return F.expr(f"""transform(sequence(0, {every}), s -> aggregate(
            filter(kinds, k -> k.{failed} & s != 0), 0L, (sum, k) -> sum + k.{column}))""")

    games = (counts.groupBy(part, failed).agg(*(F.sum(c).alias(c) for c in values))
             .groupBy(part).agg(F.sum("n").alias("n"),
                                F.collect_list(F.struct(failed, *values)).alias("kinds"))
             .select(part, "n", *(removed_by(c).alias(f"v_{c}") for c in values)))
    # Coalitions without i have smaller numbers, so one pass fills the potentials;
    # multiplied by the number of orders they are whole numbers.
    potential = F.expr(f"""
        aggregate(sequence(1, {every}), array(0L), (p, s) -> concat(p, array((
            {total} * v_n[s] + aggregate(filter(sequence(0, {k - 1}), i -> getbit(s, i) = 1), 0L,
                                         (sum, i) -> sum + p[s - shiftleft(1, i)])
        ) div bit_count(s))))""")
    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    steps = (games.withColumn("potential", potential)
             .select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("step"))
             .withColumn("bit", F.expr(f"shiftleft(1, instr('{names}', substr(filter_order, step, 1)) - 1)"))
             .withColumn("before", F.expr(f"""aggregate(sequence(1, step), 0, (s, i) ->
                 s + shiftleft(1, instr('{names}', substr(filter_order, i, 1)) - 1)) - bit""")))

    def gain(column: str) -> Column:
        return F.expr(f"v_{column}[before + bit] - v_{column}[before]")

    return steps.select(
        part, "filter_order", "step", F.expr("n - v_n[before + bit]").alias("kept"),
        gain("n").alias("removed"), (F.expr("v_n[bit]") - gain("n")).alias("redundant"),
        F.expr(f"v_n[{every}] - v_n[{every} - bit]").alias("unique_fails"),
        *(gain(column).alias(name) for column, name in measures.items()),
        F.expr(f"potential[{every}] - potential[{every} - bit]").alias("shapley"))


def with_faults(docs: DataFrame, text: str) -> DataFrame:
    """Add ``failed``, a number whose bits tell which of four filters a text fails: under
    100 words (1), under 80 % different words (2), over 10 % capitals A-Z (4), a symbol
    of ``#$%&*|`` (8)."""
    # Sizes come from a step of their own, so that each text is split once.
    words = docs.withColumn("words", F.array_remove(F.split(text, SPACE), ""))
    n, different = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    faults = (n < 100, 100 * different < 80 * n, 100 * capitals > 10 * F.char_length(text),
              F.col(text).rlike("[#$%&*|]"))
    return words.withColumn("failed", sum((fault.cast("int") * (1 << i)
                                           for i, fault in enumerate(faults)), F.lit(0))).drop("words")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by language and failed filters.

    To the four of ``with_faults`` comes a fifth (16): another document with a
    smaller id has the same text.  Copies of a text differ only in that last filter, so
    the counts are those of all documents as if each were a copy, put right for
    the first of each text.  No group of copies ever meets in one task.

    A null text counts as empty and a null language as ''.  A document without id
    has no smaller one before it and is not before any other.  Documents without label
    are neither good nor toxic; where an id has several labels, any of them counts."""
    rows = with_faults(docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("body")), "body").withColumn(
        "body", F.unhex(F.sha2("body", 256)))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = (rows.join(marks, "id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")}))
    kinds = ["part", "failed", "good", "toxic"]
    # Rows that share id and text come first together.
    same = rows.groupBy("body", "id", *kinds).agg(F.count("*").alias("n"))
    same = cut(same.groupBy("body", "id").agg(F.collect_list(F.struct(*kinds, "n")).alias("rows")))
    firsts = (same.where("id is not null").groupBy("body")
              .agg(F.min(F.struct("id", "rows")).alias("first"))
              .select(F.explode("first.rows").alias("row")))
    lone = same.where("id is null").select(F.explode("rows").alias("row"))
    originals = (firsts.union(lone).select("row.*").groupBy(*kinds)
                 .agg(F.sum("n").alias("n")))
    copies = same.select(F.explode("rows").alias("row")).select("row.*").groupBy(*kinds).agg(
        F.sum("n").alias("n"))
    counts = (copies.withColumn("failed", F.col("failed") + 16)
              .union(originals)
              .union(originals.withColumns({"failed": F.col("failed") + 16, "n": -F.col("n")})))
    return counts.select("part", "failed", "n", (F.col("n") * F.col("good")).alias("good"),
                         (F.col("n") * F.col("toxic")).alias("toxic"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps and Shapley values of five filters over all documents, per language."""
    counts = failure_counts(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "labels"))
    return audit(counts, "part", "failed", "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
