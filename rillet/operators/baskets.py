"""Items that occur together in the same baskets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ranking import top_n

#: Items are dealt over so many groups by hash, and a group is cut into blocks of so many items.
GROUPS, BLOCK = 24, 1024
#: Tasks that count; their work is far larger than the lists they read.
TASKS = 96
#: Pairs that are counted at once.
PAIRS = 1_000_000


def count_pairs(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add one to ``counts[a, b]`` for every ``a`` and ``b`` in the same row of the two lists."""
    a, b = (side.flatten().to_numpy() for side in (left, right))
    a_sizes, b_sizes = (side.value_lengths().to_numpy().astype(np.int64) for side in (left, right))
    b_starts = np.cumsum(b_sizes) - b_sizes
    # Each item on the left meets the whole list on the right.
    sizes, starts = np.repeat(b_sizes, a_sizes), np.repeat(b_starts, a_sizes)
    part = np.cumsum(sizes) // PAIRS
    for items in np.split(np.arange(len(a)), np.flatnonzero(np.diff(part)) + 1):
        n = sizes[items]
        at = np.arange(n.sum()) + np.repeat(starts[items] - np.cumsum(n) + n, n)
        np.add.at(counts.reshape(-1), np.repeat(a[items].astype(np.int64) * counts.shape[1], n) + b[at], 1)


def most_frequent(row: np.ndarray, column: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Which entries are the ``most`` largest counts of their row; of equal ones the first columns."""
    order = np.lexsort((column, -counts, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < most]


def numbered(items: DataFrame, item: str) -> DataFrame:
    """``(item, _block, _at)``: a place in a block for each item, in the order of the items."""
    number = F.row_number().over(Window.partitionBy("_group").orderBy(item)) - 1
    return (items.select(item).distinct().withColumn("_group", F.pmod(F.xxhash64(item), F.lit(GROUPS)))
            .withColumn("_number", number)
            .select(item, (F.col("_group") + GROUPS * F.floor(F.col("_number") / BLOCK)).alias("_block"),
                    (F.col("_number") % BLOCK).alias("_at")))


def paired_lists(items: DataFrame, names: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    """One row per basket and two of its blocks, with the places it holds in each."""
    lists = items.join(names, item).groupBy(*basket, "_block").agg(F.collect_list("_at").alias("_list"))
    others = lists.withColumnsRenamed({"_block": "_other_block", "_list": "_other_list"})
    return (lists.join(others, [*basket]).where("_block <= _other_block")
            .select("_block", "_other_block", "_list", "_other_list"))


def bought_with(items: DataFrame, basket: Sequence[str], item: str, most: int) -> DataFrame:
    """For each item the ``most`` others that the most baskets hold as well.

    ``items`` has one row per basket and item.  Returns ``item``, ``rank``, ``other_<item>``
    and ``baskets``; of equal counts the smaller item comes first.

    A basket of n items has n * n / 2 pairs, too many to be rows.  So items are numbered in
    blocks, a basket is one list of numbers per block, and the lists meet in a join.  All baskets
    with items of the same two blocks are counted in one table of fixed size, whose largest
    counts are all that moves on."""
    names = numbered(items, item)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, counts = None, np.zeros((BLOCK, BLOCK), np.int64)

        def found() -> Iterator[pa.RecordBatch]:
            if blocks is None:
                return
            if blocks[0] == blocks[1]:
                np.fill_diagonal(counts, 0)
            at = np.flatnonzero(counts)
            n, sides = counts.reshape(-1)[at], np.divmod(at, BLOCK)
            for i in {0, int(blocks[0] != blocks[1])}:
                best = most_frequent(sides[i], sides[1 - i], n, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), blocks[i])), pa.array(sides[i][best]),
                     pa.array(np.full(len(best), blocks[1 - i])), pa.array(sides[1 - i][best]),
                     pa.array(n[best])], ["_block", "_at", "_other_block", "_other_at", "baskets"])

        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
            for first, last in zip(starts, [*starts[1:], len(a)]):
                if blocks != (a[first], b[first]):
                    yield from found()
                    blocks = a[first], b[first]
                    counts[:] = 0
                count_pairs(counts, *(batch.column(i).slice(first, last - first) for i in (2, 3)))
        yield from found()

    pairs = (paired_lists(items, names, basket, item)
             .repartition(TASKS, "_block", "_other_block").sortWithinPartitions("_block", "_other_block")
             .mapInArrow(run, "_block long, _at long, _other_block long, _other_at long, baskets long"))
    other = f"other_{item}"
    named = pairs.join(names, ["_block", "_at"]).join(
        names.toDF(other, "_other_block", "_other_at"), ["_other_block", "_other_at"])
    return top_n(named.select(item, other, "baskets"), [item], [F.desc("baskets"), F.asc(other)], most,
                 "rank").select(item, "rank", other, "baskets")
