"""Shared parts of the corpus operators: lineage cuts, packed bit votes,
links inside buckets, connected groups and a fixed-size id filter."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tells for pairs of row numbers whether the rows may be alike.
Near = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]

#: Rows of one bucket that are compared in one piece; larger buckets are split.
CELL_ROWS = 4096
#: Edges held in memory before they are reduced to a forest.
HELD_EDGES = 1_000_000
#: Bits of the id filter; its size does not depend on the data.
FILTER_BITS = 1 << 23


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors see.

    It is the one ``spark.checkpoint.dir`` names; only where that is unset is
    a temporary one made."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4()}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made at a ``new_path``."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so a lost executor
    costs no recomputation and later steps start from files."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark removes the shuffle files of each query when it is done.

    Otherwise they stay until the driver happens to collect garbage, and the many small
    steps of an iteration fill the disks.  For steps whose result is kept elsewhere."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """As ``cut``, for large tables: compressed by column at a ``new_path``, which the caller
    discards once nothing reads it."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)`` with the text as UTF-8 bytes, a null text as empty."""
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose binary ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32)
                        [batch.column(column).offset:][:batch.num_rows + 1].astype(np.int64))
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit word per group of consecutive ``hashes``; a bit is set where
    more than half of the group's hashes have it, an empty group gives 0.

    Eight bits are counted at a time in the byte lanes of 64-bit sums, which
    hold at most 255 hashes each."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    size = counts[full]
    parts = -(-size // 255)
    first_part = np.cumsum(parts) - parts
    starts = (np.repeat(np.cumsum(size) - size, parts)
              + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts)))
    words = np.zeros(len(full), np.uint64)
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_part)
        for lane in range(8):
            words |= (2 * ones[:, lane] > size).astype(np.uint64) << np.uint64(8 * lane + bit)
    out[full] = words
    return out


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and edges ``a[i]``-``b[i]``, the smallest node each reaches."""
    root = np.arange(n)
    while True:
        left, right = root[a], root[b]
        live = left != right
        if not live.any():
            return root
        a, b, left, right = a[live], b[live], left[live], right[live]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jump := root[root], root):
            root = jump


def whole_groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``column`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(column)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def bucket_links(keyed: DataFrame, distance: int, payload: str | None = None,
                 same: Callable[[object, object], bool] | None = None,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link rows that share a bucket and differ in at most ``distance`` bits.

    ``keyed`` has ``key`` (bucket), ``bits`` (64-bit word), ``node`` (any
    orderable id) and, with ``same``, a ``payload`` column that ``same`` must
    accept for both rows.  A bucket of more than ``cell_rows`` rows is dealt
    over several cells so that every pair still meets in one of them.  Returns
    ``(a, b)``: for each cell a forest with the connectivity of all its links,
    so a group of n rows gives fewer than n edges.
    """
    sizes = cut(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    keyed, _ = split_by_ids(keyed, "key", sizes.select("key"))
    shares = F.ceil(F.col("n") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), shares)
    rows = (keyed.join(sizes, "key")
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), shares - 1)))
            .withColumn("cell", F.xxhash64("key", F.least("own", "other"),
                                           F.greatest("own", "other"))))
    columns = ["cell", "bits", "node", *([payload] if payload else [])]
    node_type = keyed.schema["node"].dataType

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 0):
            cell = table.column(0).to_numpy()
            bits = table.column(1).to_numpy().view(np.uint64)
            held = table.column(3).to_pylist() if payload else None
            n = len(cell)
            root = np.arange(n)
            at, step, found = np.arange(n), 0, []

            def reduce() -> np.ndarray:
                a = np.concatenate([x for x, _ in found] + [np.arange(n)])
                b = np.concatenate([x for _, x in found] + [root])
                found.clear()
                return forest(n, a, b)

            while len(at):
                step += 1
                at = at[at + step < n]
                at = at[cell[at] == cell[at + step]]
                a = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
                if same is not None and len(a):
                    a = a[root[a] != root[a + step]]
                    a = a[np.fromiter((same(held[i], held[i + step]) for i in a), bool, len(a))]
                    if len(a):
                        found.append((a, a + step))
                        root = reduce()
                elif len(a):
                    found.append((a, a + step))
                    if sum(len(x) for x, _ in found) > HELD_EDGES:
                        root = reduce()
            root = reduce() if found else root
            moved = np.flatnonzero(root != np.arange(n))
            nodes = table.column(2).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(moved)), nodes.take(pa.array(root[moved]))], ["a", "b"])

    kind = node_type.simpleString()
    return (rows.select(*columns).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, f"a {kind}, b {kind}"))


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``: the smallest
    node of its connected group.

    Alternates the two star contractions: hang every larger neighbour, then
    every smaller one, under the smallest node seen.  Each round is joins and
    map-side combined minima over edges; the tables never leave the cluster.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    edges, before = cut(edges), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        edges = cut(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _filter_word(column: str, bits: int) -> tuple:
    at = F.pmod(F.xxhash64(column), F.lit(bits))
    return (at / 64).cast("int"), (at % 64).cast("int")


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame,
                 bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose id may be in ``ids`` and those whose id
    is surely not, so that only the first need to move for a join.

    ``ids`` has one column.  The filter is a bit map of fixed size (``bits``),
    broadcast whatever the size of ``ids``; when it fills up, more rows count
    as possible and the following join stays exact."""
    (name,) = ids.columns
    word, bit = _filter_word(name, bits)
    found = cut(ids.select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit"))
                .select("_word", F.expr("shiftleft(_one, _bit)").alias("_set"))
                .groupBy("_word").agg(F.bit_or("_set").alias("_set")))
    # Longer than any name in the table, so no column of its own is overwritten.
    at, place, may = (max(["", *rows.columns], key=len) + end for end in ("_at", "_bit", "_may"))
    word, bit = _filter_word(id_col, bits)
    found = found.toDF(may + "_word", may + "_set")
    marked = (rows.withColumn(at, word).withColumn(place, bit)
              .join(F.broadcast(found), F.col(f"`{at}`") == F.col(f"`{may}_word`"), "left")
              .withColumn(may, F.expr(f"coalesce(shiftrightunsigned(`{may}_set`, `{place}`) & 1L, 0L) = 1")))
    return (marked.where(f"`{may}`").select(*rows.columns),
            marked.where(f"not `{may}`").select(*rows.columns))


def without_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows whose id is not in the one column of ``ids``; only rows that the
    filter can't clear are shuffled."""
    ids = cut(ids.distinct())
    maybe, clear = split_by_ids(rows, id_col, ids)
    return clear.union(maybe.join(ids.toDF("_gone"), F.col(id_col) == F.col("_gone"), "left_anti"))


def dealt(lists: DataFrame, whole: bool, cell_rows: int) -> DataFrame:
    """Cells of at most about ``cell_rows`` rows from lists that hold several groups.

    With ``whole`` a longer list is dealt so that any two of its rows share a cell."""
    sizes = lists.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"),
                                     F.max("group").alias("high"))
    sizes = sizes.where("low <> high").select("key", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts"))
    rows = lists.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
    if not whole:
        return rows.select("*", F.xxhash64("key", "own").alias("cell")).withColumn("own", F.lit(-1))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select("*", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                       .alias("cell")).withColumn(
        "own", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))


def candidates(cells: DataFrame, columns: list[str], share: int, near: Near, few: bool) -> DataFrame:
    """``(x, y)``: pairs of one cell, of different groups, whose sizes differ by no more than
    ``share`` hundredths allow and that pass ``near``.

    With ``few``, only the next such partner of each row on either side, by size."""
    kind = cells.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 0):
            cell, own, group, size = (table.column(i).to_numpy() for i in range(4))
            data = {c: table.column(c).to_numpy() for c in ["size", *columns]}
            at, step, found = np.arange(len(cell)), 0, []
            no_next, no_last = np.ones(len(cell), bool), np.ones(len(cell), bool)
            while len(at):
                step += 1
                at = at[at + step < len(cell)]
                at = at[(cell[at] == cell[at + step]) & (100 * size[at] >= share * size[at + step])]
                a = at[no_next[at] | no_last[at + step]]
                # ``own`` tells the two parts of a split list apart, -1 is one part.
                a = a[(group[a] != group[a + step]) & ((own[a] < 0) | (own[a] != own[a + step]))]
                a = a[near(data, a, a + step)]
                found.append((a, a + step))
                if few:
                    no_next[a] = no_last[a + step] = False
            nodes = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(np.concatenate(side))) for side in zip(*found)], ["x", "y"])

    pairs = (cells.select("cell", "own", "group", "size", "node", *columns).repartition("cell")
             .sortWithinPartitions("cell", "size", "node").mapInArrow(run, f"x {kind}, y {kind}"))
    return pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()


def groups_in_lists(lists: DataFrame, columns: list[str], share: int, near: Near,
                    prepare: Callable[[DataFrame], Callable[[DataFrame], DataFrame]],
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(node, root)`` for rows that are alike to another, directly or through others.

    ``lists`` has a ``key`` that alike rows share at least once, ``node``, ``size`` and the
    number ``columns`` that ``near(data, a, b)`` tests for the row numbers ``a`` and ``b``.
    ``prepare`` gets the nodes that have any such partner and returns the real comparison,
    a function from pairs ``(x, y)`` to the alike ones as ``(a, b)``.

    Each row first gets one partner before it and one after it in each list, the groups
    found are merged, and only then all pairs that are left are compared, each once."""
    with brief_shuffles(lists.sparkSession):
        every, kept = (new_path(lists.sparkSession, "lists") for _ in range(2))
        lists = stored(lists, every)
        alone = lists.withColumn("group", F.xxhash64("node"))
        pairs = cut(candidates(dealt(alone, True, cell_rows), columns, share, near, True))
        paired = cut(pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct())
        # A row without a partner now has none later.
        lists = stored(lists.join(paired, "node"), kept)
        discard(lists.sparkSession, every)
        compare = prepare(paired)
        longest = lists.groupBy("key").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 1
        links, tested = cut(compare(pairs)), pairs
        for last in [False] * int(math.log(longest, cell_rows)) + [True]:
            rows = lists.join(connected(links), "node", "left").withColumn(
                "group", F.xxhash64(F.coalesce("root", "node"))).drop("root")
            if not last:
                row = F.struct("size", "node", *columns)
                rows = rows.groupBy("key", "group").agg(F.array_distinct(F.array(F.min(row), F.max(row)))
                                                        .alias("ends"))
                rows = rows.select("key", "group", F.explode("ends").alias("end")).select(
                    "key", "group", "end.*")
            pairs = cut(candidates(dealt(rows, last, cell_rows), columns, share, near, not last)
                        .join(tested, ["x", "y"], "left_anti"))
            links, tested = links.union(cut(compare(pairs))), tested.union(pairs)
        discard(lists.sparkSession, kept)
        return connected(links)
