"""Groups of documents whose sets of word n-grams are nearly the same.

Two sets are alike if they share most of their n-grams (Jaccard similarity).  Put the
n-grams of every set in one order, rare ones first.  Alike sets then have an n-gram
in common among their first few, so they meet if each set is listed under those
alone.  Most lists hold one set.  In the others four cheap tests come before the
real comparison:

* length: the sizes may differ by a tenth only;
* position: enough n-grams must be left from the common one on;
* suffix: the n-grams are dealt over ranges, and each range in which one set has an
  odd number and the other an even one costs the pair a common n-gram;
* group: sets already connected through others need no comparison.

The last test matters where thousands of documents are near copies of each other.  So
each set first gets one partner before it and one after it in each list, the groups found
are merged, and only then all that is left is compared.  Equal sets count as one from
the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import (CELL_ROWS, Near, brief_shuffles, cut, discard, groups_in_lists, new_path,
                               slices, split_by_ids, texts)
from rillet.sources.tables import read_table

#: Words of an n-gram, and least similarity in hundredths.
WIDTH, SIMILARITY = 3, 90
#: Counters of the n-gram frequencies, and how many travel in one row.  N-grams share
#: counters, which blurs the order of the rarer ones but never loses a pair.
COUNTERS, BLOCK = 1 << 24, 1 << 18
#: 64-bit words that hold the odd-or-even marks of the ranges.
MARKS = 2
#: Leaves the leading bits of a hash, which tell its range.
RANGE_SHIFT = np.uint64(64 - (64 * MARKS - 1).bit_length())
#: Word hashes kept in memory.
HELD_WORDS = 200_000
SLICE_BYTES = 4_000_000
#: A key that more than this share of all rows has is joined by broadcast, so that
#: at most a thousand keys are.
HOT_SHARE = 0.001


class WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def gram_set(words: list[bytes], width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the different n-grams; fewer words are one n-gram."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    grams = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(words) - span + 1 + i])
    return np.unique(grams)


def gram_sets(batches: Iterator[pa.RecordBatch],
              width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and n-gram sets of ``(id, text)`` batches; letters A-Z count as small ones."""
    hashes = WordHashes()
    for part in slices(batches, 1, SLICE_BYTES):
        yield part.column(0), [gram_set(text.lower().split(), width, hashes)
                               for text in part.column(1).to_pylist()]


def names(sets: list[np.ndarray]) -> pa.StructArray:
    """A 128-bit name for each set; equal sets have equal names."""
    sizes = np.array([len(s) for s in sets], np.int64)
    grams, filled = np.concatenate([np.zeros(0, np.uint64), *sets]), sizes > 0
    halves = []
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
        half = np.zeros(len(sets), np.uint64)
        if len(grams):
            half[filled] = np.add.reduceat(mix(grams * np.uint64(factor)),
                                           (np.cumsum(sizes) - sizes)[filled])
        halves.append(pa.array(half.view(np.int64)))
    return pa.StructArray.from_arrays(halves, ["a", "b"])


NODE = "node struct<a:long,b:long>"


def rarity(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte: exact below 64, then by their logarithm."""
    return np.where(counts < 64, counts, 8 * np.log2(np.maximum(counts, 1)) + 16).clip(0, 255).astype(np.uint8)


def named_sets(rows: DataFrame, kind: str, width: int) -> tuple[DataFrame, np.ndarray]:
    """``(id, n, node)``, size and name of each document's set, and how frequent the
    n-grams of each counter are (see ``rarity``).

    N-grams are dealt over a fixed number of counters, so what reaches the driver has
    the same size for any corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, id_type = np.zeros(COUNTERS, np.uint16), None
        for ids, sets in gram_sets(batches, width):
            n, id_type = len(ids), ids.type
            np.add.at(total, np.concatenate(sets) % np.uint64(COUNTERS), np.uint16(1))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), names(sets),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                ["id", "n", "node", "block", "counts"])
        # A byte per counter is enough for the share of one task.
        total = np.minimum(total, 255).astype(np.uint8)
        blocks = [i for i in range(0, COUNTERS, BLOCK) if total[i:i + BLOCK].any()]
        if blocks:
            n = len(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, id_type), pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                 pa.array(blocks, pa.int32()),
                 pa.array([pa.compress(total[i:i + BLOCK], "zstd", asbytes=True) for i in blocks],
                          pa.binary())],
                ["id", "n", "node", "block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(pa.decompress(counts, BLOCK, "zstd"), np.uint8)
                sums[block] = sums.get(block, 0) + part.astype(np.uint32)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()),
                 pa.array([rarity(x).tobytes() for x in sums.values()], pa.binary())],
                ["block", "counts"])

    path, counts = new_path(rows.sparkSession, "named-sets"), np.zeros(COUNTERS, np.uint8)
    rows.mapInArrow(run, f"id {kind}, n long, {NODE}, block int, counts binary").write.parquet(path)
    both = rows.sparkSession.read.parquet(path)
    for block, part in (both.where("block is not null").select("block", "counts")
                        .repartition("block").mapInArrow(add, "block int, counts binary").collect()):
        counts[block:block + BLOCK] = np.frombuffer(part, np.uint8)
    named = cut(both.where("block is null").select("id", "n", "node"))
    discard(rows.sparkSession, path)
    return named, counts


def first_grams(rows: DataFrame, width: int, similarity: int, counts: np.ndarray) -> DataFrame:
    """``(gram, node, size, place, marks)``: each set listed under its rarest n-grams,
    as many as an alike set can lack and one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in gram_sets(batches, width):
            sizes = np.array([len(s) for s in sets], np.int64)
            listed = np.where(sizes > 0, sizes + (similarity * sizes) // -100 + 1, 0)
            heads, marks = [np.zeros(0, np.uint64)], np.zeros((len(sets), MARKS), np.uint64)
            for i, (grams, n) in enumerate(zip(sets, listed)):
                if n:
                    rare = counts[(grams % np.uint64(COUNTERS)).astype(np.int64)]
                    heads.append(grams[np.lexsort((grams, rare))[:n]])
                    odd = np.bincount((grams >> RANGE_SHIFT).astype(np.int64),
                                      minlength=64 * MARKS) & 1
                    marks[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
            of = np.repeat(np.arange(len(sets)), listed)
            place = np.arange(len(of)) - np.repeat(np.cumsum(listed) - listed, listed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(heads).view(np.int64)), names(sets).take(pa.array(of)),
                 pa.array(sizes[of]), pa.array(place),
                 *(pa.array(marks[of, i].view(np.int64)) for i in range(MARKS))],
                ["gram", "node", "size", "place", *(f"m{i}" for i in range(MARKS))])

    return rows.mapInArrow(run, f"gram long, {NODE}, size long, place long, "
                           + ", ".join(f"m{i} long" for i in range(MARKS)))


def near_sets(similarity: int) -> Near:
    """The position and the suffix test."""

    def near(data: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size, left = data["size"], data["size"] - data["place"]
        both = size[a] + size[b]
        least = -(-similarity * both // (100 + similarity))
        odd = np.zeros(len(a), np.int64)
        for i in range(MARKS):
            marks = data[f"m{i}"]
            odd += np.bitwise_count((marks[a] ^ marks[b]).view(np.uint64))
        return (np.minimum(left[a], left[b]) >= least) & (odd <= both - 2 * least)

    return near


def alike(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(x, y)`` whose sets have the similarity, as ``(a, b)``."""
    both = (pairs.join(sets.toDF("x", "xs"), "x").join(sets.toDF("y", "ys"), "y")
            .withColumn("shared", F.size(F.array_intersect("xs", "ys"))))
    return both.where(100 * F.col("shared")
                      >= similarity * (F.size("xs") + F.size("ys") - F.col("shared"))).select(
        F.col("x").alias("a"), F.col("y").alias("b"))


def grams_of(rows: DataFrame, width: int) -> DataFrame:
    """``(node, grams)``: the n-grams themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in gram_sets(batches, width):
            ends = np.cumsum([0, *map(len, sets)])
            grams = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [names(sets), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), grams)],
                ["node", "grams"])

    return rows.mapInArrow(run, f"{NODE}, grams array<long>")


def linked_sets(rows: DataFrame, firsts: DataFrame, counts: np.ndarray, width: int,
                similarity: int) -> DataFrame:
    """``(node, root)`` for every set that is alike to another, directly or through others."""
    spark = rows.sparkSession
    listed_path, sets_path = new_path(spark, "listed-sets"), new_path(spark, "gram-sets")
    first_grams(rows, width, similarity, counts).write.parquet(listed_path)
    listed = spark.read.parquet(listed_path).withColumnRenamed("gram", "key")
    shared = listed.groupBy("key").agg(F.min("node.a").alias("low"), F.max("node.a").alias("high"))
    lists, _ = split_by_ids(listed, "key", shared.where("low <> high").select("key"))

    def prepare(paired: DataFrame) -> Callable[[DataFrame], DataFrame]:
        discard(spark, listed_path)  # the lists that matter are kept elsewhere by now
        holders, _ = split_by_ids(rows, "id", paired.join(firsts, "node").select("id"))
        grams_of(holders, width).write.parquet(sets_path)
        return lambda pairs: alike(pairs, spark.read.parquet(sets_path), similarity)

    groups = groups_in_lists(lists.repartition("key").distinct(), ["place", *(f"m{i}" for i in range(MARKS))], similarity,
                             near_sets(similarity), prepare, CELL_ROWS)
    discard(spark, sets_path)
    return groups


def with_value(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to the one row of ``values`` that has their ``key``.

    Column ``copies`` tells how many rows have it.  The few most frequent keys are
    joined where the rows are, so none of them fills a task."""
    total = values.agg(F.sum("copies")).first()[0] or 0
    values = cut(values.withColumn("hot", F.col("copies") > HOT_SHARE * total).drop("copies"))
    hot = F.broadcast(values.where("hot").drop("hot"))
    rest = rows.join(hot.select(key), key, "left_anti").join(values.where("not hot").drop("hot"), key)
    return rows.join(hot, key).unionByName(rest)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = WIDTH, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams have a Jaccard similarity of at
    least ``similarity`` hundredths, directly or through others.

    Letters A-Z count as small ones and words are what ASCII white space separates.  A text
    of fewer words is one n-gram.  Returns one row per row of ``docs``: ``id_col``,
    ``n_shingles``, the size of its set, and ``component_id``, the smallest id of its group.
    A null or blank text has an empty set and is linked with nothing.  A document
    without id gets the smallest id of its group like any other.  Rows that share
    an id are separate documents."""
    rows = texts(docs, id_col, text_col)
    with brief_shuffles(docs.sparkSession):
        named, counts = named_sets(rows, docs.schema[id_col].dataType.simpleString(), width)
        filled = named.where("n > 0")
        firsts = cut(filled.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
        groups = linked_sets(rows, firsts, counts, width, similarity)
        least = (groups.join(firsts, "node").groupBy("root").agg(F.min("id").alias("component_id")))
        of_node = (firsts.join(groups.join(least, "root").select("node", "component_id"), "node", "left")
                   .select("node", "copies", F.coalesce("component_id", "id").alias("component_id")))
        return (with_value(filled, of_node, "node").select("id", "n", "component_id")
                .union(named.where("n = 0").select("id", "n", "id"))
                .toDF(id_col, "n_shingles", "component_id"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the n-gram set and group of alike documents, for every document."""
    return similar_documents(read_table(spark, base_dir, "documents"))
