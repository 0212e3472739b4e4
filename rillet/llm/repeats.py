"""Removal of long strings that occur more than once, by suffix arrays.

Comparing the suffixes of a whole corpus would move every text many times, so
texts are first cut where their content says.  Every string of the judged
length (a window) has an anchor: its short substring with the smallest hash.
Equal windows have equal anchors, so only texts around anchors that occur again
need comparing, and equal anchors go to the same shard.  Each shard sorts its
suffixes by Larsson-Sadakane refinement and finds common prefixes with Kasai's
method; where one anchor fills several shards, each pair of them is merged by
binary search of the windows of one in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, slices, split_by_ids, texts, whole_groups
from rillet.sources.tables import read_table

#: Bytes of a string that must not repeat.
LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 64
#: Text of one shard.
SHARD_BYTES = 2_000_000
#: Text whose anchors are found at once; at most 2**22.
PIECE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def anchored_parts(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the window starts of one text into runs that share an anchor.

    Returns the first window and the number of windows of each run, the hash of
    the anchor, and a hash of the bytes that the run's windows cover."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    up, down = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1],
                                             dtype=np.uint64))
    grams = mixed((sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1])
    # The smallest hash in each window; its low bits say where, the first of equals.
    low = np.uint64((1 << 22) - 1)
    order = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = length - anchor + 1
    blocks = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[:n], ahead[width - 1:width - 1 + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    windows = np.diff(first, append=n)
    after = first + windows + length - 1
    covered = mixed((sums[after] - sums[first]) * down[first] + windows.astype(np.uint64))
    return first, windows, grams[at[first]], covered


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``data`` sorted by the next ``depth`` bytes or more.

    Starts from eight bytes at a time; each refinement sorts only the places
    that are still tied, by the rank of what follows, and doubles the depth."""
    n = len(data)
    first = words(data)
    # Of places that differ only in the padding of ``words`` the last sorts first.
    order = n - 1 - np.argsort(first[::-1], kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(first[order]) != 0))
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    rank[n] = -1
    reach = 8
    while reach < depth:
        sorted_rank = rank[order]
        tied = np.append(np.diff(sorted_rank) == 0, False)
        tied[1:] |= tied[:-1]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        own = order[places]
        key = sorted_rank[places] * (n + 1) + rank[np.minimum(own + reach, n)] + 1
        by = np.argsort(key, kind="stable")
        order[places], key = own[by], key[by]
        starts = np.flatnonzero(np.append(True, np.diff(key) != 0))
        rank[order[places]] = np.repeat(places[starts], np.diff(starts, append=len(key)))
        reach *= 2
    return order


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts as they do."""
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out |= padded[i:i + len(data)] << np.uint64(56 - 8 * i)
    return out


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                    most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one sorted before it.

    Kasai's method: the next suffix of a text shares at most one byte less than
    the last one did.  All parts of the shard advance side by side."""
    n = len(data)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    out, shared = np.zeros(n, np.int64), np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        part = np.flatnonzero(sizes > step)
        own = starts[part] + step
        before = order[np.maximum(place[own] - 1, 0)]
        h = np.maximum(shared[part] - 1, 0)
        h[place[own] == 0] = 0
        grow = np.flatnonzero(place[own] > 0)
        while len(grow):
            a, b = own[grow] + h[grow], before[grow] + h[grow]
            fits = (h[grow] < most) & (np.maximum(a, b) < n)
            grow, a, b = grow[fits], a[fits], b[fits]
            grow = grow[data[a] == data[b]]
            h[grow] += 1
        shared[part] = h
        out[place[own]] = h
    return out


class Shard:
    """Sorted suffixes of some parts, of which the first ``windows`` of each
    part are judged."""

    def __init__(self, parts: list[bytes], windows: np.ndarray, length: int) -> None:
        self.length, self.windows = length, windows
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(sizes) - sizes
        # Kasai's method needs the full order, not only that of the first ``length`` bytes.
        order = suffix_array(data, len(data))
        shared = common_prefixes(data, order, self.starts, sizes, length)
        judged = np.zeros(len(data) + 1, np.int64)
        np.add.at(judged, self.starts, 1)
        np.add.at(judged, self.starts + windows, -1)
        keep = np.cumsum(judged)[order] > 0
        group = np.cumsum(shared < length)
        self.words, self.order, self.group = words(data), order[keep], group[keep]
        self.repeated = np.bincount(group[keep], minlength=len(data) + 2) > 1

    def compare(self, own: np.ndarray, other: Shard, theirs: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the window at ``own`` sorts before, with or after ``theirs``."""
        out, open_ = np.zeros(len(own), np.int8), np.arange(len(own))
        for step in [*range(0, self.length - 8, 8), self.length - 8]:
            a, b = self.words[own[open_] + step], other.words[theirs[open_] + step]
            out[open_] = (a > b).astype(np.int8) - (a < b)
            open_ = open_[a == b]
        return out

    def merge(self, other: Shard) -> None:
        """Mark the windows that both shards hold, by binary search."""
        if not len(self.order) or not len(other.order):
            return
        low, high = np.zeros(len(self.order), np.int64), np.full(len(self.order), len(other.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            after = self.compare(self.order[open_], other, other.order[middle]) > 0
            low[open_[after]], high[open_[~after]] = middle[after] + 1, middle[~after]
        inside = np.flatnonzero(low < len(other.order))
        same = inside[self.compare(self.order[inside], other, other.order[low[inside]]) == 0]
        self.repeated[self.group[same]] = True
        other.repeated[other.group[low[same]]] = True

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of repeated windows: part, first window, number of windows."""
        at = np.sort(self.order[self.repeated[self.group]])
        part = np.searchsorted(self.starts, at, "right") - 1
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        return part[first], at[first] - self.starts[part[first]], np.diff(first, append=len(at))


def anchors(docs: DataFrame, id_col: str, text_col: str, length: int, anchor: int) -> DataFrame:
    """``(id, start, windows, key, covered)``: the runs of all whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, PIECE_BYTES):
            rows, found = [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                for begin in range(0, max(1, len(text) - length + 1), PIECE_BYTES):
                    data = np.frombuffer(text[begin:begin + PIECE_BYTES + length - 1], np.uint8)
                    first, windows, key, covered = anchored_parts(data, length, anchor)
                    found.append((first + begin, windows, key.view(np.int64), covered.view(np.int64)))
                    rows.append(np.full(len(first), row))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.concatenate(rows), pa.int64())),
                 *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*found))],
                ["id", "start", "windows", "key", "covered"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts(docs, id_col, text_col).mapInArrow(
        run, f"id {kind}, start long, windows long, key long, covered long")


def compared_parts(parts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``(id, start, windows)`` of repeated windows in parts ``(key, id, start,
    windows, data)`` that differ but share an anchor."""
    kind = parts.schema["id"].dataType.simpleString()
    sizes = parts.groupBy("key").agg(F.ceil(F.sum(F.length("data")) / shard_bytes).cast("int").alias("n"))
    rows = (parts.join(sizes, "key")
            .withColumn("shard", F.pmod(F.xxhash64("id", "start"), F.col("n")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .select(F.xxhash64("key", F.least("shard", "other"), F.greatest("shard", "other"))
                    .alias("cell"), F.when(F.col("n") > 1, F.col("shard")).alias("shard"),
                    "id", "start", "windows", "data"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table, groups: list[np.ndarray]) -> pa.RecordBatch:
            windows, data = rows.column("windows").to_numpy(), rows.column("data")
            shards = [Shard(data.take(pa.array(g)).to_pylist(), windows[g], length) for g in groups]
            for i, shard in enumerate(shards[1:], 1):
                for earlier in shards[:i]:
                    earlier.merge(shard)
            runs = [(g[part], first, count) for g, (part, first, count)
                    in zip(groups, (s.runs() for s in shards))]
            part, first, count = (np.concatenate(c) for c in zip(*runs))
            return pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(part)).combine_chunks(),
                 pa.array(rows.column("start").to_numpy()[part] + first), pa.array(count)],
                ["id", "start", "windows"])

        held, size = [], 0
        for rows in whole_groups(batches, 0):
            dealt = rows.column("shard").is_valid().to_numpy()
            cell, shard = rows.column("cell").to_numpy(), rows.column("shard").to_pandas().to_numpy()
            for one in np.unique(cell[dealt]):
                own = np.flatnonzero(cell == one)
                yield found(rows, [own[shard[own] == x] for x in np.unique(shard[own])])
            plain = rows.filter(pa.array(~dealt))
            # Whole anchors are gathered until they fill a shard.
            keys = plain.column("cell").to_numpy()
            total = np.cumsum([len(x) for x in plain.column("data").to_pylist()])
            begin = 0
            for end in [*np.flatnonzero(np.diff(keys)) + 1, len(keys)] if len(keys) else []:
                size += total[end - 1] - (total[begin - 1] if begin else 0)
                held.append(plain.slice(begin, end - begin))
                begin = end
                if size >= shard_bytes:
                    rows_ = pa.concat_tables(held)
                    yield found(rows_, [np.arange(len(rows_))])
                    held, size = [], 0
        if held:
            rows_ = pa.concat_tables(held)
            yield found(rows_, [np.arange(len(rows_))])

    return (rows.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, f"id {kind}, start long, windows long"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH, anchor: int = ANCHOR,
                    shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string repeats if it starts anywhere else, in another text or in the same
    one, overlaps included; all occurrences go.  Texts are UTF-8 bytes, null is
    empty, and no string spans two texts.  Returns ``id_col``, ``spans``
    (``first`` and ``after`` of each removed run of bytes) and ``kept`` (the
    other bytes; a cut may split a character).  Ids must be unique."""
    found = anchors(docs, id_col, text_col, length, anchor)
    again = cut(found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    maybe, _ = split_by_ids(found, "key", again)
    again = cut(maybe.join(again, "key"))
    alike = again.groupBy("key", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("at"))
    copied = again.join(alike.where("n > 1").select("key", "covered"), ["key", "covered"])
    # Parts that share an anchor but differ: one of each kind is compared.
    several = alike.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = cut(alike.join(several, "key").select("key", "at"))
    rows = texts(docs, id_col, text_col)
    holders, _ = split_by_ids(rows, "id", kinds.select("at.id"))
    wanted = kinds.groupBy("at.id").agg(F.collect_list(F.struct("key", "at")).alias("wanted"))
    parts = (holders.join(wanted, "id").select("text", F.explode("wanted").alias("w"))
             .select("w.key", "w.at.*", F.expr(
                 f"substring(text, int(w.at.start) + 1, int(w.at.windows) + {length - 1})").alias("data")))
    repeated = copied.select("id", "start", "windows").union(
        compared_parts(cut(parts), length, shard_bytes))
    spans = cut(repeated.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
                .withColumnRenamed("id", "_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, PIECE_BYTES):
            out, kept = [], []
            for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                merged: list[list[int]] = []
                for first, after in sorted((r["start"], r["start"] + r["windows"] + length - 1)
                                           for r in runs or []):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], after)
                    else:
                        merged.append([first, after])
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                out.append([{"first": a, "after": b} for a, b in merged])
            span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(out, span), pa.array(kept, pa.binary())],
                ["id", "spans", "kept"])

    touched, same = split_by_ids(rows, "id", spans.select("_id"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<first:bigint,after:bigint>>, kept binary"
    changed = (touched.join(spans, F.col("id") == F.col("_id"), "left").select("id", "text", "runs")
               .mapInArrow(remove, schema))
    none = F.from_json(F.lit("[]"), "array<struct<first:bigint,after:bigint>>")
    return (changed.union(same.select("id", none.alias("spans"), F.col("text").alias("kept")))
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings: sizes in
    bytes, the number of removed runs, and the SHA-256 of the kept bytes."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return (without_repeats(read_table(spark, base_dir, "documents"))
            .withColumn("n_removed", removed)
            .select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
