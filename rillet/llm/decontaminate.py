"""Documents that contain benchmark passages, found by greedy string tiling.

Shared runs of words are seeds.  For a document and a passage with seeds, the
longest match of words not yet covered is marked again and again until none of
the least length is left.  The tiles cover a copied passage even when its parts
were reordered or text was put between them, and the share of the passage that
they cover decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import slices, texts
from rillet.sources.tables import read_table

#: Words of the shortest match.
LEAST_WORDS = 5
#: Share of a passage's words that must be covered.
COVERAGE = 0.8
#: Bytes of passages that one scan of the documents looks for.  This bounds
#: what is sent to the executors; more passages take more scans.
BLOCK_BYTES = 32_000_000
SLICE_BYTES = 4_000_000
CACHED_WORDS = 500_000
#: Multiplier of the rolling hash over word hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: ASCII punctuation counts as white space.
PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordHashes(dict):
    """Eight hash bytes of each word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_digest(word)
        return found


def word_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    """Hashes of the words of a text, without regard to case or punctuation."""
    words = text.decode("utf-8", "replace").lower().encode().translate(PUNCTUATION).split()
    return np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint64)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total = total * BASE + words[i:i + n]
    return total


def tiles(passage: np.ndarray, words: np.ndarray, at: np.ndarray, found: np.ndarray,
          width: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of one passage and one text.

    ``(at[i], found[i])`` are the places in the passage and in the text of all
    equal runs of ``width`` words.  Returns tiles ``(place in passage, place in
    text, words)``, longest first; of equals the first in the passage, then in
    the text."""
    order = np.lexsort((at, found - at))
    at, found = at[order], found[order]
    same = (passage[at[:, None] + np.arange(width)] == words[found[:, None] + np.arange(width)])
    at, found = at[same.all(axis=1)], found[same.all(axis=1)]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(found) != 1)) + 1
    firsts = np.append(0, breaks)[:len(at)]
    sizes = np.diff(np.append(firsts, len(at))) + width - 1
    heap = [(-int(n), int(at[i]), int(found[i])) for i, n in zip(firsts, sizes)]
    heapq.heapify(heap)
    used, taken, marked = np.zeros(len(passage), bool), np.zeros(len(words), bool), []
    while heap:
        size, i, j = heapq.heappop(heap)
        size = -size
        covered = np.flatnonzero(used[i:i + size] | taken[j:j + size])
        if not len(covered):
            used[i:i + size] = taken[j:j + size] = True
            marked.append((i, j, size))
            continue
        edges = np.concatenate([[-1], covered, [size]])
        for a, b in zip(edges[:-1] + 1, edges[1:]):
            if b - a >= width:
                heapq.heappush(heap, (int(a - b), i + int(a), j + int(a)))
    return marked


@dataclass(frozen=True)
class Passages:
    """A block of benchmark passages with an index of their runs of words."""

    items: list
    words: list[np.ndarray]
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], width: int) -> Passages:
        known = WordHashes()
        items, words = [], []
        for item, text in rows:
            if len(hashed := word_hashes(text, known)) >= width:
                items.append(item)
                words.append(hashed)
        runs = [rolling(w, width) for w in words]
        sizes = np.array([len(r) for r in runs], int)
        flat = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        return cls(items, words, flat[order], np.repeat(np.arange(len(items)), sizes)[order],
                   np.concatenate([*map(np.arange, sizes), np.zeros(0, int)])[order])

    def found_in(self, words: np.ndarray, width: int, least: float) -> Iterator[tuple[int, list]]:
        """Passages of which tiles cover at least ``least`` in a text."""
        runs = rolling(words, width)
        if not len(self.runs) or not len(runs):
            return
        low = np.searchsorted(self.runs, runs)
        hits = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == runs)
        low = low[hits]
        counts = np.searchsorted(self.runs, runs[hits], "right") - low
        seed = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found, item, place = np.repeat(hits, counts), self.item[seed], self.place[seed]
        order = np.argsort(item, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
            if not len(group):
                continue
            passage = self.words[item[group[0]]]
            reach = np.zeros(len(passage), bool)
            reach[(place[group][:, None] + np.arange(width)).ravel()] = True
            if reach.sum() < least * len(passage):
                continue
            marked = tiles(passage, words, place[group], found[group], width)
            if sum(n for *_, n in marked) >= least * len(passage):
                yield item[group[0]], marked


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id",
                 passage_col: str = "text", width: int = LEAST_WORDS,
                 coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark passage that it contains.

    Returns ``id_col``, ``item_id``, ``coverage`` (share of the passage's words
    in tiles) and ``tiles`` (``passage_word``, ``text_word``, ``words``), only
    for pairs at or above ``coverage``.  Case and punctuation are ignored.  A
    passage of fewer than ``width`` words can't be told from chance and never
    matches, nor does a null text.  Equal passages each give their own pair."""
    passages = texts(benchmark, item_col, passage_col)
    size = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    item_type = benchmark.schema[item_col].dataType.simpleString()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, item_id {item_type}, coverage double, "
              "tiles array<struct<passage_word:int,text_word:int,words:int>>")

    def scan(block: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for part in slices(batches, 1, SLICE_BYTES):
                out = []
                for row, text in enumerate(part.column(1).to_pylist()):
                    words = word_hashes(text, known)
                    for item, marked in block.found_in(words, width, coverage):
                        share = sum(n for *_, n in marked) / len(block.words[item])
                        out.append((row, block.items[item], share, [
                            {"passage_word": i, "text_word": j, "words": n} for i, j, n in marked]))
                rows, items, shares, found = zip(*out) if out else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(items, item_arrow),
                     pa.array(shares, pa.float64()), pa.array(found, tile_arrow)],
                    ["id", "item_id", "coverage", "tiles"])

        return texts(docs, id_col, text_col).mapInArrow(run, schema)

    item_arrow = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    tile_arrow = pa.list_(pa.struct([(x, pa.int32()) for x in ("passage_word", "text_word", "words")]))
    result = None
    for n in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n).collect()
        block = Passages.of([(r.id, bytes(r.text)) for r in rows], width)
        if block.items or (result is None and n == blocks - 1):
            result = scan(block) if result is None else result.union(scan(block))
    return result.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in the whole document table."""
    return contaminated(read_table(spark, base_dir, "documents"),
                        read_table(spark, base_dir, "benchmark"))
