"""Stretches of text that repeat a few words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
further on, as long as it can be, and long enough to hold its period twice.  So each of
its words occurs at least twice in it.  A word that occurs once in a piece of text
therefore belongs to no run there and splits the piece; in the smaller pieces
more words become rare, and the splitting goes on until nothing changes.  Ordinary
prose is gone by then.  What survives is scanned lag by lag.

A run of period q covers some word at a multiple of q, together with the word q
further on, so a lag is tested at every q-th word only.  That takes about
n * log(n) tests for a piece of n words, whatever its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import slices, texts

#: Fewest words of a run.
MIN_LENGTH = 12
#: Tests of word pairs that are made at once.
TESTS = 1 << 20
#: Longest stretch, as a power of two, that is compared by one hash.
WINDOW_POWER = 5
SLICE_BYTES = 4_000_000


def pieces(words: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the parts in which every word occurs at least twice."""
    open_parts = [(0, len(words))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < min_length:
            continue
        part = words[start:end]
        _, kind, count = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[kind] < 2)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        wide = np.flatnonzero(np.diff(edges) > min_length)
        open_parts += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in wide]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading places at which two arrays are equal."""
    n, done, size = min(len(a), len(b)), 0, 64
    while done < n:
        end = min(n, done + size)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, size = end, 2 * size
    return n


def lag_tests(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, lag)`` for each lag up to n / 2 at its multiples, in blocks of lags."""
    first = 1
    while first <= n // 2:
        last = min(n // 2, first + max(0, TESTS * first // n))
        lags = np.arange(first, last + 1)
        counts = (n - 1) // lags
        lag = np.repeat(lags, counts)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        yield place, lag
        first = last + 1


def windows(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of all stretches of 1, 2, 4, ... words: entry i of array k stands for
    the ``2**k`` words from word i on."""
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out = [mixed ^ mixed >> np.uint64(29)]
    for k in range(WINDOW_POWER):
        half, width = out[-1], 1 << k
        if len(half) <= width:
            break
        joined = half[:-width] * np.uint64(0xBF58476D1CE4E5B9) + half[width:]
        out.append(joined ^ joined >> np.uint64(31))
    return out


def promising(hashes: list[np.ndarray], place: np.ndarray, lag: np.ndarray,
              min_length: int) -> np.ndarray:
    """Which tests may belong to a run.

    In a run at least ``stretch`` words in a row equal those a lag ahead.  So half as
    many do that begin or end at the tested word."""
    stretch = np.maximum(lag, min_length - lag)
    power = np.minimum(np.log2((stretch + 1) // 2 + 0.5).astype(int), len(hashes) - 1)
    near = np.zeros(len(place), bool)
    for k in np.unique(power):
        tests = np.flatnonzero(power == k)
        for back in {0, (1 << int(k)) - 1}:
            first = place[tests] - back
            inside = (first >= 0) & (first + lag[tests] < len(hashes[k]))
            first, at = first[inside], tests[inside]
            near[at] |= hashes[k][first] == hashes[k][first + lag[at]]
    return near


def runs_of_piece(words: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence of numbers."""
    hashes, found = windows(words), []

    def unexplained(place: np.ndarray, lag: np.ndarray, run: tuple[int, int, int]) -> np.ndarray:
        """Tests inside a known run at a multiple of its period say nothing new."""
        start, length, period = run
        return (place < start) | (place + lag >= start + length) | (lag % period != 0)

    for place, lag in lag_tests(len(words)):
        near = promising(hashes, place, lag, min_length)
        place, lag = place[near], lag[near]
        for run in found:
            if len(lag) and run[1] > lag[0]:
                new = unexplained(place, lag, run)
                place, lag = place[new], lag[new]
        i = 0
        while i < len(place):
            at, q = int(place[i]), int(lag[i])
            i += 1
            ahead = agreement(words[at:], words[at + q:])
            behind = agreement(words[:at][::-1], words[q:at + q][::-1])
            run = at - behind, behind + ahead + q, q
            if run[1] >= max(min_length, 2 * q):
                found.append(run)
                new = unexplained(place[i:], lag[i:], run)
                place, lag, i = place[i:][new], lag[i:][new], 0
    return found


def word_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a list of words, by start, then period."""
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64,
                        len(words))
    return sorted((start + first, length, period)
                  for start, end in pieces(coded, min_length)
                  for first, length, period in runs_of_piece(coded[start:end], min_length))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the runs of every whole text and take their repetitions out.

    Words are what ASCII white space separates.  Returns one row per row of ``docs``, ids
    as they are: ``id_col``; ``runs``, a list of ``start`` (word number from 0), ``length``
    and ``period``, ordered by start, then period; and ``collapsed``, the words joined by
    one space without those that a run contains after its first period.  A null or
    blank text has no run and an empty ``collapsed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for part in slices(batches, 1, SLICE_BYTES):
            found, kept = [], []
            for text in part.column(1).to_pylist():
                words = text.split()
                runs = word_runs(words, min_length)
                if runs:
                    stay = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stay[start + period:start + length] = False
                    words = [word for word, keep in zip(words, stay) if keep]
                found.append([dict(zip(("start", "length", "period"), one)) for one in runs])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts(docs, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, runs array<struct<start:long,length:long,period:long>>, "
        "collapsed string")


def run_digests(runs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The runs of each document in a few columns: their number, the longest one (of
    equally long ones the first, then that of the shortest period; nulls without runs),
    how often it holds its period in thousandths, and hashes of all runs and of the
    collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as size, r.start, r.period)))")
    rows = runs.withColumn("longest", longest)
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return rows.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.size div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
