"""Packed training sequences of token ids.

Each task encodes its documents and packs them into rows of fixed length by
best-fit decreasing: the longest remaining piece goes into the fullest row that
still has room.  A segment tree over free capacities finds that row.  Packing
needs no shuffle, so neither a hot source nor a giant document slows it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.common import slices, texts
from rillet.llm.tokens import Vocabulary
from rillet.sources.tables import read_table

#: Tokens of a packed row.
ROW_TOKENS = 2048
#: Tokens a task holds before it packs them.
HELD_TOKENS = 4_000_000
SLICE_BYTES = 1_000_000


class Capacities:
    """A segment tree over free capacities 0 to ``most``; a leaf holds the rows
    with exactly that much room, an inner node how many are below it."""

    def __init__(self, most: int) -> None:
        self.first = 1 << most.bit_length()
        self.count = [0] * (2 * self.first)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = self.first + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(capacity, row)`` with the least room that fits."""
        node = self.first + need
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.first:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.first
        self._change(capacity, -1)
        return capacity, self.rows[capacity].pop()


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Rows of piece numbers, packed by best-fit decreasing."""
    free, rows = Capacities(room), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        capacity, row = free.take(need) or (room, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.add(capacity - need, row)
    return rows


def pack_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                text_col: str = "text", row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Encode whole texts and pack them into rows of ``row_tokens`` ids.

    An end token (the id after the vocabulary's last) follows every document.
    A longer document is split over rows without loss.  Null and empty texts
    are a lone end token.  One result row per packed row:

    ``task``, ``row``     place of the row; the rows of a task form a matrix
    ``ids``               little-endian uint32 ids, padded with the end token
    ``positions``         little-endian uint32 positions, from 0 in each segment
    ``segment_ends``      cumulative lengths of the segments (without padding)
    ``documents``         document of each segment
    ``offsets``           place of each segment in its document's tokens
    """
    end = len(vocabulary.pieces)

    def packed(ids: list, pieces: list[np.ndarray], offsets: list[int], first: int,
               id_type: pa.DataType) -> pa.RecordBatch:
        rows = best_fit(np.fromiter(map(len, pieces), np.int64, len(pieces)), row_tokens)
        out: dict[str, list] = {x: [] for x in ("ids", "positions", "ends", "documents", "offsets")}
        for row in rows:
            sizes = [len(pieces[p]) for p in row]
            rest = row_tokens - sum(sizes)
            out["ids"].append(np.concatenate([*(pieces[p] for p in row), np.full(rest, end)])
                              .astype("<u4").tobytes())
            out["positions"].append(np.concatenate([np.arange(n) for n in (*sizes, rest)])
                                    .astype("<u4").tobytes())
            out["ends"].append(np.cumsum(sizes).tolist())
            out["documents"].append([ids[p] for p in row])
            out["offsets"].append([offsets[p] for p in row])
        task = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays(
            [pa.array([task] * len(rows), pa.int32()), pa.array(range(first, first + len(rows)), pa.int32()),
             pa.array(out["ids"], pa.binary()), pa.array(out["positions"], pa.binary()),
             pa.array(out["ends"], pa.list_(pa.int32())),
             pa.array(out["documents"], pa.list_(id_type)),
             pa.array(out["offsets"], pa.list_(pa.int64()))],
            ["task", "row", "ids", "positions", "segment_ends", "documents", "offsets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoding().encode_to_numpy
        ids, pieces, offsets, held, first, id_type = [], [], [], 0, 0, None
        for part in slices(batches, 1, SLICE_BYTES):
            id_type = part.column(0).type
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                tokens = np.append(encode(text.decode("utf-8", "replace")), end).astype(np.uint32)
                for offset in range(0, len(tokens), row_tokens):
                    ids.append(key)
                    pieces.append(tokens[offset:offset + row_tokens])
                    offsets.append(offset)
                held += len(tokens)
                if held >= HELD_TOKENS:
                    batch = packed(ids, pieces, offsets, first, id_type)
                    ids, pieces, offsets, held, first = [], [], [], 0, first + batch.num_rows
                    yield batch
        if pieces:
            yield packed(ids, pieces, offsets, first, id_type)

    kind = docs.schema[id_col].dataType.simpleString()
    return texts(docs, id_col, text_col).mapInArrow(
        run, "task int, row int, ids binary, positions binary, segment_ends array<int>, "
             f"documents array<{kind}>, offsets array<bigint>")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_tokens(read_table(spark, base_dir, "documents"), Vocabulary.read())
