"""SentencePiece encoding by a max-plus scan, and decoding.

The pieces of a text are its segmentation with the best sum of scores.  Within
a task that is a dynamic program over words, whose segmentations are
remembered.  A giant document is cut into chunks at any character.  A piece may
cross the cut, so the state there is how far it reaches into the next chunk,
and a chunk is a matrix: the best score for every way to enter and to leave it.
Such matrices combine associatively (sums, then maxima).  Their prefix products
give the best state at each cut, and each chunk is then segmented by itself,
on any executor.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, slices, texts
from rillet.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk; longer texts are cut.
CHUNK_CHARS = 32_768
SLICE_BYTES = 2_000_000
#: Segmented words a task remembers.
CACHED_WORDS = 500_000
#: Words of up to so many characters are segmented together, this many at a time.
SHORT_WORD, WORDS_AT_ONCE = 40, 50_000
#: Scores are whole numbers, so that sums do not depend on their order.
SCALE = 1_000_000
UNREACHED = -(1 << 60)


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a SentencePiece model with additive scores.

    ``scores`` holds text pieces, spaces as spaces; ``byte_ids`` the 256 pieces
    that spell any other character; ``pieces`` the bytes of every id."""

    scores: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    pieces: tuple[bytes, ...]
    longest: int
    byte_score: int

    @classmethod
    def read(cls, path: str | None = None) -> PieceModel:
        """Load a model file; by default ``MODEL`` in ``$TOKENIZER_DIR``.

        A unigram model has log-probabilities.  A BPE model has merge ranks
        (whole numbers) instead; by Zipf's law the r-th most frequent piece has
        a probability in proportion to 1/r, which gives it log-probabilities."""
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i) or model.is_byte(i))]
        values = {i: model.get_score(i) for i in plain}
        if all(v == int(v) for v in values.values()):
            values = {i: -math.log(2 - v) for i, v in values.items()}
        texts_ = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        spelled = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(spelled) < 256:
            raise ValueError("the model needs byte pieces to spell unknown characters")
        of_byte = {i: bytes([b]) for b, i in spelled.items()}
        return cls({texts_[i]: (round(SCALE * values[i]), i) for i in plain},
                   tuple(spelled[b] for b in range(256)),
                   tuple(of_byte.get(i) or texts_.get(i, "").encode() for i in ids),
                   max(map(len, texts_.values())), round(SCALE * (min(values.values()) - 10)))


class Segmenter(dict):
    """Segments text; as a dictionary, remembers the ids of words."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        #: Score of every piece and of every start of a piece; a start that is
        #: no piece itself can't be reached, a single character is spelled.
        self.starts = {piece[:n]: UNREACHED * 2 for piece in model.scores
                       for n in range(1, len(piece))}
        self.starts |= {c: model.byte_score * len(c.encode()) for c in self.starts if len(c) == 1}
        self.starts |= {piece: score for piece, (score, _) in model.scores.items()}
        #: The same starts as a tree: edges ``parent << 21 | character`` in order.
        nodes = {start: i for i, start in enumerate(self.starts, 1)} | {"": 0}
        edges = np.array([nodes[start[:-1]] << 21 | ord(start[-1]) for start in self.starts])
        order = np.argsort(edges)
        self.edges, self.children = edges[order], order + 1
        self.values = np.array([0, *self.starts.values()])
        crossing = any(" " in piece.lstrip(" ") for piece in model.scores)
        feeds = any("\n" in piece for piece in model.scores)
        #: Parts of a text that no piece reaches across.
        self.words = re.compile(r"[\s\S]+" if crossing else r" *[^ ]+| +" if feeds
                                else r" *[^ \n]+| *\n| +")

    def scores(self, text: str) -> tuple[list[int], list[int]]:
        """Best score of every prefix, and the length of its last piece.  Of
        equal scores the longest last piece wins."""
        starts, n = self.starts, len(text)
        best, last = [0] + [UNREACHED] * n, [0] * (n + 1)
        for start in range(n):
            base = best[start]
            for end in range(start + 1, n + 1):
                score = starts.get(text[start:end])
                if score is None:  # no piece begins so
                    if end == start + 1:
                        score = self.model.byte_score * len(text[start].encode())
                        if base + score > best[end]:
                            best[end], last[end] = base + score, 1
                    break
                if base + score > best[end]:
                    best[end], last[end] = base + score, end - start
        return best, last

    def segmented(self, words: Iterable[str]) -> Iterator[tuple[str, int, list[int]]]:
        """Each word with its best score and, for every prefix, the length of
        the last piece: what ``scores`` finds, for many short words at once."""
        short = []
        for word in words:
            if len(word) <= SHORT_WORD:
                short.append(word)
            else:
                best, last = self.scores(word)
                yield word, best[-1], last
        short.sort(key=len, reverse=True)
        for first in range(0, len(short), WORDS_AT_ONCE):
            part = short[first:first + WORDS_AT_ONCE]
            sizes = np.fromiter(map(len, part), int, len(part))
            best, last = self._short_scores(part, sizes)
            yield from zip(part, best[sizes, np.arange(len(part))].tolist(), last.T.tolist())

    def _short_scores(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``scores`` of words from long to short, one column per word."""
        width, n = int(sizes[0]), len(words)
        chars = np.full((n, width), (1 << 21) - 1)  # no character has this number
        chars[np.arange(width) < sizes[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32)
        chars = np.ascontiguousarray(chars.T)
        best, last = np.full((width + 1, n), UNREACHED), np.zeros((width + 1, n), np.int8)
        best[0] = 0
        for start in range(width):
            at = np.arange(np.count_nonzero(sizes > start))
            node = np.zeros(len(at), int)
            for end in range(start + 1, width + 1):
                char = chars[end - 1, at]
                edge = node << 21 | char
                found = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                known = self.edges[found] == edge
                node = self.children[found]
                score = self.values[node]
                if end == start + 1:  # a character that no piece begins with is spelled
                    size = 1 + (char > 0x7f) + (char > 0x7ff) + (char > 0xffff)
                    score = np.where(known, score, self.model.byte_score * size)
                else:
                    at, node, score, known = at[known], node[known], score[known], known[known]
                score = best[start, at] + score
                wins = score > best[end, at]
                best[end, at[wins]], last[end, at[wins]] = score[wins], end - start
                at, node = at[known], node[known]
                if not len(at):
                    break
        return best, last

    def learn(self, words: set[str]) -> None:
        """Remember the ids of all ``words``."""
        if len(self) + len(words) > CACHED_WORDS:
            self.clear()
        for word, _, last in self.segmented(words - self.keys()):
            ids, end = [], len(word)
            while end:
                part = word[end - last[end]:end]
                found = self.model.scores.get(part)
                ids.extend([found[1]] if found else
                           [self.model.byte_ids[b] for b in reversed(part.encode())])
                end -= last[end]
            self[word] = array("i", reversed(ids)).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the best segmentation of each text."""
        words = [self.words.findall(text) for text in texts]
        self.learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.__getitem__, found)), np.int32) for found in words]

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best score from each way to enter a chunk of ``size`` characters to
        each way to leave it.  State s: s characters belong to a piece that
        began before.  ``text`` also holds the characters after the chunk that
        a piece may reach."""
        states = self.model.longest
        out = np.full((states, states), UNREACHED)
        cuts = [m.start() for m in self.words.finditer(text) if states <= m.start() <= size]
        first, last = (cuts[0], cuts[-1]) if cuts else (None, None)
        if cuts:
            counts = Counter(self.words.findall(text[first:last]))
            inner = sum(counts[word] * score for word, score, _ in self.segmented(counts))
            leave = self.scores(text[last:])[0][size - last:][:states]
        for enter in range(min(states, size + 1)):
            if cuts:
                row = [self.scores(text[enter:first])[0][-1] + inner + x for x in leave]
            else:
                row = self.scores(text[enter:])[0][size - enter:][:states]
            out[enter, :len(row)] = row
        return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the best scores through two neighbouring chunks."""
    return np.maximum((a[:, :, None] + b[None]).max(axis=1), UNREACHED)


def boundary_states(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """How the best segmentation enters and leaves each chunk."""
    before = [None, *accumulate(matrices[:-1], combine)]
    leave, out = 0, []
    for matrix, prefix in zip(reversed(matrices), reversed(before)):
        enter = 0 if prefix is None else int((prefix[0] + matrix[:, leave]).argmax())
        out.append((enter, leave))
        leave = enter
    return out[::-1]


def _lists(parts: list[np.ndarray | None]) -> pa.ListArray:
    sizes = np.array([0 if p is None else len(p) for p in parts])
    values = np.concatenate([np.zeros(0, np.int32), *(p for p in parts if p is not None)])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                    pa.array(values, pa.int32()),
                                    mask=pa.array([p is None for p in parts], pa.bool_()))


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(id_col, pieces)``: the piece ids of every whole text.

    A space is put before the text, as SentencePiece does.  Characters without
    a piece are spelled in bytes, so decoding restores every text.  A null text
    gives null, an empty one no pieces.  Ids may be null or repeat.  Where several segmentations score the same, a text
    that is cut may get another one of them."""
    kind = docs.schema[id_col].dataType.simpleString()
    giant = F.coalesce(F.char_length(text_col) > chunk_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model)
        for part in slices(batches, 1, SLICE_BYTES):
            found = segment.ids([" " + text.decode() if text else ""
                                 for text in part.column(1).to_pylist()])
            parts = [None if gone else ids for ids, gone in zip(found, part.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(parts)], ["id", "pieces"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, SLICE_BYTES):
            for row, text in enumerate(part.column(1).to_pylist()):
                text = " " + text.decode()
                n = max(1, len(text) // chunk_chars)
                starts = [i * chunk_chars for i in range(n)]
                ends = [*starts[1:], len(text)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(pa.array([row] * n)) for i in (2, 0)),
                     pa.array(range(n), pa.int32()),
                     pa.array([b - a for a, b in zip(starts, ends)], pa.int32()),
                     pa.array([text[a:b + model.longest - 1] for a, b in zip(starts, ends)])],
                    ["key", "id", "chunk", "size", "text"])

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model)
        for batch in batches:
            found = [segment.transfer(text, size).ravel() for text, size in
                     zip(batch.column(3).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                ["key", "chunk", "matrix"])

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        side = model.longest
        found = boundary_states([np.reshape(m, (side, side)) for m in rows["matrix"]])
        return pd.DataFrame({"key": rows["key"], "chunk": rows["chunk"],
                             "enter": [a for a, _ in found], "leave": [b for _, b in found]})

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model)
        for batch in batches:
            parts = segment.ids([text[enter:size + leave] for size, text, enter, leave in
                                 zip(*(batch.column(i).to_pylist() for i in range(3, 7)))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lists(parts)],
                                             ["key", "id", "chunk", "pieces"])

    usual = (docs.where(~giant).select(F.col(id_col).alias("id"),
                                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
                                       F.isnull(text_col).alias("gone"))
             .mapInArrow(whole, f"id {kind}, pieces array<int>"))
    # The key of a row is stored before it is used, so that every read sees the same one.
    long = cut(texts(docs.where(giant), id_col, text_col)
               .withColumn("key", F.monotonically_increasing_id()))
    chunks = long.mapInArrow(split, f"key long, id {kind}, chunk int, size int, text string")
    entries = (chunks.select("key", "chunk", "size", "text")
               .mapInArrow(transfers, "key long, chunk int, matrix array<bigint>")
               .groupBy("key").applyInPandas(states, "key long, chunk int, enter int, leave int"))
    joined = (chunks.join(entries, ["key", "chunk"])
              .select("key", "id", "chunk", "size", "text", "enter", "leave")
              .mapInArrow(traced, f"key long, id {kind}, chunk int, pieces array<int>")
              .groupBy("key", "id").agg(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))).alias("p"))
              .select("id", F.flatten("p.pieces").alias("pieces")))
    return usual.union(joined).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id",
           pieces_col: str = "pieces") -> DataFrame:
    """``(id_col, pieces, text)``: texts restored from their piece ids."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = model.pieces.__getitem__
        for batch in batches:
            restored = [None if ids is None else b"".join(map(spelled, ids.tolist()))[1:]
                        for ids in (x.values.to_numpy(zero_copy_only=False) if x.is_valid else None
                                    for x in batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(restored, pa.binary()).cast(pa.string())],
                ["id", "pieces", "text"])

    return (encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
            .mapInArrow(run, f"id {kind}, pieces array<int>, text string")
            .withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of all documents, and the texts decoded from them."""
    model = PieceModel.read()
    return decode(encode(read_table(spark, base_dir, "documents"), model), model)
