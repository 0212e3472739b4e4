"""Token counts of the sections of documents.

A tokenizer sees a whole document, so encoding its sections one by one would
give other tokens and a wrong sum.  Here each document is encoded once, every
token keeps its character span, and an interval join of token spans to section
spans attributes the tokens.  A token that crosses a boundary goes to one
section by a stated rule, so the counts of a document add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.common import slices, texts
from rillet.llm.tokens import Vocabulary
from rillet.sources.tables import read_table

SLICE_BYTES = 1_000_000
RULES = ("first", "last", "most")


def section_starts(text: np.ndarray) -> np.ndarray:
    """Byte offsets where sections begin: the lines of a text, each with the
    line feed that ends it."""
    return np.append(0, np.flatnonzero(text[:-1] == 10) + 1) if len(text) else np.zeros(1, int)


def owners(first: np.ndarray, after: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token, given token spans ``[first, after)`` and the
    ascending first characters of adjacent sections.

    ``first`` and ``last`` take the section of the token's first or last
    character; ``most`` the one that holds most of its characters, the earlier
    one of equals."""
    low = np.searchsorted(starts, first, "right") - 1
    high = np.searchsorted(starts, after - 1, "right") - 1
    if rule != "most":
        return low if rule == "first" else high
    ends = np.append(starts[1:], np.iinfo(np.int64).max)
    for token in np.flatnonzero(high > low):
        part = np.arange(low[token], high[token] + 1)
        held = np.minimum(ends[part], after[token]) - np.maximum(starts[part], first[token])
        low[token] = part[held.argmax()]
    return low


def section_token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                         text_col: str = "text", rule: str = "first") -> DataFrame:
    """One row per section of every document: ``id_col``, ``section`` (from 0),
    ``first_char``, ``chars``, ``tokens`` attributed by ``rule``, and
    ``crossing``, how many of those tokens reach into another section.

    A token that starts or ends inside a character counts that character.  A
    null or empty text has one section without tokens."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = vocabulary.encoding().encode_to_numpy, vocabulary.lengths()
        for part in slices(batches, 1, SLICE_BYTES):
            rows, columns = [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                data = np.frombuffer(text, np.uint8)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                starts = chars[section_starts(data)]
                ends = np.cumsum(sizes[encode(text.decode())])
                first, after = chars[(ends - sizes_of(ends)) + 1] - 1, chars[ends]
                owner = owners(first, after, starts, rule)
                whole = (np.searchsorted(starts, first, "right")
                         == np.searchsorted(starts, after - 1, "right"))
                n = len(starts)
                rows.extend([row] * n)
                columns.append(np.stack([
                    np.arange(n), starts, np.diff(starts, append=chars[-1]),
                    np.bincount(owner, minlength=n), np.bincount(owner[~whole], minlength=n)]))
            values = np.concatenate(columns, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), *map(pa.array, values)],
                ["id", "section", "first_char", "chars", "tokens", "crossing"])

    def sizes_of(ends: np.ndarray) -> np.ndarray:
        return np.diff(ends, prepend=0)

    kind = docs.schema[id_col].dataType.simpleString()
    return (texts(docs, id_col, text_col)
            .mapInArrow(run, f"id {kind}, section long, first_char long, chars long, tokens long, "
                             "crossing long")
            .withColumnRenamed("id", id_col))


def document_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(read_table(spark, base_dir, "documents"), Vocabulary.read())
