"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier
weighs the byte trigrams of a text and says which side of the bit the text is
on; the language whose codeword loses least over all bits wins.  A wrong
classifier is outvoted by the others, and a text whose two best codewords lose
about the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import slices, texts
from rillet.sources.tables import read_table

#: Trigrams are hashed to so many features, whatever the corpus.
FEATURES = 1 << 14
#: Most classifiers, and so most bits of a codeword.
CODE_BITS = 31
#: Trigrams whose evidence is counted in full; a longer text is no surer.
EVIDENCE = 200
#: Score below which the best two languages count as tied.
AMBIGUOUS = 0.6
PIECE_BYTES = 4_000_000
#: Language of a text without letters.
UNKNOWN = "und"
#: ASCII letters in lower case, bytes of other scripts as they are, all else blank.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                for b in range(256))


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the hashed byte trigrams of a whole text, blanks included."""
    counts = np.zeros(FEATURES, np.int64)
    for first in range(0, len(text), PIECE_BYTES):
        b = np.frombuffer(text[first:first + PIECE_BYTES + 2].translate(LETTERS), np.uint8)
        b = b.astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(18), minlength=FEATURES)
    return counts


def codewords(languages: int, bits: int = CODE_BITS, tries: int = 200) -> np.ndarray:
    """A ``languages`` x bits matrix of -1 and 1 with well separated rows.

    Up to six languages get every distinct split of the languages as a column;
    more get the best of ``tries`` seeded random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    splits = 2 ** (languages - 1) - 1
    if splits <= bits:
        column = np.arange(1, splits + 1)
        return np.where(np.arange(languages)[:, None] < languages - 1,
                        column >> np.arange(languages)[:, None] & 1, 0) * 2.0 - 1
    rng = np.random.default_rng(0)
    best, best_gap = None, -1
    for _ in range(tries):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        gap = ((bits - code @ code.T) / 2 + bits * np.eye(languages)).min()
        if gap > best_gap and (abs(code.sum(axis=0)) < languages).all():
            best, best_gap = code, gap
    return best


def trigram_model(docs: DataFrame, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the relative frequency of every trigram feature in each.

    Counts all rows with a language; each task adds up its own rows, so what
    is shuffled and collected is ``FEATURES`` numbers per language and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, 1, PIECE_BYTES):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if lang not in totals:
                    totals[lang] = np.zeros(FEATURES, np.int64)
                totals[lang] += trigram_counts(text)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                ["lang", "feature", "n"])

    counts = (texts(docs.where(F.col(lang_col).isNotNull()), lang_col, text_col)
              .mapInArrow(run, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), FEATURES), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["feature"].astype(int)] += counts["n"]
    return languages, table / table.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, languages: Sequence[str], frequencies: np.ndarray,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id_col``, ``lang_pred`` (``und`` for a null text, one without
    letters, or when no language was learned), ``score`` (0 to 1, how clearly
    the chosen codeword beats the others) and ``ambiguous`` (a language was
    chosen but its score is below ``AMBIGUOUS``).  Only the text is used."""
    code = codewords(len(languages))
    weights = np.stack([np.log(frequencies[bit > 0].mean(axis=0) if (bit > 0).any() else 1.0)
                        - np.log(frequencies[bit < 0].mean(axis=0) if (bit < 0).any() else 1.0)
                        + np.zeros(FEATURES)
                        for bit in code.T], axis=1) if len(languages) else np.zeros((FEATURES, 1))
    spread = np.abs(frequencies @ weights).mean(axis=0) if len(languages) else np.ones(1)
    trust = spread / max(spread.sum(), 1e-9)
    names = np.array([*languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, PIECE_BYTES):
            margins, lettered = [], []
            for text in part.column(1).to_pylist():
                counts = trigram_counts(text)
                total = counts.sum()
                margins.append(counts @ weights * (min(total, EVIDENCE) / max(total, 1)))
                lettered.append(any(map(str.isalpha, text.decode("utf-8", "replace"))))
            known = np.array(lettered) & bool(len(names) - 1)
            if len(names) > 1:
                signed = code[None] * np.array(margins)[:, None, :]
                loss = np.logaddexp(0, -signed) @ trust
                share = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best, score = loss.argmin(axis=1), 1 / share.sum(axis=1)
            else:
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(score), pa.array(known & (score < AMBIGUOUS))],
                ["id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (texts(docs, id_col, text_col)
            .mapInArrow(run, f"id {kind}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter, by a hash of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, base_dir, "documents")
    languages, frequencies = trigram_model(docs.where(~held_out()))
    return identify(docs, languages, frequencies).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
