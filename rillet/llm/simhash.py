"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint is a 64-bit majority vote over its word shingles.
Fingerprints that differ in a few bits must meet in a common bucket without
comparing all of them.  Each fingerprint is cut into three segments.  With at
most two differing bits one segment is equal in both, and another differs in
at most two bits.  The perfect binary Golay code has 4,096 codewords of 23
bits; any two words at distance two or less have a codeword within distance
four of both.  So a bucket is one exact segment plus the index of a codeword
near the segment before it, and a fingerprint has one or six such codewords
per segment.  Bucket mates are then verified by their real bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import bucket_links, connected, cut, majority_bits, slices, texts
from rillet.sources.tables import read_table

#: Seed of the shingle hash, the one Spark's own xxhash64 uses.
SEED = 42
#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
#: First bit and number of bits of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The keys find every pair up to this distance.
MAX_DISTANCE = 2
SLICE_BYTES = 4_000_000


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = 3) -> DataFrame:
    """``(id, bits)``: the 64-bit SimHash of every whole text.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white
    space, and every ``width``-word shingle counts as often as it occurs.  A
    text of fewer words is one shingle; a null, empty or blank text gives 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, join = xxhash.xxh64_digest, b" ".join
        for part in slices(batches, 1, SLICE_BYTES):
            digests, counts = [], []
            for text in part.column(1).to_pylist():
                words = text.lower().split()
                if len(words) > width:
                    grams = map(join, zip(*(words[i:] for i in range(width))))
                else:
                    grams = [join(words)] if words else []
                before = len(digests)
                digests.extend([digest(gram, SEED) for gram in grams])
                counts.append(len(digests) - before)
            hashes = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)
            bits = majority_bits(hashes, np.array(counts))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))],
                                             ["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts(docs, id_col, text_col).mapInArrow(run, f"id {kind}, bits long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial (11 bits)."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def golay_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes, the error patterns that lead to the
    codewords within distance four: one pattern of weight 0 to 2, or one of
    weight 3 and five of weight 4.  Unused places hold -1."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << place for place in places)
                             for places in combinations(range(23), weight)], np.int64)
        for s, pattern in zip(syndrome(patterns), patterns):
            table[s, used[s]] = pattern
            used[s] += 1
    return table


def golay_keys(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit word, or -1."""
    errors = patterns[syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fuzzy_keys(bits: DataFrame) -> DataFrame:
    """``(key, bits, node)`` rows: the buckets of every fingerprint."""
    patterns = golay_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_numpy().view(np.uint64)
            parts = [((words >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64)
                     for first, size in SEGMENTS]
            for exact in range(3):
                near = golay_keys(parts[exact - 1], patterns)
                row, place = np.nonzero(near >= 0)
                key = (near[row, place] << 24 | parts[exact][row]) * 3 + exact
                value = pa.array(words[row].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(key), value, value],
                                                 ["key", "bits", "node"])

    return bits.select("bits").mapInArrow(run, "key long, bits long, node long")


def near_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` or fewer
    differing bits (at most 2), directly or through others.

    Returns one row per document: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of its group.  Other columns of
    ``docs`` are not carried.  Texts without words share the fingerprint 0 and
    so one group.  Documents of equal fingerprint are one node from the start,
    so thousands of copies cost no more links than one document."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs up to {MAX_DISTANCE} bits apart")
    prints = cut(fingerprints(docs, id_col, text_col, width))
    first = prints.groupBy("bits").agg(F.min("id").alias("first"))
    groups = connected(bucket_links(fuzzy_keys(first), distance))
    ids = (groups.join(first, F.col("node") == F.col("bits"))
           .groupBy("root").agg(F.min("first").alias("group")))
    groups = groups.join(ids, "root").select(F.col("node").alias("bits"), "group")
    of_bits = first.join(groups, "bits", "left").select(
        "bits", F.coalesce("group", "first").alias("component_id"))
    return prints.join(of_bits, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_documents(read_table(spark, base_dir, "documents"))
