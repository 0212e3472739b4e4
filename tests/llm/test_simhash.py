"""Near-duplicate groups against a brute-force version over all pairs."""

import random

import numpy as np
import xxhash

from rillet.llm.common import bucket_links
from rillet.llm.simhash import fuzzy_keys, near_documents

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    votes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def plain_groups(prints, distance=2):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def made_up_docs():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    rows = []
    for family in range(12):
        words = rng.choices(vocabulary, k=rng.choice([2, 3, 40, 300, 700]))
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "Éa b", "éa b", "x " * 3000]
    rng.shuffle(rows)
    return [(7 * i + 3, text, "own", i) for i, text in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = made_up_docs()
    got = near_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    groups = plain_groups(prints)
    assert sorted(map(tuple, got)) == [(i, f"{prints[i]:016x}", groups[i]) for i in sorted(prints)]


def test_every_close_pair_shares_a_bucket(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 150)
    flips = np.array([[1 << int(a), 1 << int(b)] for a, b in rng.integers(0, 63, (150, 2))])
    bits = np.concatenate([base, base ^ flips[:, 0] ^ flips[:, 1]])
    frame = spark.createDataFrame([(int(b),) for b in np.unique(bits)], "bits long")
    linked = {frozenset(r) for r in bucket_links(fuzzy_keys(frame), 2).collect()}
    assert linked == {frozenset((int(a), int(b))) for a, b in zip(bits[:150], bits[150:]) if a != b}


def test_large_bucket_is_dealt_over_cells(spark):
    rows = [(1, 1 << i, i) for i in range(60)] + [(1, (1 << 60) | 7 << i, 100 + i) for i in range(9)]
    frame = spark.createDataFrame(rows, "key long, bits long, node long")
    edges = bucket_links(frame, 2, cell_rows=8).collect()
    group = {n: n for _, _, n in rows}
    for _ in rows:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    assert {group[n] for n in range(60)} == {0}
    assert {group[100 + i] for i in range(9)} == {100}


def test_empty_table(spark):
    assert near_documents(spark.createDataFrame([], SCHEMA)).collect() == []
