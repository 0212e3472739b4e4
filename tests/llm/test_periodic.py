"""Runs of repeated words against a brute-force search."""

import random

from rillet.llm.periodic import periodic_runs, run_digests, word_runs


def plain_runs(words, min_length=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(min_length, 2 * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def made_up_words(rng):
    words, size, kinds = [], rng.randint(0, 90), rng.choice([1, 2, 3, 5, 30])
    while len(words) < size:
        part = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 20))]
        words += (part * 6)[:rng.randint(1, 5 * len(part))]
    return words


def test_equals_brute_force():
    rng = random.Random(2)
    for _ in range(1500):
        words, least = made_up_words(rng), rng.choice([12, 12, 4, 2])
        assert word_runs(words, least) == plain_runs(words, least), words


def test_very_long_texts():
    assert word_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    part = [b"%d" % i for i in range(50_000)]
    assert word_runs([b"x", *part, *part, *part[:9], b"y"]) == [(1, 100_009, 50_000)]
    rng = random.Random(3)
    assert word_runs([b"%d" % rng.randrange(40) for _ in range(200_000)]) == []


def test_table(spark):
    rng = random.Random(4)
    docs = [(i, " \t".join(w.decode() for w in made_up_words(rng)), "own") for i in range(60)]
    docs += [(None, "a b " * 9 + "c", "own"), (7, None, "own"), (7, "  \n", "own")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, runs string")
    got = periodic_runs(frame)
    assert got.columns == ["doc_id", "runs", "collapsed"]
    want = []
    for key, text, _ in docs:
        words = (text or "").encode().split()
        runs, gone = plain_runs(words), set()
        for start, length, period in runs:
            gone |= set(range(start + period, start + length))
        want.append((key, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()),
                  key=str) == sorted(want, key=str)
    rows = {r.doc_id: r for r in run_digests(got).where("doc_id is null").collect()}
    assert rows[None][1:6] == (1, 0, 18, 2, 9000)
    none = run_digests(got).where("doc_id = 7 and n_runs = 0").first()
    assert none[2:6] == (None,) * 4 and none.runs_sha256.startswith("e3b0c442")


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(periodic_runs(frame)).collect() == []
