"""Effects of filters against applying every order of them to the documents."""

import random
import re
from collections import Counter
from itertools import permutations

from rillet.llm.filter_audit import audit, failure_counts

DOCS = "doc_id long, text string, lang string, n int, good int, failed int"


def plain_failures(docs):
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    out = []
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": key is not None and first[text] < key}.items() if fails})
    return out


def plain_audit(docs, labels):
    failures = plain_failures(docs)
    marks = [{name for name, column in (("good", 1), ("toxic", 2))
              if any(row[0] == key and row[column] == 1 for row in labels)} for key, _, _ in docs]
    parts = [lang or "" for _, _, lang in docs]
    rows, total = {}, Counter()
    for order in permutations("ABCDE"):
        left = list(range(len(docs)))
        for step, letter in enumerate(order, 1):
            gone = [i for i in left if letter in failures[i]]
            left = [i for i in left if letter not in failures[i]]
            for part in set(parts):
                mine = [i for i in gone if parts[i] == part]
                fails = [f for f, p in zip(failures, parts) if p == part and letter in f]
                total[part, letter] += len(mine)
                rows[part, "".join(order), step] = [
                    sum(parts[i] == part for i in left), len(mine), len(fails) - len(mine),
                    sum(len(f) == 1 for f in fails), sum("good" in marks[i] for i in mine),
                    sum("toxic" in marks[i] for i in mine)]
    return {(part, order, step, *row, total[part, order[step - 1]])
            for (part, order, step), row in rows.items()}


def test_equals_every_order(spark):
    rng = random.Random(8)
    docs = []
    for i in range(150):
        words = [rng.choice(["word", "Word", "LOUD", "a", "é", "x%"]) if rng.random() < 0.3 else f"w{rng.random()}"
                 for _ in range(rng.choice([5, 99, 100, 160]))]
        docs.append((i, " ".join(words), rng.choice(["en", "de", None, ""])))
    docs += [(200 + i, docs[i * 3][1], "de") for i in range(20)] + [(300, None, "en"), (301, "", None)]
    # Made-up rows: no id, an id twice with one text, a text of white space.
    docs += [(None, docs[0][1], "en"), (None, docs[0][1], "en"), (1, docs[1][1], "de"), (302, " \n", "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 2)] + [(2, 1, 0), (None, 1, 1)]
    frame = spark.createDataFrame([(*row, 1, 1, 1) for row in docs], DOCS)
    counts = failure_counts(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = audit(counts, "part", "failed", "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"}).collect()
    assert len(got) == 3 * 600
    assert set(map(tuple, got)) == plain_audit(docs, [r for r in labels if r[0] is not None])


def test_empty_tables(spark):
    none = failure_counts(spark.createDataFrame([], DOCS),
                          spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit(none, "part", "failed", "ABCDE", {}).collect() == []
