"""Archives give every page back, whatever its payload holds."""

import base64
import hashlib

import pytest

from compare import data_dir
from rillet.llm import archives
from rillet.llm.archives import archived_pages, read_archives, write_archives


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages):
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i] or "", i)
    return {i: (len((html or "").encode()), digest(html), first[html or ""])
            for i, html in pages.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    base = data_dir(scale)
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    got = archived_pages(spark, base).collect()
    assert len(got) == len(pages) and all(r.verified for r in got)
    want = expected(pages)
    for r in got:
        size, sha, first = want[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (size, sha)
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id
                                                else ("revisit", first))


def test_magic_inside_payloads(spark, tmp_path):
    # Payloads made up to look like records of their own.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: fake, 2: "x" + fake + fake, 3: "WARC/1.1\r\n", 4: "WARC/1.1\r\nContent-Length: 9",
             5: None, 6: "", 7: "é\r\n\r\n", 8: fake, 9: "plain", 10: "WARC/1.1\r\n" * 5}
    frame = spark.createDataFrame([(i, None if i == 9 else f"http://a b/{i}\n", h)
                                   for i, h in pages.items()], "page_id long, url string, html string")
    write_archives(frame.coalesce(2), str(tmp_path / "all"))
    got = {int(r.id): r for r in read_archives(spark, str(tmp_path / "all")).collect()}
    assert got.keys() == pages.keys()
    for i, (size, sha, first) in expected(pages).items():
        assert got[i].refers_to == (None if first == i else str(first))
        if first == i:
            assert (got[i].bytes, got[i].digest, got[i].claimed) == (size, sha, sha)


def test_null_ids_in_the_middle(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "one"), (None, "u", "two"), (3, None, "three"),
                                   (None, None, "one"), (5, "u", "one")],
                                  "page_id long, url string, html string")
    write_archives(frame.coalesce(1), str(tmp_path / "all"))
    got = read_archives(spark, str(tmp_path / "all")).collect()
    assert sorted((r.id or "", r.type, r.digest, r.refers_to) for r in got) == sorted([
        ("1", "response", digest("one"), None), ("", "response", digest("two"), None),
        ("3", "response", digest("three"), None), ("", "response", digest("one"), None),
        ("5", "revisit", digest(""), "1")])


def test_files_read_in_many_splits(spark, tmp_path):
    frame = spark.range(300).selectExpr("id as page_id", "'u' as url",
                                        "repeat(concat('p', id, 'WARC/1.1\r\n'), 40) as html")
    write_archives(frame.coalesce(1), str(tmp_path / "one"), least_bytes=10**9)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_archives(spark, str(tmp_path / "one")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(int(r.id) for r in got) == list(range(300))
    assert all(r.digest == r.claimed and r.type == "response" for r in got)


def test_split_size_changes_between_readings(spark, tmp_path, monkeypatch):
    frame = spark.range(300).selectExpr("id as page_id", "'u' as url",
                                        "repeat(concat('p', id, 'WARC/1.1\r\n'), 40) as html")
    write_archives(frame.coalesce(1), str(tmp_path / "one"), least_bytes=10**9)
    sizes, first = iter([20_000, 7_000]), archives.pieces

    def pieces(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(next(sizes)))
        return first(*args)

    monkeypatch.setattr(archives, "pieces", pieces)
    try:
        got = read_archives(spark, str(tmp_path / "one")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert next(sizes, None) is None
    assert sorted(int(r.id) for r in got) == list(range(300))
    assert all(r.digest == r.claimed and r.type == "response" for r in got)


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(frame, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
