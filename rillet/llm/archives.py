"""WARC archives: writing pages, and reading records by verified boundaries.

An archive is found to be a chain: each record's length leads to the next.  A
task that starts in the middle of a file can only look for the magic words at
the start of a record, and a payload may hold the same words.  So every
sighting is a candidate with the offset of its successor, and pointer jumping
from the start of each file keeps the candidates that the chain reaches.

A payload that holds the magic words is put together from its pieces, which are
found again by their content.  How a file is split for reading may change
between two readings, as when an executor is lost; what it holds does not.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, discard, new_path, split_by_ids
from rillet.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Time stamp of records when none is given; archives of equal pages are equal.
DATE = "2025-06-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: F.Column) -> F.Column:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    digits = F.sha1(payload)
    chars = []
    for part in range(4):
        value = F.conv(F.substring(digits, 10 * part + 1, 10), 16, 10).cast("long")
        chars += [F.substring(F.lit(BASE32), F.shiftright(value, 35 - 5 * i).bitwiseAND(F.lit(31))
                              .cast("int") + 1, F.lit(1)) for i in range(8)]
    return F.concat(*chars)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, date: str = DATE) -> None:
    """Write one record per page, one archive per task, to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is a ``response`` and the others are ``revisit`` records
    that refer to it without repeating the payload.  A null page is empty; a
    null address gives no address header, and a null id reads back as null.  Only pages that may repeat another
    are shuffled."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    keys = rows.where(F.octet_length("payload") >= least_bytes).select("id", "digest")
    repeated = cut(keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select(F.col("digest").alias("_digest"), "first"))
    maybe, alone = split_by_ids(rows, "digest", repeated.select("_digest"))
    known = F.when((F.octet_length("payload") >= least_bytes) & (F.col("id") > F.col("first")),
                   F.col("first"))
    rows = (maybe.join(repeated, F.col("digest") == F.col("_digest"), "left")
            .select(*rows.columns, known.alias("refers_to"))
            .union(alone.withColumn("refers_to", F.lit(None).cast(pages.schema[id_col].dataType))))
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), size, F.lit(END))
    new = F.col("refers_to").isNull()
    block = F.when(new, F.concat(http, "payload")).otherwise(http)
    lines = [F.lit(MAGIC + "WARC-Type: "), F.when(new, "response").otherwise("revisit"),
             F.lit("\r\nWARC-Record-ID: <urn:page"),
             F.coalesce(F.concat(F.lit(":"), F.col("id").cast("string")), F.lit("")),
             F.lit(f">\r\nWARC-Date: {date}"),
             F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "),
                                 F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")), F.lit("")),
             F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
             F.when(new, "").otherwise(F.concat(
                 F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                       "identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                 F.col("refers_to").cast("string"), F.lit(">"))),
             F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
             F.octet_length("block").cast("string"), F.lit(END), F.col("block")]
    (rows.withColumn("block", block).select(F.concat(*lines).alias("value"))
     .write.option("lineSep", END).text(path))


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")) if v}


def parse_record(piece: bytes) -> tuple[int, dict[str, str], bytes]:
    """Length of a record after its magic words (-1: not a record), its
    headers and as much of its payload as ``piece`` holds."""
    head, found, rest = piece.partition(END.encode())
    fields = header_fields(head) if found else {}
    if not re.fullmatch(r"\d{1,15}", fields.get("content-length", "")):
        return -1, {}, b""
    size = int(fields["content-length"])
    block = rest[:size]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(END.encode())[2]
    return len(head) + len(END) + size + len(END), fields, block


FACTS = "type string, id string, refers_to string, claimed string, bytes long, digest string"


def record_facts(fields: dict[str, str], payload: bytes) -> tuple:
    def page(name: str) -> str | None:
        found = re.fullmatch(r"<urn:page:(.*)>", fields.get(name, ""))
        return found and found[1]
    return (fields.get("warc-type"), page("warc-record-id"), page("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:"), len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode())


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between sightings of the magic words, with its file, split and SHA-256."""
    piece = F.col("value").cast("binary")
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        piece.alias("piece"), F.unhex(F.sha2(piece, 256)).alias("content"))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """One row per sighting: ``file``, ``at`` and ``next`` (offset of its
    successor), the ``content`` hash of the piece after it and what the record
    says if the sighting is real."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = None, 0
        for batch in batches:
            rows = []
            for file, split, piece, content in zip(*(c.to_pylist() for c in batch.columns)):
                if place != (file, split):
                    place, at = (file, split), 0
                length, fields, payload = parse_record(piece)
                rows.append((file, split, at, len(piece), length, content,
                             *record_facts(fields, payload)))
                at += len(piece) + len(MAGIC)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                                             if rows else [pa.array([], t) for t in kinds], names)

    whole, text = pa.int64(), pa.string()
    kinds = [text, whole, whole, whole, whole, pa.binary(), text, text, text, text, whole, text]
    names = ["file", "split", "start", "size", "length", "content", "type", "id", "refers_to",
             "claimed", "bytes", "digest"]
    found = cut(pieces(spark, path).mapInArrow(
        run, f"file string, split long, start long, size long, length long, content binary, {FACTS}"))
    # A split's first offset is what all earlier splits of its file hold.
    sizes = found.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("held"))
    earlier = sizes.select("file", F.col("split").alias("before"), F.col("held").alias("part"))
    bases = (sizes.join(earlier, "file").groupBy("file", "split")
             .agg(F.sum(F.when(F.col("before") < F.col("split"), F.col("part")).otherwise(0))
                  .alias("base")))
    start = F.col("base") + F.col("start")
    return (found.join(bases, ["file", "split"]).where(start > 0)
            .select("*", (start - len(MAGIC)).alias("at"), (start + F.col("length")).alias("next")))


def owners(links: DataFrame) -> DataFrame:
    """``(file, at, owner, torn)``: for every sighting the record that holds it.

    The records are the candidates on the chain from offset 0 of each file; a
    record owns itself and all sightings in its payload, and is torn if it has
    any.  A file's candidates are three numbers each and bounded by its size, so
    each file is one group.  Every round doubles the jumps: n records take log n."""

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        seen, real = rows["at"].to_numpy(), rows["length"].to_numpy() > 0
        at, after = seen[real], rows["next"].to_numpy()[real]
        # Place n stands for the end: a successor that is no candidate.
        jump = np.searchsorted(at, after)
        jump = np.append(np.where(np.append(at, -1)[jump] == after, jump, len(at)), len(at))
        reached = np.zeros(len(at) + 1, bool)
        reached[0] = len(at) > 0 and at[0] == 0
        for _ in range(len(at).bit_length()):
            reached[jump[reached]] = True
            jump = jump[jump]
        at, after = at[reached[:-1]], after[reached[:-1]]
        holder = np.searchsorted(at, seen, "right") - 1
        held = holder >= 0
        held[held] = seen[held] < after[holder[held]]
        holder = holder[held]
        return pd.DataFrame({"file": rows["file"].iloc[0], "at": seen[held], "owner": at[holder],
                             "torn": np.bincount(holder, minlength=len(at))[holder] > 1})

    return (links.select("file", "at", "next", "length").groupBy("file")
            .applyInPandas(chain, "file string, at long, owner long, torn boolean"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: ``file``, ``at``, ``type``,
    ``id``, ``refers_to``, ``claimed`` (digest in the header), ``bytes`` and
    ``digest`` of the payload as read.

    Magic words inside payloads start no record.  A broken chain ends its file:
    records after a wrong length can't be told from payload."""
    links = cut(candidates(spark, path))
    owned = cut(links.join(owners(links), ["file", "at"]))
    facts = ["file", "at", "type", "id", "refers_to", "claimed", "bytes", "digest"]
    parts = owned.where("torn").select("file", "owner", "at", F.col("content").alias("_content"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(file, at, *record_facts(*parse_record(MAGIC.encode().join(held))[1:]))
                    for file, at, held in zip(*(c.to_pylist() for c in batch.columns))]
            kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], facts)

    # Equal pieces are interchangeable, so one of each is enough.
    again, _ = split_by_ids(pieces(spark, path).select("content", "piece"), "content",
                            parts.select("_content"))
    again = again.dropDuplicates(["content"])
    whole = (parts.join(again, F.col("content") == F.col("_content")).groupBy("file", "owner")
             .agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("held"))
             .select("file", "owner", "held.piece")
             .mapInArrow(joined, f"file string, at long, {FACTS}"))
    return owned.where("not torn").select(*facts).union(whole)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and describe each page.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, for a revisit that of the response it refers to), ``record_type``,
    ``refers_to`` and ``verified``, whether the payload has the digest that its
    header claims.  The archives are removed once they are read."""
    pages = read_table(spark, base_dir, "pages")
    path = new_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    records = cut(read_archives(spark, path).select(
        F.col("id").cast(kind).alias("page_id"), "type", "claimed", "bytes", "digest",
        F.col("refers_to").cast(kind).alias("refers_to")))
    discard(spark, path)
    # Only revisits look for another record; responses have no key to meet on.
    origin = records.where("type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("bytes").alias("_bytes"),
        F.col("digest").alias("_digest"))
    again = records.where("refers_to is not null").join(origin, "refers_to", "left").select(
        *records.columns, "_bytes", "_digest")
    alone = records.where("refers_to is null").select("*", F.col("bytes").alias("_bytes"),
                                                      F.col("digest").alias("_digest"))
    return alone.union(again).select(
        "page_id", F.coalesce("_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("_digest", "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        "refers_to", (F.coalesce("_digest", "digest") == F.col("claimed")).alias("verified"))
