"""Web pages as WARC archives, written and read back by many tasks at once.

Writing: each page becomes one record. Of pages with equal payloads of
``REVISIT_FROM`` bytes or more, that with the largest id is stored as a response, and
the others as revisits that name it and carry no payload.

Reading: an archive may be cut anywhere between tasks. Each task takes every
``WARC/1.`` in its part for the start of a record and works out where the next
record would start. Such a mark may also stand inside a payload. So the chain of
records is followed from the start of each file: first each task follows it to
the end of its own part, then these leaps are doubled until every part knows
where the chain enters it. Marks off the chain belong to the record before them.

Null payloads are empty. Pages without an id are written, and as responses unless
an equal payload has an id. Rows that share the largest id are all responses. No
pages give an archive without records. A record without a length ends the chain of
its file, and all that follows belongs to it. Files may also be compressed with
gzip, record by record or whole; a single task then reads such a file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize, run_dir

#: Payloads of so many bytes are stored once.
REVISIT_FROM = 1000

#: What each record starts with; its last figure is left to the record.
MARK = b"WARC/1."

LINE, GAP = "\r\n", "\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.I | re.M)


def _small(table: DataFrame) -> DataFrame:
    """Write a table that is mostly small, so that joins know its size: they send it around if it is, and shuffle otherwise."""
    path = run_dir(table.sparkSession, "web-archive-keys")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _headers(first: str, *fields: tuple[str, Column]) -> Column:
    """First line and fields, each with a line end; fields with a null value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit("")) for name, value in fields]
    return F.concat(F.lit(first + LINE), *lines, F.lit(LINE))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) as WARC files to a new folder."""
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    same = pages.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(F.count("digest").alias("n"), F.max("page_id").alias("kept"))
    same = _small(same.where("n > 1 and kept is not null").select("digest", "kept"))
    pages = pages.join(same, "digest", "left")
    again = (F.col("size") >= REVISIT_FROM) & F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    http = _headers("HTTP/1.1 200 OK", ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size")))
    pages = pages.withColumn("again", again).withColumn("block", F.concat(http, F.when(~F.col("again"), F.col("html")).otherwise("")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = _headers(
        "WARC/1.1",
        ("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("again"), _record_id(F.col("kept")))),
        ("WARC-Profile", F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    pages.select(F.concat(record, "block")).write.option("lineSep", GAP).text(folder)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    """(file, block, text): what stands between two marks, in order, for each part (block) of each file."""
    found = spark.read.option("lineSep", MARK.decode()).text(folder)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("text"))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each text its distance in bytes from the first text of its part."""
    now, size = None, 0
    for batch in batches:
        at = []
        for file, block, text in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), batch["text"], strict=True):
            if (file, block) != now:
                now, size = (file, block), 0
            at.append(size)
            size += text.as_buffer().size + len(MARK)
        yield batch.append_column("at", pa.array(at, pa.int64()))


def successor(text: bytes, at: int) -> int:
    """Where the text after the record that starts at this one would start; -1 without a length."""
    head = text.find(GAP.encode())
    length = _LENGTH.search(text, 0, head + 2) if head >= 0 else None
    if length:
        at += head + 2 * len(GAP) + int(length[1])
    elif text:
        return -1
    return at + len(MARK)  # before the first mark of a file stands nothing


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part: its size, and the place and successor of each text."""
    key, part = None, {}

    def row() -> pa.RecordBatch:
        file, block = key
        return pa.RecordBatch.from_pylist([{"file": file, "block": block, **part}], _PART)

    for batch in _place(batches):
        for file, block, text, at in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), batch["text"], batch["at"].to_pylist(), strict=True):
            if (file, block) != key:
                if key:
                    yield row()
                key, part = (file, block), {"size": 0, "at": [], "next": []}
            part["at"].append(at)
            part["next"].append(successor(text.as_py(), at))
            part["size"] = at + text.as_buffer().size + len(MARK)
    if key:
        yield row()


_PART = pa.schema({"file": pa.string(), "block": pa.int64(), "size": pa.int64(), "at": pa.list_(pa.int64()), "next": pa.list_(pa.int64())})


def leaps(at: list[int], following: list[int]) -> tuple[list[int], list[int]]:
    """For each place: where the chain from it leaves the part, and its last place before."""
    index, to, last = {}, [], []
    for place, after in zip(reversed(at), reversed(following), strict=True):
        k = index.get(after)
        index[place] = len(to)
        to.append(after if k is None else to[k])
        last.append(place if k is None else last[k])
    return to[::-1], last[::-1]


def _leaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            to, last = leaps(row["at"], row["next"])
            start, n = row["start"], len(to)
            yield pa.record_batch({
                "file": pa.array([row["file"]] * n, pa.string()),
                "block": pa.array([row["block"]] * n, pa.int64()),
                "at": pa.array([start + x for x in row["at"]], pa.int64()),
                "to": pa.array([start + x if x >= 0 else -1 for x in to], pa.int64()),
                "last": pa.array([start + x for x in last], pa.int64()),
            })


def _entries(found: DataFrame) -> DataFrame:
    """(file, block, entry, last) of each part that the chain from the start of its file enters.

    found holds a leap out of the part for each candidate. Each turn doubles the
    length of the leaps and the number of parts known.
    """
    reached, jumps = found.where("at = 0").select("file", "at"), found.select("file", "at", "to")
    while True:
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        new = materialize(ahead.join(found.select("file", "at"), ["file", "at"], "left_semi"))
        if new.isEmpty():
            return found.join(reached, ["file", "at"], "left_semi").select("file", "block", F.col("at").alias("entry"), "last")
        reached = materialize(reached.union(new))
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = materialize(jumps.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of records that hold marks: (file, block, at, owner), where owner is the place of the record."""
    for batch in batches:
        for row in batch.to_pylist():
            start, following = row["start"], dict(zip(row["at"], row["next"], strict=True))
            place = -1 if row["entry"] is None else row["entry"] - start
            chain = set()
            while place in following:
                chain.add(place)
                place = following[place]
            owner, owners = row["before"], []
            for at in row["at"]:
                owner = start + at if at in chain else owner
                owners.append(owner)
            goes_on = [own == after for own, after in zip(owners, owners[1:])] + [row["cut"]]
            shared = [k for k, at in enumerate(row["at"]) if at not in chain or goes_on[k]]
            yield pa.record_batch({
                "file": pa.array([row["file"]] * len(shared), pa.string()),
                "block": pa.array([row["block"]] * len(shared), pa.int64()),
                "at": pa.array([row["at"][k] for k in shared], pa.int64()),
                "owner": pa.array([owners[k] for k in shared], pa.int64()),
            })


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder: (file, type, id, uri, digest, refers_to, http, payload).

    http is the head of an HTTP response. Other records have none; their payload is their whole block.
    """
    texts = _texts(spark, folder)
    parts = materialize(texts.mapInArrow(_candidates, "file string, block bigint, size bigint, at array<bigint>, next array<bigint>"))
    in_file = Window.partitionBy("file").orderBy("block")  # a row for each part of a file
    parts = parts.withColumn("start", F.sum("size").over(in_file) - F.col("size"))
    found = materialize(parts.mapInArrow(_leaps, "file string, block bigint, at bigint, to bigint, last bigint"))
    parts = parts.join(_entries(found), ["file", "block"], "left")
    parts = parts.withColumn("before", F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)))
    parts = parts.withColumn("cut", ~F.lead(F.coalesce(F.col("entry") == F.col("start"), F.lit(False)), 1, True).over(in_file))
    pieces = _small(parts.mapInArrow(_pieces, "file string, block bigint, at bigint, owner bigint"))
    if pieces.isEmpty():  # no record holds a mark
        return _parsed(texts.select("file", F.col("text").cast("string").alias("record")).where("record <> ''"))

    placed = texts.mapInArrow(_place, "file string, block bigint, text binary, at bigint")
    whole = placed.join(pieces, ["file", "block", "at"], "left_anti").select("file", F.col("text").cast("string").alias("record"))
    shared = placed.join(pieces, ["file", "block", "at"]).groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("block", "at", F.col("text").cast("string").alias("text")))).alias("texts"))
    records = whole.union(shared.select("file", F.concat_ws(MARK.decode(), F.col("texts.text")))).where("record <> ''")
    return _parsed(records)


def _field(head: str, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _parsed(records: DataFrame) -> DataFrame:
    records = records.withColumn("head", F.substring_index("record", GAP, 1))
    body = F.substring(F.col("record").cast("binary"), F.octet_length("head") + F.lit(len(GAP) + 1), _field("head", "Content-Length").cast("int"))
    records = records.select("file", "head", body.alias("block"))
    is_http = F.coalesce(_field("head", "Content-Type").startswith("application/http"), F.lit(False))
    records = records.withColumn("http", F.when(is_http, F.substring_index(F.col("block").cast("string"), GAP, 1)))
    payload = F.when(is_http, F.substring("block", F.octet_length("http") + F.lit(len(GAP) + 1), F.octet_length("block"))).otherwise(F.col("block"))
    names = {"type": "WARC-Type", "id": "WARC-Record-ID", "uri": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
    return records.select("file", *[_field("head", name).alias(column) for column, name in names.items()], "http", payload.alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to new archives under the shared checkpoint folder, and read these back.

    Returns (page_id, type, refers_to, payload_bytes, payload_digest, payload) of each record;
    a revisit has the size and SHA-1 of the payload that it refers to, and no payload.
    """
    folder = run_dir(pages.sparkSession, "web-archives")
    write_archives(pages, folder)
    records, revisit = read_archives(pages.sparkSession, folder), F.col("type") == "revisit"
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast(pages.schema["page_id"].dataType)
    return records.select(
        page("id").alias("page_id"),
        "type",
        page("refers_to").alias("refers_to"),
        F.when(revisit, _field("http", "Content-Length").cast("bigint")).otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
