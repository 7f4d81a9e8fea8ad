"""Web archives (WARC 1.1, one gzip member a record): a writer that stores repeated payloads once,
and a reader that splits large archives.

A reading task gets a byte range.  It looks for the gzip signature, takes a match for a record only
if it decodes to a WARC header, and reads the records that start inside its range, the last one
past its end.  So any number of tasks can share one archive without an index.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNATURE = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 64 << 10
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def record(page_id: int, url: str | None, payload: bytes, digest: str, response: int | None,
           date: str) -> bytes:
    """A gzipped record: the whole response, or a revisit of the page ``response``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if response is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
            f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if response is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{response}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> int:
    """Writes an archive for each partition into the new folder ``path`` and returns the number
    of records.

    Of pages with the same payload of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the
    smallest key is stored whole and the others as revisits of it.  A NULL page is empty.  A task
    that is run again replaces its own archive: a file gets its name only once it is complete.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Which page a revisit repeats is found from digests alone; payloads move by their own page's id.
    marks = rows.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("id", "digest")
    repeated = marks.groupBy("digest").agg(F.min("id").alias("response"), F.count("*").alias("n")).filter("n > 1")
    revisits = marks.distinct().join(repeated.drop("n"), "digest")
    rows = rows.join(revisits, ["id", "digest"], "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get(), 0
        store, folder = _filesystem(path)
        name = f"pages-{task.partitionId():06d}.warc.gz"
        draft = f"{folder}/_drafts/{name}-{task.taskAttemptId()}"
        store.create_dir(f"{folder}/_drafts")
        with store.open_output_stream(draft, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples():
                    whole = pd.isna(row.response) or row.response == row.id
                    out.write(record(row.id, row.url, row.payload, row.digest,
                                     None if whole else int(row.response), date))
                    n += 1
        store.move(draft, f"{folder}/{name}")
        yield pd.DataFrame({"records": [n]})

    return rows.mapInPandas(write, "records long").agg(F.sum("records")).first()[0] or 0


def members(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the WARC records whose gzip member starts in [start, end)."""
    at = start
    while at < end:
        source.seek(at)
        # Two bytes more, for a signature that starts on the last ones of the block.
        block = source.read(min(READ_BYTES, end - at) + 2)
        found = block.find(SIGNATURE)
        if found < 0:
            at += max(1, len(block) - 2)
            continue
        at += found
        content, after = _member(source, at, block[found:])
        if content is not None and at < end:
            yield at, content
        at = after


def _member(source, at: int, block: bytes) -> tuple[bytes | None, int]:
    """The record at ``at`` and where its member ends; None and the next byte if there is none."""
    unpacker, parts = zlib.decompressobj(31), []
    try:
        while block:
            parts.append(unpacker.decompress(block))
            at_end = unpacker.eof
            if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                break
            if at_end:
                return b"".join(parts), source.tell() - len(unpacker.unused_data)
            block = source.read(READ_BYTES)
    except zlib.error:
        pass
    return None, at + 1


def parse(content: bytes) -> dict:
    """The fields of a record that ``read_archives`` returns."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (
        line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields.get("content-length", len(block)))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        length = int(stated[1]) if stated else len(payload)
    revisit = fields.get("warc-type") == "revisit"
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "stated_digest": fields.get("warc-payload-digest"), "payload_bytes": length,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all ``*.warc.gz`` archives in the folder ``path``: ``archive``, ``offset``,
    ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``stated_digest``,
    ``payload_bytes`` and ``payload`` (NULL for revisits, whose length is the repeated payload's).

    Bytes that belong to no readable record are passed over.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                store, name = _filesystem(row.path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for offset, content in members(source, row.start, min(row.start + split_bytes,
                                                                          row.length)):
                        rows.append({"archive": row.path, "offset": offset} | parse(content))
                        held += len(content)
                        if held > SPLIT_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
             .select("path", "length").filter("length > 0"))
    splits = files.select("*", F.explode(F.expr(
        f"sequence(0L, length - 1, {split_bytes}L)")).alias("start"))
    # A stated number of tasks: the list of ranges is tiny, what they read is not.
    tasks = max(1, min(splits.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return splits.repartition(tasks).mapInPandas(
        read, "archive string, offset long, record_id string, record_type string, target_uri string,"
        " refers_to string, stated_digest string, payload_bytes long, payload binary")
