"""Web archives (WARC) that are written and read by an index of their records.

Writing gives one index row for each record: file, offset, length, address and digest. Reading takes any
selection of these rows, sorts them by position and fetches neighbouring records with one
read, so a selection costs about as much as the bytes that it holds.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from timefeat.llm.text import stored
from timefeat.session import run_dir
from timefeat.sources import tables

# Shorter payloads are stored each time; a reference would take as much room.
MIN_SHARED_BYTES = 100

# Rows of one payload are dealt into so many groups before they meet, so that a payload of any number of pages stays small work.
_SHARES = 256

# Bytes between two records that are read along, bytes of one read, and bytes that a task reads.
GAP = 1 << 16
READ = 8 << 20
TASK = 128 << 20

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Rows (page_id, url, payload, payload_digest, refers_to).

    *refers_to* is the smallest id among the pages with the same payload, null for that page itself.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("payload_digest"), F.pmod(F.xxhash64("page_id", "url"), F.lit(_SHARES)).alias("share")
    )
    shares = (
        rows.filter(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("payload_digest", "share").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .groupBy("payload_digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("share").alias("shares"))
        .filter("n > 1 and first is not null")
    )
    # Written, so that its true size decides whether each task gets a copy or both sides are shuffled.
    firsts = stored(shares.select("payload_digest", "first", F.explode("shares").alias("share")), "shared-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(firsts, ["payload_digest", "share"], "left").select(
        "page_id", "url", "payload", "payload_digest", refers_to.alias("refers_to")
    )


def record_id(page_id: int | None) -> str:
    return f"urn:x-page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: the page as an HTTP response, or only its headers if it repeats another page."""
    name = record_id(page_id)
    target = re.sub(r"[^!-~]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode("utf-8", "replace")), url or name)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = http + payload
    if refers_to is not None:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{record_id(refers_to)}>"}
        block = http
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """(headers of the record and of the HTTP response, payload) of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {f"http {k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}, payload


def _page_of(name: str | None) -> int | None:
    return int(name[12:-1]) if name and name.startswith("<urn:x-page:") else None


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: datetime | None = None
) -> DataFrame:
    """Write a record for every page into archives in *folder* and return their index, which is stored too.

    Index rows: page_id, url, payload_digest, record_type, file, offset, length. Of pages with equal payloads of at least
    100 bytes the one with the smallest id holds the payload; the others refer to it. Every task writes a new file,
    and only tasks that finish enter the index, so files of lost tasks are never read. *folder* is an address that pyarrow
    can write to from every executor.

    A null payload is empty. Null addresses are written as the record's own name. Pages with null ids refer to others but are
    not referred to. Rows that repeat the smallest id each hold the payload. An empty table gives an empty index.
    """
    at = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(pages.sparkSession.createDataFrame([], INDEX).schema)

    def run(batches):
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        out, offset, file = None, 0, f"{uuid.uuid4().hex}.warc.gz"
        try:
            for batch in batches:
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                index = []
                for page_id, url, payload, digest, refers_to in zip(*((x.as_py() for x in c) for c in batch.columns)):
                    record = make_record(page_id, url, payload, digest, refers_to, at)
                    out.write(record)
                    kind = "response" if refers_to is None else "revisit"
                    index.append((page_id, url, digest, kind, file, offset, len(record)))
                    offset += len(record)
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in index], schema)
        finally:
            if out is not None:
                out.close()

    return stored(with_originals(pages, id_col, url_col, html_col).mapInArrow(run, INDEX), "archive-index")


def joined_ranges(ranges: list[tuple[str, int, int]], gap: int = GAP, longest: int = READ) -> list[tuple[str, int, int, int]]:
    """Reads (file, first byte, end, number of records) that cover the sorted *ranges* (file, offset, length)."""
    reads: list[tuple[str, int, int, int]] = []
    for file, offset, length in ranges:
        if reads:
            name, first, end, n = reads[-1]
            if name == file and offset - end <= gap and offset + length - first <= longest:
                reads[-1] = (name, first, max(end, offset + length), n + 1)
                continue
        reads.append((file, offset, offset + length, 1))
    return reads


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of *index* point to, read from the archives in *folder*.

    Returns (page_id, url, record_type, refers_to, payload_bytes, payload_digest) and with *payloads* the payload, which is
    null for pages that refer to another one. Length and digest are those of the full payload; a stored payload
    that does not have the digest of its header is an error. Any selection of index rows can be read, repeated ones too.
    """
    spark = index.sparkSession
    columns = RECORDS + ", payload binary" * payloads
    schema = to_arrow_schema(spark.createDataFrame([], columns).schema)
    size = index.agg(F.sum("length").alias("bytes")).first().bytes or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK))
    places = index.select("file", "offset", "length", "url").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def row(data: bytes, url: str | None) -> dict:
        head, payload = parse_record(data)
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        stored_here = head["WARC-Type"] == "response"
        if stored_here and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        found = (_page_of(head["WARC-Record-ID"]), url, head["WARC-Type"], _page_of(head.get("WARC-Refers-To")), int(head["http Content-Length"]), digest)
        return dict(zip(schema.names, (*found, payload if stored_here else None)))

    def run(batches):
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets, lengths, urls = (c.to_pylist() for c in batch.columns)
            at, opened, name = 0, None, None
            for file, first, end, n in joined_ranges(list(zip(files, offsets, lengths))):
                if file != name:
                    opened, name = store.open_input_file(f"{path}/{file}"), file
                data = opened.read_at(end - first, first)
                places = [(offsets[i] - first, lengths[i], urls[i]) for i in range(at, at + n)]
                yield pa.RecordBatch.from_pylist([row(data[o : o + size], url) for o, size, url in places], schema)
                at += n

    return places.mapInArrow(run, columns)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read every record back."""
    archives = run_dir(spark, "archives")
    index = write_archives(tables.read(spark, folder, "pages"), archives)
    return read_records(index, archives, payloads=False)
