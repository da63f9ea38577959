"""Converting legacy ARC web archives to WARC.

An ARC record is one header line, whose fields depend on the file's version, and
as many bytes as the line's last field declares.  The converter derives what a
WARC record also needs: an identifier, an ISO timestamp, a type, and digests.
Records with equal payloads are stored once; the others revisit that record.

Files are read and written by Spark, so they may lie in any store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tasks import with_library

# Fields of a record's header line after the URL, by version; the last is the length.
ARC_FIELDS = {
    b"1": ["ip", "date", "mime", "length"],
    b"2": ["ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
END_OF_RECORD = "\r\n\r\n"
_URL_START = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*://[^ ]*$")
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_RECORD = (
    "record_id string, kind string, url string, warc_date string, ip string, mime string, "
    "number long, head binary, payload binary, digest string"
)
WARC_RECORDS = (
    "record_id string, record_type string, url string, number long, payload_bytes long, payload_digest string, refers_to_record string"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """Header fields and content of each record of an ARC file; a cut-off last record keeps what is there.

    A line that is no header is passed over, with what follows it up to the next header.
    If it is the first part of a URL that holds a line break, it is put before the rest.
    """
    at, fields, begun = 0, ARC_FIELDS[b"1"], b""
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        at = end + 1
        if line.startswith(b"filedesc:"):
            # The version block is described by a version 1 line whatever the file's version.
            fields = ARC_FIELDS.get(data[at : at + 1], fields)
            values = line.split(b" ")[:4] + line.split(b" ")[-1:]
            header = dict(zip(["url", "ip", "date", "mime", "length"], values))
        else:
            header = dict(zip(["url", *fields], line.rsplit(b" ", len(fields))))
        if not (header.get("length", b"").isdigit() and header["date"].isdigit()):
            part_of_url = _URL_START.match(line) or (begun and line and b" " not in line)
            begun = begun + line + b"\n" if part_of_url else b""
            continue
        header["url"], begun = begun + header["url"], b""
        length = int(header["length"])
        yield header, data[at : at + length]
        at += length


def _header(head: bytes, name: str) -> str | None:
    found = re.search(rb"^" + re.escape(name.encode()) + rb":[ \t]*(.*?)\r?$", head, re.MULTILINE | re.IGNORECASE)
    return found[1].decode("utf-8", "replace") if found else None


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], types[t]) for k, (_, t) in enumerate(fields)], names=[n for n, _ in fields]
    )


def _in_batches(rows: Iterator[tuple], ddl: str, size: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, ddl)
            held = []
    yield _batch(held, ddl)


def _synthesise(batches: Iterator[pa.RecordBatch], number_header: str) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                for header, block in arc_records(_plain(content.as_py())):
                    url, date = header["url"].decode("utf-8", "replace"), header["date"].decode()
                    url = url.replace("\r", "%0D").replace("\n", "%0A")
                    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    kind = "warcinfo" if url.startswith("filedesc:") else "response" if head else "resource"
                    number, digest = _header(head, number_header), payload_digest(payload)
                    name = " ".join((url, date, str(number), digest))
                    yield (
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", kind, url,
                        f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                        header["ip"].decode(), header["mime"].decode(), int(number) if number else None, head, payload, digest,
                    )

    yield from _in_batches(rows(), _RECORD)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for r in batch.to_pylist():
                revisit = r["original"] is not None and r["original"] != r["record_id"]
                body = r["head"] + b"\r\n\r\n" if r["head"] else b""
                block = body if revisit else body + r["payload"]
                fields = {
                    "WARC-Type": "revisit" if revisit else r["kind"],
                    "WARC-Target-URI": None if r["kind"] == "warcinfo" else r["url"],
                    "WARC-Date": r["warc_date"],
                    "WARC-Record-ID": f"<{r['record_id']}>",
                    "WARC-IP-Address": None if r["ip"] == "0.0.0.0" else r["ip"],
                    "WARC-Payload-Digest": f"sha1:{r['digest']}",
                    "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
                    "WARC-Profile": _PROFILE if revisit else None,
                    "WARC-Refers-To": f"<{r['original']}>" if revisit else None,
                    "Content-Type": "application/http; msgtype=response" if r["head"] else r["mime"],
                    "Content-Length": len(block),
                }
                lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
                yield (f"WARC/1.0\r\n{lines}\r\n".encode() + block,)

    yield from _in_batches(rows(), "record binary")


def convert_arc_files(spark: SparkSession, arc_path: str, warc_path: str, number_header: str = "X-Record-Number") -> None:
    """Write the records of all ARC files in ``arc_path`` as gzipped WARC files to ``warc_path``.

    Of HTTP responses with equal payloads, empty ones included, the one with the
    largest number keeps the payload and the others become revisits of it.  The
    number comes from the HTTP header ``number_header``; records without one are all
    stored in full.  A file is read whole by one task, as ARC files have about 100 MB.
    Malformed header lines are passed over (see :func:`arc_records`); repeated records
    have the same identifier, and each is written.
    """
    files = spark.read.format("binaryFile").load(arc_path).select("content")
    records = with_library(files).mapInArrow(partial(_synthesise, number_header=number_header), _RECORD)
    numbered = records.filter("kind = 'response' and number is not null")
    originals = numbered.groupBy("digest").agg(F.max_by("record_id", F.struct("number", "record_id")).alias("original"), F.count("*").alias("n"))
    # Only payloads that occur repeatedly have an original to look up.
    known = records.join(originals.filter("n > 1").select("digest", "original"), "digest", "left").withColumn(
        "original", F.when(F.col("number").isNotNull(), F.col("original"))
    )
    # A WARC record ends with two line breaks, which the text writer puts after every row.
    composed = known.mapInArrow(_compose, "record binary").selectExpr("cast(record as string)")
    composed.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(warc_path)


def warc_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a WARC file."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        header = data[at:end]
        length = int(_header(header, "Content-Length"))
        yield header, data[end + 4 : end + 4 + length]
        at = end + 4 + length + len(END_OF_RECORD)


def _read(batches: Iterator[pa.RecordBatch], number_header: str) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for content in batch.column(0):
                for header, block in warc_records(_plain(content.as_py())):
                    get = partial(_header, header)
                    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    kind, number, refers = get("WARC-Type"), _header(head, number_header), get("WARC-Refers-To")
                    size = _header(head, "Content-Length") if kind == "revisit" else len(payload)
                    digest = get("WARC-Payload-Digest").removeprefix("sha1:") if kind == "revisit" else payload_digest(payload)
                    yield (
                        get("WARC-Record-ID").strip("<>"), kind, get("WARC-Target-URI"), int(number) if number else None,
                        None if size is None else int(size), digest, refers.strip("<>") if refers else None,
                    )

    yield from _in_batches(rows(), WARC_RECORDS, 5000)


def read_warc_files(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """``WARC_RECORDS`` of all WARC files in ``path``, digests and sizes taken from the payloads.

    A revisit has no payload; its digest comes from its header and its size from the
    ``Content-Length`` of the HTTP response.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return with_library(files).mapInArrow(partial(_read, number_header=number_header), WARC_RECORDS)
