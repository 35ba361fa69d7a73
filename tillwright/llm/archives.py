"""Web archives: legacy ARC files converted to WARC, and WARC files read.

An ARC file opens with a version block that names the fields of its record header lines; each
record is such a line and as many bytes as it declares. WARC wants more: identifiers, ISO
timestamps, record types and digests. They are derived from the record alone, so a repeated
conversion gives the same archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import map_columns, saved

_V1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
_V2 = ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"]
_END = b"\r\n\r\n"
_REPEAT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, record_type string, uri string, ip string, date string, content_type string, "
    "payload_digest string, payload_bytes long, refers_to string, head binary, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    """Archives may be compressed, as a whole or record by record."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _iso(date: str) -> str:
    """`yyyyMMddHHmmss` (shorter in early files) as an ISO time."""
    d = date + "19700101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head with its closing empty line, and the payload; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(_END)
    return head + end, payload


def arc_records(content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, as in RECORD, all with type `response` or `resource`.

    Blank lines between records don't count. A record that is cut short, at the end of a
    damaged file, raises an error.
    """
    file, fields = _opened(content), _V1
    while line := file.readline():
        if not line.strip():
            continue
        # A URL may hold spaces; what follows it may not.
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            block = file.read(int(parts[-1]))
            version, _, names = block.partition(b"\n")
            names = names.split(b"\n")[0].decode().split()
            fields = names or (_V2 if version.startswith(b"2") else _V1)
            continue
        named = dict(zip(fields, parts, strict=True))
        block = file.read(size := int(named["Archive-length"]))
        if len(block) < size:
            raise ValueError(f"ARC record of {named['URL']} ends after {len(block)} of {size} bytes")
        head, payload = _split_http(block)
        identity = b"\n".join((line, hashlib.sha1(block).digest()))
        yield (
            f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(identity).digest()[:16], version=5)}>",
            "response" if head else "resource", named["URL"], named["IP-address"], _iso(named["Archive-date"]),
            "application/http;msgtype=response" if head else named["Content-type"],
            sha1_base32(payload), len(payload), None, head, payload,
        )


def warc_bytes(record: dict) -> bytes:
    """One WARC record without the two line ends that close it; revisits have no payload."""
    block = (record["head"] or b"") + (b"" if record["refers_to"] else record["payload"])
    fields = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": record["record_id"], "WARC-Date": record["date"],
        "WARC-Target-URI": record["uri"], "WARC-IP-Address": record["ip"],
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Payload-Length": record["payload_bytes"], "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": _REPEAT if record["refers_to"] else None,
        "Content-Type": record["content_type"], "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END + block


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as in RECORD, whichever tool wrote it.

    Digests and lengths of payloads that are there are computed anew. A revisit has no payload: its
    digest is the declared one, and its length is null where the file doesn't tell it. A record that is cut
    short, at the end of a damaged file, raises an error.
    """
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        named, name = {}, ""
        while (line := file.readline()).strip():
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and name:
                # A long value may go on in the next line.
                named[name] += f" {text.strip()}"
                continue
            name, _, value = text.partition(":")
            name = name.strip().lower()
            named[name] = value.strip()
        block = file.read(size := int(named["content-length"]))
        if len(block) < size:
            raise ValueError(f"WARC record {named['warc-record-id']} ends after {len(block)} of {size} bytes")
        # Only responses and revisits have an HTTP head that isn't part of their payload.
        again = named["warc-type"] == "revisit"
        head, payload = _split_http(block) if again or named["warc-type"] == "response" else (b"", block)
        digest, length = named.get("warc-payload-digest"), named.get("warc-payload-length")
        yield (
            named["warc-record-id"], named["warc-type"], named.get("warc-target-uri"), named.get("warc-ip-address"),
            named["warc-date"], named.get("content-type"),
            (digest and digest.removeprefix("sha1:")) if again else sha1_base32(payload),
            (length and int(length)) if again else len(payload), named.get("warc-refers-to"), head, payload,
        )


def read_archives(spark: SparkSession, path: str, records: Callable[[bytes], Iterable[tuple]]) -> DataFrame:
    """The records of every archive file in a folder; a file is read by one task, which holds its content and some of its records."""
    files = spark.read.format("binaryFile").load(path)

    def rows(contents: list) -> Iterable[tuple]:
        for content in contents:
            yield from records(content)

    return map_columns(files, ["content"], rows, RECORD)


def convert_archives(spark: SparkSession, path: str, to: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write the ARC files of a folder as compressed WARC files to another.

    Of records with equal payloads of `least_bytes` or more, the last by `order` (default: by
    date, then identifier) keeps its payload; the others become revisits of it.
    """
    records = read_archives(spark, path, arc_records)
    order = F.struct("date", "record_id") if order is None else order
    kept = (
        records.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max(F.struct(order.alias("order"), "record_id")).alias("last"), F.count("*").alias("times"))
        .filter("times > 1").select("payload_digest", F.col("last.record_id").alias("kept_id"))
    )
    again = F.col("kept_id") != F.col("record_id")
    typed = records.join(saved(kept, "repeated-payloads"), "payload_digest", "left").select(
        "record_id", F.when(again, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        "uri", "ip", "date", "content_type", "payload_digest", "payload_bytes", F.when(again, F.col("kept_id")).alias("refers_to"),
        "head", F.when(again, None).otherwise(F.col("payload")).alias("payload"),
    )

    columns = typed.columns

    def rows(*values: list) -> Iterable[tuple]:
        for record in zip(*values, strict=True):
            yield (warc_bytes(dict(zip(columns, record, strict=True))),)

    made = map_columns(typed, columns, rows, "record binary")
    made.select(F.col("record").cast("string")).write.option("lineSep", _END.decode()).option("compression", "gzip").text(to)
