"""Convert legacy ARC web archives to WARC.

An ARC file starts with a version block that tells how many fields its record
lines have; each line ends with the record's declared length.  The converter
works in two passes so that no payload is ever shuffled: the first lists every
record with the digest of its payload, then equal payloads are matched on that
list, and the second rewrites each archive with the WARC identifiers, dates,
types and digests that the old format lacks.  A payload that another record
holds in full becomes a ``revisit`` of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.rows import read_file, write_file
from firmwatch.sources.store import durable

#: Fields of a record line by the version in the archive's first block.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    number: int
    fields: dict[str, bytes]
    http: bytes
    payload: bytes


def open_archive(path: str) -> io.BufferedIOBase:
    """A plain or gzipped archive as a stream of its uncompressed bytes."""
    file = read_file(path)
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file)


def read_arc(stream: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """The records of an ARC file after its version block.

    ``http`` is the response head with its blank line, empty if the record has
    none.  Raises ``ValueError`` if the version is unknown or a record is
    shorter than declared.
    """
    first = stream.readline()
    if not first:
        return
    version = stream.read(int(first.split()[-1])).split(None, 1)[0]
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version!r}")
    names = ARC_FIELDS[version]
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue  # records are parted by a newline
        fields = dict(zip(names, line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1), strict=True))
        length = int(fields["length"])
        body = stream.read(length)
        if len(body) != length:
            raise ValueError(f"record {number} is shorter than declared")
        yield ArcRecord(number, fields, *split_response(body))
        number += 1


def split_response(body: bytes) -> tuple[bytes, bytes]:
    """A record's response head, ended by a blank line, and its payload.

    Old crawlers also ended heads with bare newlines, or stored a head alone.
    """
    if not body.startswith(b"HTTP/"):
        return b"", body
    end = re.search(rb"\r?\n\r?\n", body)
    head, payload = (body[: end.start()], body[end.end() :]) if end else (body.rstrip(b"\r\n"), b"")
    return head + b"\r\n\r\n", payload


def warc_date(arc_date: bytes) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing parts count from their start."""
    digits = re.sub(rb"\D", b"", arc_date).decode()[:14]
    digits += "19700101000000"[len(digits) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def http_field(head: bytes, name: str) -> bytes | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return found[1] if found else None


def record_id(url: bytes, date: bytes, key: int | None, number: int) -> str:
    """The same record always gets the same identifier."""
    name = b"|".join((url, date, b"%d" % (number if key is None else key)))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name.decode('latin-1'))}>"


def _record_key(record: ArcRecord, key_field: str) -> int | None:
    value = http_field(record.http, key_field)
    return int(value) if value else None


def list_records(archives: DataFrame, key_field: str) -> DataFrame:
    """One row per record of the archives in column ``path``: its place, key, identity and payload digest."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_archive(path) as stream:
                    for r in read_arc(stream):
                        key = _record_key(r, key_field)
                        url, date = r.fields["url"], r.fields["date"]
                        rows.append({
                            "path": path, "number": r.number, "key": key, "id": record_id(url, date, key, r.number),
                            "url": url.decode("utf-8", "replace"), "date": warc_date(date),
                            "digest": hashlib.sha1(r.payload).digest(), "payload_bytes": len(r.payload),
                        })
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("path", pa.string()), ("number", pa.int64()), ("key", pa.int64()), ("id", pa.string()), ("url", pa.string()),
        ("date", pa.string()), ("digest", pa.binary()), ("payload_bytes", pa.int64()),
    ])
    return archives.select("path").mapInArrow(
        scan, "path string, number long, key long, id string, url string, date string, digest binary, payload_bytes long"
    )


def match_payloads(records: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``original`` to records whose payload another one holds: of equal payloads, the largest key stays whole."""
    whole = (
        records.where((F.col("payload_bytes") >= least_bytes) & F.col("key").isNotNull())
        .groupBy("digest")
        .agg(F.max(F.struct("key", "id", "url", "date")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    repeats = (F.col("payload_bytes") >= least_bytes) & (F.col("key") != F.col("original.key"))
    return records.join(whole, "digest", "left").withColumn("original", F.when(repeats, F.col("original")))


def _warc_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _converted(record: ArcRecord, key_field: str, original: dict | None) -> bytes:
    url, date = record.fields["url"], record.fields["date"]
    key = _record_key(record, key_field)
    kind = "revisit" if original else "response" if record.http else "resource"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id(url, date, key, record.number)),
        ("WARC-Date", warc_date(date)),
        ("WARC-Target-URI", url.decode("utf-8", "replace")),
        ("WARC-IP-Address", record.fields["ip"].decode("latin-1")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(record.payload).digest()).decode()),
        ("WARC-Payload-Length", str(len(record.payload))),
    ]
    if key is not None:
        fields.append(("WARC-Record-Key", str(key)))
    if original:
        fields += [
            ("WARC-Profile", SAME_PAYLOAD),
            ("WARC-Refers-To", original["id"]),
            ("WARC-Refers-To-Target-URI", original["url"]),
            ("WARC-Refers-To-Date", original["date"]),
            ("WARC-Refers-To-Key", str(original["key"])),
        ]
    content_type = "application/http; msgtype=response" if record.http else record.fields["content_type"].decode("latin-1")
    return _warc_record([*fields, ("Content-Type", content_type)], record.http + (b"" if original else record.payload))


def convert_archives(archives: DataFrame, folder: str, key_field: str = "X-Record-Key", least_bytes: int = 1000) -> DataFrame:
    """Rewrite each ARC file in column ``path`` as a WARC file in ``folder``; returns their ``path``.

    ``key_field`` names the response header with a record's whole-number key,
    which chooses among equal payloads; records without it stay whole, as do
    payloads under ``least_bytes``.  Each attempt of a task writes a file of its
    own, and the returned list, kept in the checkpoint folder, names those that
    count.
    """
    files = max(1, archives.count())
    listed = durable(list_records(archives.repartition(files, "path"), key_field))
    # One task per archive; only places and identities travel.
    repeats = match_payloads(listed, least_bytes).select("path", "number", "original").repartition(2 * files, "path")

    def convert(table: pa.Table) -> pa.Table:
        source = table.column("path")[0].as_py()
        numbers, found = table.column("number").to_pylist(), table.column("original").to_pylist()
        originals = {n: o for n, o in zip(numbers, found, strict=True) if o}
        path, out = write_file(folder, "records.warc.gz")
        with out, open_archive(source) as stream:
            info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source)}>")]
            about = f"software: ARC to WARC converter\r\nisPartOf: {source.rsplit('/', 1)[-1]}\r\n".encode()
            out.write(_warc_record([*info, ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/warc-fields")], about))
            for record in read_arc(stream):
                out.write(_converted(record, key_field, originals.get(record.number)))
        return pa.table({"path": [path]})

    return durable(repeats.groupBy("path").applyInArrow(convert, "path string"))


def read_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_records(archives: DataFrame) -> DataFrame:
    """The captures in the WARC files in column ``path``.

    Payload length and digest of a whole record are taken from its payload,
    those of a revisit from its header.
    """
    schema = pa.schema([
        ("key", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("record_type", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_archive(path) as stream:
                    for head, block in read_warc(stream):
                        if head["warc-type"] == "warcinfo":
                            continue
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                        length = int(head["warc-payload-length"])
                        if head["warc-type"] != "revisit":
                            payload = block[block.find(b"\r\n\r\n") + 4 :] if head["warc-type"] == "response" else block
                            if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, length):
                                raise ValueError(f"{head['warc-record-id']} is damaged")
                        key, original = head.get("warc-record-key"), head.get("warc-refers-to-key")
                        rows.append({
                            "key": key and int(key), "url": head["warc-target-uri"], "date": head["warc-date"],
                            "record_type": head["warc-type"], "payload_bytes": length, "payload_digest": digest,
                            "refers_to": original and int(original),
                        })
                yield pa.RecordBatch.from_pylist(rows, schema)

    dealt = archives.select("path").repartition(max(1, archives.count()), "path")
    return dealt.mapInArrow(
        scan, "key long, url string, date string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    )
