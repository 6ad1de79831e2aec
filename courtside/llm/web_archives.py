"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a record that names its version and the fields of its
header lines; every record declares its length. WARC wants more: an identifier,
an ISO timestamp, a type and a digest for each record, which are derived from
what the ARC record has. A payload that an earlier record already holds is
written as a revisit of it.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm import tables

#: Payloads from this size on are stored once.
LEAST_SHARED = 100
#: Fields of a header line by version; the last is the length of what follows.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
_ROWS = 64


def _open(path: str) -> BinaryIO:
    with open(path, "rb") as f:
        zipped = f.read(2) == b"\x1f\x8b"
    return gzip.open(path, "rb") if zipped else open(path, "rb")


def arc_records(file: BinaryIO) -> Iterator[dict]:
    """Records of an ARC file of version 1 or 2, without the opening one: header fields, place and content."""
    fields, place = ARC_FIELDS["1"], -1
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        opening = values[0].startswith("filedesc:")
        names = ARC_FIELDS["1"] if opening and len(values) == 5 else ARC_FIELDS["2"] if opening else fields
        if len(values) < len(names):
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        # Only a url may hold spaces, so fields are counted from the end.
        record = dict(zip(names[1:], values[len(values) - len(names) + 1 :], strict=True)) | {"url": " ".join(values[: len(values) - len(names) + 1])}
        length = int(record["length"])
        content = file.read(length)
        if len(content) < length:
            raise ValueError(f"the record of {record['url']} ends early")
        if opening:
            version = content.split(b" ", 1)[0].decode("ascii", "replace").strip()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        place += 1
        yield record | {"place": place, "content": content}


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header block, with its empty line, and payload of a stored HTTP response; others have no header block."""
    if content.startswith(b"HTTP/"):
        end = re.search(rb"\r?\n\r?\n", content)
        if end:
            return content[: end.end()], content[end.end() :]
    return b"", content


def _warc_headers(file: str, record: dict, payload: bytes, digest: str) -> dict[str, str]:
    """What WARC needs and ARC lacks, the same on every run."""
    date = datetime.strptime(record["date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    http = record["url"].startswith(("http:", "https:"))
    return {
        "WARC-Type": "response" if http else "resource",
        "WARC-Record-ID": f"<urn:uuid:{record_id(file, record['place'])}>",
        "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": record["url"],
        "WARC-IP-Address": record["ip"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response" if http else record["type"],
    }


def record_id(file: str, place: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{place}"))


def _write_warc(out: BinaryIO, headers: dict[str, str], block: bytes) -> None:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items() if v and v != "-")
    # Each record is a member of its own, so readers can start at any of them.
    out.write(gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0))


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def _per_file(rows: Callable, names: list[str]) -> Callable:
    """A task step that reads one file after another and hands on a few rows at a time."""
    def run(batches):
        for batch in batches:
            for given in batch.to_pylist():
                waiting = []
                for row in rows(given):
                    waiting.append(row)
                    if len(waiting) >= _ROWS:
                        yield waiting
                        waiting = []
                if waiting:
                    yield waiting

    return lambda batches, schema: (pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema) for rows in run(batches))


def convert(archives: DataFrame, folder: str) -> DataFrame:
    """Write a WARC file into `folder` for each ARC file of `archives` (path), and return their paths.

    Of payloads alike from LEAST_SHARED bytes on, the one captured first is a
    response, by date and then by file and place; later ones refer to it. All
    paths must be reachable from every worker. A file without records gives an
    empty WARC file; one that isn't ARC, or ends early, is an error.
    """
    index_schema = pa.schema([("path", pa.string()), ("place", pa.int64()), ("date", pa.string()), ("url", pa.string()), ("digest", pa.string())])

    def index(given: dict) -> Iterator[tuple]:
        with _open(given["path"]) as f:
            for r in arc_records(f):
                payload = split_http(r["content"])[1]
                if len(payload) >= LEAST_SHARED:
                    yield given["path"], r["place"], r["date"], r["url"], hashlib.sha256(payload).hexdigest()

    read_index = _per_file(index, index_schema.names)
    paths = archives.select("path").distinct()
    found = tables.settled(paths.mapInArrow(lambda b: read_index(b, index_schema), "path string, place long, date string, url string, digest string"), "archive-index")
    firsts = found.groupBy("digest").agg(F.min(F.struct("date", "path", "place", "url")).alias("held"), F.count("*").alias("n")).where("n > 1")
    later = found.join(firsts, "digest").where("path <> held.path or place <> held.place")
    later = paths.join(later.groupBy("path").agg(F.collect_list(F.struct("place", "held")).alias("later")), "path", "left")

    def write(batches):
        for batch in batches:
            for given in batch.to_pylist():
                held = {x["place"]: x["held"] for x in given["later"] or []}
                name = re.sub(r"(\.arc)?(\.gz)?$", ".warc.gz", os.path.basename(given["path"]))
                part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
                with _open(given["path"]) as f, open(part, "wb") as out:
                    for r in arc_records(f):
                        head, payload = split_http(r["content"])
                        headers = _warc_headers(given["path"], r, payload, hashlib.sha256(payload).hexdigest())
                        if first := held.get(r["place"]):
                            headers |= {
                                "WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                "WARC-Refers-To": f"<urn:uuid:{record_id(first['path'], first['place'])}>", "WARC-Refers-To-Target-URI": first["url"],
                            }
                            _write_warc(out, headers, re.sub(rb"(?im)^content-length:.*\n", b"", head[:-2]) + b"Content-Length: %d\r\n\r\n" % len(payload) if head else b"")
                        else:
                            _write_warc(out, headers, r["content"])
                # A task that runs again writes the same bytes, which replace these at once.
                os.replace(part, os.path.join(folder, name))
                yield pa.RecordBatch.from_pydict({"path": [os.path.join(folder, name)]})

    return tables.settled(later.mapInArrow(write, "path string"), "archive-paths")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of WARC files (path): one row each, without the payload itself.

    record_id, record_type, date, url, http (the stored header block),
    payload_bytes and payload_digest, of the full payload for revisits too,
    and refers_to, the record_id that a revisit names. A response whose
    payload doesn't have the digest it was stored with is an error.
    """
    names = ["record_id", "record_type", "date", "url", "http", "payload_bytes", "payload_digest", "refers_to"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    bare = lambda x: x.removeprefix("<urn:uuid:").removesuffix(">") if x else None

    def rows(given: dict) -> Iterator[tuple]:
        with _open(given["path"]) as f:
            for h, block in warc_records(f):
                head, payload = split_http(block)
                size, digest = len(payload), h.get("warc-payload-digest", "").removeprefix("sha256:")
                if h["warc-type"] == "revisit":
                    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                    size = int(length[1]) if length else None
                elif hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{given['path']}: the payload of {h['warc-record-id']} is damaged")
                yield bare(h["warc-record-id"]), h["warc-type"], h["warc-date"], h.get("warc-target-uri"), head.decode("utf-8", "replace"), size, digest, bare(h.get("warc-refers-to"))

    read = _per_file(rows, names)
    return archives.select("path").mapInArrow(lambda b: read(b, schema), ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names))
