"""Web archives (WARC): write pages as compressed records and read archives back, damaged ones too.

The reader salvages: when a record fails a check, it looks for the next place
where a valid record begins, goes on from there and reports the bytes between
as a gap, so one damaged record costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsheets.session import materialize
from factsheets.sources.files import open_folder, shared_path

ARCHIVE_BYTES = 16 << 20  # a new archive is begun beyond this size
MIN_REVISIT_BYTES = 100
VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # for pages that carry no capture time

RECORD_SCHEMA = (
    "file string, offset long, length long, kind string, warc_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary, error string"
)


def _record_id(number: int) -> str:
    return f"<urn:page:{number}>"


def _digest(data: bytes) -> str:
    return "sha256:" + base64.b16encode(hashlib.sha256(data).digest()).decode().lower()


def _record(page: dict) -> bytes:
    """One record: a response with its payload, or a revisit with the response's header only."""
    payload, original = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    url = "".join((page["url"] or "").split()) or "about:blank"
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha256:" + page["digest"],
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(original)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str):
    """Each task writes its own archives under names that no other attempt uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        out, name, size, records = None, "", 0, 0
        made: list[tuple[str, int, int]] = []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                pack = zlib.compressobj(5, wbits=31)
                data = pack.compress(_record(page)) + pack.flush()
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    made.append((name, size, records))
        if out is not None:
            out.close()
            made.append((name, size, records))
        names, sizes, counts = zip(*made) if made else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["file", "length", "n_records"]
        )

    return run


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to new archives in ``folder``: ``file, length, n_records``.

    Of pages with equal payloads of at least 100 bytes the one with the
    smallest id is archived in full; the others become revisits of it.  Null
    html is an empty payload, a null url ``about:blank``; page ids must be
    unique and not null.  The returned list names the archives that count:
    a task that was repeated may have left others behind.
    """
    folder = shared_path(pages.sparkSession, folder)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    keys = materialize(rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest"), "payload-digests")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    open_folder(folder, create=True)
    placed = rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(placed.mapInArrow(_write(folder), "file string, length long, n_records long"), "archives")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _parse(data: bytes, start: int) -> tuple[int, dict]:
    """The record at ``start`` of uncompressed bytes and where it ends; ValueError if it fails a check."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/1.", start) or head_end < 0:
        raise ValueError("no record header")
    fields = _fields(data[start:head_end])
    length = fields.get("content-length", "")
    if not length.isdigit():
        raise ValueError("no content length")
    end = head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record does not end where its length says")
    block = data[head_end + 4 : end]
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest.lower():
        raise ValueError("the block digest does not match")
    record = {
        "kind": "record",
        "warc_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
    }
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        said = _fields(http).get("content-length", "")
        record["payload_bytes"] = int(said) if said.isdigit() else len(payload)
    else:
        payload = block
        record["payload_bytes"] = len(block)
    record["payload"] = payload if record["warc_type"] != "revisit" else None
    return end + 4, record


def _member(data: bytes, start: int) -> tuple[int, dict]:
    """The record in the gzip member at ``start`` and where the member ends."""
    unpack = zlib.decompressobj(31)
    try:
        # Taking the input in pieces keeps a member from copying the rest of the archive.
        plain, at = [], start
        while not unpack.eof:
            piece = data[at : at + (1 << 16)]
            if not piece:
                raise ValueError("the gzip member is cut short")
            plain.append(unpack.decompress(piece))
            at += len(piece)
    except zlib.error as error:
        raise ValueError(f"gzip: {error}") from error
    whole = b"".join(plain)
    end, record = _parse(whole, 0)
    if end != len(whole):
        raise ValueError("bytes after the record in its gzip member")
    return at - len(unpack.unused_data), record


def read_records(data: bytes) -> Iterator[dict]:
    """Records and gaps of one archive in order, gzip members and plain records alike.

    Every byte belongs to exactly one row: ``kind`` is ``record`` or ``gap``,
    with ``offset`` and ``length``; gaps say in ``error`` which check failed.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        try:
            end, record = _member(data, at) if data.startswith(MEMBER, at) else _parse(data, at)
        except ValueError as error:
            if gap is None:
                gap, why = at, str(error)
            nexts = [x for x in (data.find(MEMBER, at + 1), data.find(b"WARC/1.", at + 1)) if x >= 0]
            at = min(nexts, default=len(data))
            continue
        if gap is not None:
            yield {"kind": "gap", "offset": gap, "length": at - gap, "error": why}
            gap = None
        yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"kind": "gap", "offset": gap, "length": len(data) - gap, "error": why}


def _read(with_payload: bool):
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in RECORD_SCHEMA.split(", ")])

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{k: r.get(k) for k in names} for r in rows], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                file, rows, size = path.as_py().rpartition("/")[2], [], 0
                for record in read_records(content.as_py() or b""):
                    if not with_payload:
                        record["payload"] = None
                    size += len(record.get("payload") or b"")
                    rows.append(record | {"file": file})
                    if len(rows) == 1000 or size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all ``*.warc`` and ``*.warc.gz`` files in ``folder`` (see ``read_records``).

    ``payload`` is null for revisits, gaps and without ``with_payload``;
    ``payload_bytes`` and ``payload_digest`` always describe the full payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(shared_path(spark, folder))
    # One archive in memory at a time, however many a task reads.
    return files.select("path", "content").mapInArrow(_read(with_payload), RECORD_SCHEMA)
