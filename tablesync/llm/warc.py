"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the dictionary with which
all others are compressed. Pages with the same long payload are stored once:
the page with the largest number is a ``response``, the others are ``revisit``
records that refer to it and keep only their headers.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices
from tablesync.llm.storage import new_folder, written

#: Mark of the skippable frame that carries a dictionary.
DICTIONARY = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"([!#$%&'*+.^_`|~0-9A-Za-z-]+):[ \t]*(.*?)[ \t]*\Z", re.S)


def _record(page: dict, date: str) -> bytes:
    """One archived page as an uncompressed record."""
    html, known = page["html"].encode("utf-8", "replace"), page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if known else http + html
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if known else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(html).hexdigest()}",
        *([f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"] if known else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[bytes, dict[str, str]]:
    """The first line and the named fields before an empty line."""
    first, *lines = data.split(b"\r\n")
    found = [_HEADER.match(line) for line in lines]
    if not all(found):
        raise ValueError(f"malformed header line in {data[:200]!r}")
    return first, {m[1].decode().lower(): m[2].decode("utf-8") for m in found}


def parse_record(data: bytes) -> dict:
    """A record's page number, payload size and digest, type and reference;
    raises where headers, lengths or the digest don't hold."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if version not in (b"WARC/1.0", b"WARC/1.1") or not end:
        raise ValueError(f"no WARC record: {data[:60]!r}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} has {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http)[1]["content-length"])
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its length or digest")
    number = lambda name: int(v) if (v := fields.get(name, "")[10:-1]) else None
    return {
        "page_id": number("warc-record-id"), "payload_bytes": length, "payload_digest": digest, "record_type": kind,
        "refers_to": number("warc-refers-to"), "url": fields["warc-target-uri"], "payload": payload,
    }


def read_archive(path: str, step: int = 1 << 16) -> Iterator[dict]:
    """All records of an archive, read a frame at a time."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        mark, size = struct.unpack("<II", file.read(8))
        if mark != DICTIONARY:
            raise ValueError(f"{path} doesn't begin with a dictionary")
        words = file.read(size)
        if words[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
            words = zstd.ZstdDecompressor().decompressobj().decompress(words)
        reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(words)) if words else zstd.ZstdDecompressor()
        data = file.read(step)
        while data:
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not data and not (data := file.read(step)):
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data
            yield parse_record(b"".join(parts))
            data = data or file.read(step)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # A repeated attempt writes a file of its own; the table of files names the one that counts.
        name, out, count = f"pages-{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in (part for whole in batches for part in slices(whole, "html")):
            records = [_record(page, date) for page in batch.to_pylist()]
            if out is None:
                try:
                    words = zstd.train_dictionary(1 << 15, [r[:4096] for r in records[:1000]])
                except zstd.ZstdError:  # too few records to learn from
                    words = zstd.ZstdCompressionDict(b"")
                writer = zstd.ZstdCompressor(level=3, dict_data=words, write_checksum=True) if len(words) else zstd.ZstdCompressor(level=3)
                out = store.open_output_stream(f"{root}/{name}")
                out.write(struct.pack("<II", DICTIONARY, len(words)) + words.as_bytes())
            out.write(b"".join(map(writer.compress, records)))
            count += len(records)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z", salts: int = 16) -> DataFrame:
    """Writes every row of ``pages`` (``page_id``, ``url``, ``html``) as a record
    and returns the table of archives: ``file, records``.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    largest ``page_id`` is a response and the others refer to it. Null pages are
    empty. Rows without an id are responses, as are rows that repeat the largest
    id. ``date`` is the records' date, for tables that have none.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.expr("coalesce(html, '')").alias("html")
    ).withColumn("digest", F.expr(f"CASE WHEN octet_length(html) >= {least} AND page_id IS NOT NULL THEN unhex(sha1(CAST(html AS binary))) END"))
    repeated = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # A payload may have a large part of all pages: its rows are dealt over several tasks.
    spread = written(repeated, f"{folder}/repeated").select(
        F.col("digest").alias("same"), "response", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("part")
    )
    dealt = rows.withColumn("salt", F.expr(f"CAST(pmod(page_id, {salts}) AS int)"))
    joined = dealt.join(spread, (F.col("digest") == F.col("same")) & (F.col("salt") == F.col("part")), "left")
    records = joined.select("page_id", "url", "html", F.expr("CASE WHEN response != page_id THEN response END").alias("refers_to"))
    return written(records.mapInArrow(_write(f"{folder}/archives", date), "file string, records long"), f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """Per record of the archives: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch["file"].to_pylist()):
            rows = []
            for record in read_archive(file):
                rows.append({n: record[n] for n in names})
                if len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.repartition(max(1, files.count()), "file").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages_at(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``pages`` table, written as archives and read back."""
    return read_archives(write_archives(spark.read.parquet(f"{base}/pages.parquet"), new_folder(spark, "archives")))
