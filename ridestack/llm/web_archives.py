"""Write web pages as WARC archives, and read archives of any size back in parallel.

A page whose payload others share is stored once: the copy with the largest
``page_id`` is a ``response`` record, the others are ``revisit`` records that
name it. Archives have a gzip member for each record (``.warc.gz``) or are plain
(``.warc``).

To read, large archives are cut into blocks. No block can tell by itself where
its first record starts, as a payload may hold what looks like a record. So each
task lists every place in its block where a record may start, and where it would
end, and follows these links to the block's end. Pointer jumping across blocks
from the start of each file then leaves one entry for each block, and only
records that are reached from there are read.

Both steps reach files through ``pyarrow.fs``, so folders must be paths or URIs
that it can open on every machine.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 1 << 30
BLOCK_BYTES = 16 << 20
#: No more tasks than this read blocks; each may read several.
MAX_TASKS = 100_000
#: Rows that share a payload are dealt to so many groups when they look for its response.
SALTS = 16
#: Payload bytes in one batch of records.
BATCH_BYTES = 4 << 20

_PLAIN, _PACKED = b"WARC/1.1\r\n", b"\x1f\x8b\x08\x04"
_END = b"\r\n\r\n"
#: Fixed part of a gzip header with an extra field of 12 bytes: "sl", then the member's and the record's length.
_MEMBER = struct.Struct("<4sIBBH2sHII")
_HEAD_BYTES = 1 << 16
_PAGE_URN = "<urn:page:{}>"

_RECORDS = "record_type string, page_id long, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: str) -> F.Column:
    """Upper-case base32 of the SHA-1 of a column; NULL counts as empty."""
    # Five hexadecimal digits are four digits of base 32.
    hexadecimal = F.sha1(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")))
    fives = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _filesystem(uri: str) -> tuple[FileSystem, str]:
    # Spark also writes local paths as file:/folder, with a single slash.
    return FileSystem.from_uri("/" + uri[5:].lstrip("/") if uri.startswith("file:") else uri)


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _PAGE_URN.format("" if page_id is None else page_id)),
        ("WARC-Date", date),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", _PAGE_URN.format(refers_to)))
    fields.append(("Content-Length", str(len(block))))
    return _PLAIN + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + block + _END


def _member(record: bytes) -> bytes:
    """The record as a gzip member whose header says how long it is, so readers can skip it unread."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = _MEMBER.size + len(body) + 8
    head = _MEMBER.pack(_PACKED, 0, 0, 255, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def write_archives(
    pages: DataFrame, folder: str, compress: bool = True, date: dt.datetime | None = None, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` and ``bytes`` of each archive.

    NULL html counts as empty. Of equal payloads the row with the largest
    ``page_id`` is the response (each of them, if rows repeat it); all are if
    none has an id. ``date`` is the time of the crawl, by default now.

    A task that is run again writes a new file. The list of archives, stored in
    ``folder`` as well, names only files of tasks that were counted, so read
    archives by that list.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        size = 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "bytes"])

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                if out is None:
                    filesystem, base = _filesystem(f"{folder}/archives")
                    filesystem.create_dir(base)
                    name = f"{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
                    path, size, out = f"{folder}/archives/{name}", 0, filesystem.open_output_stream(f"{base}/{name}", compression=None)
                payload = html.as_py() or b""
                record = _record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date)
                size += out.write(_member(record) if compress else record)
                if size >= archive_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = rows.select("page_id", payload_digest("html").alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select("digest", "response_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    joined = rows.withColumns({"digest": payload_digest("html"), "salt": salt}).join(shared, ["digest", "salt"], "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    records = joined.select("page_id", "url", F.col("html").cast("binary"), "digest", refers_to.alias("refers_to"))
    records.mapInArrow(write, "path string, bytes long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _plain_end(file, at: int, head: bytes) -> int:
    """End of the plain record whose first bytes are ``head``; -1 if it is none."""
    stop = head.find(_END)
    lengths = [line[15:] for line in head[:stop].split(b"\r\n") if line[:15].lower() == b"content-length:"] if stop > 0 else []
    return at + stop + 8 + int(lengths[0]) if lengths and lengths[0].strip().isdigit() else -1


def _packed_end(file, at: int, head: bytes) -> int:
    """End of the gzip member that starts with ``head``; it is unpacked only if its header does not say."""
    if len(head) >= _MEMBER.size:
        _, _, _, _, extra, name, size, length, _ = _MEMBER.unpack(head[: _MEMBER.size])
        if (extra, name, size) == (12, b"sl", 8):
            return at + length
    unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
    file.seek(at)
    try:
        while not unpacker.eof and (data := file.read(1 << 20)):
            unpacker.decompress(data)
            at += len(data)
    except zlib.error:
        return -1
    return at - len(unpacker.unused_data) if unpacker.eof else -1


def _candidates(path: str, start: int, size: int, block_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a block where a record may start, and where the chain from each leaves the block."""
    magic, end_of = (_PACKED[:3], _packed_end) if path.endswith(".gz") else (_PLAIN, _plain_end)
    stop = min(start + block_bytes, size)
    filesystem, name = _filesystem(path)
    starts, ends = [], []
    with filesystem.open_input_file(name) as file:
        file.seek(start)
        data = file.read(stop - start + _HEAD_BYTES)
        found = data.find(magic)
        while 0 <= found < stop - start:
            end = end_of(file, start + found, data[found : found + _HEAD_BYTES])
            if start + found < end <= size:
                starts.append(start + found)
                ends.append(end)
            found = data.find(magic, found + 1)
    starts, ends = np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64)
    # Jump to the end of the end, and so on; each round doubles how far every link reaches.
    while len(starts):
        place = np.minimum(np.searchsorted(starts, ends), len(starts) - 1)
        further = np.where(starts[place] == ends, ends[place], ends)
        if np.array_equal(further, ends):
            break
        ends = further
    return starts, ends


def _tasks(archives: DataFrame, block_bytes: int) -> int:
    blocks = archives.agg(F.sum(F.ceil(F.col("bytes") / block_bytes))).first()[0] or 1
    return min(int(blocks), MAX_TASKS)


def _entries(archives: DataFrame, block_bytes: int) -> DataFrame:
    """For each block with a record: ``path``, ``bytes``, and ``at``, where its first true record starts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                starts, ends = _candidates(path, start, size, block_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(starts), pa.string()), pa.array(starts), pa.array(ends)], names=["path", "at", "next"]
                )

    blocks = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(block_bytes).cast("long"))).alias("start")
    )
    # Spark takes the size of these rows for that of their payloads: a fixed number of tasks keeps it from
    # reading all blocks in one, and the hint from broadcasting all links.
    dealt = blocks.repartition(_tasks(archives, block_bytes))
    links = dealt.mapInArrow(search, "path string, at long, next long").checkpoint().hint("merge")
    starts = links.select("path", "at").hint("merge")
    reached = starts.where("at = 0")
    # After each round the links reach twice as many blocks ahead, and so do the places reached.
    while True:
        further = reached.join(links, ["path", "at"]).select("path", F.col("next").alias("at"))
        further = further.join(starts, ["path", "at"], "left_semi").checkpoint()
        if further.isEmpty():
            break
        reached = reached.unionByName(further).checkpoint()
        ahead = links.select("path", F.col("at").alias("next"), F.col("next").alias("then"))
        links = links.join(ahead, ["path", "next"]).select("path", "at", F.col("then").alias("next")).checkpoint().hint("merge")
    return archives.join(reached.hint("merge"), "path")


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(_END)
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line[:15].lower() == b"content-length:")
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, refers_to = _number(fields["WARC-Record-ID"]), _number(fields.get("WARC-Refers-To"))
    return kind, page_id, fields.get("WARC-Target-URI"), refers_to, digest, length, payload if kind == "response" else None


def read_archives(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the archives (``path``, ``bytes``) that ``write_archives`` lists.

    Returns ``record_type``, ``page_id``, ``url``, ``refers_to`` (the response's
    ``page_id``), the ``payload_digest`` and ``payload_bytes`` that the record
    states for its full payload, and the ``payload``, which is NULL for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in _RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path, size, at in zip(*(column.to_pylist() for column in batch.columns)):
                packed = path.endswith(".gz")
                stop = min((at // block_bytes + 1) * block_bytes, size)
                filesystem, name = _filesystem(path)
                rows, held = [], 0
                with filesystem.open_input_file(name) as file:
                    while at < stop:
                        file.seek(at)
                        head = file.read(_HEAD_BYTES)
                        end = (_packed_end if packed else _plain_end)(file, at, head)
                        if not at < end <= size:
                            raise ValueError(f"{path} has no whole record at byte {at}")
                        file.seek(at)
                        data = head[: end - at] if end - at <= len(head) else file.read(end - at)
                        rows.append(_parse(zlib.decompress(data, zlib.MAX_WBITS | 16) if packed else data))
                        held += rows[-1][5]
                        at = end
                        if held > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    entries = _entries(archives, block_bytes).select("path", "bytes", "at")
    return entries.repartition(_tasks(archives, block_bytes)).mapInArrow(read, _RECORDS)
