import base64
import gzip
import hashlib

import pytest

from ridestack.llm.web_archives import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
#: Made up: a payload that holds a whole record and the beginning of another.
NESTED = (
    "before WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nfalse\r\n\r\n"
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 70000\r\n\r\nand no end"
)


def rows():
    texts = [f"<p>page {i}</p>" * (i % 50) for i in range(400)] + [NESTED * 40, NESTED, "é" * 30_000, None, "", NESTED]
    return [(i, f"http://site.example/{i}", text, "own") for i, text in enumerate(texts)]


def expected(rows):
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    return {
        page_id: (
            "response" if largest[html or ""] == page_id else "revisit",
            url,
            None if largest[html or ""] == page_id else largest[html or ""],
            base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
            len((html or "").encode()),
            (html or "").encode() if largest[html or ""] == page_id else None,
        )
        for page_id, url, html, _ in rows
    }


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("block_bytes", [1 << 25, 3000])
def test_records_come_back_whole_whatever_payloads_hold(spark, scratch, compress, block_bytes):
    archives = write_archives(spark.createDataFrame(rows(), SCHEMA), f"{scratch}/out", compress)
    found = read_archives(archives, block_bytes).collect()
    assert len(found) == len(rows())
    assert {r.page_id: (r.record_type, r.url, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload) if r.payload else r.payload if r.payload is None else b"") for r in found} == expected(rows())


def test_archives_of_other_tools_are_unpacked_to_find_their_records(spark, scratch):
    plain = write_archives(spark.createDataFrame(rows(), SCHEMA).coalesce(1), f"{scratch}/plain", compress=False)
    members = []
    for path in [r.path.removeprefix("file:") for r in plain.collect()]:
        records, data = [], open(path, "rb").read()
        while data:
            head = data.index(b"\r\n\r\n")
            length = next(int(x[15:]) for x in data[:head].split(b"\r\n") if x.startswith(b"Content-Length:"))
            records.append(data[: head + length + 8])
            data = data[head + length + 8 :]
        members += [gzip.compress(record) for record in records]
    with open(f"{scratch}/other.warc.gz", "wb") as out:
        out.write(b"".join(members))
    other = spark.createDataFrame([(f"{scratch}/other.warc.gz", sum(map(len, members)))], "path string, bytes long")
    assert {r.page_id for r in read_archives(other, 5000).collect()} == set(range(len(rows())))


def test_missing_ids_repeated_rows_and_no_rows(spark, scratch):
    odd = [(None, None, "a", ""), (None, "u\r\nv", "a", ""), (3, None, "b", ""), (3, None, "b", ""), (2, None, "b", ""), (None, None, "b", "")]
    found = read_archives(write_archives(spark.createDataFrame(odd, SCHEMA), f"{scratch}/odd")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.url or "") for r in found) == [
        (0, "response", 0, ""), (0, "response", 0, "u%0D%0Av"), (0, "revisit", 3, ""), (2, "revisit", 3, ""), (3, "response", 0, ""), (3, "response", 0, ""),
    ]
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")).collect() == []
