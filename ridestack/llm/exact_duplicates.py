"""Exact duplicates by a sharded cuckoo-filter index of text digests.

Texts are equal when they are identical after lower-casing ``A``-``Z``; NULL
counts as empty. Of equal texts the row with the largest ``doc_id`` stays.

Each task indexes the digests of its own documents and passes on one entry
for each live digest, so a text that fills a third of the corpus costs one row
a task. Entries then meet in the shard of their digest, where the same index
merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import keep_one_row, map_texts, with_row_keys, without_row_keys
from ridestack.llm.texts import lower_ascii

#: Entries of a task's own index before it passes them on and starts anew.
MAX_LIVE = 200_000
_SLOTS = 4
_MAX_MOVES = 200


class CuckooIndex:
    """Live digests with the document kept for each and the number of copies.

    A digest's 16-bit fingerprint lies in one of two buckets of four slots.
    The filter answers most lookups by fingerprint alone; where a fingerprint
    fits, the full digest stored beside it decides. When an insertion finds no
    room after many moves, the index doubles and is filled again from the
    stored digests, so no digest is ever lost.
    """

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = [0] * (buckets * _SLOTS)
        self.entries: list[list | None] = [None] * (buckets * _SLOTS)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        number = int.from_bytes(digest[:8], "little")
        mark = (number >> 48) or 1
        first = number & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The live entry ``[digest, kept id, copies]``, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot]

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it was not live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.marks[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def add(self, digest: bytes, doc_id: int | None, copies: int = 1) -> None:
        """Insert a document, or count it to the live entry of an equal text."""
        entry = self.find(digest)
        if entry is None:
            self._insert([digest, doc_id, copies])
            return
        entry[2] += copies
        if doc_id is not None and (entry[1] is None or doc_id > entry[1]):
            entry[1] = doc_id

    def _insert(self, entry: list) -> None:
        mark, bucket, second = self._places(entry[0])
        self.size += 1
        for candidate in (bucket, second):
            for slot in range(candidate * _SLOTS, candidate * _SLOTS + _SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        for move in range(_MAX_MOVES):
            slot = bucket * _SLOTS + move % _SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return
        stored = [*self.live(), entry]
        self._clear(2 * (self.mask + 1))
        for each in stored:
            self._insert(each)

    def live(self) -> Iterator[list]:
        return (entry for entry in self.entries if entry is not None)


def _entries(index: CuckooIndex) -> pa.RecordBatch:
    digests, ids, copies = zip(*index.live()) if index.size else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())],
        names=["digest", "keep_id", "group_size"],
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of every whole text in lower case."""

    def digest(ids: pa.Array, part) -> dict[str, object]:
        part.data = lower_ascii(part.data)
        digests = [hashlib.sha256(part.text(row)).digest() for row in range(part.rows)]
        return {"doc_id": ids, "digest": pa.array(digests, pa.binary())}

    return map_texts(docs, digest, "doc_id long, digest binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Rows that repeat both text and ``doc_id`` are one document received
    several times: they count in ``group_size`` and are all marked alike.
    Among equal texts a NULL ``doc_id`` is kept only if none has an id.
    """
    digests = text_digests(docs).checkpoint()
    schema = "digest binary, keep_id long, group_size long"

    def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, doc_id in zip(batch.column("digest").to_pylist(), batch.column("doc_id").to_pylist()):
                index.add(digest, doc_id)
            if index.size > MAX_LIVE:
                yield _entries(index)
                index = CuckooIndex()
        yield _entries(index)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                index.add(*row)
        yield _entries(index)

    groups = digests.mapInArrow(index_documents, schema).repartition("digest").mapInArrow(merge_shard, schema)
    return digests.join(groups, "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, that with the largest ``doc_id``; all columns unchanged."""
    keyed = with_row_keys(docs)
    digests = exact_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = digests.where("group_size > 1").select(F.col("doc_id").alias("row_key"), F.col("digest").alias("group"))
    largest = F.max(F.struct("doc_id", "row_key"))["row_key"]
    return without_row_keys(keep_one_row(keyed, groups, largest), docs)
