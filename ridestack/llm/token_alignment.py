"""Align the tokens of two tokenizers, and count over the corpus which pair up.

One vocabulary is a byte-level BPE (A), the other a piece model with byte
fallback (B). Both cut ``" " + text``; wherever a token of each ends at the
same byte, the text falls into groups, and all A and B tokens of a group are
linked. Two passes over the documents are made. The first finds the distinct
linked pairs and in how many documents each occurs; a minimal perfect hash of
the pairs gives each a place in a dense vector, and the vectors of all tasks are
summed by segments. The second pass aligns the documents again and looks the
counts up, comparing every key with the one stored at its place.

Neither tokenizer joins what stands before and after a space that follows a
character other than white space. So each distinct stretch between such spaces
is aligned once per worker, and documents only add up their stretches.

Pairs are dealt into 256 buckets by their A token, so a bucket has at most
``|A| * |B| / 256`` pairs however large the corpus. Buckets are looked up
together up to ``MAX_PAIRS``; more pairs take further passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.byte_pairs import NumberTable, codec_from_json
from ridestack.llm.frames import map_texts
from ridestack.llm.perfect_hashing import PerfectHash
from ridestack.llm.texts import TextSlice, Words, text_slices, word_hashes

BUCKETS = 256
#: Pairs that one lookup table holds (about 13 bytes each), unless a single bucket has more.
MAX_PAIRS = 4_000_000
#: Entries of a dense vector that are summed together.
SEGMENT = 1 << 16
#: A worker forgets its stretches beyond so many.
MAX_KNOWN = 400_000
_PAIR_SHIFT = np.uint64(32)

_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. ``count - 1`` for each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _stretches(part: TextSlice) -> tuple[np.ndarray, Words]:
    """Each row's text with a space before it, and the stretches to align on their own."""
    data = np.insert(part.data, part.offsets[:-1], 0x20)
    offsets = part.offsets + np.arange(len(part.offsets))
    before = np.append(np.uint8(0), data[:-1])
    two_before = np.append(np.zeros(2, np.uint8), data[:-2])[: len(data)]
    # Letters of two bytes from 0xC3 on are no white space; after longer characters nothing is cut.
    solid = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (two_before >= 0xC3) & (two_before < 0xE0))
    begins = (data == 0x20) & solid
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    return data, Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


class Aligner:
    """Aligned stretches of text by number; ``links`` of stretch ``i`` are ``links[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a = codec_from_json(a_path)
        self.a_bytes = np.array([len(token) for token in self.a.tokens])
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_tokens = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.b_bytes = np.array([len(token) for token in self.b_tokens])
        self.b_space = self.b.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        self.known = NumberTable()
        #: Columns: A tokens, B tokens, groups, links, and 1 where the tokens do not give back the text.
        self.sizes = np.zeros((0, 5), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.uint64)
        self.bounds = np.zeros(1, dtype=np.int64)
        self.texts: list[str] = []

    def numbers(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of all rows by number, and the bounds of each row's stretches."""
        if self.known.count > MAX_KNOWN:
            self._forget()
        data, words = _stretches(part)
        hashes = word_hashes(data, words)
        found = self.known.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            self._learn(data, words.starts[at], words.ends[at])
            first = len(self.texts) - len(new)
            self.known.add(new, np.arange(first, len(self.texts), dtype=np.int32))
            found[missing] = self.known.find(hashes[missing])
        return found, words.first

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        lengths = ends - starts
        offsets = np.append(0, np.cumsum(lengths))
        own = data[np.repeat(starts, lengths) + _spread(lengths)]
        whole = own.tobytes()
        stretches = [whole[i:j] for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        a_ids, a_first = self.a.encode(TextSlice(0, offsets, own))
        # The piece model puts a space before each text by itself, except before an empty one.
        b_lists = [ids or [self.b_space] for ids in self.b.encode([s[1:].decode() for s in stretches], num_threads=1)]
        same = np.array([b"".join(map(self.b_tokens.__getitem__, ids)) == s for ids, s in zip(b_lists, stretches)])
        a_counts = np.diff(a_first)
        same &= np.add.reduceat(self.a_bytes[a_ids], a_first[:-1]) == lengths

        good = np.flatnonzero(same)
        a_ids = a_ids[np.repeat(same, a_counts)]
        a_counts = a_counts[good]
        b_counts = np.array([len(b_lists[i]) for i in good.tolist()], dtype=np.int64)
        b_ids = np.array([token for i in good.tolist() for token in b_lists[i]], dtype=np.int64)
        a_ends, b_ends = np.cumsum(self.a_bytes[a_ids]), np.cumsum(self.b_bytes[b_ids])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_size, b_size = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        b_first = np.cumsum(b_size) - b_size
        times = b_size[a_group]
        partners = b_ids[np.repeat(b_first[a_group], times) + _spread(times)]
        links = (np.repeat(a_ids, times).astype(np.uint64) << _PAIR_SHIFT) | partners.astype(np.uint64)

        stretch_of_group = np.searchsorted(np.cumsum(lengths[good]), cuts)
        sizes = np.zeros((len(starts), 5), dtype=np.int64)
        sizes[:, 4] = ~same
        sizes[good, 0], sizes[good, 1] = a_counts, b_counts
        sizes[good, 2] = np.bincount(stretch_of_group, minlength=len(good))
        sizes[good, 3] = np.bincount(stretch_of_group, a_size * b_size, minlength=len(good)).astype(np.int64)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes[:, 3])])
        self.links = np.concatenate([self.links, links])
        self._write_groups(a_ids, b_ids, a_group, b_group, a_size, b_size, sizes)

    def _write_groups(self, a_ids, b_ids, a_group, b_group, a_size, b_size, sizes) -> None:
        """The text of each new stretch: ids joined by commas, A from B by a bar, groups by semicolons."""
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        tokens = np.zeros(len(a_ids) + len(b_ids), dtype=np.int64)
        marks = np.zeros(len(tokens), dtype=np.int64)
        a_at = np.arange(len(a_ids)) + (b_end - b_size)[a_group]
        b_at = np.arange(len(b_ids)) + a_end[b_group]
        tokens[a_at], tokens[b_at] = a_ids, b_ids
        marks[a_at] = np.arange(1, len(a_ids) + 1) == a_end[a_group]
        marks[b_at] = 2 * (np.arange(1, len(b_ids) + 1) == b_end[b_group])
        written = [f"{token}{',|;'[mark]}" for token, mark in zip(tokens.tolist(), marks.tolist())]
        ends = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.texts += ["".join(written[a:b]) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _usable(part: TextSlice, aligner: Aligner, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows with text that the tokens of both vocabularies give back."""
    broken = np.append(0, np.cumsum(aligner.sizes[numbers, 4]))
    return (np.diff(part.offsets) > 0) & (broken[first[1:]] == broken[first[:-1]])


def _document_pairs(part: TextSlice, aligner: Aligner) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a slice, and how many of its documents hold each."""
    numbers, first = aligner.numbers(part)
    rows = np.repeat(np.arange(part.rows), np.diff(first))
    used = _usable(part, aligner, numbers, first)[rows]
    held = np.unique((rows[used] << 32) | numbers[used])
    rows, numbers = held >> 32, held & 0xFFFFFFFF
    counts = aligner.bounds[numbers + 1] - aligner.bounds[numbers]
    links = aligner.links[np.repeat(aligner.bounds[numbers], counts) + _spread(counts)]
    pairs, number = np.unique(links, return_inverse=True)
    return pairs, np.bincount(np.unique((np.repeat(rows, counts) << 32) | number) & 0xFFFFFFFF, minlength=len(pairs))


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, number = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, number, np.concatenate(counts))
    return distinct, total


def count_pairs(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``pairs`` of each ``bucket`` with their ``counts`` of documents, one row for each bucket and task or more."""

    def bucket_rows(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        bucket = ((pairs >> _PAIR_SHIFT) % np.uint64(BUCKETS)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(BUCKETS + 1)).tolist()
        filled = [(b, order[x:y]) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if y > x]
        columns = [
            pa.array([b for b, _ in filled], pa.int32()),
            pa.array([pairs[at].tobytes() for _, at in filled], pa.binary()),
            pa.array([counts[at].tobytes() for _, at in filled], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "pairs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pairs, counts = _aligner(a_path, b_path), [], []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found = _document_pairs(part, aligner)
                pairs.append(found[0])
                counts.append(found[1])
                if sum(map(len, pairs)) > MAX_PAIRS:
                    pairs, counts = ([x] for x in _summed(pairs, counts))
                    if len(pairs[0]) > MAX_PAIRS // 2:
                        yield bucket_rows(pairs[0], counts[0])
                        pairs, counts = [], []
        if pairs:
            yield bucket_rows(*_summed(pairs, counts))

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, pairs binary, counts binary")


def _distinct_pairs(counted: DataFrame) -> DataFrame:
    """The distinct ``pairs`` of each bucket and their number ``n``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, pairs = None, np.zeros(0, np.uint64)

        def row() -> pa.RecordBatch:
            columns = [pa.array([bucket], pa.int32()), pa.array([pairs.tobytes()], pa.binary()), pa.array([len(pairs)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["bucket", "pairs", "n"])

        for batch in batches:
            for number, found in zip(*(column.to_pylist() for column in batch.columns)):
                if number != bucket:
                    if bucket is not None:
                        yield row()
                    bucket, pairs = number, np.zeros(0, np.uint64)
                pairs = np.union1d(pairs, np.frombuffer(found, np.uint64))
        if bucket is not None:
            yield row()

    dealt = counted.select("bucket", "pairs").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(merge, "bucket int, pairs binary, n long")


def _sum_vectors(counted: DataFrame, table: PerfectHash) -> np.ndarray:
    """Documents of each pair at the pair's place: dense vectors of tasks, summed by segments."""
    shared = counted.sparkSession.sparkContext.broadcast(table)

    def segments(vector: np.ndarray) -> pa.RecordBatch:
        starts = range(0, len(vector), SEGMENT)
        columns = [pa.array([s // SEGMENT for s in starts], pa.int32()), pa.array([vector[s : s + SEGMENT].tobytes() for s in starts], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["segment", "vector"])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, vector = shared.value, None
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                vector = np.zeros(table.size, np.int64) if vector is None else vector
                vector[table.numbers(np.frombuffer(pairs.as_buffer(), np.uint64))] += np.frombuffer(counts.as_buffer(), np.int64)
        if vector is not None:
            yield segments(vector)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(vector.as_buffer(), np.int64)
        for segment, vector in sums.items():
            columns = [pa.array([segment], pa.int32()), pa.array([vector.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["segment", "vector"])

    schema = "segment int, vector binary"
    summed = counted.mapInArrow(scatter, schema).repartition("segment").mapInArrow(add, schema)
    return np.concatenate([np.frombuffer(row.vector, np.int64) for row in sorted(summed.collect())])


def _lookup(docs: DataFrame, a_path: str, b_path: str, table: PerfectHash, keys: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Every document aligned again, with the counts of those links whose pairs are in ``keys``."""
    places = table.numbers(keys)
    by_place = np.zeros_like(keys)
    by_place[places] = keys
    best = np.zeros(int(keys.max() >> _PAIR_SHIFT) + 1 if len(keys) else 1, dtype=np.int64)
    np.maximum.at(best, (by_place >> _PAIR_SHIFT).astype(np.int64), counts)
    shared = docs.sparkSession.sparkContext.broadcast((table, by_place, counts, counts == best[(by_place >> _PAIR_SHIFT).astype(np.int64)]))

    def align(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        table, keys, counts, is_best = shared.value
        aligner = _aligner(a_path, b_path)
        numbers, first = aligner.numbers(part)
        usable = _usable(part, aligner, numbers, first)
        distinct, number = np.unique(numbers, return_inverse=True)
        sizes = aligner.bounds[distinct + 1] - aligner.bounds[distinct]
        links = aligner.links[np.repeat(aligner.bounds[distinct], sizes) + _spread(sizes)]
        values = np.zeros((len(distinct), 6), dtype=np.int64)
        values[:, :4] = aligner.sizes[distinct, :4]
        if len(keys) and len(links):
            place = table.numbers(links)
            known = (place >= 0) & (keys[place] == links)
            owner = np.repeat(np.arange(len(distinct)), sizes)[known]
            np.add.at(values[:, 4], owner, is_best[place[known]])
            np.add.at(values[:, 5], owner, counts[place[known]])
        sums = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(values[number], axis=0)])
        totals = (sums[first[1:]] - sums[first[:-1]]) * usable[:, None]
        texts = list(map(aligner.texts.__getitem__, numbers.tolist()))
        bounds = first.tolist()
        groups = ["".join(texts[a:b])[:-1] if use else "" for a, b, use in zip(bounds, bounds[1:], usable.tolist())]
        return {"doc_id": ids, **dict(zip(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], totals.T.copy())), "groups": groups}

    return map_texts(docs, align, _ALIGNED)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Aligned tokens of every document, one row for each.

    ``a_path`` is a tokenizer file in JSON (byte-level BPE), ``b_path`` a piece
    model; every machine has both. Returns ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, ``n_best`` (links whose pair is in
    as many documents as any pair of its A token), ``count_sum`` (documents of
    each link's pair, added up) and ``groups`` as text: ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or that either vocabulary changes, has no
    tokens: its numbers are 0 and ``groups`` is empty. Rows are documents, also
    repeated ones and those without ``doc_id``.
    """
    counted = count_pairs(docs, a_path, b_path).checkpoint()
    distinct = _distinct_pairs(counted).checkpoint()
    tables: list[list[int]] = [[]]
    held = 0
    for row in distinct.select("bucket", "n").orderBy("bucket").collect():
        if tables[-1] and held + row.n > max_pairs:
            tables.append([])
            held = 0
        tables[-1].append(row.bucket)
        held += row.n

    aligned = []
    for buckets in tables:
        own = F.col("bucket").isin(buckets) if buckets else F.lit(False)
        rows = distinct.where(own).select("pairs").collect()
        keys = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(row.pairs, np.uint64) for row in rows]])
        table = PerfectHash(keys)
        counts = _sum_vectors(counted.where(own), table) if len(keys) else np.zeros(0, np.int64)
        aligned.append(_lookup(docs, a_path, b_path, table, keys, counts))
    if len(aligned) == 1:
        return aligned[0]
    # Each pass gives every row again with its own share of the counts; equal rows have equal shares.
    sums = ("n_best", "count_sum")
    keys = [field.split()[0] for field in _ALIGNED.split(", ") if field.split()[0] not in sums]
    rows = reduce(DataFrame.unionByName, aligned).groupBy(*keys).agg(
        F.expr(f"count(*) div {len(aligned)}").alias("copies"), *[F.sum(name).alias(name) for name in sums]
    )
    rows = rows.withColumns({name: F.expr(f"{name} div copies") for name in sums})
    repeated = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[field.split()[0] for field in _ALIGNED.split(", ")])
