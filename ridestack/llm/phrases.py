"""Find phrases whose words stand together far more often than chance puts them there.

Text is lower-cased (ASCII letters) and cut into pieces at signs and line ends,
pieces into words. Everything is counted for each language on its own.

A phrase of two or three words is frequent only if all its parts are. So words
are counted first, then pairs of frequent words, then triples of frequent pairs.
What is frequent reaches the tasks as a bit map of fixed size: a bit set by
chance only lets a rare phrase be counted in vain. Phrases are counted in
counting quotient filters, merged shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack.llm.counting_filters import Counts, add_up, pack_shards, scramble, unpack, unscramble
from ridestack.llm.texts import TextSlice, Words, find_words, lower_ascii, mix, text_slices, word_hashes

#: Language of documents that name none.
NO_LANGUAGE = "und"
#: The bit map of frequent words or pairs has 2 to the power of this many bits (16 MB).
MAP_BITS = 27
#: A task merges its counters beyond so many, and hands them over if half as many are left.
MAX_COUNTERS = 2_000_000
#: Shards hold the counters of about so many words.
SHARD_WORDS = 2_000_000
_SALTS = 64

#: What each byte is to the words around it: letters stay, signs and line ends become a line feed, a tab a space.
_ROLE = np.arange(256, dtype=np.uint8)
_ROLE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_ROLE[0x09] = 0x20


def _slice_words(langs: pa.Array, part: TextSlice, seed: int) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Text by role, its words, the id of each word in its language, and a number for each word's piece."""
    data = _ROLE[lower_ascii(part.data)]
    words = find_words(data, part.offsets)
    names = [lang.encode() for lang in langs.slice(part.first_row, part.rows).to_pylist()]
    ends = np.cumsum([len(name) for name in names])
    spelled = np.frombuffer(b"".join(names), np.uint8)
    lang_ids = word_hashes(spelled, Words(ends - [len(name) for name in names], ends, None), seed)
    rows = np.repeat(np.arange(part.rows), np.diff(words.first))
    ids = mix(word_hashes(data, words, seed) + mix(lang_ids)[rows])
    breaks = np.append(0, np.cumsum(data == 0x0A))
    return data, words, ids, breaks[words.starts] + rows


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an Arrow array of strings."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    own = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(own)).cast(pa.string())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))


def count_words(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often each ``word`` occurs in each ``lang``, as ``n``, with the ``id`` that tasks know it by."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                data, words, ids, _ = _slice_words(batch.column(0), part, seed)
                distinct, at, counts = np.unique(ids, return_index=True, return_counts=True)
                rows = np.searchsorted(words.first, at, side="right") - 1 + part.first_row
                columns = [
                    batch.column(0).take(pa.array(rows)),
                    _gather(data, words.starts[at], words.ends[at]),
                    pa.array(distinct.view(np.int64)),
                    pa.array(counts),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "id", "n"])

    counted = _texts(docs).mapInArrow(count, "lang string, word string, id long, n long")
    return counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _bit_map(positions: DataFrame) -> np.ndarray:
    """A bit for each value that the long column ``key`` takes in its upper ``MAP_BITS`` bits."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    words = positions.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    bits = np.zeros(1 << MAP_BITS - 6, dtype=np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint64)


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MAP_BITS)
    return ((bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def _signed(ids: np.ndarray) -> pa.Array:
    return pa.array(ids.view(np.int64))


def count_phrases(docs: DataFrame, size: int, frequent: np.ndarray, min_count: int, shard_bits: int, seed: int = 0) -> DataFrame:
    """Phrases of ``size`` words that occur at least ``min_count`` times: word ids ``w1``, ``w2``, .. and ``a``.

    ``frequent`` is the bit map of frequent words for pairs, and of frequent
    pairs for triples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = [*[f"w{i + 1}" for i in range(size)], "a"]

    def filters(parts: list[Counts]) -> pa.RecordBatch:
        shards = list(pack_shards(*add_up(parts), shard_bits))
        columns = [pa.array([s for s, _ in shards], pa.int32()), pa.array([packed for _, packed in shards], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "counters"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Counts] = []
        for batch in batches:
            for part in text_slices(batch.column(1)):
                _, _, ids, pieces = _slice_words(batch.column(0), part, seed)
                whole = pieces[: len(ids) - size + 1] == pieces[size - 1 :]
                if size == 2:
                    often = _is_set(shared.value, ids)
                    whole &= often[:-1] & often[1:]
                else:
                    often = _is_set(shared.value, scramble([ids[:-1], ids[1:]])[0])
                    whole &= often[:-1] & often[1:]
                at = np.flatnonzero(whole)
                parts.append(add_up([(scramble([ids[at + i] for i in range(size)]), np.ones(len(at), np.int64))]))
                if sum(len(counts) for _, counts in parts) > MAX_COUNTERS:
                    parts = [add_up(parts)]
                    if len(parts[0][1]) > MAX_COUNTERS // 2:
                        yield filters(parts)
                        parts = []
        if parts:
            yield filters(parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []

        def phrases() -> pa.RecordBatch:
            keys, counts = add_up(parts)
            often = counts >= min_count
            columns = unscramble([key[often] for key in keys])
            return pa.RecordBatch.from_arrays([*map(_signed, columns), pa.array(counts[often])], names=names)

        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != shard:
                    if parts:
                        yield phrases()
                    shard, parts = number, []
                parts.append(unpack(packed.as_buffer(), number, shard_bits, size))
                if len(parts) > 1 and sum(len(counts) for _, counts in parts) > MAX_COUNTERS:
                    parts = [add_up(parts)]
        if parts:
            yield phrases()

    counted = _texts(docs).mapInArrow(count, "shard int, counters binary")
    dealt = counted.repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(merge, ", ".join(f"{name} long" for name in names))


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down, exactly."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _scored(a: Column, cuts: list[tuple[Column, Column]]) -> Column:
    """The cut with the lowest score as a struct; of equal ones the first."""
    options = [
        F.struct(_score(a, left, right).alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r"))
        for k, (left, right) in enumerate(cuts)
    ]
    return F.array_min(F.array(*options)).alias("best")


def find_phrases(docs: DataFrame, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best first.

    Needs ``lang`` and ``text``; a missing language is ``und``, a NULL text is
    empty and repeated rows count each time. A phrase that occurs ``a`` times
    (``min_count`` at least) is cut in two, so that ``score``, a million times
    ``a * a / (l * r)``, is lowest; ``l`` and ``r`` count the two parts. Two words
    are left out if a phrase of three holds them in half of all places or more.
    Equal scores are ranked by ``a``, then by text. ``n`` counts the language's words.
    """
    seed = 0
    while True:
        words = count_words(docs, seed).checkpoint()
        # Ids stand for words, so no two words may share one.
        if words.groupBy("id").count().where("count > 1").isEmpty():
            break
        seed += 1
    languages = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shard_bits = max(0, int(total // SHARD_WORDS).bit_length())
    words = words.where(F.col("n") >= min_count)
    pairs = count_phrases(docs, 2, _bit_map(words.select(F.col("id").alias("key"))), min_count, shard_bits, seed).checkpoint()

    def first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([_signed(scramble(ids)[0])], names=["key"])

    triples = count_phrases(docs, 3, _bit_map(pairs.mapInArrow(first_column, "key long")), min_count, shard_bits, seed).checkpoint()

    def word(place: int) -> DataFrame:
        spelled = [F.col("id").alias(f"w{place}"), F.col("word").alias(f"word{place}"), F.col("n").alias(f"n{place}")]
        return words.select(*spelled, *["lang"] * (place == 1))

    within = triples.select(F.inline(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))))
    within = within.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    alone = pairs.join(within, ["w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
    alone = alone.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", _scored(F.col("a"), [(F.col("n1"), F.col("n2"))])
    )
    heads = pairs.select("w1", "w2", F.col("a").alias("n12"))
    tails = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23"))
    longer = triples.join(heads, ["w1", "w2"]).join(tails, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    cuts = [(F.col("n1"), F.col("n23")), (F.col("n12"), F.col("n3"))]
    longer = longer.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", _scored(F.col("a"), cuts))

    found = alone.unionByName(longer).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each salt first, so that no task ranks all phrases of a language.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return found.join(languages, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
