"""Remove passages that repeat anywhere in the corpus, by recompression.

A window of ``WINDOW`` consecutive words repeats when the same words also start
at another place, in the same document or another. Each document is rewritten
in rounds: runs of one symbol, then pairs of symbols, become new symbols. A
symbol's name is a hash of what it stands for, so equal passages get equal
symbols in every task, except near their ends. Every window is tied to the
highest-level symbol near its middle; equal windows are tied alike, so only
windows whose symbols are shared need to be compared at all.

Long repeats mostly share the whole stretch of text that belongs to a symbol,
which settles all its windows with one row. Where stretches differ, their
windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import map_texts
from ridestack.llm.texts import SequenceHashes, TextSlice, compress_texts, compressed_slices, find_words, mix, word_hashes
from ridestack.sources.workspace import new_run_dir

WINDOW = 35
#: Words on each side of a symbol's start that decide about its level and make its key.
CONTEXT = 7
ROUNDS = 3
_FAR = 1 << 40
_PLACE_BITS = np.uint64(26)


def symbol_ranks(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word how well it starts a symbol: by level, then by the symbol's name.

    A rank depends only on the ``CONTEXT`` words before the word and as many
    from it on, so it is the same wherever these words stand.
    """
    place = np.arange(len(hashes))
    start, name, low, high = place, hashes, place, place + 1
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    level, top = np.zeros(len(hashes), dtype=np.uint64), mix(hashes)

    def beside(values: np.ndarray, step: int, other: int) -> np.ndarray:
        """The value of each symbol's neighbour in its document; ``other`` where there is none."""
        found = np.full(len(values), other)
        here, there = (slice(1, None), slice(None, -1)) if step < 0 else (slice(None, -1), slice(1, None))
        found[here] = np.where(row[here] == row[there], values[there], other)
        return found

    for number in range(1, ROUNDS + 1):
        if len(name) < 2:
            break
        # A run is known by the different symbols on both sides.
        head = np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1]))
        heads = np.flatnonzero(head)
        lasts = np.append(heads[1:], len(name)) - 1
        run = (lasts - heads + 1).astype(np.uint64)
        low, high = (
            np.minimum(low[heads], beside(low, -1, -_FAR)[heads]),
            np.maximum(high[lasts], beside(high, 1, _FAR)[lasts]),
        )
        start, row = start[heads], row[heads]
        name = np.where(run > 1, mix(name[heads] ^ mix(run)), name[heads])

        # Names fall into two classes; a left one before a right one makes a pair.
        right = (mix(name + np.uint64(number)) >> np.uint64(63)).astype(bool)
        follows = beside(right.astype(np.int64), 1, -1)
        pair = ~right & (follows == 1)
        single_low = np.where(right, beside(low, -1, -_FAR), beside(low, 1, -_FAR))
        single_high = np.where(right, beside(high, -1, _FAR), beside(high, 1, _FAR))
        low, high = np.minimum(low, single_low), np.maximum(high, single_high)
        name = np.where(pair, mix(name * np.uint64(3) ^ np.append(name[1:], name[:1])), name)
        keep = np.append(True, ~pair[:-1])
        start, name, low, high, row = start[keep], name[keep], low[keep], high[keep], row[keep]
        known = (low >= start - CONTEXT) & (high <= start + CONTEXT)
        level[start[known]], top[start[known]] = number, name[known]
    return (level << np.uint64(60)) | (top >> np.uint64(4))


def window_ties(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word to which each stretch of windows is tied, and the stretch's first and last window.

    Windows and words are numbered within the slice; a window has the number
    of its first word.
    """
    none = np.zeros(0, dtype=np.int64)
    lengths = np.diff(first)
    if not len(lengths) or lengths.max() < WINDOW:
        return none, none, none
    count = len(hashes)
    # Of equal ranks the leftmost wins; places are told apart in the low bits.
    backwards = np.arange(count, 0, -1, dtype=np.uint64)
    ranks = (symbol_ranks(hashes, first) >> _PLACE_BITS << _PLACE_BITS) | backwards
    width = WINDOW - 2 * CONTEXT + 1
    best, covered = ranks, 1
    while 2 * covered <= width:
        best = np.maximum(best[:-covered], best[covered:])
        covered *= 2
    best = np.maximum(best[: len(best) - (width - covered)], best[width - covered :])
    windows = np.maximum(lengths - WINDOW + 1, 0)
    begin = np.cumsum(windows) - windows
    start = np.repeat(first[:-1] - begin, windows) + np.arange(windows.sum())
    tied = count - (best[start + CONTEXT] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    changes = np.flatnonzero(np.append(True, (tied[1:] != tied[:-1]) | (start[1:] != start[:-1] + 1)))
    return tied[changes], start[changes], start[np.append(changes[1:], len(start)) - 1]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents under a key of id and text, so that ids need not be unique; the id is ``own_id``."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("own_id"))


def _compressed(keyed: DataFrame) -> DataFrame:
    """``doc_id``, ``own_id`` and the compressed text, which takes a third less room in a shuffle."""

    def compress(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        return {"doc_id": ids} | compress_texts(part)

    return map_texts(keyed, compress, "doc_id long, size long, packed binary", carry=("own_id",))


def _stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, word ``at``, ``key`` of the words around it and ``stretch``, a hash of all its windows' words."""

    def find(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        words = find_words(part.data, part.offsets)
        hashes = word_hashes(part.data, words)
        tied, begin, end = window_ties(hashes, words.first)
        sequences = SequenceHashes(hashes)
        row = np.searchsorted(words.first, tied, side="right") - 1
        return {
            "doc_id": ids.take(pa.array(row)),
            "at": (tied - words.first[row]).astype(np.int32),
            "key": sequences.of(tied - CONTEXT, tied + CONTEXT).view(np.int64),
            "stretch": sequences.of(begin, end + WINDOW).view(np.int64),
        }

    return map_texts(docs, find, "doc_id long, at int, key long, stretch long")


def _single_windows(keyed: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Every window tied to one of the words ``ats`` of its document, with its hash and its tie's key."""
    schema = "doc_id long, start int, key long, window long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in compressed_slices(batch.column("size"), batch.column("packed")):
                words = find_words(part.data, part.offsets)
                hashes = word_hashes(part.data, words)
                tied, begin, end = window_ties(hashes, words.first)
                row = np.searchsorted(words.first, tied, side="right") - 1
                lists = batch.column("ats").slice(part.first_row, part.rows)
                asked = lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().to_numpy())
                chosen = np.isin(tied, asked)
                tied, begin, end, row = tied[chosen], begin[chosen], end[chosen], row[chosen]
                counts = end - begin + 1
                start = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                sequences = SequenceHashes(hashes)
                key = sequences.of(tied - CONTEXT, tied + CONTEXT).view(np.int64)
                row = np.repeat(row, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row + part.first_row)),
                        pa.array((start - words.first[row]).astype(np.int32)),
                        pa.array(np.repeat(key, counts)),
                        pa.array(sequences.of(start, start + WINDOW).view(np.int64)),
                    ],
                    names=["doc_id", "start", "key", "window"],
                )

    return _compressed(keyed).join(unsettled, "doc_id").select("doc_id", "size", "packed", "ats").mapInArrow(find, schema)


def repeated_windows(keyed: DataFrame) -> DataFrame:
    """Per key of ``_keyed``: words whose windows all repeat, and single repeated windows."""
    stretches = _stretches(keyed)
    shared = (
        stretches.groupBy("key")
        .agg(F.count("*").alias("places"), (F.min("stretch") == F.max("stretch")).alias("settled"))
        .where("places > 1")
        .select("key", "settled")
        .checkpoint()
    )
    ties = (
        stretches.select("doc_id", "at", "key")
        .join(shared, "key")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_set(at) filter (where settled)").alias("settled"),
            F.expr("collect_set(at) filter (where not settled)").alias("ats"),
        )
        .checkpoint()
    )
    unsettled = ties.where("size(ats) > 0").select("doc_id", "ats")
    # Parquet takes a quarter of a checkpoint's room: neighbouring windows share document and key.
    path = new_run_dir(keyed.sparkSession, "windows")
    _single_windows(keyed, unsettled).write.option("compression", "zstd").parquet(path)
    windows = keyed.sparkSession.read.parquet(path)
    repeated = windows.groupBy("window", "key").count().where("count > 1").drop("count").checkpoint()
    starts = windows.join(repeated, ["window", "key"]).groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return ties.select("doc_id", "settled").join(starts, "doc_id", "left")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every whole text.

    A word goes if any window that covers it repeats. What is kept is joined
    by single spaces. NULL texts count as empty; documents with fewer words
    than a window keep all. A row that occurs twice repeats itself, so it
    loses all its windows.
    """
    keyed = _keyed(docs)
    found = repeated_windows(keyed)
    schema = "doc_id long, n_words long, n_removed long, kept_text string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in compressed_slices(batch.column("size"), batch.column("packed")):
                rows, counts, removed = slice(part.first_row, part.first_row + part.rows), [], []
                settled, starts = batch.column("settled")[rows], batch.column("starts")[rows]
                words = find_words(part.data, part.offsets)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                asked = settled.flatten().to_numpy() + np.repeat(
                    words.first[:-1], settled.value_lengths().fill_null(0).to_numpy()
                )
                if len(asked):
                    tied, begin, end = window_ties(word_hashes(part.data, words), words.first)
                    chosen = np.isin(tied, asked)
                    np.add.at(edges, begin[chosen], 1)
                    np.add.at(edges, end[chosen] + WINDOW, -1)
                single = starts.flatten().to_numpy() + np.repeat(
                    words.first[:-1], starts.value_lengths().fill_null(0).to_numpy()
                )
                np.add.at(edges, single, 1)
                np.add.at(edges, single + WINDOW, -1)
                kept = np.cumsum(edges[:-1]) == 0
                texts = []
                for row in range(part.rows):
                    a, b = words.first[row], words.first[row + 1]
                    own, stay = part.text(row).split(), kept[a:b]
                    counts.append(b - a)
                    removed.append(b - a - int(stay.sum()))
                    if removed[-1]:
                        own = [own[i] for i in np.flatnonzero(stay)]
                    texts.append(b" ".join(own).decode("utf-8"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("own_id")[rows], pa.array(counts), pa.array(removed), pa.array(texts, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    joined = _compressed(keyed).join(found, "doc_id", "left")
    return joined.select("own_id", "size", "packed", "settled", "starts").mapInArrow(remove, schema)
