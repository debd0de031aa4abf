"""Reject documents whose text statistics are outliers within their language and source.

For each language and source a minimum-covariance-determinant estimate gives
the centre and the spread of the most concentrated three quarters of its
documents, so junk does not distort what counts as usual. A document is
rejected when its Mahalanobis distance from that centre is too large. A source
of few documents says little about itself, so it is judged mostly by its
language over all sources. All
estimation steps are Spark aggregations, so a source of any size is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import broadcast_if_small, map_texts
from ridestack.llm.texts import SequenceHashes, TextSlice, find_words, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
#: Share of each group's documents that the estimate rests on, and the factor that makes it fit normal data.
CORE_SHARE, CONSISTENCY = 0.75, 1.485
STEPS = 4
#: Squared distance beyond which a document is rejected; normal data exceed it once in 10 ** 9.
MAX_DISTANCE = 48.0
#: Documents from which on a source's own estimate outweighs that of its language.
OWN_WEIGHT_SIZE = 50
#: The transformed statistics and the least standard deviation that each is taken to have.
FEATURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.03),
    "repeated_share": ("n_repeat_words / n_words", 0.05),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.4),
}
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


_FITS = "lang string, source string, centre array<double>, core_size long, covariance array<double>, inverse array<double>"


def _row_sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def text_statistics(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, repeated lines and repeated words."""

    def count(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        words = find_words(part.data, part.offsets)
        # Bytes of a word that start a character.
        inside = np.zeros(len(part.data) + 1, dtype=np.int8)
        np.add.at(inside, words.starts, 1)
        np.add.at(inside, words.ends, -1)
        characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((part.data & 0xC0) != 0x80)

        length = len(words.starts)
        row = np.repeat(np.arange(part.rows), np.diff(words.first))
        covered = np.zeros(length, dtype=bool)
        if length >= REPEAT_WINDOW:
            start = np.flatnonzero(row[REPEAT_WINDOW - 1 :] == row[: length - REPEAT_WINDOW + 1])
            hashes = SequenceHashes(word_hashes(part.data, words)).of(start, start + REPEAT_WINDOW)
            keys = hashes + row[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
            again = start[counts[inverse] > 1]
            for step in range(REPEAT_WINDOW):
                covered[again + step] = True

        repeated_lines = []
        for i in range(part.rows):
            lines = [line for line in part.text(i).split(b"\n") if line and not line.isspace()]
            repeated_lines.append(len(lines) - len(set(lines)))
        return {
            "doc_id": ids,
            "n_words": np.diff(words.first),
            "word_chars": _row_sums(characters, part.offsets),
            "n_symbols": _row_sums(_IS_SYMBOL[part.data], part.offsets),
            "n_dup_lines": np.array(repeated_lines, dtype=np.int64),
            "n_repeat_words": _row_sums(covered, words.first),
        }

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, count, schema, carry=carry)


def _squared_distance() -> Column:
    """From the row's ``features`` to its group's ``centre``, by the inverse covariance ``inverse``."""
    size = len(FEATURES)
    off = [F.col("features")[i] - F.col("centre")[i] for i in range(size)]
    terms = [off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _invert(moments: DataFrame) -> DataFrame:
    """Adds covariance and inverse covariance of each group to the means of features and of their products."""
    size = len(FEATURES)
    floor = np.diag([least**2 for _, least in FEATURES.values()])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centre = np.array(batch.column("centre").to_pylist(), dtype=float)
            products = np.array(batch.column("products").to_pylist(), dtype=float).reshape(-1, size, size)
            spread = (products - centre[:, :, None] * centre[:, None, :]) * CONSISTENCY + floor
            columns = {name: batch.column(name) for name in ("lang", "source", "centre", "core_size")}
            for name, matrix in (("covariance", spread), ("inverse", np.linalg.inv(spread))):
                columns[name] = pa.array(matrix.reshape(-1, size * size).tolist())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return moments.mapInArrow(invert, _FITS)


def _blend(fits: DataFrame) -> DataFrame:
    """Estimates of sources drawn towards those of their language, the more the fewer documents they have."""
    size = len(FEATURES)
    whole = fits.where("source = ''").select("lang", F.col("centre").alias("lang_centre"), F.col("covariance").alias("lang_covariance"))

    def blend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            count = batch.column("core_size").to_numpy().astype(float)[:, None]
            weight = count**2 / (count**2 + OWN_WEIGHT_SIZE**2)
            mixed = []
            for name in ("centre", "covariance"):
                own, usual = (np.array(batch.column(c).to_pylist(), dtype=float) for c in (name, f"lang_{name}"))
                mixed.append(weight * own + (1 - weight) * usual)
            inverse = np.linalg.inv(mixed[1].reshape(-1, size, size)).reshape(-1, size * size)
            columns = [batch.column("lang"), batch.column("source"), pa.array(mixed[0].tolist()), pa.array(inverse.tolist())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "centre", "inverse"])

    schema = "lang string, source string, centre array<double>, inverse array<double>"
    return fits.where("source != ''").join(whole, "lang").mapInArrow(blend, schema)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``centre`` and ``inverse`` for each ``lang`` and ``source`` of ``rows``, which have ``features``.

    Starts from the medians and the least spreads, then takes concentration
    steps: the core share of documents nearest to the last estimate gives the
    next one. The same is done for each language as a whole, and small groups
    lean on that.
    """
    size = len(FEATURES)
    # A mark before each name keeps the empty one for all sources together.
    sources = F.array(F.concat(F.lit("="), "source"), F.lit(""))
    rows = rows.select("lang", "features", F.explode(sources).alias("source"))
    medians = F.array(*[F.percentile_approx(F.col("features")[i], 0.5) for i in range(size)])
    first = [1 / least**2 if i == j else 0.0 for i, (_, least) in enumerate(FEATURES.values()) for j in range(size)]
    fits = rows.groupBy("lang", "source").agg(medians.alias("centre"))
    fits = fits.withColumn("inverse", F.array(*map(F.lit, first))).checkpoint()
    for _ in range(STEPS):
        placed = rows.join(broadcast_if_small(fits), ["lang", "source"]).withColumn("distance", _squared_distance())
        limits = placed.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = placed.join(broadcast_if_small(limits.checkpoint()), ["lang", "source"]).where("distance <= limit")
        feature = [F.col("features")[i] for i in range(size)]
        moments = core.groupBy("lang", "source").agg(
            F.array(*map(F.avg, feature)).alias("centre"),
            F.array(*[F.avg(a * b) for a in feature for b in feature]).alias("products"),
            F.count("*").alias("core_size"),
        )
        fits = _invert(moments).checkpoint()
    return _blend(fits).withColumn("source", F.substring("source", 2, 1 << 30)).checkpoint()


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` also has ``lang`` and ``source``; NULL there is a group of its
    own. Texts of fewer than ``MIN_WORDS`` words, NULL ones included, or
    mostly of repeated words fail at once and have no part in the estimates.
    ``doc_id`` may be NULL or repeated: every row is judged by itself.
    """
    groups = docs.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")})
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features = F.array(*[F.expr(f"cast({formula} as double)") for formula, _ in FEATURES.values()])
    counted = text_statistics(groups, ("lang", "source")).withColumn("base_failed", F.expr(failed))
    counted = counted.withColumn("features", F.when(~F.col("base_failed"), features)).checkpoint()
    fits = robust_estimates(counted.where("not base_failed").select("lang", "source", "features"))
    judged = counted.join(broadcast_if_small(fits), ["lang", "source"], "left").withColumn("distance", _squared_distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return judged.withColumn("kept", kept).drop("features", "centre", "inverse")
