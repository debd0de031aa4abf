"""Pack token ids of documents into sequences of equal length along a space-filling curve.

Each document's hashed words are projected to a few dimensions, whose Hilbert
key orders the corpus so that alike documents lie side by side. Key ranges of
about equal text are cut into sequences one after the other, so only the last
sequence of a range is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.byte_pairs import codec_from_json
from ridestack.llm.frames import map_texts, release_memory
from ridestack.llm.texts import TextSlice, find_words, mix, word_hashes
from ridestack.llm.token_encoding import ENCODE_SLICE_BYTES

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
END_ID = 0
DIMENSIONS = 4
BITS = 8
#: A key range holds at most about so many characters of text, and at least so many where the corpus
#: has them: its last sequence is not full, which then wastes less than one token in a hundred.
RANGE_CHARS, LEAST_RANGE_CHARS = 32_000_000, 400_000
#: Beyond as many ranges, a task packs several.
MAX_TASKS = 50_000
#: Ranges are cut at quantiles of the curve where each document counts once for every so many characters.
SAMPLE_CHARS = 1_000
#: Directions on which hashed words are projected, the same in every task.
_DIRECTIONS = np.random.default_rng(7).standard_normal((4096, DIMENSIONS)).astype(np.float32)

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Index along the Hilbert curve of points with unsigned coordinates below ``2 ** bits``.

    ``points`` has a row for each point. Neighbours on the curve differ by one
    in one coordinate.
    """
    axes = points.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            # A set bit turns the lower part of the first axis around; a clear one swaps it with this axis.
            turned = (axis & bit) != 0
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(level)) & one, np.uint64((1 << level) - 1), np.uint64(0))
    axes ^= flips
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << one) | ((axis >> np.uint64(level)) & one)
    return keys


def curve_positions(ids: np.ndarray, part: TextSlice) -> np.ndarray:
    """Place of each document on the curve; the low bits spread equal documents by their id."""
    words = find_words(part.data, part.offsets)
    vectors = _DIRECTIONS[(word_hashes(part.data, words) & np.uint64(4095)).astype(np.int64)]
    counts = np.diff(words.first)
    sums = np.zeros((part.rows, DIMENSIONS), dtype=np.float32)
    if len(vectors):
        filled = np.flatnonzero(counts)
        sums[filled] = np.add.reduceat(vectors, words.first[filled])
    # Only the direction counts, so that long and short documents on one topic are neighbours.
    scaled = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-6)[:, None]
    points = np.clip((scaled + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.uint64)
    spread = np.uint64(63 - DIMENSIONS * BITS)
    return ((hilbert_keys(points) << spread) | (mix(ids.astype(np.uint64)) >> (np.uint64(64) - spread))).astype(np.int64)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents in sequences of ``sequence_tokens``.

    A document is its token ids by the tokenizer file, which every machine has
    at ``tokenizer_path``, then ``END_ID``. Returns for each piece its
    document's ``doc_id`` and ``doc_tokens``, where it ``start``s there, its
    ``length``, its ``sequence_id`` and ``offset``, and ``token_ids`` as
    little-endian unsigned 32-bit numbers. NULL texts count as empty and a
    repeated row is packed as often as it occurs.
    """
    spark = docs.sparkSession

    def place(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        length = np.diff(part.offsets)
        samples = 1 + length // SAMPLE_CHARS
        chars = np.zeros(samples.sum(), dtype=np.int64)
        chars[np.cumsum(samples) - samples] = length
        return {"position": np.repeat(curve_positions(ids.fill_null(-1).to_numpy(), part), samples), "chars": chars}

    placed = map_texts(docs, place, "position long, chars long")
    chars = F.coalesce(F.sum("chars"), F.lit(0))
    cuts = F.percentile_approx("position", [i / 1000 for i in range(1, 1000)], 10_000)
    total, quantiles = placed.agg(chars, cuts).first()
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_CHARS))
    ranges = max(1, min(wanted, total // LEAST_RANGE_CHARS))
    tasks = min(ranges, MAX_TASKS)
    inner = np.linspace(0, 1, ranges + 1)[1:-1]
    bounds = np.interp(inner, np.linspace(0, 1, 1001)[1:-1], np.array(quantiles or [0] * 999, dtype=np.float64))

    def encode(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        tokens, row_bounds = codec_from_json(tokenizer_path).encode(part)
        small = tokens.astype(_width(tokenizer_path))
        end = np.array([END_ID], dtype=small.dtype).tobytes()
        position = curve_positions(ids.fill_null(-1).to_numpy(), part)
        packed = [small[a:b].tobytes() + end for a, b in zip(row_bounds[:-1], row_bounds[1:])]
        return {
            "range": np.searchsorted(bounds, position).astype(np.int32),
            "position": position,
            "doc_id": ids,
            "ids": pa.array(packed, pa.binary()),
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, filled = None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                key, doc_id = batch.column("range")[row].as_py(), batch.column("doc_id")[row]
                if key != current:
                    current, filled = key, 0
                tokens = np.frombuffer(batch.column("ids")[row].as_buffer(), dtype=_width(tokenizer_path)).astype("<u4")
                first_cut = -filled % sequence_tokens or sequence_tokens
                starts = np.append(0, np.arange(first_cut, len(tokens), sequence_tokens))
                ends = np.append(starts[1:], len(tokens))
                at = filled + starts
                filled += len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id.as_py()] * len(starts), pa.int64()),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array(np.full(len(starts), len(tokens))),
                        pa.array((key << 40) + at // sequence_tokens),
                        pa.array(at % sequence_tokens),
                        pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )
            del batch
            release_memory()

    encoded = map_texts(docs, encode, "range int, position long, doc_id long, ids binary", ENCODE_SLICE_BYTES)
    task = F.floor(F.col("range").cast("long") * tasks / ranges).cast("int")
    dealt = encoded.repartitionById(tasks, task).sortWithinPartitions("range", "position", "doc_id", "ids")
    return dealt.mapInArrow(cut, _PIECES)


def _width(tokenizer_path: str) -> np.dtype:
    """Two bytes an id where the vocabulary allows it; that halves what is shuffled."""
    return np.dtype("<u2" if len(codec_from_json(tokenizer_path).tokens) <= 1 << 16 else "<u4")
