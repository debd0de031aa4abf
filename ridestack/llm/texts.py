"""Words of whole Arrow text batches as numpy arrays.

A word is a longest run of bytes other than the ASCII white space
(``0x20`` and ``0x09``-``0x0D``), so words never split a UTF-8 character.
A NULL text counts as empty. Every word gets a 64-bit hash of its bytes; the
hash is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about so many bytes, which bounds the arrays made from them.
SLICE_BYTES = 2 << 20
#: No slice has more rows than this, so row numbers fit in 16 bits.
SLICE_ROWS = 1 << 16

#: Odd, so that it has an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Keeps the first k bytes of a little-endian 64-bit number.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class TextSlice:
    """Consecutive rows of a batch: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """Words of a slice in order; those of row ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _row_ranges(offsets: np.ndarray, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``slice_bytes``, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), row + SLICE_ROWS, rows)
        yield row, stop
        row = stop


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows, each about ``slice_bytes`` or one longer row."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for row, stop in _row_ranges(offsets, slice_bytes):
        yield TextSlice(row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]])


def compress_texts(part: TextSlice) -> dict[str, object]:
    """``size`` and ``packed`` bytes of each text, for texts that a join has to move."""
    packed = [pa.compress(part.text(row), "zstd", asbytes=True) for row in range(part.rows)]
    return {"size": np.diff(part.offsets), "packed": pa.array(packed, pa.binary())}


def compressed_slices(sizes: pa.Array, packed: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The slices of texts from ``compress_texts``; only one slice is unpacked at a time."""
    offsets = np.append(0, np.cumsum(sizes.to_numpy()))
    for row, stop in _row_ranges(offsets, slice_bytes):
        own = offsets[row : stop + 1] - offsets[row]
        data = np.zeros(own[-1], dtype=np.uint8)
        for i in np.flatnonzero(np.diff(own)).tolist():
            size = int(own[i + 1] - own[i])
            data[own[i] : own[i + 1]] = np.frombuffer(pa.decompress(packed[row + i].as_buffer(), size, "zstd"), np.uint8)
        yield TextSlice(row, own, data)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``A``-``Z`` in lower case, every other byte unchanged."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Word boundaries of all rows of a slice; a row's end also ends its last word."""
    solid = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=solid[:-1])
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[:-1]
    begins[edges] = solid[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def word_hashes(data: np.ndarray, words: Words, seed: int = 0) -> np.ndarray:
    """64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:-8] = data
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = words.ends - words.starts
    hashes = mix(length.astype(np.uint64) + np.uint64(seed << 32))
    hashes = mix(hashes ^ (eight[words.starts] & _FIRST_BYTES[np.minimum(length, 8)]))
    longer = np.flatnonzero(length > 8)
    done = 8
    while len(longer):
        part = eight[words.starts[longer] + done] & _FIRST_BYTES[np.minimum(length[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] ^ part)
        done += 8
        longer = longer[length[longer] > done]
    return hashes


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    powers = np.full(size, _BASE, dtype=np.uint64)
    inverses = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverses[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


class SequenceHashes:
    """Hashes of any word sequence ``[start, end)`` of a slice."""

    def __init__(self, hashes: np.ndarray):
        powers, self.inverses = _powers(1 << int(len(hashes)).bit_length())
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers[: len(hashes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))
