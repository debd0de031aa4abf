"""Counting quotient filters: exact, compact counters of keys made of several 64-bit numbers.

A key's numbers are scrambled together by a permutation that can be undone. The
upper bits of the first are the key's quotient, everything else its remainder.
A filter lists the keys in that order: how many each quotient has, their full
remainders, and a byte for each count. As no bit is lost, counts are exact and
the keys can be read back; as all filters have the same order, merging sorted
filters gives a sorted one.

The first ``shard_bits`` of the quotient name the shard that a filter belongs
to, so filters of many tasks can be merged shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ridestack.llm.texts import mix

#: Bits of the quotient within a shard.
RUN_BITS = 10
#: Counts from here on are stored in full.
_LARGE = 255

#: Columns of scrambled keys in ascending order, and their counts.
Counts = tuple[list[np.ndarray], np.ndarray]


def _steps(width: int) -> list[tuple[int, int, np.uint64]]:
    """Which column each step changes, from which other one, and a number that tells the steps apart."""
    return [(i, (i - 1) % width, np.uint64(1 + turn * width + i)) for turn in range(2) for i in range(width)]


def scramble(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Permute keys so that the first column depends on all columns."""
    columns = list(columns)
    for changed, by, step in _steps(len(columns)):
        columns[changed] = columns[changed] ^ mix(columns[by] + step)
    return columns


def unscramble(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The keys that ``scramble`` was given."""
    columns = list(columns)
    for changed, by, step in reversed(_steps(len(columns))):
        columns[changed] = columns[changed] ^ mix(columns[by] + step)
    return columns


def add_up(parts: list[Counts]) -> Counts:
    """One sorted list of distinct scrambled keys from several, which need not be sorted or distinct."""
    columns = [np.concatenate(column) for column in zip(*(keys for keys, _ in parts))]
    counts = np.concatenate([counts for _, counts in parts])
    order = np.argsort(columns[0], kind="stable")
    first = columns[0][order]
    repeats = np.flatnonzero(first[1:] == first[:-1])
    if any((c[order[repeats]] != c[order[repeats + 1]]).any() for c in columns[1:]):
        order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    return [column[starts] for column in columns], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _remainder_bytes(shard_bits: int) -> int:
    return -(-(64 - RUN_BITS - shard_bits) // 8)


def pack_shards(keys: list[np.ndarray], counts: np.ndarray, shard_bits: int) -> Iterator[tuple[int, bytes]]:
    """The filter of each shard that has any of the sorted distinct keys."""
    first = keys[0]
    shards = first >> np.uint64(64 - shard_bits) if shard_bits else np.zeros_like(first)
    bounds = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(first)] if len(first) else []
    width = _remainder_bytes(shard_bits)
    quotients = ((first << np.uint64(shard_bits)) >> np.uint64(64 - RUN_BITS)).astype(np.int64)
    low = (first & np.uint64((1 << 64 - RUN_BITS - shard_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    small = np.minimum(counts, _LARGE).astype(np.uint8)
    for a, b in zip(bounds, bounds[1:]):
        large = counts[a:b][small[a:b] == _LARGE]
        yield int(shards[a]), b"".join(
            [
                np.array([b - a, len(large)], dtype="<i8").tobytes(),
                np.bincount(quotients[a:b], minlength=1 << RUN_BITS).astype("<u4").tobytes(),
                low[a:b].tobytes(),
                *[column[a:b].astype("<u8").tobytes() for column in keys[1:]],
                small[a:b].tobytes(),
                large.astype("<i8").tobytes(),
            ]
        )


def unpack(packed: memoryview | bytes, shard: int, shard_bits: int, columns: int) -> Counts:
    """Keys and counts of a shard's filter."""
    size, large = np.frombuffer(packed, "<i8", 2).tolist()
    width, at = _remainder_bytes(shard_bits), 16 + (4 << RUN_BITS)
    runs = np.frombuffer(packed, "<u4", 1 << RUN_BITS, 16)
    low = np.zeros((size, 8), dtype=np.uint8)
    low[:, :width] = np.frombuffer(packed, np.uint8, size * width, at).reshape(size, width)
    at += size * width
    quotient = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), runs) | np.uint64(shard << RUN_BITS)
    keys = [(quotient << np.uint64(64 - RUN_BITS - shard_bits)) | low.view("<u8")[:, 0]]
    for _ in range(columns - 1):
        keys.append(np.frombuffer(packed, "<u8", size, at))
        at += 8 * size
    counts = np.frombuffer(packed, np.uint8, size, at).astype(np.int64)
    counts[counts == _LARGE] = np.frombuffer(packed, "<i8", large, at + size)
    return keys, counts
