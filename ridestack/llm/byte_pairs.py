"""Byte-level BPE over whole batches of text, with public vocabulary files.

Text is first cut into pieces (a word with its leading space, a run of digits,
of signs or of white space, an English contraction), as the pattern published
with the vocabularies does. Each distinct new piece is then encoded together
with all others: an inverted index from merge to positions applies every merge
in rank order to all pieces at once and updates only the touched neighbours.
Pieces seen before come from a table, so common words are encoded once per
worker. A piece is known by a 64-bit hash of its bytes and its length.
"""

from __future__ import annotations

import base64
import heapq
import json
import sys
import unicodedata
from functools import lru_cache

import numpy as np

from ridestack.llm.texts import TextSlice, Words, word_hashes

_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
#: Code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
#: Letters after an apostrophe that make one piece with it.
_CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
_NONE = np.int32(np.iinfo(np.int32).max)
#: The table of known pieces starts anew beyond so many entries (about 70 bytes each).
MAX_KNOWN = 1_000_000


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _SIGN, dtype=np.uint8)
    categories = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    kinds[[c == "L" for c in categories]] = _LETTER
    kinds[[c == "N" for c in categories]] = _NUMBER
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def split_pieces(part: TextSlice) -> Words:
    """Byte bounds of all pieces of a slice, in order; together they cover every byte."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    count = len(points)
    if not count:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(part.rows + 1, dtype=np.int64))
    kinds = _character_kinds()[points]
    byte_of = np.flatnonzero((part.data & 0xC0) != 0x80)
    row_start = np.zeros(count + 2, dtype=bool)
    row_start[np.searchsorted(byte_of, part.offsets)] = True
    begins = np.ones(count + 2, dtype=bool)
    begins[1:count] = kinds[1:] != kinds[:-1]
    begins |= row_start

    # The last white space before other text starts a piece; a plain space joins what follows.
    space = kinds == _SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~row_start[1:count])
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False

    mark = np.flatnonzero((points[:-1] == ord("'")) & begins[: count - 1] & begins[1:count] & ~row_start[1:count])
    if len(mark):
        padded = np.append(points, [0, 0])
        for ending in _CONTRACTIONS:
            fits = padded[mark + 1] == ord(ending[0])
            if len(ending) == 2:
                fits &= (padded[mark + 2] == ord(ending[1])) & ~row_start[mark + 2]
            begins[mark[fits] + 1] = False
            begins[mark[fits] + 1 + len(ending)] = True

    starts = byte_of[np.flatnonzero(begins[:count])]
    return Words(starts, np.append(starts[1:], len(part.data)), np.searchsorted(starts, part.offsets))


class NumberTable:
    """Open-addressing table from distinct 64-bit keys to 32-bit numbers, for whole arrays at a time."""

    def __init__(self, size: int = 1 << 16):
        self.keys = np.zeros(size, dtype=np.uint64)
        self.values = np.full(size, -1, dtype=np.int32)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        slot = keys & mask
        found = self.values[slot]
        other = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        slot = slot[other]
        while len(other):
            slot = (slot + np.uint64(1)) & mask
            found[other] = self.values[slot]
            again = (found[other] >= 0) & (self.keys[slot] != keys[other])
            other, slot = other[again], slot[again]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that the table does not have; they must be distinct."""
        self.count += len(keys)
        if 2 * self.count > len(self.keys):
            old = np.flatnonzero(self.values >= 0)
            keys = np.concatenate([self.keys[old], keys])
            values = np.concatenate([self.values[old], values])
            size = 1 << int(4 * self.count - 1).bit_length()
            self.keys, self.values = np.zeros(size, dtype=np.uint64), np.full(size, -1, dtype=np.int32)
        mask = np.uint64(len(self.keys) - 1)
        slot = keys & mask
        while len(keys):
            free = self.values[slot] < 0
            self.keys[slot[free]] = keys[free]
            self.values[slot[free]] = values[free]
            left = (self.keys[slot] != keys) | (self.values[slot] != values)
            keys, values, slot = keys[left], values[left], (slot[left] + np.uint64(1)) & mask


class BytePairCodec:
    """Encodes slices of text into token ids.

    ``tokens`` has the bytes of each id, ``merges`` maps a pair of ids to its
    rank, and ``merged`` the id that each rank makes. With ``whole_pieces`` a
    piece that is itself a token becomes that token without merging.
    """

    def __init__(self, tokens: list[bytes], merges: dict[tuple[int, int], int], merged: np.ndarray, whole_pieces: bool):
        self.tokens = tokens
        self.merged = merged.astype(np.int32)
        self.pairs = NumberTable()
        left, right = np.array(list(merges), dtype=np.uint64).T
        self.pairs.add(self._pair_keys(left, right), np.fromiter(merges.values(), np.int32, len(merges)))
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.whole_pieces = whole_pieces
        self._forget()

    def _forget(self) -> None:
        """An empty table of known pieces, or one of the whole vocabulary."""
        self.known = NumberTable()
        self.pool, self.pool_size = np.zeros(1 << 16, dtype=np.int32), 0
        self.bounds = np.zeros(1, dtype=np.int64)
        if self.whole_pieces:
            data = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
            ends = np.cumsum([len(t) for t in self.tokens])
            starts = np.append(0, ends[:-1])
            used = np.flatnonzero(ends > starts)
            self._learn(word_hashes(data, Words(starts[used], ends[used], None)), used.astype(np.int32), np.ones(len(used), np.int64))

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        keys = (keys ^ (keys >> np.uint64(15))) * np.uint64(0x9E3779B97F4A7C15)
        return keys ^ (keys >> np.uint64(32))

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        while self.pool_size + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.pool_size : self.pool_size + len(ids)] = ids
        number = len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.pool_size + np.cumsum(counts)])
        self.pool_size += len(ids)
        self.known.add(hashes, np.arange(number, number + len(hashes), dtype=np.int32))

    def _ranks(self, ids: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Rank of the merge of each id with the one after it; ``after`` < 0: there is none."""
        rank = self.pairs.find(self._pair_keys(ids, after))
        return np.where((rank < 0) | (after < 0), _NONE, rank)

    def _replay(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges in rank order over distinct pieces; their ids, and how many each has."""
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        size = int(lengths.sum())
        ids = np.full(size + 1, -1, dtype=np.int32)
        ids[:size] = self.byte_ids[data[np.repeat(starts - first, lengths) + np.arange(size)]]
        following = np.arange(1, size + 2)
        following[first + lengths - 1] = size
        previous = np.arange(-1, size)
        previous[first] = size
        rank = np.full(size + 1, _NONE, dtype=np.int32)
        rank[:size] = self._ranks(ids[:size], ids[following[:size]])

        positions: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(where: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            where, ranks = where[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for a, b in zip(bounds, bounds[1:]):
                r = int(ranks[a])
                if r in positions:
                    positions[r].append(where[a:b])
                else:
                    positions[r] = [where[a:b]]
                    heapq.heappush(waiting, r)

        if len(able := np.flatnonzero(rank != _NONE)):
            index(able, rank[able])
        while waiting:
            r = heapq.heappop(waiting)
            found = positions.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[rank[at] == r]
            if not len(at):
                continue
            right = following[at]
            if len(at) > 1 and (meets := right[:-1] == at[1:]).any():
                # Of overlapping pairs, as in a run of one letter, every other one from the left merges.
                begin = np.append(True, ~meets)
                offset = np.arange(len(at)) - np.maximum.accumulate(np.where(begin, np.arange(len(at)), 0))
                at = at[offset % 2 == 0]
                right = following[at]
            after = following[right]
            ids[at] = self.merged[r]
            ids[right] = -1
            rank[right] = _NONE
            following[at] = after
            previous[after] = at
            before = previous[at]
            touched = np.concatenate([at, before[before < size]])
            new = self._ranks(ids[touched], ids[following[touched]])
            rank[touched] = new
            if len(able := np.flatnonzero(new != _NONE)):
                index(touched[able], new[able])
        live = ids[:size] >= 0
        return ids[:size][live], np.add.reduceat(live, first, dtype=np.int64)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, and the bounds of each row's ids (rows + 1)."""
        pieces = split_pieces(part)
        hashes = word_hashes(part.data, pieces)
        if self.known.count > MAX_KNOWN:
            self._forget()
        number = self.known.find(hashes)
        missing = np.flatnonzero(number < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            self._learn(new, *self._replay(part.data, pieces.starts[at], pieces.ends[at]))
            number[missing] = self.known.find(hashes[missing])
        begin = self.bounds[number]
        counts = self.bounds[number + 1] - begin
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(begin - (ends - counts), counts) + np.arange(total)]
        return ids, np.append(0, ends)[pieces.first]


@lru_cache(maxsize=2)
def tokens_from_ranks(path: str) -> list[bytes]:
    """The bytes of each id of a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@lru_cache(maxsize=2)
def codec_from_ranks(path: str) -> BytePairCodec:
    """Codec of a rank file; any two tokens merge whose bytes together are a token."""
    tokens = tokens_from_ranks(path)
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    merges = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                merges[left, right] = rank
    return BytePairCodec(tokens, merges, np.arange(len(tokens)), whole_pieces=True)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files of byte-level BPE."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def codec_from_json(path: str) -> BytePairCodec:
    """Codec of a tokenizer file in JSON with a vocabulary and a list of merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, ids = _byte_letters(), model["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        if all(c in letters for c in token):
            tokens[i] = bytes(letters[c] for c in token)
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    merges = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
    return BytePairCodec(tokens, merges, np.array([ids[a + b] for a, b in pairs]), bool(model.get("ignore_merges")))
