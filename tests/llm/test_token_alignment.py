import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridestack.llm.byte_pairs import codec_from_json
from ridestack.llm.perfect_hashing import PerfectHash
from ridestack.llm.token_alignment import align_tokenizers


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 20_000, dtype=np.uint64))
    table = PerfectHash(keys)
    assert np.array_equal(np.sort(table.numbers(keys)), np.arange(len(keys)))
    assert table.numbers(keys + np.uint64(1)).max() < len(keys)
    assert len(PerfectHash(keys[:0]).numbers(keys)) == len(keys)


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of several scripts with all kinds of spaces, and odd ones."""
    rng = random.Random(5)
    parts = [*"aab  \n\té漢🙂 　 \x1c\x00.,'", "the ", " training", "été ", "don't", "<|endoftext|>", "<s>", "  ", "2024 "]
    found = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*found, "", None, " ", "a b▁c", "x" * 3000, "many words " * 2000, "same text", "same text"]


def expected(texts, a_path, b_path):
    """Groups and counts of every text, by the public libraries and plain loops."""
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    tokens = codec_from_json(a_path).tokens
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups = []
    for text in texts:
        sides = [(i, tokens[i]) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids], [(i, piece(i)) for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            groups.append([])
            continue
        found, ends = [([], [])], [0, 0]
        places = [0, 0]
        while places[0] < len(sides[0]) or places[1] < len(sides[1]):
            side = 0 if ends[0] <= ends[1] and places[0] < len(sides[0]) else 1
            token, spelled = sides[side][places[side]]
            found[-1][side].append(token)
            ends[side] += len(spelled)
            places[side] += 1
            if ends[0] == ends[1]:
                found.append(([], []))
        groups.append(found[:-1])
    links = [[(x, y) for xs, ys in text for x in xs for y in ys] for text in groups]
    count = Counter(pair for text in links for pair in set(text))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [
        (
            sum(len(xs) for xs, _ in found), sum(len(ys) for _, ys in found), len(found), len(pairs),
            sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs),
            ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in found),
        )
        for found, pairs in zip(groups, links)
    ]


@pytest.mark.parametrize("max_pairs", [4_000_000, 300])
def test_alignment_equals_plain_loops(documents, texts, paths, max_pairs):
    found = align_tokenizers(documents(list(enumerate(texts))), *paths, max_pairs=max_pairs).collect()
    wanted = expected(texts, *paths)
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:] == wanted[row.doc_id], texts[row.doc_id]


def test_repeated_rows_missing_ids_and_no_rows(documents, paths):
    rows = [(1, "the cat"), (1, "the cat"), (None, "the dog"), (None, None)]
    for max_pairs in (4_000_000, 2):
        found = align_tokenizers(documents(rows), *paths, max_pairs=max_pairs).collect()
        assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 0, 0), (0, 2, 4), (1, 2, 5), (1, 2, 5)]
    assert align_tokenizers(documents([]), *paths).collect() == []
