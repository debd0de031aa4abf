import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from ridestack.llm.frames import map_texts
from ridestack.llm.byte_pairs import tokens_from_ranks
from ridestack.llm.packing import END_ID, SEQUENCE_TOKENS, pack_documents
from ridestack.llm.token_encoding import decode_documents, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters, digits, signs and spaces from several scripts, and odd ones."""
    rng = random.Random(3)
    parts = [*"aaab  \n\t'''strevld019½²Ⅷé漢字кот🙂́  \x1c\x85_-!?.,", "'re", "'ll", " 's", "the ", "<|endoftext|>"]
    found = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*found, "", None, "a" * 5000, " " * 300, "word " * 3000]


def test_ids_equal_the_public_library_and_decode_to_the_text(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(tokens_from_ranks(path)) if token}
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = decode_documents(encode_documents(documents(list(enumerate(texts))), path), path).collect()
    assert len(decoded) == len(texts)
    for row in decoded:
        assert row.token_ids == public.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_pieces_cover_every_document_and_fill_sequences(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    pieces = pack_documents(documents(list(enumerate(texts))), path).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(whole.setdefault(p.doc_id, b"")) // 4 and p.length == len(p.token_ids) // 4
        whole[p.doc_id] += bytes(p.token_ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in enumerate(texts):
        ids = [*public.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert whole[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
    assert pack_documents(documents([]), path).collect() == []


def test_small_corpora_are_packed_with_little_padding(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        pieces = pack_documents(docs, path).select("sequence_id", "length").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    room = SEQUENCE_TOKENS * len({p.sequence_id for p in pieces})
    assert sum(p.length for p in pieces) > 0.98 * room


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))

    def rows(ids, part):
        return {"rows": [ids.buffers()[1].size // 8]}

    assert max(r.rows for r in map_texts(docs, rows, "rows long").collect()) <= 64
