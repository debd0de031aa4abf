"""Encode documents into token ids with byte-level BPE, and decode ids into bytes.

No shuffle is needed: every task replays the merges over the distinct pieces
of its own texts (see ``byte_pairs``). A NULL text counts as empty and has no
ids. Repeated rows are encoded each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridestack.llm.byte_pairs import codec_from_ranks, tokens_from_ranks
from ridestack.llm.frames import map_texts

#: Larger slices share more merges between their pieces, but take some 50 bytes of memory for each of text.
ENCODE_SLICE_BYTES = 2 << 20
DECODE_ROWS = 500


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text, by a rank file that every machine has at ``ranks_path``."""

    def encode(ids: pa.Array, part) -> dict[str, object]:
        tokens, bounds = codec_from_ranks(ranks_path).encode(part)
        return {"doc_id": ids, "token_ids": pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)}

    return map_texts(docs, encode, "doc_id long, token_ids array<int>", ENCODE_SLICE_BYTES)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens_from_ranks(ranks_path).__getitem__
        for batch in (whole.slice(row, DECODE_ROWS) for whole in batches for row in range(0, whole.num_rows, DECODE_ROWS)):
            lists = batch.column("token_ids")
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy()  # the bounds count from the whole batch
            texts = pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(decode, f"{columns}, decoded binary")
