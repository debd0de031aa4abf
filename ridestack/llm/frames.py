"""Helpers to run numpy code over document texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.texts import SLICE_BYTES, TextSlice, text_slices

#: A side of a join is broadcast only when it was counted to have no more rows than this.
MAX_BROADCAST_ROWS = 2_000_000
#: Spark hands texts to Python in batches of at most about so many bytes. By default they may have 64 MB,
#: which both sides then hold, several times over.
BATCH_BYTES = 4 << 20
#: Column metadata that tells a key of single rows from a column that only has its name.
_UNIQUE = "one_row_each"


def release_memory() -> None:
    """Give memory that is free back to the system; Python workers live on for later tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array, TextSlice], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``function(ids, slice)`` to slices of whole texts; it returns columns of ``schema`` by name.

    Needs ``doc_id`` (cast to long) and ``text``. Slices hold about
    ``slice_bytes`` of text, so memory does not grow with the partition.
    Columns in ``carry`` are added unchanged, for functions that return a row
    for each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), slice_bytes):
                ids = batch.column(0).slice(part.first_row, part.rows)
                columns = function(ids, part)
                columns |= {name: batch.column(name).slice(part.first_row, part.rows) for name in carry}
                yield pa.RecordBatch.from_arrays([as_array(c) for c in columns.values()], names=list(columns))
                del columns, ids, part
            del batch
            release_memory()

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carry)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry).mapInArrow(run, schema)


def as_array(column: object) -> pa.Array:
    return column if isinstance(column, pa.Array) else pa.array(column)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow join side for broadcast after counting it; a larger one joins by shuffle."""
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Rows with a ``row_key`` each, stored so that it stays the same.

    Keys from ``mark_row_keys`` serve as they are. Any other column of that name
    is the caller's own and moves aside until ``without_row_keys``.
    """
    if has_row_keys(docs):
        return docs
    aside = docs.withColumnRenamed("row_key", unused_name(docs, "row_key"))
    return aside.withColumn("row_key", F.monotonically_increasing_id()).checkpoint()


def without_row_keys(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """``keyed`` rows with the columns of ``docs``, which ``with_row_keys`` got."""
    return keyed.select(*docs.columns) if has_row_keys(docs) else keyed.drop("row_key").toDF(*docs.columns)


def mark_row_keys(docs: DataFrame) -> DataFrame:
    """Rows with a new ``row_key``; once written as Parquet and read again, it need not be stored anew."""
    return docs.withColumn("row_key", F.monotonically_increasing_id()).withMetadata("row_key", {_UNIQUE: True})


def has_row_keys(docs: DataFrame) -> bool:
    return "row_key" in docs.columns and _UNIQUE in docs.schema["row_key"].metadata


def keep_one_row(docs: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """``docs`` with one row of each group; all others are dropped by ``row_key``.

    ``groups`` has the ``row_key`` and ``group`` of every row. ``first`` is an
    aggregate over ``doc_id`` and ``row_key`` that gives the key of the row to keep.
    """
    rows = groups.join(docs.select("row_key", "doc_id"), "row_key").checkpoint()
    kept = rows.groupBy("group").agg(first.alias("kept_key"), F.count("*").alias("size")).where("size > 1")
    dropped = rows.join(kept, "group").where("row_key != kept_key").select("row_key").checkpoint()
    return docs.join(broadcast_if_small(dropped), "row_key", "left_anti")


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key``, one table each, from batches sorted by that key; groups must fit in memory."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(bounds, bounds[1:]):
            if rest and rest[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(rest).combine_chunks()
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()
