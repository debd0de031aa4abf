"""A stored table that changes in whole steps, so readers never see half a change.

Every step writes its rows to a folder of its own and then one small file, the
version: the list of folders that make up the table from then on. A step that is
stopped leaves the last version in force and is simply run again. Readers take
the latest version. Folders that it does not list are no longer read and can be
deleted once no reader of an older version is at work.

One job at a time may write to a table.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridestack.sources import layers

VERSION_SCHEMA = StructType(
    [
        StructField("folder", StringType()),
        StructField("rows", LongType()),
        StructField("files", LongType()),
        StructField("batch", LongType()),
        StructField("version", LongType()),
    ]
)
#: Rows that one file may hold when small files are merged.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Folder:
    """One step's files of one partition, for example ``step=4/pickup_year=2024/pickup_month=3``."""

    name: str
    rows: int
    files: int

    @property
    def partition(self) -> str:
        return self.name.partition("/")[2]


class VersionedTable:
    """The latest version when first used, and after that the versions that this object commits."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partitions: tuple[str, ...]):
        self.spark, self.root, self.schema, self.partitions = spark, root.rstrip("/"), schema, partitions
        self._known: tuple[int, int, list[Folder]] | None = None

    def _latest(self) -> tuple[int, int, list[Folder]]:
        """Number of the latest version, the last batch that it holds (-1: none) and its folders."""
        self._known = self._known or self._read_latest()
        return self._known

    def _read_latest(self) -> tuple[int, int, list[Folder]]:
        versions = layers.read_layer_or_empty(self.spark, f"{self.root}/versions", VERSION_SCHEMA)
        number = versions.agg(F.max("version")).first()[0]
        if number is None:
            return -1, -1, []
        rows = versions.where(F.col("version") == number).collect()
        return number, rows[0].batch, [Folder(r.folder, r.rows, r.files) for r in rows if r.folder is not None]

    def folders(self) -> list[Folder]:
        return self._latest()[2]

    def holds(self, batch: int) -> bool:
        """Whether ``batch`` is already part of the table."""
        return self._latest()[1] >= batch

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """The table's rows, with the ``partition`` and ``file`` of each; all of them or those of the given partitions."""
        names = [f.name for f in self.folders() if partitions is None or f.partition in partitions]
        if not names:
            place = F.lit(None).cast("string")
            return self.spark.createDataFrame([], self.schema).withColumns({"partition": place, "file": place})
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        rows = reader.parquet(*[f"{self.root}/data/{name}" for name in names])
        place = F.regexp_extract(F.col("_metadata.file_path"), r"/step=\d+/(.*)/[^/]*$", 1)
        return rows.select(*self.schema.fieldNames(), place.alias("partition"), F.col("_metadata.file_path").alias("file"))

    def commit(self, rows: DataFrame, replaced: set[str] = frozenset(), batch: int | None = None) -> None:
        """Add ``rows`` in place of all rows of the ``replaced`` partitions.

        ``batch`` numbers the input that the rows come from; by default the
        step adds no input.
        """
        number, last_batch, folders = self._latest()
        step = number + 1
        target = f"{self.root}/data/step={step}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*self.partitions).parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target).select(F.col("_metadata.file_path").alias("file"))
        name = F.regexp_extract("file", r"/(step=\d+/.*)/[^/]*$", 1).alias("name")
        new = written.groupBy(name).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files")).collect()
        kept = [(f.name, f.rows, f.files) for f in folders if f.partition not in replaced] + [tuple(r) for r in new]
        batch = last_batch if batch is None else batch
        listed = [(*folder, batch) for folder in kept] or [(None, 0, 0, batch)]
        version = self.spark.createDataFrame(listed, StructType(VERSION_SCHEMA.fields[:-1]))
        version.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/version={step}")
        self._known = step, batch, [Folder(*folder) for folder in kept]

    def scattered(self, spare_files: int = 0, rows_per_file: int = ROWS_PER_FILE) -> dict[str, int]:
        """Partitions with more files than their rows need, and how many they need."""
        rows: dict[str, int] = {}
        files: dict[str, int] = {}
        for f in self.folders():
            rows[f.partition] = rows.get(f.partition, 0) + f.rows
            files[f.partition] = files.get(f.partition, 0) + f.files
        needed = {partition: 1 + n // rows_per_file for partition, n in rows.items()}
        return {p: n for p, n in needed.items() if files[p] > n + spare_files}

    def compact(self, spare_files: int = 0, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of every partition that has over ``spare_files`` more than it needs; others stay untouched."""
        files = self.scattered(spare_files, rows_per_file)
        if files:
            rows = self.read(set(files))
            # A task of its own writes each file, so none gets more rows than a file may hold.
            ends = itertools.accumulate(files.values())
            places = {partition: (end - files[partition], files[partition]) for partition, end in zip(files, ends)}
            first, needed = (
                F.create_map(*[F.lit(x) for p, place in places.items() for x in (p, place[i])])[F.col("partition")] for i in (0, 1)
            )
            share = F.pmod(F.xxhash64(*self.schema.fieldNames()), needed)
            self.commit(rows.repartitionById(sum(files.values()), (first + share).cast("int")), set(files))
