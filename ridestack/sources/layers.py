"""Writing and reading the stored layers.

Layers are Parquet folders. Silver is partitioned by (pickup_year,
pickup_month), the two daily gold tables by pickup_date, surge and quarantine
are unpartitioned. Every read uses the declared schema, so an empty layer
still reads back with its columns.

Before a write Spark is asked to *rebalance* rows on the partition columns:
adaptive execution then writes evenly sized files, one for a small partition
and several for a large one, however the input was split. Without it every
task would add a file to each month or date it meets.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SILVER_PARTITIONS = ("pickup_year", "pickup_month")
GOLD_PARTITIONS = ("pickup_date",)


def _same_or_nested(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def check_distinct_paths(**paths: str) -> None:
    """Refuse layer paths that coincide or nest, which would overwrite one layer with another."""
    items = list(paths.items())
    for i, (na, pa) in enumerate(items):
        for nb, pb in items[i + 1 :]:
            if _same_or_nested(pa, pb):
                raise ValueError(f"{na} path {pa!r} overlaps {nb} path {pb!r}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partitions: tuple[str, ...],
    mode: str = "overwrite",
    dynamic: bool = False,
    rebalance: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partitions``.

    ``dynamic=True`` with ``mode="overwrite"`` replaces only the partitions
    present in ``df`` and leaves all others as they were. ``rebalance=True``
    shuffles rows on the partition columns first, for evenly sized files.
    """
    out = df.hint("rebalance", *partitions) if rebalance else df
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partitions)
        .parquet(path)
    )


def write_flat(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` unpartitioned."""
    df.write.mode(mode).parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored layer with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_layer_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_layer``, but an empty DataFrame when nothing has been written yet."""
    try:
        return read_layer(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def touched_partitions(df: DataFrame, partitions: tuple[str, ...]) -> list[tuple]:
    """Distinct partition values present in ``df``.

    The list is bounded by the calendar (one entry per month or day with
    data), not by the number of rows, so it is safe to bring to the driver.
    """
    return [tuple(r) for r in df.select(*partitions).distinct().collect()]


def partition_filter(partitions: tuple[str, ...], values: list[tuple]):
    """Predicate keeping only the listed partitions; Spark prunes the scan with it."""
    if not values:
        return F.lit(False)
    key = F.struct(*[F.col(c) for c in partitions])
    return key.isin([F.struct(*[F.lit(v) for v in row]) for row in values])
