"""Gold tables maintained continuously from arriving trip records.

A streaming aggregation keeps, per key of the table (for hourly demand the
pickup date, hour and borough; for vendor performance the pickup date and
vendor), the exact sums and counts the table's columns are finished from.
There is no watermark: a trip landing days or a year after pickup still
updates its group, and the state stays small because it holds one row per
group, not per trip.

Each micro-batch emits only the groups it changed (update mode, with
absolute values), and ``foreachBatch`` writes them to a folder of that batch
alone. Readers take the newest row of each group. A batch that is replayed
after a failure replaces its own folder and nothing else, so a crash at any
point loses no stored row and counts none twice. Every ``FULL_EVERY`` batches
the whole table is written, and readers skip all batches before the last such
one; their folders can then be deleted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ridestack.operators import marts, quality
from ridestack.schema import DRIVER_PERFORMANCE_SCHEMA, HOURLY_DEMAND_SCHEMA, TRIP_RECORD_SCHEMA
from ridestack.sources import layers
from ridestack.streaming.silver_stream import enriched_stream

#: Every so many batches the whole table is written instead of the changes.
FULL_EVERY = 20
BATCH_COLUMNS = ("is_full", "batch")


@dataclass(frozen=True)
class StreamedTable:
    """How one gold table is kept: its partial aggregate, finishing projection, keys and schema."""

    name: str
    partials: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    schema: StructType

    @property
    def stored_schema(self) -> StructType:
        kinds = zip(BATCH_COLUMNS, (IntegerType(), LongType()))
        return StructType(self.schema.fields + [StructField(name, kind, True) for name, kind in kinds])


HOURLY_DEMAND = StreamedTable(
    "hourly_demand",
    marts.hourly_demand_partials,
    marts.finish_hourly_demand,
    marts.HOURLY_KEYS,
    HOURLY_DEMAND_SCHEMA,
)
VENDOR_PERFORMANCE = StreamedTable(
    "driver_performance",
    marts.driver_performance_partials,
    marts.finish_driver_performance,
    marts.VENDOR_KEYS,
    DRIVER_PERFORMANCE_SCHEMA,
)


def _newest(rows: DataFrame, table: StreamedTable) -> DataFrame:
    """The row of the latest batch for each key, with the table's declared columns."""
    columns = table.schema.fieldNames()
    values = F.struct(*[c for c in columns if c not in table.keys])
    return (
        rows.groupBy(*table.keys)
        .agg(F.max_by(values, F.col("batch")).alias("newest"))
        .select(*table.keys, "newest.*")
        .select(*columns)
    )


def _stored(spark: SparkSession, table: StreamedTable, target_path: str, before: int | None = None) -> DataFrame:
    """Rows of the last full batch and of all later ones, up to batch ``before``."""
    stored = layers.read_layer_or_empty(spark, target_path, table.stored_schema)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    full = stored.where("is_full = 1").agg(F.max("batch")).first()[0]
    return stored if full is None else stored.where(F.col("batch") >= full)


def write_batch(table: StreamedTable, target_path: str, changes: DataFrame, batch: int) -> None:
    """Store the finished rows of one batch; calling it again with the same batch replaces them."""
    is_full = (batch + 1) % FULL_EVERY == 0
    changes = changes.withColumns({"is_full": F.lit(int(is_full)), "batch": F.lit(batch).cast("long")})
    if is_full:
        stored = _stored(changes.sparkSession, table, target_path, before=batch)
        whole = _newest(stored.unionByName(changes), table)
        changes = whole.withColumns({"is_full": F.lit(1), "batch": F.lit(batch).cast("long")})
    layers.write_partitioned(changes, target_path, BATCH_COLUMNS, dynamic=True, rebalance=True)


def start_gold_stream(
    spark: SparkSession,
    table: StreamedTable,
    bronze_path: str,
    target_path: str,
    checkpoint_path: str,
    bronze_schema: StructType = TRIP_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query maintaining ``table``; returns the ``StreamingQuery``."""
    valid = quality.valid_trips(enriched_stream(spark, bronze_path, bronze_schema, max_files_per_trigger))
    writer = (
        table.partials(valid)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda changes, batch: write_batch(table, target_path, table.finish(changes), batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def update_gold_table(
    spark: SparkSession,
    table: StreamedTable,
    bronze_path: str,
    target_path: str,
    checkpoint_path: str,
    bronze_schema: StructType = TRIP_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold every bronze file not yet processed into the stored table, then return."""
    q = start_gold_stream(
        spark, table, bronze_path, target_path, checkpoint_path, bronze_schema, max_files_per_trigger
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_gold_table(spark: SparkSession, table: StreamedTable, target_path: str) -> DataFrame:
    """The maintained table with its declared columns."""
    return _newest(_stored(spark, table, target_path), table)
