"""Incremental silver: enrich bronze rows as they arrive and append them to silver or quarantine.

Instead of rebuilding silver from all of bronze every day, a streaming query
reads bronze as files are committed, enriches each row and appends it to
silver (partitioned by pickup year and month) when valid, or to quarantine
when rejected. Both layers lie in one versioned table that takes each batch as
a whole and only once, so a restart neither loses nor repeats rows. There is
no watermark, so no row is ever dropped for arriving late.

Every batch adds small files to the months it meets. Once a month has
``SPARE_FILES`` more than its rows need they are merged, so the number of files
that a reader opens stays bounded however many batches arrive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridestack.operators import quality
from ridestack.operators.enrich import enrich_trips
from ridestack.schema import TRIP_RECORD_SCHEMA, enriched_schema
from ridestack.session import configure
from ridestack.sources.layers import SILVER_PARTITIONS
from ridestack.sources.versioned import VersionedTable

#: Files that a month may have beyond those its rows need before they are merged.
SPARE_FILES = 20


@dataclass(frozen=True)
class SilverStreamPaths:
    table: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "SilverStreamPaths":
        root = root.rstrip("/")
        return cls(table=f"{root}/trips", checkpoint=f"{root}/checkpoint")


def enriched_stream(
    spark: SparkSession,
    bronze_path: str,
    bronze_schema: StructType = TRIP_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bronze rows as a stream, read with the declared schema and enriched."""
    configure(spark)
    reader = spark.readStream.schema(bronze_schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return enrich_trips(reader.parquet(bronze_path))


def streamed_layers(
    spark: SparkSession, paths: SilverStreamPaths, bronze_schema: StructType = TRIP_RECORD_SCHEMA
) -> VersionedTable:
    """Silver and quarantine as one versioned table."""
    schema = StructType(enriched_schema(bronze_schema).fields + [StructField("layer", StringType())])
    return VersionedTable(spark, paths.table, schema, ("layer", *SILVER_PARTITIONS))


def append_batch(table: VersionedTable, enriched: DataFrame, batch: int) -> None:
    """Add a batch of enriched rows, unless the table holds it already."""
    if table.holds(batch):
        return
    valid = F.coalesce(quality.valid_condition(), F.lit(False))
    rows = enriched.withColumn("layer", F.when(valid, "silver").otherwise("quarantine"))
    table.commit(rows.hint("rebalance", *table.partitions), batch=batch)
    table.compact(SPARE_FILES)


def start_silver_append(
    spark: SparkSession,
    bronze_path: str,
    paths: SilverStreamPaths,
    bronze_schema: StructType = TRIP_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the append query; returns the ``StreamingQuery``."""
    writer = (
        enriched_stream(spark, bronze_path, bronze_schema, max_files_per_trigger)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda rows, batch: append_batch(streamed_layers(rows.sparkSession, paths, bronze_schema), rows, batch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def append_silver(
    spark: SparkSession,
    bronze_path: str,
    paths: SilverStreamPaths,
    bronze_schema: StructType = TRIP_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every bronze file not yet processed, append to silver and quarantine, then return."""
    start_silver_append(spark, bronze_path, paths, bronze_schema, max_files_per_trigger).awaitTermination()


def _layer(spark: SparkSession, paths: SilverStreamPaths, bronze_schema: StructType, layer: str) -> DataFrame:
    rows = streamed_layers(spark, paths, bronze_schema).read().where(F.col("layer") == layer)
    return rows.select(*enriched_schema(bronze_schema).fieldNames())


def read_stream_silver(
    spark: SparkSession, paths: SilverStreamPaths, bronze_schema: StructType = TRIP_RECORD_SCHEMA
) -> DataFrame:
    return _layer(spark, paths, bronze_schema, "silver")


def read_stream_quarantine(
    spark: SparkSession, paths: SilverStreamPaths, bronze_schema: StructType = TRIP_RECORD_SCHEMA
) -> DataFrame:
    return _layer(spark, paths, bronze_schema, "quarantine")


def silver_files(
    spark: SparkSession, paths: SilverStreamPaths, bronze_schema: StructType = TRIP_RECORD_SCHEMA
) -> DataFrame:
    """Rows of silver and data files that hold them, per pickup month."""
    silver = streamed_layers(spark, paths, bronze_schema).read().where(F.col("layer") == "silver")
    return silver.groupBy(*SILVER_PARTITIONS).agg(
        F.count("*").alias("rows"), F.count_distinct("file").alias("files")
    )
