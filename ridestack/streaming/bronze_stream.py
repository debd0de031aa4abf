"""Incremental bronze ingest: only newly landed files, exactly once, then stop.

A file stream source lists the landing folder, skips every file its
checkpoint has already recorded, and the Parquet file sink commits each
micro-batch atomically to its own log. With the ``availableNow`` trigger the
query drains the current backlog (in several batches when
``max_files_per_trigger`` is set) and stops, so it runs like a batch job on a
schedule. A rerun without new files adds nothing; a run stopped part-way
resumes from the last committed batch without loss or repeats.

Readers of the bronze folder must go through the sink's log (a plain
``spark.read.parquet`` of the folder does), so batch writes must never be
mixed into the same folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ridestack.schema import BRONZE_SCHEMA
from ridestack.session import configure
from ridestack.sources.landing import landing_rows, with_audit_columns


def landing_stream(
    spark: SparkSession, source_path: str, fmt: str = "csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming bronze rows of files arriving under ``source_path``, oldest first."""
    configure(spark)
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_audit_columns(landing_rows(reader, source_path, fmt))


def start_bronze_ingest(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    checkpoint_path: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
):
    """Start the drain-and-stop ingest; returns the running ``StreamingQuery``."""
    return (
        landing_stream(spark, source_path, fmt, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(bronze_path)
    )


def ingest_bronze_incremental(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    checkpoint_path: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest every file not yet recorded in the checkpoint, then return."""
    query = start_bronze_ingest(spark, source_path, bronze_path, checkpoint_path, fmt, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze as committed by the ingest (batch or stream), with its declared schema."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select(*BRONZE_SCHEMA.fieldNames())
