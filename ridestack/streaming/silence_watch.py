"""Report vendors that stop sending, while trip records arrive.

A vendor is silent from its last record on once records of any vendor arrive
more than ``gap`` later. Each silence is reported as soon as an arrival shows it,
and completed when the vendor sends again.

Each batch writes its reports and the state after it, one row per vendor, to
folders of its own. A batch that is run again after a stop starts from the state
before it and replaces what it wrote, so no report is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ridestack.schema import TRIP_RECORD_SCHEMA
from ridestack.session import configure
from ridestack.sources import layers

#: The last arrival of each vendor, and in the row without a vendor that of any record.
STATE_SCHEMA = StructType(
    [StructField("vendor_id", StringType()), StructField("last_seen", TimestampType()), StructField("batch", LongType())]
)
REPORT_SCHEMA = StructType(
    [
        StructField("vendor_id", StringType()),
        StructField("silent_since", TimestampType()),
        StructField("resumed_at", TimestampType()),
        StructField("batch", LongType()),
    ]
)


def _write(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def watch_batch(spark: SparkSession, records: DataFrame, root: str, gap: dt.timedelta, batch: int) -> None:
    """Take in the next records by arrival; adds the silences that they show or end."""
    before = layers.read_layer_or_empty(spark, f"{root}/state", STATE_SCHEMA).where(F.col("batch") < batch)
    last_batch = before.agg(F.max("batch")).first()[0]
    before = before.where(F.col("batch") == last_batch) if last_batch is not None else before
    arrivals = records.select("vendor_id", F.col("arrived_at").alias("last_seen")).distinct()
    seen = before.select("vendor_id", "last_seen", F.lit(True).alias("old")).unionByName(arrivals.withColumn("old", F.lit(False)))
    latest = seen.agg(F.max("last_seen")).first()[0]
    if latest is None:
        return
    latest_before = before.agg(F.max("last_seen")).first()[0]
    state = seen.groupBy("vendor_id").agg(F.max("last_seen").alias("last_seen"))
    state = state.where("vendor_id is not null").unionByName(spark.createDataFrame([(None, latest)], state.schema))

    following = F.lead("last_seen").over(Window.partitionBy("vendor_id").orderBy("last_seen", F.desc("old")))
    pairs = seen.where("vendor_id is not null").select("vendor_id", F.col("last_seen").alias("silent_since"), "old", following.alias("resumed_at"))
    silent = F.coalesce("resumed_at", F.lit(latest)) > F.col("silent_since") + F.lit(gap)
    # Still silent, and already so when the batch before ended: that was reported then.
    reported = F.col("old") & F.col("resumed_at").isNull() & (F.lit(latest_before) > F.col("silent_since") + F.lit(gap))
    found = pairs.where(silent & ~F.coalesce(reported, F.lit(False))).select("vendor_id", "silent_since", "resumed_at")
    _write(found, f"{root}/reports", batch)
    _write(state, f"{root}/state", batch)


def watch_vendors(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    checkpoint_path: str,
    gap: dt.timedelta,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in every bronze file not yet seen, oldest first, then return."""
    configure(spark)
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(bronze_path)
        .select("vendor_id", "arrived_at")
        .writeStream.foreachBatch(lambda records, batch: watch_batch(records.sparkSession, records, root, gap, batch))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silences(spark: SparkSession, root: str) -> DataFrame:
    """One row per silence: its vendor, the last record before it, and the next one (NULL while there is none)."""
    reports = layers.read_layer_or_empty(spark, f"{root}/reports", REPORT_SCHEMA)
    return reports.groupBy("vendor_id", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
