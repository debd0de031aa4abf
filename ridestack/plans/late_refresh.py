"""Fold late-arriving trips into stored silver and gold, rewriting only what they touch.

Trips keep arriving days or months after pickup. Rebuilding every layer for
each arrival costs a full pass over history; instead the new rows are
enriched and split, and

* silver is rewritten only in the (pickup_year, pickup_month) partitions the
  new valid rows fall in: each becomes its stored rows plus the new ones;
* quarantine receives the new rejects appended;
* hourly demand and vendor performance are recomputed from silver only for
  the pickup dates the new valid rows fall in, replacing those date
  partitions (dynamic partition overwrite);
* surge, whose median baseline spans all trips, is recomputed in full.

The refresh first stages the new content of the touched months and the new
rejects in a working folder, then publishes them. A refresh that was stopped
is finished by calling it again with the same working folder: what was staged
is published, and no row is stored twice. The touched partition values (one
per month or day with new trips, a calendar-bounded list) become partition
filters, so untouched partitions are neither read nor written.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridestack import config
from ridestack.operators import marts, quality
from ridestack.operators.enrich import enrich_trips
from ridestack.plans.gold_job import gold_paths, read_gold, run_gold, write_surge
from ridestack.plans.silver_job import read_silver, run_silver
from ridestack.schema import TRIP_RECORD_SCHEMA
from ridestack.session import configure
from ridestack.sources import layers, tables
from ridestack.sources.workspace import new_run_dir


#: Written when all is staged: quarantine's rows before the refresh and the new rejects.
STAGED_SCHEMA = StructType([StructField("stored_rejects", LongType()), StructField("new_rejects", LongType())])


def refresh_partitions(
    spark: SparkSession,
    new_bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    gold_base: str,
    bronze_schema=TRIP_RECORD_SCHEMA,
    max_rejection_rate: float = config.MAX_REJECTION_RATE,
    work_path: str | None = None,
) -> None:
    """Merge ``new_bronze`` rows into stored silver, quarantine and gold.

    The rejection gate judges the stored and the new rows together, as a full
    build would. ``work_path`` names a folder for this refresh alone; name the
    same one again to finish a refresh that failed.
    """
    configure(spark)
    work_path = work_path or new_run_dir(spark, "late-refresh-work")
    staged = layers.read_layer_or_empty(spark, f"{work_path}/staged", STAGED_SCHEMA).first()
    if staged is None:
        _stage(spark, new_bronze, silver_path, quarantine_path, bronze_schema, max_rejection_rate, work_path)
        staged = layers.read_layer(spark, f"{work_path}/staged", STAGED_SCHEMA).first()
    _publish(spark, silver_path, quarantine_path, gold_base, bronze_schema, work_path, staged)


def _stage(spark, new_bronze, silver_path, quarantine_path, bronze_schema, max_rejection_rate, work_path) -> None:
    """Write the touched silver months, the new rejects and the touched dates to the working folder."""
    enriched = enrich_trips(new_bronze)
    stored = read_silver(spark, silver_path, bronze_schema)
    stored_rejects = read_silver(spark, quarantine_path, bronze_schema).count()
    new = quality.rejection_rate_report(enriched, max_rejection_rate).first()
    total = stored.count() + stored_rejects + new["total_rows"]
    rejected = stored_rejects + new["rejected_rows"]
    passed = not total or rejected / total <= max_rejection_rate
    quality.assert_rejection_rate({"total_rows": total, "rejected_rows": rejected, "passed": passed}, max_rejection_rate)

    valid, rejects = quality.split_valid_rejected(enriched)
    valid.select("pickup_date").distinct().coalesce(1).write.mode("overwrite").parquet(f"{work_path}/dates")
    months = layers.touched_partitions(valid, layers.SILVER_PARTITIONS)
    kept = stored.where(layers.partition_filter(layers.SILVER_PARTITIONS, months))
    layers.write_partitioned(
        kept.unionByName(valid), f"{work_path}/silver", layers.SILVER_PARTITIONS, rebalance=True
    )
    layers.write_flat(rejects, f"{work_path}/quarantine")
    counts = spark.createDataFrame([(stored_rejects, new["rejected_rows"])], STAGED_SCHEMA)
    layers.write_flat(counts.coalesce(1), f"{work_path}/staged")


def _publish(spark, silver_path, quarantine_path, gold_base, bronze_schema, work_path, staged) -> None:
    """Bring silver, quarantine and gold to the staged state; harmless to repeat."""
    merged = read_silver(spark, f"{work_path}/silver", bronze_schema)
    layers.write_partitioned(merged, silver_path, layers.SILVER_PARTITIONS, dynamic=True)

    rejects = read_silver(spark, quarantine_path, bronze_schema).count()
    if rejects == staged["stored_rejects"]:
        layers.write_flat(read_silver(spark, f"{work_path}/quarantine", bronze_schema), quarantine_path, mode="append")
    elif rejects != staged["stored_rejects"] + staged["new_rejects"]:
        raise RuntimeError(
            f"quarantine has {rejects} rows, neither the {staged['stored_rejects']} from before this refresh nor "
            f"{staged['new_rejects']} more; another job wrote to it or an append was cut off, so rebuild it with run_silver"
        )

    dates = [day for (day,) in spark.read.parquet(f"{work_path}/dates").collect()]
    touched = merged.where(F.col("pickup_date").isin(dates) if dates else F.lit(False))
    paths = gold_paths(gold_base)
    for name, build in (("hourly_demand", marts.hourly_demand), ("driver_performance", marts.driver_performance)):
        layers.write_partitioned(build(touched), paths[name], layers.GOLD_PARTITIONS, dynamic=True, rebalance=True)
    write_surge(read_silver(spark, silver_path, bronze_schema), paths["surge_analysis"])


def late_data_partition_refresh(
    spark: SparkSession, folder: str, cutoff: dt.datetime | None = None
) -> DataFrame:
    """Build layers from trips that arrived before ``cutoff``, then fold in the later arrivals.

    Returns hourly demand read back, which equals a full build over all trips.
    ``cutoff`` defaults to the start of the current UTC day.
    """
    configure(spark)
    if cutoff is None:
        now = dt.datetime.now(dt.timezone.utc)
        cutoff = dt.datetime(now.year, now.month, now.day)
    root = new_run_dir(spark, "late-refresh")
    silver_path, quarantine_path, gold_base = f"{root}/silver", f"{root}/quarantine", f"{root}/gold"
    records = tables.trip_records(spark, folder)
    arrived_before = F.col("arrived_at") < F.lit(cutoff)
    run_silver(spark, records.where(arrived_before), silver_path, quarantine_path)
    run_gold(spark, read_silver(spark, silver_path, TRIP_RECORD_SCHEMA), gold_base)
    refresh_partitions(spark, records.where(~arrived_before), silver_path, quarantine_path, gold_base)
    return read_gold(spark, gold_base)["hourly_demand"]
