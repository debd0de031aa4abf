"""Daily summaries of trip durations, from which quantiles of any range of dates are answered.

Each pickup date and distance band has one small sketch of its durations. A
range merges the sketches of its days and reads no trip. A new date is added, or
an old one replaced, without touching the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from ridestack.sources import layers

SUMMARY_SCHEMA = StructType(
    [StructField("distance_category", StringType()), StructField("sketch", BinaryType()), StructField("pickup_date", DateType())]
)
#: Size of a sketch: about 0.1 % of ranks off, in 30 KB at most.
SKETCH_SIZE = 4096
QUANTILES = {"p25_minutes": 0.25, "median_minutes": 0.5, "p75_minutes": 0.75, "p95_minutes": 0.95}


def store_summaries(silver: DataFrame, path: str) -> None:
    """Write the summaries of all dates in ``silver``; summaries of other dates stay as they are."""
    seconds = F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")
    trips = silver.where(F.col("trip_duration_minutes").between(1, 240))
    daily = trips.groupBy("pickup_date", "distance_category").agg(
        F.kll_sketch_agg_bigint(seconds, F.lit(SKETCH_SIZE)).alias("sketch")
    )
    layers.write_partitioned(daily, path, layers.GOLD_PARTITIONS, dynamic=True, rebalance=True)


def duration_quantiles(spark: SparkSession, path: str, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips and approximate duration quantiles per range of dates (both ends included) and distance band.

    A quantile is the duration of one of the range's trips, rounded half up to
    a tenth of a minute. Ranges may overlap.
    """
    asked = spark.createDataFrame(ranges, "range_start date, range_end date").distinct()
    dates = asked.withColumn("pickup_date", F.explode(F.sequence("range_start", "range_end")))
    daily = layers.read_layer_or_empty(spark, path, SUMMARY_SCHEMA)
    merged = daily.join(dates, "pickup_date").groupBy("range_start", "range_end", "distance_category").agg(
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    tenths = {
        name: F.round(F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("decimal(10,0)") / F.lit(60), 1).cast("double")
        for name, share in QUANTILES.items()
    }
    return merged.select(
        "range_start",
        "range_end",
        "distance_category",
        F.kll_sketch_get_n_bigint("sketch").alias("trip_count"),
        *[column.alias(name) for name, column in tenths.items()],
    )
