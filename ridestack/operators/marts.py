"""Gold tables: hourly demand, vendor performance and surge pricing.

Each is one grouped aggregate over silver. Money and distance means are exact
decimal means rounded half up to cents (``ridestack.functions.exact``), so the
partial aggregates are decimal sums and counts that Spark combines map-side
before the shuffle; a hot borough or vendor never concentrates raw rows in
one task. Medians are mergeable quantile sketches (``percentile_approx``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack import config
from ridestack.functions.datetimes import whole_seconds_between
from ridestack.functions.exact import (
    exact_decimal,
    exact_mean,
    finish_mean,
    finish_sum,
    partial_sums,
    round_half_up_ratio,
)


HOURLY_KEYS = ("pickup_date", "pickup_hour", "pickup_borough")


def hourly_demand_partials(silver: DataFrame) -> DataFrame:
    """Per hourly key: the exact sums and counts that hourly demand is finished from.

    Sums and counts combine by addition, so the same partials serve batch
    aggregation, streaming state and incremental refreshes.
    """
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    return silver.groupBy(*HOURLY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *partial_sums("fare_amount", "fare"),
        *partial_sums("trip_distance", "distance"),
        *partial_sums("total_amount", "revenue"),
        F.sum(seconds).cast("decimal(30,0)").alias("seconds_sum"),
        F.count(seconds).alias("seconds_n"),
    )


def finish_hourly_demand(partials: DataFrame) -> DataFrame:
    """Hourly demand columns from ``hourly_demand_partials``."""
    return partials.select(
        *HOURLY_KEYS,
        "trip_count",
        finish_mean("fare").alias("avg_fare"),
        finish_mean("distance").alias("avg_distance"),
        round_half_up_ratio(F.col("seconds_sum"), F.col("seconds_n") * F.lit(60), 2).alias(
            "avg_duration_minutes"
        ),
        finish_sum("revenue").alias("total_revenue"),
    )


def hourly_demand(silver: DataFrame) -> DataFrame:
    """Per (pickup_date, pickup_hour, pickup_borough): trips, mean fare, distance, duration, revenue.

    Borough text groups exactly as stored and NULL is its own group. Means are
    exact and rounded half up to 2 places; the duration mean is the mean of
    whole seconds over 60.
    """
    return finish_hourly_demand(hourly_demand_partials(silver))


VENDOR_KEYS = ("pickup_date", "vendor_id")


def driver_performance_partials(silver: DataFrame) -> DataFrame:
    """Per (pickup_date, vendor_id): the exact sums and counts vendor performance is finished from."""
    pax = F.col("passenger_count").cast("decimal(20,0)")
    return silver.groupBy(*VENDOR_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *partial_sums("total_amount", "revenue"),
        *partial_sums("trip_distance", "distance"),
        *partial_sums("tip_amount", "tip"),
        F.sum(pax).alias("passenger_sum"),
        F.count(pax).alias("passenger_n"),
    )


def finish_driver_performance(partials: DataFrame) -> DataFrame:
    """Vendor performance columns from ``driver_performance_partials``."""
    return partials.select(
        *VENDOR_KEYS,
        "total_trips",
        finish_sum("revenue").alias("total_revenue"),
        finish_mean("revenue").alias("avg_revenue_per_trip"),
        finish_mean("distance").alias("avg_trip_distance"),
        finish_mean("tip").alias("avg_tip_amount"),
        round_half_up_ratio(F.col("passenger_sum"), F.col("passenger_n"), 2).alias("avg_passenger_count"),
    )


def driver_performance(silver: DataFrame) -> DataFrame:
    """Per (pickup_date, vendor_id): trips, revenue, revenue per trip, mean distance, tip, passengers.

    The grain is the vendor: trips carry no driver identifier.
    """
    return finish_driver_performance(driver_performance_partials(silver))


def fare_baseline_value(silver: DataFrame, accuracy: int = config.QUANTILE_ACCURACY):
    """Scalar column: approximate median fare of all trips, 1.0 when it is NULL or zero.

    Returned as a scalar subquery, so attaching it to other rows needs no
    join and never passes through the Python driver.
    """
    median = silver.agg(
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("m")
    ).select(F.coalesce(F.nullif(F.col("m"), F.lit(0.0)), F.lit(1.0)).alias("baseline_fare"))
    return median.scalar()


def fare_baseline(silver: DataFrame, accuracy: int = config.QUANTILE_ACCURACY) -> DataFrame:
    """One row with ``baseline_fare``, the divisor of every surge multiplier."""
    return silver.agg(F.percentile_approx("fare_amount", 0.5, accuracy).alias("m")).select(
        F.coalesce(F.nullif(F.col("m"), F.lit(0.0)), F.lit(1.0)).alias("baseline_fare")
    )


def surge_multiplier_expr(avg_fare, baseline, cap: float = config.SURGE_CAP):
    """``min(cap, avg_fare / baseline)`` rounded half up to 2 places, with no floor.

    The quotient is taken of the decimal forms, so 33.11 / 14.00 = 2.365 gives 2.37.
    """
    fare, base = exact_decimal(avg_fare), exact_decimal(baseline)
    hundredths = F.call_function("div", F.abs(fare) * F.lit(200) + base, base * F.lit(2)).cast("double")
    exact = F.when(base > 0, F.signum(fare) * hundredths / F.lit(100.0))
    return F.least(F.lit(cap), F.coalesce(exact, F.round(F.try_divide(avg_fare, baseline), 2)))


def surge_analysis(
    silver: DataFrame,
    accuracy: int = config.QUANTILE_ACCURACY,
    cap: float = config.SURGE_CAP,
) -> DataFrame:
    """Per (pickup_hour, day_type, time_of_day): trips, mean and median fare, surge, peak flag.

    At most 48 rows (the hour fixes the band). The multiplier divides the
    rounded mean fare by the median fare of all trips; peak hours are the two
    rush bands, weekends included.
    """
    baseline = fare_baseline_value(silver, accuracy)
    grouped = silver.groupBy("pickup_hour", "day_type", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
        F.round(F.percentile_approx("fare_amount", 0.5, accuracy), 2).alias("median_fare_approx"),
    )
    return grouped.select(
        "pickup_hour",
        "day_type",
        "time_of_day",
        "trip_count",
        "avg_fare",
        "median_fare_approx",
        surge_multiplier_expr(F.col("avg_fare"), baseline, cap).alias("surge_multiplier"),
        F.col("time_of_day").isin(*config.RUSH_BANDS).alias("is_peak_hour"),
    )


def surge_by_weekday_borough(
    silver: DataFrame,
    accuracy: int = config.QUANTILE_ACCURACY,
    cap: float = config.SURGE_CAP,
) -> DataFrame:
    """Per (pickup_dow, pickup_hour, pickup_borough): trips, exact mean fare and surge multiplier."""
    baseline = fare_baseline_value(silver, accuracy)
    grouped = silver.groupBy("pickup_dow", "pickup_hour", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
    )
    return grouped.withColumn(
        "surge_multiplier", surge_multiplier_expr(F.col("avg_fare"), baseline, cap)
    )
