"""Query entry points: each reads trip tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables (``trip_records.parquet``, ``payment_codes.parquet``,
``rate_codes.parquet``). ``trip_records`` is the bronze table: the raw trip
columns as typed by the landing reader plus the landing file and its arrival
time. Nothing is collected; the caller decides how to consume the result.

Look-back analyses take ``as_of`` (default: today in UTC).
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridestack.operators import analyses, insights, level_shifts, line_defects, marts, movement, neighbours, quality, restatements, timeseries, vehicles
from ridestack.operators.enrich import enrich_trips, parse_datetimes
from ridestack.plans.correction_merge import current_records
from ridestack.schema import RAW_TRIP_COLUMNS
from ridestack.session import configure
from ridestack.sources import tables
from ridestack.sources.workspace import ensure_checkpoint_dir


def _records(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.trip_records(spark, folder)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_trips(_records(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return quality.valid_trips(enriched(spark, folder))


# Per-row enrichment steps -------------------------------------------------


def parse_datetimes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and dropoff parsed strictly; any other text is NULL."""
    return parse_datetimes(_records(spark, folder)).select(
        "trip_id", "source_file", "pickup_datetime", "dropoff_datetime"
    )


def trip_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip duration in minutes from the parsed times."""
    return enriched(spark, folder).select("trip_id", "source_file", "trip_duration_minutes")


def fare_per_mile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fare over distance for a positive distance."""
    return enriched(spark, folder).select(
        "trip_id", "source_file", "fare_amount", "trip_distance", "fare_per_mile"
    )


def distance_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distance band of every trip."""
    return enriched(spark, folder).select("trip_id", "source_file", "trip_distance", "distance_category")


def time_of_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour and its band."""
    return enriched(spark, folder).select("trip_id", "source_file", "pickup_hour", "time_of_day")


def day_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup day of week and weekday/weekend label."""
    return enriched(spark, folder).select("trip_id", "source_file", "pickup_dow", "day_type")


def date_parts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year, month, day and date of the pickup."""
    return enriched(spark, folder).select(
        "trip_id", "source_file", "pickup_year", "pickup_month", "pickup_day", "pickup_date"
    )


def enrich_trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip record with all silver enrichments."""
    return enriched(spark, folder)


# Validity -----------------------------------------------------------------


def geo_bounds_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with both endpoints inside the city box."""
    return quality.geo_bounds_filter(_records(spark, folder)).select(
        "trip_id",
        "source_file",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )


def valid_trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips passing every validity rule (silver)."""
    return silver(spark, folder)


def rejected_trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips failing a rule, undecidable ones included (quarantine)."""
    return quality.rejected_trips(enriched(spark, folder))


def rejected_trips_drop_unknown_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips with a definite rule failure; undecidable rows are left out."""
    return quality.rejected_trips(enriched(spark, folder), on_unknown="drop")


def rejection_reason_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rows per validity rule."""
    return quality.rejection_reason_counts(enriched(spark, folder))


def rejection_rate_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejection rate of the enriched trips; raises when the gate fails."""
    report = quality.rejection_rate_report(enriched(spark, folder))
    row = report.first()
    quality.assert_rejection_rate(row)
    return spark.createDataFrame([row], report.schema)


def bronze_quality_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL trip ids and their rate of the bronze table."""
    return quality.bronze_quality_metrics(_records(spark, folder))


def layer_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silver against bronze row counts; raises when silver is empty or below 90%."""
    bronze = _records(spark, folder)
    report = quality.layer_reconciliation(bronze, quality.valid_trips(enrich_trips(bronze)))
    row = report.first()
    quality.assert_reconciled(row)
    return spark.createDataFrame([row], report.schema)


def duplicate_trip_ids_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids found in more than one raw record, with copy, file and version counts."""
    return insights.duplicate_trip_ids(_records(spark, folder), RAW_TRIP_COLUMNS)


# Gold ---------------------------------------------------------------------


def hourly_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hourly_demand(silver(spark, folder))


def driver_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.driver_performance(silver(spark, folder))


def surge_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.surge_analysis(silver(spark, folder))


def fare_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fare_baseline(silver(spark, folder))


def surge_by_weekday_borough_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.surge_by_weekday_borough(silver(spark, folder))


# Time series ----------------------------------------------------------------


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.daily_trips_from_trips(silver(spark, folder))


def demand_lags_report(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.demand_lags(_daily(spark, folder))


def rolling_demand_avg_report(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_demand_avg(_daily(spark, folder))


def rolling_demand_stddev_report(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_demand_stddev(_daily(spark, folder))


def demand_anomalies_report(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.demand_anomalies(_daily(spark, folder))


# Analyses -------------------------------------------------------------------


def busiest_pickup_zones_report(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return analyses.busiest_pickup_zones(marts.hourly_demand(silver(spark, folder)), as_of)


def revenue_by_time_of_day_report(spark: SparkSession, folder: str) -> DataFrame:
    s = silver(spark, folder)
    return analyses.revenue_by_time_of_day(marts.hourly_demand(s), marts.surge_analysis(s))


def revenue_by_time_of_day_matched_report(spark: SparkSession, folder: str) -> DataFrame:
    s = silver(spark, folder)
    return analyses.revenue_by_time_of_day(
        marts.hourly_demand(s), marts.surge_analysis(s), match_day_type=True
    )


def duration_distribution_report(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return analyses.duration_distribution(silver(spark, folder), as_of)


def duration_distribution_exact_report(
    spark: SparkSession, folder: str, as_of: dt.date | None = None
) -> DataFrame:
    return analyses.duration_distribution_exact(silver(spark, folder), as_of)


def fare_features_report(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.fare_features(silver(spark, folder))


def demand_forecast_features_report(
    spark: SparkSession, folder: str, as_of: dt.date | None = None
) -> DataFrame:
    return analyses.demand_forecast_features(marts.hourly_demand(silver(spark, folder)), as_of)


# Insights -------------------------------------------------------------------


def rush_hour_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.rush_hour_share(silver(spark, folder))


def borough_hourly_ratio_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.borough_hourly_ratio(silver(spark, folder))


def weekend_night_fare_per_mile_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.weekend_night_fare_per_mile(silver(spark, folder))


def airport_fare_premium_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.airport_fare_premium(silver(spark, folder), tables.rate_codes(spark, folder))


def top_decile_vendor_revenue_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_decile_vendor_revenue_share(silver(spark, folder))


def tip_rate_by_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.tip_rate_by_payment(silver(spark, folder), tables.payment_codes(spark, folder))


def revenue_per_minute_by_distance_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_per_minute_by_distance(silver(spark, folder))


def payment_type_allow_list_report(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_type_allow_list(silver(spark, folder))


__all__ = [name for name in dir() if name.endswith("_report")] + ["enriched", "silver"]


# Models -------------------------------------------------------------------


def fare_model_report(
    spark: SparkSession, folder: str, split_date: dt.date | None = None, seed: int = 42
) -> DataFrame:
    """Fares predicted for trips dated on or after ``split_date`` by a model of earlier trips.

    ``split_date`` defaults to the first day of the current UTC month.
    """
    from ridestack.ml import fare_model

    if split_date is None:
        today = analyses.default_as_of()
        split_date = today.replace(day=1)
    feats = analyses.fare_features(silver(spark, folder), keep=("pickup_date",))
    return fare_model.fare_model(feats, split_date, seed)


def demand_forecast_model_report(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Next-day trips forecast per (pickup_hour, pickup_borough) series."""
    from ridestack.ml import demand_model

    return demand_model.demand_forecast(timeseries.daily_trips_from_hourly(marts.hourly_demand(silver(spark, folder))), seed)


def arrival_model_report(spark: SparkSession, folder: str, split_date: dt.date | None = None) -> DataFrame:
    """Minutes predicted at pickup for trips dated on or after ``split_date`` by a model of earlier trips.

    ``split_date`` defaults to the first day of the current UTC month.
    """
    from ridestack.ml import arrival_model

    return arrival_model.arrival_model(silver(spark, folder), split_date or analyses.default_as_of().replace(day=1))


# Time series --------------------------------------------------------------


def demand_before_pickup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip with the demand of the latest finished hour in its borough."""
    trips = silver(spark, folder)
    return timeseries.demand_before_pickup(trips, marts.hourly_demand(trips))


def trips_under_way_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way in every minute."""
    return timeseries.trips_under_way(silver(spark, folder))


def demand_level_shifts_report(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Lasting levels of weekly demand per hour and borough, over the 24 weeks before ``as_of``."""
    return level_shifts.demand_level_shifts(silver(spark, folder), as_of or analyses.default_as_of())


# Movement -----------------------------------------------------------------


def borough_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean pickup and dropoff boroughs of every valid trip."""
    return movement.borough_repair(silver(spark, folder))


def borough_fleet_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that each borough gains or loses per hour."""
    return movement.borough_fleet_balance(silver(spark, folder))


def pickup_hotspots_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places and hours with more pickups than chance explains."""
    return movement.pickup_hotspots(silver(spark, folder))


def shared_ride_potential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour that could have shared a vehicle with another one."""
    ensure_checkpoint_dir(spark)
    return neighbours.shared_ride_potential(silver(spark, folder))


def same_trip_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records that describe one trip though their ids differ or are missing."""
    ensure_checkpoint_dir(spark)
    return neighbours.same_trip_records(silver(spark, folder))


def revenue_restatements_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue of each pickup date as known on every later date, wherever they changed."""
    return restatements.revenue_restatements(_records(spark, folder))


def vehicle_plan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every valid trip with the vehicle that takes it."""
    records = _records(spark, folder)
    ensure_checkpoint_dir(spark)
    return vehicles.vehicle_plan(quality.valid_trips(enrich_trips(current_records(records))))


# Monitoring ---------------------------------------------------------------


def source_file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rejects, NULL trip ids and rejection rate per landing file."""
    return quality.source_file_quality(enriched(spark, folder))


def landing_line_defects_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-file lines whose values typed ingestion would lose or misplace, with the reason."""
    return line_defects.landing_line_defects(tables.read_table(spark, folder, "feed_lines"))


def late_arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per day of lag between pickup and arrival."""
    return quality.late_arrival_lag(enriched(spark, folder))


def quarantine_reason_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rows per pickup date and validity rule."""
    return quality.quarantine_reason_trend(enriched(spark, folder))


def vendor_daily_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's daily rank by trips and share of the day's revenue."""
    return insights.vendor_daily_rank(silver(spark, folder))
