"""Business insight reports over valid trips.

Short grouped aggregates answering the questions the platform is used for:
how much of each day is rush hour, how Manhattan compares with the other
boroughs, where fares per mile run highest, what airport rates earn, how
concentrated vendor revenue is, how tipping varies by payment method and how
much a trip minute earns per distance band. Unrounded sums are exact decimal
sums cast to double; lookups join on exact code text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack import config
from ridestack.functions.datetimes import whole_seconds_between
from ridestack.functions.exact import exact_sum, far_sum, finish_sum, partial_sums, whole_sum


def rush_hour_share(silver: DataFrame) -> DataFrame:
    """Per pickup_date: trips, trips in the two rush bands, and their share."""
    return silver.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("time_of_day").isin(*config.RUSH_BANDS)).alias("rush_trips"),
    ).withColumn("rush_share", F.col("rush_trips").cast("double") / F.col("total_trips").cast("double"))


def borough_hourly_ratio(silver: DataFrame, focus: str = "Manhattan") -> DataFrame:
    """Per pickup hour: ``focus`` pickups against the busiest other named borough.

    Only the exact names in ``config.BOROUGHS`` count. Counting per
    (hour, borough) first keeps the second aggregate at a handful of rows per hour.
    """
    per = (
        silver.where(F.col("pickup_borough").isin(*config.BOROUGHS))
        .groupBy("pickup_hour", "pickup_borough")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_focus = F.col("pickup_borough") == F.lit(focus)
    out = per.groupBy("pickup_hour").agg(
        F.coalesce(F.sum(F.when(is_focus, F.col("n"))), F.lit(0)).cast("bigint").alias("manhattan_trips"),
        F.coalesce(F.max(F.when(~is_focus, F.col("n"))), F.lit(0)).cast("bigint").alias("max_other_trips"),
    )
    return out.withColumn(
        "ratio",
        F.when(
            F.col("max_other_trips") > 0,
            F.col("manhattan_trips").cast("double") / F.col("max_other_trips").cast("double"),
        ),
    )


def weekend_night_fare_per_mile(silver: DataFrame) -> DataFrame:
    """Per (day_type, time_of_day): trips and unrounded mean fare per mile."""
    return silver.groupBy("day_type", "time_of_day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
    )


def airport_fare_premium(silver: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """One row: airport-rate and standard-rate trip counts, mean fares and their ratio.

    A trip is airport when its code matches an airport row of ``rate_codes``
    as exact text, standard when its code is exactly ``1``. The lookup is a
    left semi-join-shaped broadcast of the airport codes (a fixed lookup; the
    optimizer's size check decides the strategy).
    """
    airport_codes = rate_codes.where(F.col("is_airport")).select(
        F.col("rate_code").alias("_airport_code"), F.lit(True).alias("_is_airport")
    ).distinct()
    tagged = silver.join(airport_codes, silver["rate_code"] == airport_codes["_airport_code"], "left")
    is_airport = F.coalesce(F.col("_is_airport"), F.lit(False))
    is_standard = F.col("rate_code") == F.lit("1")
    out = tagged.agg(
        F.count_if(is_airport).alias("airport_trips"),
        F.count_if(is_standard).alias("standard_trips"),
        F.avg(F.when(is_airport, F.col("fare_amount"))).alias("airport_avg_fare"),
        F.avg(F.when(is_standard, F.col("fare_amount"))).alias("standard_avg_fare"),
    )
    return out.withColumn("premium", F.try_divide(F.col("airport_avg_fare"), F.col("standard_avg_fare")))


def top_decile_vendor_revenue_share(silver: DataFrame) -> DataFrame:
    """One row: the share of revenue earned by the top tenth of vendors by trip count.

    Vendors are ranked by valid trips descending, ties by id; the top decile
    is the first ``ceil(V / 10)`` named vendors. One scan: trips and exact
    revenue per vendor (NULL vendor included for the total), then one window
    over those dimension-sized rows for the rank, the vendor count and the
    total.
    """
    per_vendor = silver.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), *partial_sums("total_amount", "revenue")
    )
    named = F.col("vendor_id").isNotNull()
    everything = Window.partitionBy()
    ranked = per_vendor.select(
        "vendor_id",
        "revenue_sum",
        "revenue_far",
        F.row_number()
        .over(Window.orderBy(F.col("vendor_id").isNull(), F.desc("trips"), F.asc("vendor_id")))
        .alias("rank"),
        F.count("vendor_id").over(everything).alias("vendors"),
    )
    top = named & (F.col("rank") <= F.ceil(F.col("vendors") / F.lit(10)))
    exact, far = F.col("revenue_sum"), F.col("revenue_far")
    out = ranked.agg(
        F.count_if(named).cast("bigint").alias("vendors"),
        whole_sum(F.sum(F.when(top, exact)), F.sum(F.when(top, far))).alias("top_revenue"),
        whole_sum(F.sum(exact), F.sum(far)).alias("total_revenue"),
    )
    return out.select(
        "vendors",
        F.ceil(F.col("vendors") / F.lit(10)).cast("bigint").alias("top_vendors"),
        "top_revenue",
        "total_revenue",
    ).withColumn("revenue_share", F.try_divide(F.col("top_revenue"), F.col("total_revenue")))


def tip_rate_by_payment(silver: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Per payment method: trips, tipped trips and the mean tip over fare.

    The method comes from ``payment_codes`` by exact code text; unmatched and
    NULL codes form the NULL method.
    """
    codes = payment_codes.select(F.col("payment_code"), F.col("method"))
    tagged = silver.join(codes, silver["payment_type"] == codes["payment_code"], "left")
    has_tip = F.col("tip_amount").isNotNull()
    return tagged.groupBy("method").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(has_tip).alias("tipped_trips"),
        F.avg(F.when(has_tip, F.try_divide(F.col("tip_amount"), F.col("fare_amount")))).alias("avg_tip_rate"),
    )


def revenue_per_minute_by_distance(silver: DataFrame) -> DataFrame:
    """Per distance band: trips with a known total, their revenue, minutes and revenue per minute."""
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    out = (
        silver.where(F.col("total_amount").isNotNull())
        .groupBy("distance_category")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            whole_sum(exact_sum("total_amount"), far_sum("total_amount")).alias("total_revenue"),
            (F.sum(seconds).cast("double") / F.lit(60.0)).alias("total_minutes"),
        )
    )
    return out.withColumn("revenue_per_minute", F.try_divide(F.col("total_revenue"), F.col("total_minutes")))


def payment_type_allow_list(silver: DataFrame, allowed=config.ALLOWED_PAYMENT_TYPES) -> DataFrame:
    """Per payment code outside the allowed list (exact text, NULL included): trip count."""
    outside = silver.where(~F.coalesce(F.col("payment_type").isin(*allowed), F.lit(False)))
    return outside.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))


def duplicate_trip_ids(records: DataFrame, content_columns: list[str]) -> DataFrame:
    """Trip ids in two or more rows, with copies, distinct files and distinct versions.

    A version is a distinct combination of ``content_columns`` (NULL equals
    NULL and NaN equals NaN, as in grouping), told apart by two 64-bit hashes,
    so the content itself is never shuffled. The first aggregate collapses
    identical (id, file, version) rows before the shuffle, so a hot id with
    many exact copies is combined map-side; the second counts per id.
    """
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in content_columns])
    version = F.struct(F.xxhash64(nulls, *content_columns), F.xxhash64(nulls, *reversed(content_columns)))
    ids = records.where(F.col("trip_id").isNotNull()).select("trip_id", "source_file", version.alias("version"))
    per_version_file = ids.groupBy("trip_id", "source_file", "version").agg(F.count(F.lit(1)).alias("n"))
    out = per_version_file.groupBy("trip_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("version").alias("versions"),
    )
    return out.where(F.col("copies") >= 2)


def vendor_daily_rank(silver: DataFrame) -> DataFrame:
    """Per pickup date and vendor: trips, revenue, rank by trips and share of the day's revenue.

    Named vendors are ranked within each day by trips descending, ties by id;
    the NULL vendor has no rank but counts toward the day's revenue. Revenue is
    the exact sum of ``total_amount`` rounded half up to cents; the share is
    unrounded. The window holds one row per vendor and day.
    """
    per = silver.groupBy("pickup_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), *partial_sums("total_amount", "revenue")
    )
    day = Window.partitionBy("pickup_date")
    ranking = day.orderBy(F.col("vendor_id").isNull(), F.desc("trips"), F.asc("vendor_id"))
    return per.select(
        "pickup_date",
        "vendor_id",
        "trips",
        finish_sum("revenue").alias("revenue"),
        F.when(F.col("vendor_id").isNotNull(), F.row_number().over(ranking)).alias("daily_rank"),
        F.try_divide(
            whole_sum(F.col("revenue_sum"), F.col("revenue_far")),
            whole_sum(F.sum("revenue_sum").over(day), F.sum("revenue_far").over(day)),
        ).alias("revenue_share"),
    )
