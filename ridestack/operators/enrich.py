"""Silver enrichment: parse the raw datetimes and derive the trip attributes.

Each ``add_*`` function is a projection that keeps every input row and every
input column; ``enrich_trips`` applies them all as two projections (parse,
then derive), which Catalyst collapses into one. No row is dropped here:
validity is decided afterwards by ``ridestack.operators.quality``.

Labels follow the rule that a missing input takes the last branch: a NULL or
NaN distance is ``very_long``, a NULL hour is ``night`` and a NULL day is a
``weekday``. Such rows never pass validation, so silver never holds them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack import config
from ridestack.functions.datetimes import parse_strict_datetime, whole_seconds_between


def distance_category_expr(distance: Column) -> Column:
    """Band label of a distance in miles, from ``config.DISTANCE_BANDS``."""
    expr = None
    for label, upper in config.DISTANCE_BANDS:
        cond = distance < F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(config.DISTANCE_OTHERWISE)


def time_of_day_expr(hour: Column) -> Column:
    """Band label of a pickup hour, from ``config.TIME_OF_DAY_BANDS``."""
    expr = None
    for label, start, end in config.TIME_OF_DAY_BANDS:
        cond = (hour >= F.lit(start)) & (hour < F.lit(end))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(config.TIME_OF_DAY_OTHERWISE)


def day_type_expr(dow: Column) -> Column:
    """``weekend`` for Sunday and Saturday, else ``weekday`` (NULL included)."""
    return F.when(dow.isin(*config.WEEKEND_DAYS), "weekend").otherwise("weekday")


def parse_datetimes(df: DataFrame) -> DataFrame:
    """Replace pickup and dropoff text by timestamps in place; bad text becomes NULL."""
    return df.withColumns(
        {
            "pickup_datetime": parse_strict_datetime("pickup_datetime"),
            "dropoff_datetime": parse_strict_datetime("dropoff_datetime"),
        }
    )


def _duration_minutes() -> Column:
    return whole_seconds_between("pickup_datetime", "dropoff_datetime").cast("double") / F.lit(60.0)


def _fare_per_mile() -> Column:
    distance = F.col("trip_distance")
    return F.when(distance > F.lit(0), F.try_divide(F.col("fare_amount"), distance))


def _derived_columns() -> dict[str, Column]:
    pickup = F.col("pickup_datetime")
    hour = F.hour(pickup)
    dow = F.dayofweek(pickup)
    return {
        "trip_duration_minutes": _duration_minutes(),
        "fare_per_mile": _fare_per_mile(),
        "distance_category": distance_category_expr(F.col("trip_distance")),
        "time_of_day": time_of_day_expr(hour),
        "pickup_hour": hour,
        "day_type": day_type_expr(dow),
        "pickup_dow": dow,
        "pickup_year": F.year(pickup),
        "pickup_month": F.month(pickup),
        "pickup_day": F.dayofmonth(pickup),
        "pickup_date": F.to_date(pickup),
    }


def enrich_trips(df: DataFrame) -> DataFrame:
    """All silver enrichments on a bronze DataFrame, dropping no row.

    Input columns are carried unchanged except the two datetimes, which become
    timestamps; the derived columns are appended in silver order.
    """
    return parse_datetimes(df).withColumns(_derived_columns())
