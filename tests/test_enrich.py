"""Enriched columns against a plain Python reading of the same trips."""

import datetime as dt
import itertools
import math
import re

import pytest

from ridestack.operators.enrich import enrich_trips
from tests.conftest import trips

# Texts that are not exactly one real time written as yyyy-MM-dd HH:mm:ss, made up from what landing files hold.
NO_TIMES = [
    None, "", " ", "soon", "2024-04-09", "2024-04-09T17:05:00", "2024-04-09T17:05:00Z", "2024-04-09 17:05:00.5", "04/09/2024 17:05",
    "2024-4-09 17:05:00", "2024-04-9 17:05:00", "2024-04-09 7:05:00", "2024-04-31 17:05:00", "2023-02-29 17:05:00", "2024-00-09 17:05:00",
    "2024-04-09 24:00:00", "2024-04-09 17:60:00", "2024-04-09 17:05:00 late", " 2024-04-09 17:05:00", "2024-04-09  17:05:00",
    "12024-04-09 17:05:00", "+024-04-09 17:05:00", "2024-04-09 17:05:0Z", "2024-04-09\t17:05:00",
]
TIMES = [f"2024-04-0{6 + hour % 4} {hour:02}:{59 * (hour % 2):02}:00" for hour in range(24)] + ["2024-02-29 23:59:59", "2022-12-31 00:00:00"]
DISTANCES = [None, -2.5, 0.0, 0.01, 1.99, 2.0, 9.99, 10.0, 29.999, 30.0, 9999.99, math.nan, math.inf]
FARES = [None, -7.25, 0.0, 18.6, math.nan, math.inf]


def plain_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def plain_enrichment(trip):
    pickup, dropoff = plain_time(trip["pickup_datetime"]), plain_time(trip["dropoff_datetime"])
    miles, fare = trip["trip_distance"], trip["fare_amount"]
    band = next((name for name, below in (("short", 2), ("medium", 10), ("long", 30)) if miles is not None and miles < below), "very_long")
    hour = pickup and pickup.hour
    part = "night"
    if hour is not None:
        part = {6: "morning_rush", 10: "daytime", 16: "evening_rush"}.get(max((h for h in (0, 6, 10, 16, 20) if h <= hour)), "night")
    weekday = pickup and pickup.isoweekday() % 7 + 1
    per_mile = None
    if fare is not None and miles is not None and not miles <= 0:
        per_mile = fare / miles
    return {
        "pickup_datetime": pickup,
        "dropoff_datetime": dropoff,
        "trip_duration_minutes": (dropoff - pickup).total_seconds() / 60 if pickup and dropoff else None,
        "fare_per_mile": per_mile,
        "distance_category": band,
        "time_of_day": part,
        "pickup_hour": hour,
        "day_type": "weekend" if weekday in (1, 7) else "weekday",
        "pickup_dow": weekday,
        "pickup_year": pickup and pickup.year,
        "pickup_month": pickup and pickup.month,
        "pickup_day": pickup and pickup.day,
        "pickup_date": pickup and pickup.date(),
    }


def test_every_enriched_column_equals_a_plain_reading(spark):
    changes = [{"pickup_datetime": text} for text in TIMES + NO_TIMES] + [{"dropoff_datetime": text} for text in TIMES + NO_TIMES]
    changes += [{"trip_distance": miles, "fare_amount": fare} for miles, fare in itertools.product(DISTANCES, FARES)]
    source = trips(spark, *[dict(change, trip_id=str(i)) for i, change in enumerate(changes)])
    enriched = enrich_trips(source)
    assert enriched.columns[: len(source.columns)] == source.columns
    received = {row.trip_id: row.asDict() for row in source.collect()}
    rows = enriched.collect()
    assert len(rows) == len(changes)
    for row in rows:
        trip = received[row.trip_id]
        for name, wanted in {**trip, **plain_enrichment(trip)}.items():
            assert row[name] == pytest.approx(wanted, nan_ok=True) if isinstance(wanted, float) else row[name] == wanted, (name, trip)


def test_no_trip_passes_through_python(spark):
    plan = enrich_trips(trips(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
