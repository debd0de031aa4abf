import datetime as dt

import pytest

from ridestack.operators import insights, quality
from ridestack.operators.enrich import enrich_trips
from ridestack.schema import PAYMENT_CODES_SCHEMA, RATE_CODES_SCHEMA, RAW_TRIP_COLUMNS
from tests.conftest import trips


def silver_of(spark, *changes):
    return quality.valid_trips(enrich_trips(trips(spark, *changes)))


def at(hour: int, day: int = 15) -> dict:
    return {"pickup_datetime": f"2024-03-{day:02d} {hour:02d}:05:00", "dropoff_datetime": f"2024-03-{day:02d} {hour:02d}:25:00"}


def test_borough_ratio(spark):
    rows = silver_of(
        spark,
        dict(at(8), pickup_borough="Manhattan"),
        dict(at(8), pickup_borough="Manhattan"),
        dict(at(8), pickup_borough="Queens"),
        dict(at(8), pickup_borough="manhattan"),
        dict(at(9), pickup_borough="Manhattan"),
        dict(at(10), pickup_borough="Bronx"),
        dict(at(11), pickup_borough="EWR"),
        dict(at(11), pickup_borough=None),
    )
    got = {r["pickup_hour"]: r for r in insights.borough_hourly_ratio(rows).collect()}
    assert set(got) == {8, 9, 10}
    assert (got[8]["manhattan_trips"], got[8]["max_other_trips"], got[8]["ratio"]) == (2, 1, 2.0)
    assert (got[9]["max_other_trips"], got[9]["ratio"]) == (0, None)
    assert (got[10]["manhattan_trips"], got[10]["ratio"]) == (0, 0.0)


def test_rush_share(spark):
    rows = silver_of(spark, at(8), at(17), at(12), at(23), at(8, day=16))
    got = {r["pickup_date"]: r for r in insights.rush_hour_share(rows).collect()}
    assert (got[dt.date(2024, 3, 15)]["rush_trips"], got[dt.date(2024, 3, 15)]["rush_share"]) == (2, 0.5)
    assert got[dt.date(2024, 3, 16)]["rush_share"] == 1.0


def test_airport_premium(spark):
    codes = spark.createDataFrame(
        [("1", "Standard", False), ("JFK", "Airport", True), ("2", "Airport flat", True)], RATE_CODES_SCHEMA
    )
    rows = silver_of(
        spark,
        {"rate_code": "JFK", "fare_amount": 70.0},
        {"rate_code": "2", "fare_amount": 50.0},
        {"rate_code": "jfk", "fare_amount": 999.0},
        {"rate_code": "1", "fare_amount": 20.0},
        {"rate_code": None, "fare_amount": 999.0},
    )
    r = insights.airport_fare_premium(rows, codes).first()
    assert (r["airport_trips"], r["standard_trips"]) == (2, 1)
    assert (r["airport_avg_fare"], r["standard_avg_fare"], r["premium"]) == (60.0, 20.0, 3.0)
    empty = insights.airport_fare_premium(rows.where("rate_code = '1'"), codes).first()
    assert empty["airport_trips"] == 0 and empty["airport_avg_fare"] is None and empty["premium"] is None


def test_top_decile_share(spark):
    # Eleven vendors, so the top decile is ceil(11 / 10) = 2 vendors; V01 and V02 tie on trips.
    changes = []
    for i in range(11):
        n = 3 if i < 2 else 1
        changes += [{"vendor_id": f"V{i:02d}", "total_amount": 10.0}] * n
    changes += [{"vendor_id": None, "total_amount": 40.0}] * 5
    r = insights.top_decile_vendor_revenue_share(silver_of(spark, *changes)).first()
    assert (r["vendors"], r["top_vendors"]) == (11, 2)
    assert (r["top_revenue"], r["total_revenue"]) == (60.0, 350.0)
    assert r["revenue_share"] == pytest.approx(60 / 350)


def test_tip_rate_by_method(spark):
    codes = spark.createDataFrame([("1", "Credit card", "card"), ("CRD", "Credit card", "card"), ("2", "Cash", "cash")], PAYMENT_CODES_SCHEMA)
    rows = silver_of(
        spark,
        {"payment_type": "1", "tip_amount": 2.0, "fare_amount": 10.0},
        {"payment_type": "CRD", "tip_amount": 4.0, "fare_amount": 10.0},
        {"payment_type": "2", "tip_amount": None},
        {"payment_type": "crd", "tip_amount": 1.0, "fare_amount": 10.0},
        {"payment_type": None, "tip_amount": 0.0},
    )
    got = {r["method"]: r for r in insights.tip_rate_by_payment(rows, codes).collect()}
    assert (got["card"]["trips"], got["card"]["avg_tip_rate"]) == (2, pytest.approx(0.3))
    assert (got["cash"]["tipped_trips"], got["cash"]["avg_tip_rate"]) == (0, None)
    assert got[None]["trips"] == 2


def test_revenue_per_minute_and_allow_list(spark):
    rows = silver_of(
        spark,
        dict(at(8), total_amount=20.0, trip_distance=1.0),
        dict(at(9), total_amount=None, trip_distance=1.0),
        dict(at(10), total_amount=40.0, payment_type=" 1"),
        dict(at(11), payment_type="１"),
        dict(at(12), payment_type=None),
    )
    per = {r["distance_category"]: r for r in insights.revenue_per_minute_by_distance(rows).collect()}
    assert (per["short"]["trip_count"], per["short"]["total_minutes"], per["short"]["revenue_per_minute"]) == (1, 20.0, 1.0)
    outside = {r["payment_type"]: r["trips"] for r in insights.payment_type_allow_list(rows).collect()}
    assert outside == {" 1": 1, "１": 1, None: 1}


def test_duplicate_ids(spark):
    base = {"trip_id": "A"}
    rows = trips(
        spark,
        base,
        base,
        dict(base, source_file="landing/trips/dt=2024-03-17/trips-p000.csv"),
        dict(base, fare_amount=15.0, source_file="landing/trips/dt=2024-03-18/trips-p000.csv"),
        {"trip_id": "B", "fare_amount": float("nan")},
        {"trip_id": "B", "fare_amount": float("nan"), "tip_amount": None},
        {"trip_id": "B", "fare_amount": float("nan"), "tip_amount": None},
        {"trip_id": None},
        {"trip_id": None},
        {"trip_id": "C"},
        {"trip_id": "a"},
    )
    got = {r["trip_id"]: (r["copies"], r["files"], r["versions"]) for r in insights.duplicate_trip_ids(rows, RAW_TRIP_COLUMNS).collect()}
    assert got == {"A": (4, 3, 2), "B": (3, 1, 2)}


def test_fare_per_mile_by_band(spark):
    rows = silver_of(spark, dict(at(8), fare_amount=10.0, trip_distance=2.0), dict(at(9), fare_amount=30.0, trip_distance=3.0))
    got = {(r["day_type"], r["time_of_day"]): r for r in insights.weekend_night_fare_per_mile(rows).collect()}
    assert got[("weekday", "morning_rush")]["avg_fare_per_mile"] == pytest.approx(7.5)
    assert got[("weekday", "morning_rush")]["trip_count"] == 2


def test_source_file_quality_and_lag(spark):
    arrived = dt.datetime(2024, 4, 10, 1)
    rows = enrich_trips(
        trips(
            spark,
            {"arrived_at": arrived},
            {"arrived_at": arrived, "fare_amount": -1.0, "trip_id": None},
            {"arrived_at": dt.datetime(2025, 4, 9, 1), "source_file": "late.csv"},
        )
    )
    q = {r["source_file"]: r for r in quality.source_file_quality(rows).collect()}
    first = q["landing/trips/dt=2024-04-10/trips-p000.csv"]
    assert (first["rows"], first["rejected_rows"], first["null_trip_ids"], first["rejection_rate"]) == (2, 1, 1, 0.5)
    lags = {r["lag_days"]: r["trips"] for r in quality.late_arrival_lag(rows).collect()}
    assert lags == {1: 1, 365: 1}


def test_vendor_daily_rank_values(spark):
    names = ["b", "b", "a", "c", "c", None, None, None]
    rows = silver_of(spark, *[{"vendor_id": v, "total_amount": 10.0} for v in names])
    found = {r["vendor_id"]: tuple(r)[2:] for r in insights.vendor_daily_rank(rows).collect()}
    assert found == {"b": (2, 20.0, 1, 0.25), "c": (2, 20.0, 2, 0.25), "a": (1, 10.0, 3, 0.125), None: (3, 30.0, None, 0.375)}
