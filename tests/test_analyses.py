import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ridestack import reports
from ridestack.operators.quality import valid_trips
from tests.conftest import trips

AS_OF = dt.date(2024, 5, 20)


def half_up(v: float, places: int) -> float:
    return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_busiest_zones_order_and_share(spark, data_dir):
    rows = reports.busiest_pickup_zones_report(spark, f"{data_dir}/sf0.01", as_of=AS_OF).collect()
    keys = [(-r["total_trips"], r["pickup_borough"] or "") for r in rows]
    assert keys == sorted(keys)
    assert abs(sum(r["pct_of_all_trips"] for r in rows) - 100) < 0.01 * len(rows)


def test_revenue_by_time_of_day_order_and_broadcast(spark, data_dir):
    df = reports.revenue_by_time_of_day_report(spark, f"{data_dir}/sf0.01")
    rows = df.collect()
    order = ["morning_rush", "daytime", "evening_rush", "night"]
    keys = [(order.index(r["time_of_day"]), r["day_type"]) for r in rows]
    assert keys == sorted(keys)
    assert "BroadcastHashJoin" in plan_of(df)


def test_matched_join_counts_each_trip_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    matched = reports.revenue_by_time_of_day_matched_report(spark, folder)
    total = matched.agg(F.sum("total_trips")).first()[0]
    assert total == reports.silver(spark, folder).count()
    unmatched = reports.revenue_by_time_of_day_report(spark, folder).agg(F.sum("total_trips")).first()[0]
    assert unmatched > total


def test_approximate_quantiles_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r[0], r[1]): r for r in reports.duration_distribution_report(spark, folder, as_of=AS_OF).collect()}
    exact = {(r[0], r[1]): r for r in reports.duration_distribution_exact_report(spark, folder, as_of=AS_OF).collect()}
    assert approx.keys() == exact.keys()
    for k in approx:
        assert approx[k]["trip_count"] == exact[k]["trip_count"]
        assert approx[k]["avg_minutes"] == exact[k]["avg_minutes"]
    silver = reports.silver(spark, folder)
    cut = AS_OF - dt.timedelta(days=7)
    trips = silver.where((F.col("pickup_date") >= F.lit(cut)) & F.col("trip_duration_minutes").between(1, 240))
    groups = {}
    for r in trips.select("distance_category", "time_of_day", "trip_duration_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for k, values in groups.items():
        values.sort()
        n = len(values)
        for col, p in (("p25_minutes", 0.25), ("median_minutes", 0.5), ("p75_minutes", 0.75), ("p95_minutes", 0.95)):
            target = max(1, -(-int(p * 100) * n // 100))
            assert exact[k][col] == half_up(values[target - 1], 1)
            ranks = [i + 1 for i, v in enumerate(values) if half_up(v, 1) == approx[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, n / 10000)


def test_duration_order_is_alphabetical(spark, data_dir):
    rows = reports.duration_distribution_exact_report(spark, f"{data_dir}/sf0.01", as_of=AS_OF).collect()
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys)


def test_fare_features_filters_and_flags(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    feats = reports.fare_features_report(spark, folder)
    silver = reports.silver(spark, folder)
    assert feats.count() == silver.where("pickup_year >= 2023 and trip_distance > 0 and trip_duration_minutes > 0 and fare_amount > 0").count()
    bad = feats.where(
        (F.col("same_borough") != F.when(F.col("pickup_borough") == F.col("dropoff_borough"), 1).otherwise(0))
        | (F.col("is_rush_hour") != F.col("time_of_day").isin("morning_rush", "evening_rush").cast("int"))
    )
    assert bad.count() == 0
    assert "Exchange" not in plan_of(feats)


def test_forecast_order(spark, data_dir):
    rows = reports.demand_forecast_features_report(spark, f"{data_dir}/sf0.01", as_of=AS_OF).collect()
    keys = [(-r["pickup_date"].toordinal(), r["pickup_hour"], r["pickup_borough"] or "") for r in rows]
    assert keys == sorted(keys)
    assert min(r["pickup_date"] for r in rows) >= AS_OF - dt.timedelta(days=90)


PLAN_REPORTS = [
    name
    for name in reports.__all__
    if name.endswith("_report") and name not in ("fare_model_report", "demand_forecast_model_report",
                                                  "rejection_rate_gate_report", "layer_reconciliation_report")
]


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_no_python_in_any_report_plan(spark, data_dir, name):
    fn = getattr(reports, name)
    kwargs = {"as_of": AS_OF} if "as_of" in fn.__code__.co_varnames else {}
    plan = plan_of(fn(spark, f"{data_dir}/sf0.001", **kwargs))
    assert not any(k in plan for k in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"))
