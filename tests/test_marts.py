import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridestack import reports
from ridestack.functions.exact import exact_mean, exact_total, round_half_up_ratio
from ridestack.operators import marts, quality
from ridestack.operators.enrich import enrich_trips
from tests.conftest import trips


def silver_of(spark, *changes):
    return quality.valid_trips(enrich_trips(trips(spark, *changes)))


def test_exact_half_up_mean(spark):
    row = marts.hourly_demand(silver_of(spark, {"fare_amount": 1.00}, {"fare_amount": 1.01})).first()
    assert row["avg_fare"] == 1.01


def test_half_cent_ties_round_up(spark):
    # 0.125 and 0.135 are ties at two places whatever their binary forms.
    df = spark.createDataFrame([(1, 0.25), (1, 0.0), (2, 0.135), (2, 0.135)], "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert got == {1: 0.13, 2: 0.14}


def test_round_half_up_ratio_signs(spark):
    df = spark.createDataFrame([(-201, 2), (201, 2), (1, 3), (5, 0)], "n long, d long")
    out = df.select(round_half_up_ratio(F.col("n").cast("decimal(20,0)"), F.col("d"), 0).alias("r")).collect()
    assert [r["r"] for r in out] == [-101.0, 101.0, 0.0, None]


def test_hourly_counts_sum_to_silver(spark, data_dir):
    silver = reports.silver(spark, f"{data_dir}/sf0.01")
    total = marts.hourly_demand(silver).agg(F.sum("trip_count")).first()[0]
    assert total == silver.count()


def test_vendor_groups_are_exact_text(spark):
    rows = marts.driver_performance(
        silver_of(spark, {"vendor_id": "V1"}, {"vendor_id": "v1"}, {"vendor_id": None}, {"vendor_id": None})
    ).collect()
    assert sorted((r["vendor_id"] or "", r["total_trips"]) for r in rows) == [("", 2), ("V1", 1), ("v1", 1)]


class TestSurge:
    def test_cap_and_baseline(self, spark):
        # Three cheap fares set the median; one pricey hour reaches the 3.0 cap.
        cheap = [{"pickup_datetime": f"2024-03-15 1{i}:00:00", "dropoff_datetime": f"2024-03-15 1{i}:20:00", "fare_amount": 10.0} for i in range(3)]
        pricey = {"pickup_datetime": "2024-03-15 08:00:00", "dropoff_datetime": "2024-03-15 08:20:00", "fare_amount": 40.0}
        silver = silver_of(spark, *cheap, pricey)
        assert marts.fare_baseline(silver).first()["baseline_fare"] == 10.0
        rows = {r["pickup_hour"]: r for r in marts.surge_analysis(silver).collect()}
        assert rows[8]["surge_multiplier"] == 3.0 and rows[8]["is_peak_hour"]
        assert rows[10]["surge_multiplier"] == 1.0 and not rows[10]["is_peak_hour"]

    def test_zero_median_baseline_is_one(self, spark):
        df = spark.createDataFrame([(0.0,), (0.0,), (5.0,)], "fare_amount double")
        assert marts.fare_baseline(df).first()["baseline_fare"] == 1.0
        assert marts.fare_baseline(df.limit(0)).first()["baseline_fare"] == 1.0

    def test_at_most_48_rows_and_weekend_peaks(self, spark, data_dir):
        surge = marts.surge_analysis(reports.silver(spark, f"{data_dir}/sf0.01"))
        rows = surge.collect()
        assert len(rows) <= 48
        assert all(r["is_peak_hour"] == (r["time_of_day"] in ("morning_rush", "evening_rush")) for r in rows)
        assert any(r["is_peak_hour"] and r["day_type"] == "weekend" for r in rows)

    def test_median_within_rank_bound(self, spark, data_dir):
        silver = reports.silver(spark, f"{data_dir}/sf0.01")
        fares = sorted(r[0] for r in silver.select("fare_amount").collect())
        n = len(fares)
        got = marts.fare_baseline(silver).first()["baseline_fare"]
        target = -(-n // 2)
        ranks = [i + 1 for i, f in enumerate(fares) if f == got]
        assert ranks and min(abs(r - target) for r in ranks) <= n / 10000 + 1e-9

    def test_baseline_is_a_scalar_subquery(self, spark, data_dir):
        plan = marts.surge_analysis(reports.silver(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "scalar-subquery" in plan and "Join" not in plan


def test_results_ignore_input_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    silver = reports.silver(spark, folder)
    shuffled = silver.repartition(13).sortWithinPartitions(F.rand(5))
    for build in (marts.hourly_demand, marts.driver_performance):
        a, b = build(silver), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    s1 = marts.surge_analysis(silver).select("pickup_hour", "day_type", "trip_count", "avg_fare")
    s2 = marts.surge_analysis(shuffled).select("pickup_hour", "day_type", "trip_count", "avg_fare")
    assert s1.exceptAll(s2).count() == 0


def test_surge_medians_within_rank_bound_at_larger_scale(spark, data_dir):
    silver = reports.silver(spark, f"{data_dir}/sf0.1")
    groups = {}
    for r in silver.select("pickup_hour", "day_type", "time_of_day", "fare_amount").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for s in marts.surge_analysis(silver).collect():
        fares = sorted(groups[(s["pickup_hour"], s["day_type"], s["time_of_day"])])
        n = len(fares)
        target = -(-n // 2)
        ranks = [i + 1 for i, f in enumerate(fares) if round(f, 2) == s["median_fare_approx"]]
        assert ranks and min(abs(r - target) for r in ranks) <= n / 10000


def test_surge_ties_round_half_up(spark):
    """33.11 / 14.00 is 2.365, which a binary quotient puts just below the tie."""
    row = spark.createDataFrame([(33.11, 14.0), (50.0, 14.0), (10.0, 0.0)], "fare double, base double")
    found = [r[0] for r in row.select(marts.surge_multiplier_expr(row.fare, row.base)).collect()]
    assert found == [2.37, 3.0, 3.0]


def test_every_amount_but_null_counts(spark):
    """Amounts beyond the exact decimals, infinite ones and NaN are part of sums and means."""
    inf, nan = float("inf"), float("nan")
    groups = {"a": [2e10, 5.0, 1e13], "b": [1e15, 1.0, None], "c": [inf, 1.0], "d": [nan, 1.0], "e": [None]}
    rows = spark.createDataFrame([(g, x) for g, values in groups.items() for x in values], "g string, x double")
    found = rows.groupBy("g").agg(exact_total("x").alias("total"), exact_mean("x").alias("mean"))
    found = {r["g"]: (r["total"], r["mean"]) for r in found.collect()}
    assert found["a"] == (1e13 + 2e10 + 5, round((1e13 + 2e10 + 5) / 3, 2))
    assert found["b"] == (1e15 + 1, (1e15 + 1) / 2)
    assert found["c"] == (inf, inf)
    assert all(x != x for x in found["d"])
    assert found["e"] == (None, None)


def test_surge_by_weekday_and_borough(spark):
    saturday = {"pickup_datetime": "2024-03-16 08:30:00", "dropoff_datetime": "2024-03-16 08:55:00"}
    rows = silver_of(spark, {"fare_amount": 10.0}, {"fare_amount": 10.0}, {"fare_amount": 13.01}, dict(saturday, fare_amount=45.0, pickup_borough="Queens"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in marts.surge_by_weekday_borough(rows).collect()}
    # The median fare is 10.00; 33.01 / 3 is 11.0033 and 45 / 10 is capped.
    assert found == {(3, 17, "Queens"): (3, 11.0, 1.1), (7, 8, "Queens"): (1, 45.0, 3.0)}


def test_vendor_performance_values(spark):
    rows = silver_of(
        spark,
        {"total_amount": 10.0, "trip_distance": 1.0, "tip_amount": None, "passenger_count": 1},
        {"total_amount": 10.01, "trip_distance": 2.0, "tip_amount": 3.0, "passenger_count": 2},
    )
    assert tuple(marts.driver_performance(rows).first()) == (dt.date(2024, 4, 9), "V012", 2, 20.01, 10.01, 1.5, 3.0, 1.5)
