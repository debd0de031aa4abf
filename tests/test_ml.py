import datetime as dt

from pyspark.sql import functions as F

from ridestack import reports
from ridestack.ml import fare_model

SPLIT = dt.date(2024, 5, 1)


def test_fare_model_quality_and_determinism(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = reports.fare_model_report(spark, folder, SPLIT, seed=7)
    rows = first.collect()
    feats = reports.analyses.fare_features(reports.silver(spark, folder), keep=("pickup_date",))
    assert len(rows) == feats.where(F.col("pickup_date") >= F.lit(SPLIT)).count()
    assert all(r["predicted_fare"] is not None and abs(r["predicted_fare"]) < float("inf") for r in rows)
    assert fare_model.median_relative_error(first).first()[0] <= 0.20
    again = reports.fare_model_report(spark, folder, SPLIT, seed=7)
    assert first.exceptAll(again).count() == 0


def test_demand_forecast_one_row_per_series(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = reports.demand_forecast_model_report(spark, folder)
    rows = out.collect()
    hourly = reports.hourly_demand_report(spark, folder)
    assert len(rows) == hourly.select("pickup_hour", "pickup_borough").distinct().count()
    assert all(r["predicted_trips"] >= 0 and r["forecast_date"] == r["last_date"] + dt.timedelta(days=1) for r in rows)


def test_next_day_label_is_zero_after_a_gap(spark):
    import datetime as dt

    from ridestack.ml import demand_model

    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    daily = spark.createDataFrame(
        [(d, 8, "Queens", c) for d, c in zip(days, [3, 4, 9])],
        "pickup_date date, pickup_hour int, pickup_borough string, daily_trips long",
    )
    rows = {r["pickup_date"]: r for r in demand_model.labelled_features(daily).collect()}
    assert rows[days[0]]["next_day_trips"] == 4.0
    assert rows[days[1]]["next_day_trips"] == 0.0
    assert rows[days[2]]["next_day_trips"] is None and rows[days[2]]["is_latest"]


def test_large_partitions_are_dealt_anew_for_training(spark):
    rows = spark.range(0, 1000, 1, 1).select(F.col("id"), (F.col("id") % 7).cast("double").alias("fare"))
    dealt = fare_model.in_small_partitions(rows, 100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert dealt.collect() == fare_model.in_small_partitions(rows, 100).collect()
    assert fare_model.in_small_partitions(rows, 1000) is rows
