import datetime as dt
import time

from pyspark.sql import functions as F

from ridestack import reports
from ridestack.sources import tables
from ridestack.streaming import gold_stream, silver_stream
from tests.conftest import trips


def drops(spark, folder, n=3):
    records = tables.trip_records(spark, folder)
    cuts = [dt.datetime(2024, 1, 15), dt.datetime(2024, 3, 15)][: n - 1]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond &= F.col("arrived_at") >= F.lit(lo)
        if hi:
            cond &= F.col("arrived_at") < F.lit(hi)
        yield records.where(cond)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_stream_equals_batch_split(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    bronze = f"{scratch}/bronze"
    paths = silver_stream.SilverStreamPaths.under(f"{scratch}/lake")
    for drop in drops(spark, folder):
        drop.write.mode("append").parquet(bronze)
        silver_stream.append_silver(spark, bronze, paths)
    silver_stream.append_silver(spark, bronze, paths)
    assert same(silver_stream.read_stream_silver(spark, paths), reports.valid_trips_report(spark, folder))
    assert same(silver_stream.read_stream_quarantine(spark, paths), reports.rejected_trips_report(spark, folder))


def test_silver_stream_restart_neither_loses_nor_repeats(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    bronze = f"{scratch}/bronze"
    for drop in drops(spark, folder):
        drop.repartition(4).write.mode("append").parquet(bronze)
    paths = silver_stream.SilverStreamPaths.under(f"{scratch}/lake")
    query = silver_stream.start_silver_append(spark, bronze, paths, max_files_per_trigger=1)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    silver_stream.append_silver(spark, bronze, paths)
    assert same(silver_stream.read_stream_silver(spark, paths), reports.valid_trips_report(spark, folder))


def test_files_per_month_stay_bounded_over_many_batches(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(silver_stream, "SPARE_FILES", 2)
    folder = f"{data_dir}/sf0.001"
    paths = silver_stream.SilverStreamPaths.under(f"{scratch}/lake")
    table = silver_stream.streamed_layers(spark, paths)
    enriched = reports.enriched(spark, folder)
    for batch in range(6):
        part = enriched.where(F.pmod(F.xxhash64("trip_id"), F.lit(6)) == batch)
        silver_stream.append_batch(table, part, batch)
        assert all(r.files <= 3 for r in silver_stream.silver_files(spark, paths).collect())
    assert same(silver_stream.read_stream_silver(spark, paths), reports.valid_trips_report(spark, folder))


def test_streaming_hourly_demand_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    bronze, target, ckpt = f"{scratch}/bronze", f"{scratch}/hourly", f"{scratch}/ckpt"
    for drop in drops(spark, folder):
        drop.write.mode("append").parquet(bronze)
        gold_stream.update_gold_table(spark, gold_stream.HOURLY_DEMAND, bronze, target, ckpt)
    gold_stream.update_gold_table(spark, gold_stream.HOURLY_DEMAND, bronze, target, ckpt)
    assert same(gold_stream.read_gold_table(spark, gold_stream.HOURLY_DEMAND, target), reports.hourly_demand_report(spark, folder))


def test_late_row_updates_its_hour(spark, scratch):
    bronze, target, ckpt = f"{scratch}/bronze", f"{scratch}/hourly", f"{scratch}/ckpt"
    early = {"arrived_at": dt.datetime(2024, 4, 10, 1), "fare_amount": 14.0}
    trips(spark, early, dict(early, fare_amount=16.0)).write.mode("append").parquet(bronze)
    gold_stream.update_gold_table(spark, gold_stream.HOURLY_DEMAND, bronze, target, ckpt)
    # A trip for the same hour landing a year later still counts.
    late = {"arrived_at": dt.datetime(2025, 4, 10, 1), "fare_amount": 18.0}
    other_day = {"pickup_datetime": "2024-03-20 08:00:00", "dropoff_datetime": "2024-03-20 08:10:00"}
    trips(spark, late, other_day).write.mode("append").parquet(bronze)
    gold_stream.update_gold_table(spark, gold_stream.HOURLY_DEMAND, bronze, target, ckpt)
    rows = {r["pickup_date"]: r for r in gold_stream.read_gold_table(spark, gold_stream.HOURLY_DEMAND, target).collect()}
    assert rows[dt.date(2024, 4, 9)]["trip_count"] == 3 and rows[dt.date(2024, 4, 9)]["avg_fare"] == 16.0
    assert rows[dt.date(2024, 3, 20)]["trip_count"] == 1
    gold_stream.update_gold_table(spark, gold_stream.HOURLY_DEMAND, bronze, target, ckpt)
    assert gold_stream.read_gold_table(spark, gold_stream.HOURLY_DEMAND, target).count() == 2


def test_streaming_vendor_performance_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    bronze, target, ckpt = f"{scratch}/bronze", f"{scratch}/vendors", f"{scratch}/ckpt"
    table = gold_stream.VENDOR_PERFORMANCE
    for drop in drops(spark, folder):
        drop.write.mode("append").parquet(bronze)
        gold_stream.update_gold_table(spark, table, bronze, target, ckpt)
    got = gold_stream.read_gold_table(spark, table, target)
    assert same(got, reports.driver_performance_report(spark, folder))
