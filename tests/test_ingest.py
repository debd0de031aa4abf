import datetime as dt
import json
import os
import time

import pytest

from ridestack.plans.daily_refresh import LakeLayout, layer_row_counts, run_daily
from ridestack.operators.quality import QualityGateError
from ridestack.schema import RAW_TRIP_COLUMNS
from ridestack.sources import landing
from ridestack.streaming import bronze_stream

HEADER = ",".join(RAW_TRIP_COLUMNS)


def good_row(i: int, fare: str = "14.0") -> str:
    # Made-up trip for the test.
    return (
        f"T{i},V1,2024-03-15 08:{i % 60:02d}:00,2024-03-15 09:{i % 60:02d}:00,2,-73.985,40.748,-73.960,40.770,"
        f"3.5,{fare},2.0,0.0,16.5,1,Manhattan,Manhattan,1"
    )


def write(path: str, lines: list[str], mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def by_id(rows):
    return {r["trip_id"]: r for r in rows}


def test_csv_dirty_cells(spark, scratch):
    src = f"{scratch}/landing/dt=2024-03-16/a.csv"
    write(
        src,
        [
            "﻿" + HEADER,
            good_row(1),
            "",
            "T2,V1,2024-03-15 08:00:00,2024-03-15 09:00:00,two,-73.985,40.748,-73.960,40.770,3.5,$12.50,2.0,0.0,16.5,1,Manhattan,Manhattan,1",
            "T3,V1,2024-03-15 08:00:00,2024-03-15 09:00:00,1.0,-73.985,40.748",
            good_row(4) + ",extra,cells",
            'T5,"V1, Inc",2024-03-15 08:00:00,2024-03-15 09:00:00,2,,40.748,-73.960,40.770,3.5,14.0,2.0,0.0,16.5, 1,Manhattan ,Manhattan,1',
            HEADER,
        ],
    )
    write(f"{scratch}/landing/notes.txt", ["not a trip file"])
    rows = landing.read_landing(spark, f"{scratch}/landing", "csv", dt.datetime(2024, 3, 16, 2)).collect()
    assert len(rows) == 6
    got = by_id(rows)
    assert got["T1"]["fare_amount"] == 14.0 and got["T1"]["passenger_count"] == 2
    assert got["T2"]["passenger_count"] is None and got["T2"]["fare_amount"] is None
    assert got["T2"]["pickup_longitude"] == -73.985 and got["T2"]["total_amount"] == 16.5
    assert got["T3"]["passenger_count"] is None and got["T3"]["pickup_latitude"] == 40.748
    assert got["T3"]["dropoff_longitude"] is None and got["T3"]["rate_code"] is None
    assert got["T4"]["rate_code"] == "1"
    assert got["T5"]["vendor_id"] == "V1, Inc" and got["T5"]["pickup_longitude"] is None
    assert got["T5"]["payment_type"] == " 1" and got["T5"]["pickup_borough"] == "Manhattan "
    assert got["trip_id"]["vendor_id"] == "vendor_id" and got["trip_id"]["passenger_count"] is None
    assert all(r["ingested_at"] == dt.datetime(2024, 3, 16, 2) for r in rows)
    assert all(r["source_file"].endswith("/dt=2024-03-16/a.csv") for r in rows)


def test_json_lines(spark, scratch):
    base = json.loads(json.dumps({c: None for c in RAW_TRIP_COLUMNS}))
    full = dict(base, trip_id="J1", vendor_id="V1", passenger_count=2, fare_amount=14.0, pickup_borough="Queens")
    lines = [
        json.dumps(full),
        json.dumps({"trip_id": "J2", "fare_amount": "12.5", "passenger_count": 3, "driver_note": "x" * 5000}),
        json.dumps({"trip_id": "J3", "tip_amount": None}),
        "",
        '{"trip_id": "J4", "fare_amount": 1',
    ]
    write(f"{scratch}/in/b.json", lines)
    rows = landing.read_landing(spark, f"{scratch}/in", "json").collect()
    assert len(rows) == 4
    got = by_id(rows)
    assert got["J1"]["passenger_count"] == 2 and got["J1"]["pickup_borough"] == "Queens"
    assert got["J2"]["fare_amount"] is None and got["J2"]["passenger_count"] == 3
    assert got["J3"]["tip_amount"] is None and got["J3"]["vendor_id"] is None
    broken = got[None]
    assert all(broken[c] is None for c in RAW_TRIP_COLUMNS)


def test_batch_append_keeps_both_copies(spark, scratch):
    write(f"{scratch}/l/a.csv", [HEADER, good_row(1), good_row(2)])
    for _ in range(2):
        landing.ingest_bronze(spark, f"{scratch}/l", f"{scratch}/bronze")
    assert bronze_stream.read_bronze(spark, f"{scratch}/bronze").count() == 4
    landing.ingest_bronze(spark, f"{scratch}/l", f"{scratch}/bronze", mode="overwrite")
    assert bronze_stream.read_bronze(spark, f"{scratch}/bronze").count() == 2


def test_incremental_ingest_exactly_once(spark, scratch):
    src, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    t0 = time.time() - 3600
    write(f"{src}/d1/a.csv", [HEADER, good_row(1), good_row(2)], t0)
    bronze_stream.ingest_bronze_incremental(spark, src, bronze, ckpt)
    assert bronze_stream.read_bronze(spark, bronze).count() == 2
    bronze_stream.ingest_bronze_incremental(spark, src, bronze, ckpt)
    assert bronze_stream.read_bronze(spark, bronze).count() == 2
    write(f"{src}/d2/b.csv", [HEADER, good_row(3)], t0 + 60)
    write(f"{src}/d2/c.csv", [HEADER, good_row(4), good_row(5)], t0 + 120)
    bronze_stream.ingest_bronze_incremental(spark, src, bronze, ckpt, max_files_per_trigger=1)
    rows = bronze_stream.read_bronze(spark, bronze).collect()
    assert sorted(r["trip_id"] for r in rows) == ["T1", "T2", "T3", "T4", "T5"]
    assert {os.path.basename(r["source_file"]) for r in rows} == {"a.csv", "b.csv", "c.csv"}


def test_incremental_ingest_resumes_after_stop(spark, scratch):
    src, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    t0 = time.time() - 3600
    for i in range(6):
        write(f"{src}/f{i}.csv", [HEADER, good_row(10 * i), good_row(10 * i + 1)], t0 + i)
    query = bronze_stream.start_bronze_ingest(spark, src, bronze, ckpt, max_files_per_trigger=1)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    partial = bronze_stream.read_bronze(spark, bronze).count()
    assert partial <= 12
    bronze_stream.ingest_bronze_incremental(spark, src, bronze, ckpt)
    rows = bronze_stream.read_bronze(spark, bronze).collect()
    assert sorted(r["trip_id"] for r in rows) == sorted(f"T{10 * i + j}" for i in range(6) for j in range(2))


def test_daily_run_and_failed_gate(spark, scratch):
    t0 = time.time() - 3600
    layout = LakeLayout.under(f"{scratch}/lake", f"{scratch}/landing")
    write(f"{scratch}/landing/a.csv", [HEADER] + [good_row(i) for i in range(20)], t0)
    run_daily(spark, layout)
    counts = {r["layer"]: r["rows"] for r in layer_row_counts(spark, layout).collect()}
    assert counts["bronze"] == 20 and counts["silver"] == 20 and counts["quarantine"] == 0
    assert counts["surge_analysis"] == 1
    run_daily(spark, layout)
    assert {r["layer"]: r["rows"] for r in layer_row_counts(spark, layout).collect()} == counts
    gold_files = sorted(os.listdir(f"{layout.gold}/hourly_demand"))
    write(f"{scratch}/landing/b.csv", [HEADER] + [good_row(100 + i, fare="-3") for i in range(5)], t0 + 60)
    with pytest.raises(QualityGateError):
        run_daily(spark, layout)
    assert sorted(os.listdir(f"{layout.gold}/hourly_demand")) == gold_files
    after = {r["layer"]: r["rows"] for r in layer_row_counts(spark, layout).collect()}
    assert after["bronze"] == 25 and after["silver"] == 20 and after["hourly_demand"] == counts["hourly_demand"]


def test_quotes_inside_quoted_cells(spark, scratch):
    """Made-up cells: a doubled quote is one quote, and a backslash before the closing quote is text."""
    rows = [good_row(1).split(","), good_row(2).split(",")]
    rows[0][1], rows[1][1] = '"say ""hi"", ok"', '"ends in \\"'
    write(f"{scratch}/landing/q.csv", [HEADER, *map(",".join, rows)])
    found = landing.read_landing(spark, f"{scratch}/landing").orderBy("trip_id").collect()
    assert [r["vendor_id"] for r in found] == ['say "hi", ok', "ends in \\"]
    assert all(r["fare_amount"] is not None for r in found)


def test_json_lines_follow_one_rule_at_any_length(spark, scratch):
    # Made-up lines, with keys that occur twice and some longer than 16 million characters.
    long = "x" * 17_000_000
    lines = [
        '{"trip_id": 7, "fare_amount": 1.5}',
        '{"trip_id": 7, "fare_amount": 2.5, "driver_note": "%s"}' % long,
        '{"trip_id": "a", "trip_id": 7, "fare_amount": 3.5}',
        '{"trip_id": 7, "trip_id": "b", "fare_amount": 4.5}',
        '{"trip_id": "%s", "fare_amount": 5.5}' % long,
        '{"trip_id": "c", "fare_amount": 6.5, "driver_note": "%s"} and more' % long,
    ]
    write(f"{scratch}/in/long.json", lines)
    found = {(r.fare_amount, r.trip_id if r.trip_id is None else r.trip_id[:1]) for r in landing.read_landing(spark, f"{scratch}/in", "json").collect()}
    assert found == {(1.5, None), (2.5, None), (3.5, None), (4.5, "b"), (5.5, "x"), (None, None)}
