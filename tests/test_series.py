"""Demand known at pickup, trips under way, levels of demand, stored duration summaries and silent vendors."""

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from ridestack import reports
from ridestack.operators.level_shifts import cut_levels, demand_level_shifts
from ridestack.plans.duration_summaries import duration_quantiles, store_summaries
from ridestack.sources import tables
from ridestack.streaming.silence_watch import silences, watch_batch
from tests.test_movement import silver_of


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return reports.silver(spark, f"{data_dir}/sf0.001").cache()


def plain_levels(counts, shortest):
    """Every way to cut, with exact fractions."""
    n, options = len(counts), []
    price = 10 * Fraction(sum((b - a) ** 2 for a, b in zip(counts, counts[1:])), 2 * (n - 1))
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            lengths = [b - a for a, b in zip(bounds, bounds[1:])]
            if min(lengths) >= shortest:
                cost = price * k
                for a, b in zip(bounds, bounds[1:]):
                    mean = Fraction(sum(counts[a:b]), b - a)
                    cost += sum((x - mean) ** 2 for x in counts[a:b])
                options.append((cost, k, [-x for x in lengths]))
    return [-x for x in min(options)[2]]


def test_levels_cost_least_of_all_cuts():
    rng = random.Random(6)
    for _ in range(60):
        level = [rng.choice([0, 3, 9, 30]) for _ in range(4)]
        counts = [level[i // 4] + rng.randrange(4) for i in range(13)]
        assert cut_levels(counts, 3) == plain_levels(counts, 3)
    assert cut_levels([5] * 24) == [24]
    assert cut_levels([5] * 10 + [50] * 14) == [10, 14]


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    def week(number, trips, borough):
        day = dt.date(2023, 12, 4) + dt.timedelta(weeks=number, days=number % 7)
        return [{"pickup_datetime": f"{day} 08:10:00", "dropoff_datetime": f"{day} 08:30:00", "pickup_borough": borough}] * trips

    rows = [r for i in range(24) for r in week(i, 2 if i < 15 else 9, "Queens") + week(i, 3, None)]
    rows += week(-1, 40, "Queens") + week(24, 40, "Queens")
    found = demand_level_shifts(silver_of(spark, *rows), dt.date(2024, 5, 20)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (8, None, dt.date(2023, 12, 4), 24, 3.0),
        (8, "Queens", dt.date(2023, 12, 4), 15, 2.0),
        (8, "Queens", dt.date(2023, 12, 4) + dt.timedelta(weeks=15), 9, 9.0),
    ], key=str)


def test_quantiles_of_ranges_stay_within_one_percent_of_ranks(spark, data_dir, scratch):
    silver = reports.silver(spark, f"{data_dir}/sf0.01").cache()
    early = silver.where("pickup_date < '2024-03-01'")
    store_summaries(early, f"{scratch}/daily")
    store_summaries(silver.where("pickup_date >= '2024-03-01'"), f"{scratch}/daily")
    ranges = [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 15), dt.date(2024, 5, 31)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    trips = [r for r in silver.collect() if 1 <= r.trip_duration_minutes <= 240]
    found = duration_quantiles(spark, f"{scratch}/daily", ranges).collect()
    assert len(found) == 8
    for r in found:
        own = sorted(t.trip_duration_minutes for t in trips if r.range_start <= t.pickup_date <= r.range_end and t.distance_category == r.distance_category)
        assert r.trip_count == len(own)
        for share, value in zip((0.25, 0.5, 0.75, 0.95), tuple(r)[4:]):
            places = [i + 1 for i, minutes in enumerate(own) if abs(minutes - value) <= 0.0500001]
            wanted = -(-share * len(own) // 1)
            assert min(abs(place - wanted) for place in places) <= 1 + len(own) / 100


def plain_silences(rows, gap):
    latest, seen = max(at for _, at in rows), {}
    for vendor, at in rows:
        if vendor is not None:
            seen.setdefault(vendor, set()).add(at)
    found = set()
    for vendor, times in seen.items():
        times = sorted(times)
        found |= {(vendor, a, b) for a, b in zip(times, times[1:]) if b - a > gap}
        if latest - times[-1] > gap:
            found.add((vendor, times[-1], None))
    return found


def test_each_silence_is_reported_once_as_soon_as_it_shows(spark, data_dir, scratch):
    gap = dt.timedelta(days=3)
    records = tables.trip_records(spark, f"{data_dir}/sf0.001").select("vendor_id", "arrived_at")
    rows = sorted(map(tuple, records.collect()), key=lambda r: r[1])
    start = rows[-1][1]
    # Made up: exactly the gap later is no silence, and a batch may end between equal arrivals.
    rows += [("X", start), ("Y", start), (None, start + gap), ("Y", start + gap), ("X", start + gap + dt.timedelta(microseconds=1))]
    cuts = [0, 1, len(rows) // 3, len(rows) // 2, len(rows) - 4, len(rows) - 1, len(rows)]
    for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = spark.createDataFrame(rows[a:b], records.schema)
        watch_batch(spark, part, scratch, gap, batch)
        if batch % 2:
            watch_batch(spark, part, scratch, gap, batch)
        assert set(map(tuple, silences(spark, scratch).collect())) == plain_silences(rows[:b], gap)
    told = Counter((r.vendor_id, r.silent_since, r.resumed_at) for r in spark.read.parquet(f"{scratch}/reports").collect())
    assert max(told.values()) == 1
