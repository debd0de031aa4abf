import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from ridestack.operators import neighbours
from ridestack.operators.enrich import enrich_trips
from ridestack.operators.quality import valid_trips
from tests.conftest import trips

START = dt.datetime(2024, 3, 15, 23, 40)


def rides(spark, scale, seed):
    """Made-up trips crowded into a few places and minutes, some exactly at the limits."""
    rng = random.Random(seed)

    def place(base):
        return float(base + Decimal(rng.choice([0, 1, 2, 3, 10, 11, 20])) * scale)

    rows = []
    for i in range(260):
        begin = START + dt.timedelta(seconds=rng.choice([0, 60, 61, 299, 300, 301, 600, 1200, 1800]))
        rows.append(
            {
                "trip_id": rng.choice([None, "a", "b", f"t{i}"]),
                "pickup_datetime": str(begin),
                "dropoff_datetime": str(begin + dt.timedelta(seconds=rng.choice([600, 630, 661]))),
                "pickup_latitude": place(Decimal("40.7")),
                "pickup_longitude": place(Decimal("-73.98")),
                "dropoff_latitude": place(Decimal("40.8")),
                "dropoff_longitude": float(Decimal("-73.9")),
                "source_file": rng.choice(["x", "y"]),
            }
        )
    return valid_trips(enrich_trips(trips(spark, *rows)))


def matches(a, b, reach):
    for name, limit in reach.items():
        if name.endswith("datetime"):
            if abs((a[name] - b[name]).total_seconds()) > limit:
                return False
        elif abs(Decimal(repr(a[name])) - Decimal(repr(b[name]))) * 10**15 > limit:
            return False
    return True


def test_shareable_trips_equal_comparing_all_pairs(spark):
    for seed in (1, 2):
        silver = rides(spark, Decimal("0.005"), seed)
        rows = silver.collect()
        total, shared = Counter(), Counter()
        for a in rows:
            hour = a.pickup_date, a.pickup_hour
            total[hour] += 1
            shared[hour] += any(a.trip_id != b.trip_id and matches(a, b, neighbours.SHARED_RIDE) for b in rows)
        found = {(r.pickup_date, r.pickup_hour): tuple(r)[2:] for r in neighbours.shared_ride_potential(silver).collect()}
        assert found == {hour: (n, shared[hour], shared[hour] / n) for hour, n in total.items()}
        assert 0 < sum(shared.values()) < len(rows)


def test_records_of_one_trip_equal_chains_over_all_pairs(spark):
    silver = rides(spark, Decimal("0.00025"), 3)
    rows = silver.collect()
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j in range(i):
            if group[i] != group[j] and matches(a, rows[j], neighbours.SAME_TRIP):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = {}
    for g, row in zip(group, rows):
        members.setdefault(g, []).append(row)
    wanted = sorted(
        (min(r.pickup_datetime for r in m), len(m), sorted({r.trip_id for r in m if r.trip_id is not None}), len({r.source_file for r in m}))
        for m in members.values()
        if len(m) > 1
    )
    assert sorted(map(tuple, neighbours.same_trip_records(silver).collect())) == wanted
    assert any(len(m) == 1 for m in members.values())


def test_no_trips(spark):
    none = rides(spark, Decimal("0.005"), 1).limit(0)
    assert neighbours.shared_ride_potential(none).collect() == neighbours.same_trip_records(none).collect() == []
