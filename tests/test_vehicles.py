import random
from decimal import Decimal

import numpy as np

from ridestack import reports
from ridestack.operators.quality import valid_trips


def in_time(a, b):
    """Whether one vehicle can take ``b`` after ``a``."""
    ends = [Decimal(repr(v)) for v in (a.dropoff_latitude, b.pickup_latitude, a.dropoff_longitude, b.pickup_longitude)]
    way = abs(ends[0] - ends[1]) + abs(ends[2] - ends[3])
    return (b.pickup_datetime - a.dropoff_datetime).total_seconds() >= way * 30_000


def most_links(allowed):
    """Size of a largest matching, one augmenting path after the other."""
    match = {}

    def extend(a, seen):
        for b in allowed[a]:
            if b not in seen:
                seen.add(b)
                if b not in match or extend(match[b], seen):
                    match[b] = a
                    return True
        return False

    return sum(extend(a, set()) for a in range(len(allowed)))


def by_date(rows):
    dates = {}
    for row in rows:
        dates.setdefault(row.pickup_date, []).append(row)
    return dates.values()


def assert_feasible(rows):
    for day in by_date(rows):
        last = {}
        for row in sorted(day, key=lambda r: r.pickup_datetime):
            assert row.vehicle not in last or in_time(last[row.vehicle], row)
            last[row.vehicle] = row


def test_every_date_takes_the_fewest_vehicles(spark, data_dir):
    rows = reports.vehicle_plan_report(spark, f"{data_dir}/sf0.001").collect()
    assert_feasible(rows)
    for day in by_date(rows):
        links = most_links([[b for b, other in enumerate(day) if in_time(trip, other)] for trip in day])
        assert len({row.vehicle for row in day}) == len(day) - links
