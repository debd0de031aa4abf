import datetime as dt
import math

from ridestack.ml.arrival_model import arrival_model
from ridestack.operators import movement
from ridestack.operators.enrich import enrich_trips
from ridestack.operators.quality import valid_trips
from tests.conftest import trips


def silver_of(spark, *changes):
    return valid_trips(enrich_trips(trips(spark, *changes)))


def test_names_are_recognised_whatever_case_and_blanks(spark):
    texts = ["MANHATTAN", " Queens​", " staten island\t", "Staten  Island", "ewr", "Unknown", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(movement.known_borough(rows.t)).collect()]
    assert found == ["Manhattan", "Queens", "Staten Island", None, "EWR", None, None, None]


def test_unknown_names_take_the_commonest_of_their_cell(spark):
    here = {"pickup_latitude": 40.75, "pickup_longitude": -73.985}
    elsewhere = {"dropoff_latitude": 40.9, "dropoff_longitude": -74.1, "dropoff_borough": None}
    # 40.7599 lies in the cell of 40.75, 40.76 in the next one.
    edge = dict(here, pickup_latitude=40.7599)
    rows = silver_of(
        spark,
        dict(here, **elsewhere, trip_id="a", pickup_borough="queens"),
        dict(here, **elsewhere, trip_id="b", pickup_borough="Bronx"),
        dict(edge, **elsewhere, trip_id="c", pickup_borough="somewhere"),
        dict(here, **elsewhere, trip_id="d", pickup_latitude=40.76, pickup_borough=None),
    )
    found = {r["trip_id"]: (r["clean_pickup_borough"], r["clean_dropoff_borough"]) for r in movement.borough_repair(rows).collect()}
    assert found == {"a": ("Queens", "Unknown"), "b": ("Bronx", "Unknown"), "c": ("Bronx", "Unknown"), "d": ("Unknown", "Unknown")}


def test_balance_runs_over_all_hours(spark):
    night = {"pickup_datetime": "2024-04-09 23:50:00", "dropoff_datetime": "2024-04-10 00:10:00"}
    rows = silver_of(spark, dict(night, dropoff_borough="Queens"), dict(night, dropoff_borough=None), {"dropoff_borough": "Queens"})
    found = {tuple(r)[:3]: tuple(r)[3:] for r in movement.borough_fleet_balance(rows).collect()}
    first, second = dt.date(2024, 4, 9), dt.date(2024, 4, 10)
    assert found == {
        (first, 17, "Queens"): (1, 1, 0, 0),
        (first, 23, "Queens"): (2, 0, -2, -2),
        (second, 0, "Queens"): (0, 1, 1, -1),
        (second, 0, None): (0, 1, 1, 1),
    }


def test_hotspots_match_a_full_grid(spark):
    spots = [(40.4, -74.3, 0), (40.4, -74.3, 23), (40.41, -74.29, 23), (41.0, -73.6, 12), (40.995, -73.605, 12), (40.7, -74.0, 5)]
    rows = silver_of(
        spark,
        *[
            {"pickup_latitude": lat, "pickup_longitude": lon, "pickup_datetime": f"2024-03-15 {h:02}:00:00", "dropoff_datetime": f"2024-03-15 {h:02}:20:00"}
            for lat, lon, h in spots
        ],
    )
    grid = {(0, 0, 0): 1, (0, 0, 23): 1, (1, 1, 23): 1, (59, 69, 12): 2, (30, 30, 5): 1}
    n = 60 * 70 * 24
    mean = sum(grid.values()) / n
    deviation = math.sqrt(sum(x * x for x in grid.values()) / n - mean**2)
    found = {tuple(r)[:3]: (r["trip_count"], r["z_score"]) for r in movement.pickup_hotspots(rows).collect()}
    assert found.keys() == grid.keys()
    for (row, column, hour), count in grid.items():
        near = {(r, c, h % 24) for r in range(row - 1, row + 2) for c in range(column - 1, column + 2) for h in range(hour - 1, hour + 2)}
        near = [cell for cell in near if 0 <= cell[0] < 60 and 0 <= cell[1] < 70]
        w, total = len(near), sum(grid.get(cell, 0) for cell in near)
        score = (total - w * mean) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        assert found[row, column, hour][0] == count and math.isclose(found[row, column, hour][1], score, rel_tol=1e-9)


def test_arrival_times_of_later_trips(spark, data_dir):
    from ridestack import reports

    found = arrival_model(reports.silver(spark, f"{data_dir}/sf0.01"), dt.date(2024, 5, 1)).collect()
    errors = sorted(abs(r["predicted_minutes"] - r["actual_minutes"]) / r["actual_minutes"] for r in found)
    assert errors[len(errors) // 2] < 0.25 and all(1 <= r["predicted_minutes"] <= 240 for r in found)
