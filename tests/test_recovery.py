"""Jobs that are stopped part-way and started again."""

import datetime as dt
import json

import pytest

from ridestack.operators import marts
from ridestack.operators.enrich import enrich_trips
from ridestack.operators.quality import valid_trips
from ridestack.schema import TRIP_RECORD_SCHEMA
from ridestack.sources import landing, layers
from ridestack.streaming import gold_stream
from tests.conftest import trips


def test_replayed_batches_of_a_streamed_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(gold_stream, "FULL_EVERY", 3)
    table, path = gold_stream.HOURLY_DEMAND, f"{scratch}/t"

    def write(batch, hour, count):
        rows = trips(spark, *[{"pickup_datetime": f"2024-03-15 {hour:02}:00:00", "dropoff_datetime": "2024-03-15 12:00:00"}] * count)
        gold_stream.write_batch(table, path, marts.hourly_demand(valid_trips(enrich_trips(rows))), batch)

    def stored():
        return {r["pickup_hour"]: r["trip_count"] for r in gold_stream.read_gold_table(spark, table, path).collect()}

    write(0, 8, 1)
    write(1, 9, 2)
    write(1, 9, 2)
    assert stored() == {8: 1, 9: 2}
    write(2, 8, 4)
    write(2, 8, 4)
    assert stored() == {8: 4, 9: 2}
    # The third batch holds the whole table, so the first two are no longer needed.
    assert {r["batch"] for r in gold_stream._stored(spark, table, path).select("batch").collect()} == {2}
    write(3, 10, 1)
    assert stored() == {8: 4, 9: 2, 10: 1}


def test_other_read_errors_are_not_taken_for_an_empty_layer(spark, scratch):
    assert layers.read_layer_or_empty(spark, f"{scratch}/none", TRIP_RECORD_SCHEMA).count() == 0
    with pytest.raises(Exception):
        layers.read_layer_or_empty(spark, "nosuchscheme://x/y", TRIP_RECORD_SCHEMA).count()


@pytest.mark.parametrize("streamed", [False, True])
def test_json_values_of_the_wrong_kind(spark, scratch, streamed):
    """The lines are made up to break the layout in every way that matters."""
    lines = {
        "a": ('{"trip_id": "a", "vendor_id": 7, "passenger_count": 2, "fare_amount": 12, "tip_amount": 1.25}', ("a", None, 2, 12.0, 1.25)),
        "b": ('{"trip_id": "b", "vendor_id": {"x": 1}, "passenger_count": 1.0, "fare_amount": "NaN", "tip_amount": "3"}', ("b", None, None, None, None)),
        "c": ('{"trip_id": "c", "trip_id": "d", "tip_amount": 1}', ("d", None, None, None, 1.0)),
        "array": ('[{"trip_id": "e"}, {"trip_id": "f"}]', (None,) * 5),
        "two": ('{"trip_id": "g"}, {"trip_id": "h"}', (None,) * 5),
        "junk": ('{"trip_id": "i"} end', (None,) * 5),
        "cut": ('{"trip_id": "j", "vendor', (None,) * 5),
        "other": (json.dumps({"driver_note": "x" * 100, "passenger_count": 2**40}), (None,) * 5),
    }
    spark.createDataFrame([("\n\n".join(line for line, _ in lines.values()),)], "value string").coalesce(1).write.text(f"{scratch}/text")
    source = spark.read.text(f"{scratch}/text")
    if streamed:
        stream = landing.parse_json_lines(spark.readStream.text(f"{scratch}/text")).writeStream.format("parquet")
        stream.option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
        found = spark.read.parquet(f"{scratch}/out")
    else:
        found = landing.parse_json_lines(source)
    found = found.select("trip_id", "vendor_id", "passenger_count", "fare_amount", "tip_amount").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(want) for _, want in lines.values())
