import json

from ridestack.operators.line_defects import landing_line_defects
from ridestack.schema import RAW_TRIP_COLUMNS
from tests.conftest import DEFAULT_TRIP

TRIP = {name: DEFAULT_TRIP[name] for name in RAW_TRIP_COLUMNS}


def csv_line(**changes):
    return ",".join(str(value) for value in (TRIP | changes).values())


def defects(spark, name, *lines):
    """Defects of the lines after a header line, by place."""
    rows = [(i, name, i + 1, line) for i, line in enumerate(["header", *lines] if name.endswith(".csv") else lines)]
    table = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    found = {}
    for row in landing_line_defects(table).collect():
        found.setdefault(row["line_id"], set()).add((row["reason"], row["column_name"]))
    return found


def test_comma_separated_lines(spark):
    """Made-up lines, each with its own fault."""
    found = defects(
        spark,
        "a.csv",
        csv_line(),
        csv_line(vendor_id='"one, ""two"""', fare_amount=" 12.5 ", passenger_count=""),
        csv_line(fare_amount="$12.50", passenger_count="1.0"),
        csv_line(vendor_id='"open'),
        csv_line() + ",",
        csv_line(trip_distance="two").rpartition(",")[0],
        " ",
        csv_line(fare_amount='"7"', vendor_id='5" pipe'),
        ",".join(TRIP),
    )
    numbers = {name for name, value in TRIP.items() if not isinstance(value, str)}
    assert found == {
        3: {("bad_value", "fare_amount"), ("bad_value", "passenger_count")},
        4: {("unreadable", None)},
        5: {("too_many_cells", None)},
        6: {("too_few_cells", None), ("bad_value", "trip_distance")},
        9: {("bad_value", name) for name in numbers},
    }


def test_json_lines(spark):
    """Made-up lines, each with its own fault."""
    whole = json.dumps(TRIP)
    found = defects(
        spark,
        "a.json",
        whole,
        json.dumps(TRIP | {"fare_amount": None, "note": [1]}),
        "{}",
        json.dumps(TRIP | {"fare_amount": "12.5", "vendor_id": 7, "passenger_count": 1.0}),
        whole[:-5],
        f"[{whole}]",
        whole + " x",
        f"{whole},{whole}",
        "7",
        "null",
        json.dumps(TRIP | {"passenger_count": 1 << 40, "rate_code": {"a": 1}, "fare_amount": 3}),
    )
    assert found == {
        3: {("bad_value", "fare_amount"), ("bad_value", "vendor_id"), ("bad_value", "passenger_count")},
        **{i: {("unreadable", None)} for i in range(4, 10)},
        10: {("bad_value", "passenger_count"), ("bad_value", "rate_code")},
    }
