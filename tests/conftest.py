import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ridestack.schema import TRIP_RECORD_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ridestack-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ridestack-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-")


# A made-up evening ride from Queens to Brooklyn; every example changes some of its fields.
DEFAULT_TRIP = {
    "trip_id": "5b205898c925b464",
    "vendor_id": "V012",
    "pickup_datetime": "2024-04-09 17:05:00",
    "dropoff_datetime": "2024-04-09 17:23:00",
    "passenger_count": 1,
    "pickup_longitude": -73.8821,
    "pickup_latitude": 40.7427,
    "dropoff_longitude": -73.9442,
    "dropoff_latitude": 40.6781,
    "trip_distance": 6.2,
    "fare_amount": 27.9,
    "tip_amount": 4.5,
    "tolls_amount": 0.0,
    "total_amount": 33.9,
    "payment_type": "CRD",
    "pickup_borough": "Queens",
    "dropoff_borough": "Brooklyn",
    "rate_code": "1",
    "source_file": "landing/trips/dt=2024-04-10/trips-p000.csv",
    "arrived_at": None,
}


def trips(spark, *changes: dict):
    """Trip records (bronze layout) built from the default trip, one row per change set."""
    rows = []
    for change in changes or ({},):
        row = dict(DEFAULT_TRIP)
        row.update(change)
        rows.append(tuple(row[f.name] for f in TRIP_RECORD_SCHEMA.fields))
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)
