import datetime as dt
import os

import pytest

from ridestack import reports
from ridestack.plans import late_refresh


def _partition_mtimes(root: str) -> dict[str, float]:
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(dirpath, f)] = os.path.getmtime(os.path.join(dirpath, f))
    return out


def test_late_refresh_query_equals_full_build(spark, data_dir):

    got = late_refresh.late_data_partition_refresh(spark, f"{data_dir}/sf0.001", dt.datetime(2024, 3, 1))
    full = reports.hourly_demand_report(spark, f"{data_dir}/sf0.001")
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
