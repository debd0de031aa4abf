import datetime as dt
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridestack.operators.enrich import enrich_trips
from ridestack.operators.quality import valid_trips
from ridestack.operators.repair import repaired_time
from ridestack.operators.restatements import revenue_restatements
from tests.conftest import trips

CENT = Decimal("0.01")


def plain_time(text):
    """The time that a text means, read field by field; None if it means none."""
    head = (text or "").split(" ")
    if "/" in head[0]:
        found = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})", " ".join(head[:2]))
        fields = found and [found[3], found[1], found[2], found[4], found[5], 0]
    else:
        body = head[0] if "T" in head[0] else "T".join(head[:2])
        found = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?Z?", body)
        fields = found and found.groups()[:6]
    try:
        return dt.datetime(*map(int, fields)) if fields else None
    except ValueError:
        return None


def test_times_in_other_forms(spark):
    texts = {
        "2024-3-05T08:30:00.250Z": "2024-03-05 08:30:00",
        "2024-03-05 08:30:00 retry\nagain": "2024-03-05 08:30:00",
        "03/05/2024 08:30": "2024-03-05 08:30:00",
        "3/05/2024 08:30": None,
        "03/05/2024 08:30:10": None,
        "2024-02-30 08:30:00 retry": None,
        "2024-03-05 8:30:00": None,
        "2024-03-05  08:30:00": None,
        "2024-03-05 08:30:00.": None,
        "2024-03-05 08:30:00retry": None,
        " 2024-03-05 08:30:00": None,
        "24:00:00": None,
        "": None,
        None: None,
    }
    rows = trips(spark, *[{"trip_id": str(i), "pickup_datetime": text} for i, text in enumerate(texts)])
    found = enrich_trips(rows.withColumn("pickup_datetime", repaired_time(F.col("pickup_datetime"))))
    found = {int(r.trip_id): r.pickup_datetime and str(r.pickup_datetime) for r in found.collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
