"""Find when weekly demand moved to a lasting new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.operators.timeseries import SERIES_KEYS

WEEKS = 24
SHORTEST_LEVEL = 4
#: Each further level costs this many times the series' own week-to-week variance.
LEVEL_PRICE = 10
_LEVELS = "pickup_hour int, pickup_borough string, from_week date, weeks int, mean_trips double"


def cut_levels(counts: list[int], shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Lengths of the levels that cost least.

    A cut costs the squared distances to each level's mean, plus for every
    level after the first ``LEVEL_PRICE`` times half the mean squared step
    between weeks. Equal costs go to fewer levels, then to longer ones from the
    first on. Costs are whole numbers: everything is multiplied by what all
    divisors have in common.
    """
    n = len(counts)
    steps = sum((b - a) ** 2 for a, b in zip(counts, counts[1:]))
    common = 1
    for length in range(1, n + 1):
        common *= length
    unit = common * 2 * (n - 1)
    price = LEVEL_PRICE * steps * common
    sums, squares = [0], [0]
    for x in counts:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    # The best way to cut the weeks from each one on, from the last week backwards.
    best: list[tuple | None] = [None] * n + [(0, 0, ())]
    for start in range(n - shortest, -1, -1):
        options = []
        for end in range(start + shortest, n + 1):
            if best[end] is not None:
                total = sums[end] - sums[start]
                spread = (squares[end] - squares[start]) * unit - total * total * (unit // (end - start))
                cost, levels, lengths = best[end]
                options.append((spread + cost + price * (end < n), levels + 1, (start - end, *lengths)))
        best[start] = min(options, default=None)
    return [-length for length in best[0][2]]


def demand_level_shifts(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """The levels of every (hour, borough) series over the last 24 whole weeks before ``as_of``.

    Weeks run from Monday to Sunday, those without trips count as 0. Spark
    counts the trips; a task then cuts 24 numbers for each series.
    """
    first = as_of - dt.timedelta(days=as_of.weekday() + 7 * WEEKS)
    end = first + dt.timedelta(weeks=WEEKS)
    recent = silver.where((F.col("pickup_date") >= F.lit(first)) & (F.col("pickup_date") < F.lit(end)))
    week = F.floor(F.datediff("pickup_date", F.lit(first)) / F.lit(7)).cast("int").alias("week")
    weekly = recent.groupBy(*SERIES_KEYS, week).agg(F.count("*").alias("trips"))
    series = weekly.groupBy(*SERIES_KEYS).agg(F.collect_list(F.struct("week", "trips")).alias("weeks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hour, borough, weeks in zip(*(column.to_pylist() for column in batch.columns)):
                counts = [0] * WEEKS
                for entry in weeks:
                    counts[entry["week"]] = entry["trips"]
                start = 0
                for length in cut_levels(counts):
                    level = counts[start : start + length]
                    rows.append((hour, borough, first + dt.timedelta(weeks=start), length, sum(level) / length))
                    start += length
            kinds = [pa.int32(), pa.string(), pa.date32(), pa.int32(), pa.float64()]
            names = [field.split()[0] for field in _LEVELS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)

    return series.mapInArrow(cut, _LEVELS)
