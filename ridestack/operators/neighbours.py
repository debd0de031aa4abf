"""Trips that nearly coincide: near in time and at both ends.

Times and coordinates are compared as whole numbers (seconds, and degrees times
10 to the 15th), so limits hold exactly. Space is cut into cells. Rows of equal
place and time become one point first. Cells no wider than the limits need no
comparison, as all their points match. Only what they leave open is compared
with points of adjoining cells, by an equi-join on cells; no pair of all points
is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.functions.components import connected_components

ENDS = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
_UNIT = 10**15

#: Shared rides: how far apart pickup times (seconds) and coordinates may be.
SHARED_RIDE = {"pickup_datetime": 300, **dict.fromkeys(ENDS, _UNIT // 100)}
#: Records of one trip: both times and all coordinates.
SAME_TRIP = {"pickup_datetime": 60, "dropoff_datetime": 60, **dict.fromkeys(ENDS, _UNIT // 2000)}


def _whole(name: str) -> Column:
    if name.endswith("datetime"):
        return F.unix_timestamp(name)
    return (F.col(name).cast("decimal(20,15)") * F.lit(_UNIT).cast("decimal(16,0)")).cast("long")


def _cell(name: str, width: int, shift: int = 0) -> Column:
    """Number of the cell, rounded down also below zero."""
    return F.expr(f"({name} + {shift} - pmod({name} + {shift}, {width})) div {width}")


def points(trips: DataFrame, reach: dict[str, int], *aggregates: Column) -> DataFrame:
    """One row for each distinct place and time, in whole numbers, with a ``tile``: all points of a tile match."""
    found = trips.withColumns({name: _whole(name) for name in reach}).groupBy(*reach).agg(*aggregates)
    # A tile spans its width less one unit, so the limit itself is never passed.
    return found.withColumn("tile", F.xxhash64(*[_cell(name, limit + 1) for name, limit in reach.items()]))


def near(left: DataFrame, right: DataFrame, reach: dict[str, int], how: str, condition: Column, spread: int = 4) -> DataFrame:
    """Join points of ``left`` with those of ``right`` that lie within ``reach`` in every column and meet ``condition``.

    Columns of ``right`` are known as ``other_<name>``. Cells are ``spread``
    times as wide as the reach, so a point looks into one or two cells in each
    direction, and meets each partner once.
    """
    cells = []
    for name, limit in reach.items():
        cell = f"{name}_cell"
        width = spread * limit
        first, last = _cell(name, width, -limit), _cell(name, width, limit)
        left = left.withColumn(cell, F.explode(F.sequence(first, last)))
        right = right.withColumn(cell, _cell(name, width))
        cells.append(cell)
    right = right.select(*[F.col(c).alias(f"other_{c}") for c in right.columns])
    for cell in cells:
        condition &= F.col(cell) == F.col(f"other_{cell}")
    for name, limit in reach.items():
        condition &= F.abs(F.col(name) - F.col(f"other_{name}")) <= limit
    return left.join(right, condition, how)


def shared_ride_potential(silver: DataFrame) -> DataFrame:
    """Trips per date and hour, and how many of them another trip nearly coincides with.

    Rows of one ``trip_id`` never match each other, nor do rows without any.
    """
    ids = [F.min("trip_id").alias("first_id"), F.max("trip_id").alias("last_id")]
    unnamed = F.count_if(F.col("trip_id").isNull())
    found = points(silver, SHARED_RIDE, F.count("*").alias("trips"), *ids, unnamed.alias("unnamed")).checkpoint()
    tiles = found.groupBy("tile").agg(F.min("first_id").alias("a"), F.max("last_id").alias("b"), F.sum("unnamed").alias("n"))
    # Two different ids in a tile, or one beside rows without: every trip there can share.
    busy = tiles.where("a != b or (a is not null and n > 0)").select("tile")
    alone = found.join(busy, "tile", "left_anti")
    own, first, last = F.col("first_id"), F.col("other_first_id"), F.col("other_last_id")
    other = F.when(own.isNull(), first.isNotNull()).otherwise(
        F.coalesce((first != own) | (last != own), F.lit(False)) | (F.col("other_unnamed") > 0)
    )
    partners = found.drop("tile", "trips")
    matched = near(alone, partners, SHARED_RIDE, "left_semi", other).select(*SHARED_RIDE).distinct()
    shareable = found.join(busy, "tile", "left_semi").select(*SHARED_RIDE).unionByName(matched)
    start = F.timestamp_seconds("pickup_datetime")
    hours = [F.to_date(start).alias("pickup_date"), F.hour(start).alias("pickup_hour")]
    counted = found.select(*hours, "trips", F.lit(0).cast("long").alias("shareable")).unionByName(
        shareable.join(found, [*SHARED_RIDE]).select(*hours, F.lit(0).cast("long").alias("trips"), F.col("trips").alias("shareable"))
    )
    total = counted.groupBy("pickup_date", "pickup_hour").agg(F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable_trips"))
    return total.withColumn("shareable_share", F.col("shareable_trips").cast("double") / F.col("trips"))


def same_trip_records(silver: DataFrame) -> DataFrame:
    """Groups of two or more records that describe one trip, whatever their ids.

    Records are linked through chains of near ones. Each group has its earliest
    pickup, its number of records, their distinct ids in order, and how many
    landing files they came in.
    """
    found = points(silver, SAME_TRIP, F.count("*").alias("records")).checkpoint()
    links = near(found, found.select(*SAME_TRIP, "tile"), SAME_TRIP, "inner", F.col("tile") < F.col("other_tile"), spread=16)
    groups = connected_components(links.select(F.col("tile").alias("a"), F.col("other_tile").alias("b")))
    crowded = found.groupBy("tile").agg(F.sum("records").alias("n")).where("n > 1").select("tile")
    members = crowded.join(groups.select(F.col("node").alias("tile")), "tile", "full").join(
        groups.select(F.col("node").alias("tile"), "component"), "tile", "left"
    )
    members = members.select("tile", F.coalesce("component", "tile").alias("component"))
    rows = silver.select("trip_id", "source_file", F.col("pickup_datetime").alias("picked_up"), *[_whole(name).alias(name) for name in SAME_TRIP])
    rows = rows.withColumn("tile", F.xxhash64(*[_cell(name, limit + 1) for name, limit in SAME_TRIP.items()]))
    return (
        rows.join(members, "tile")
        .groupBy("component")
        .agg(
            F.min("picked_up").alias("first_pickup"),
            F.count("*").alias("records"),
            F.array_sort(F.collect_set("trip_id")).alias("trip_ids"),
            F.count_distinct("source_file").alias("files"),
        )
        .drop("component")
    )
