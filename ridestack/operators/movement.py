"""Where vehicles are and where they go: clean boroughs, fleet balance and pickup hotspots.

All reports take valid trips. Coordinates count as exact decimals, so a point
on the line between two cells always falls in the higher one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack import config

KNOWN_BOROUGHS = (*config.BOROUGHS, "EWR")
UNKNOWN_BOROUGH = "Unknown"
#: White space of any kind, no-break and zero-width characters included.
_BLANK = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}\x{200B}-\x{200D}\x{2060}\x{FEFF}]+"
_HOURS = 24


def _hundredths(degrees: str, origin: float = 0.0) -> Column:
    """Whole hundredths of a degree from ``origin``, rounded down."""
    exact = F.col(degrees).cast("decimal(20,15)") - F.lit(str(origin)).cast("decimal(5,1)")
    return F.floor(exact * F.lit(100)).cast("int")


def known_borough(name: Column) -> Column:
    """The known borough that a text names, whatever its case and surrounding blanks; else NULL."""
    plain = F.lower(F.regexp_replace(name, f"^{_BLANK}|{_BLANK}$", ""))
    names = F.create_map(*[F.lit(text) for known in KNOWN_BOROUGHS for text in (known.lower(), known)])
    return F.try_element_at(names, plain)


def borough_repair(silver: DataFrame) -> DataFrame:
    """Every trip with clean pickup and dropoff boroughs beside the stored ones.

    A missing or unknown name is replaced by the commonest known one among all
    trip ends in the same hundredth of a degree (ties to the alphabetically
    first), or ``Unknown`` where there is none. The city box has at most 4,331
    such cells, so their names are broadcast.
    """
    ends = ("pickup", "dropoff")
    trips = silver.select(
        "trip_id",
        "source_file",
        *[f"{end}_borough" for end in ends],
        *[known_borough(F.col(f"{end}_borough")).alias(f"{end}_known") for end in ends],
        *[F.struct(_hundredths(f"{end}_latitude"), _hundredths(f"{end}_longitude")).alias(f"{end}_cell") for end in ends],
    )
    points = trips.select(F.inline(F.array(*[F.struct(F.col(f"{e}_cell").alias("cell"), F.col(f"{e}_known").alias("name")) for e in ends])))
    votes = points.where(F.col("name").isNotNull()).groupBy("cell", "name").agg(F.count("*").alias("n"))
    usual = votes.groupBy("cell").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("usual"))
    for end in ends:
        names = F.broadcast(usual.select(F.col("cell").alias(f"{end}_cell"), F.col("usual").alias(f"{end}_usual")))
        trips = trips.join(names, f"{end}_cell", "left")
    return trips.select(
        "trip_id",
        "source_file",
        *[f"{end}_borough" for end in ends],
        *[F.coalesce(f"{end}_known", f"{end}_usual", F.lit(UNKNOWN_BOROUGH)).alias(f"clean_{end}_borough") for end in ends],
    )


def borough_fleet_balance(silver: DataFrame) -> DataFrame:
    """Per date, hour and borough: vehicles leaving and arriving, and the running balance.

    Borough text counts exactly as stored and NULL is a borough of its own. The
    running sum reads one row per hour of a borough's history, not its trips.
    """
    departure = F.struct(
        F.col("pickup_date").alias("flow_date"), F.col("pickup_hour").alias("flow_hour"), F.col("pickup_borough").alias("borough"), F.lit(0).alias("arrived")
    )
    arrival = F.struct(
        F.to_date("dropoff_datetime").alias("flow_date"), F.hour("dropoff_datetime").alias("flow_hour"), F.col("dropoff_borough").alias("borough"), F.lit(1).alias("arrived")
    )
    flows = silver.select(F.inline(F.array(departure, arrival))).groupBy("flow_date", "flow_hour", "borough")
    counts = flows.agg(F.count_if(F.col("arrived") == 0).alias("departures"), F.count_if(F.col("arrived") == 1).alias("arrivals"))
    so_far = Window.partitionBy("borough").orderBy("flow_date", "flow_hour").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("net_flow", F.col("arrivals") - F.col("departures")).withColumn(
        "balance", F.sum("net_flow").over(so_far)
    )


def pickup_hotspots(silver: DataFrame) -> DataFrame:
    """Pickups per hundredth of a degree and hour, with the Getis-Ord score of their neighbourhood.

    A cell's neighbourhood is itself and the cells one row, column or hour away
    (hours run in a circle). All cells of the box count towards the mean and the
    deviation, empty ones included. After the first aggregate there are at most
    ``rows * columns * 24`` rows, whatever the number of trips.
    """
    rows = round((config.LAT_MAX - config.LAT_MIN) * 100)
    columns = round((config.LON_MAX - config.LON_MIN) * 100)
    cells = rows * columns * _HOURS
    keys = ("cell_row", "cell_column", "pickup_hour")
    counts = silver.groupBy(
        F.least(_hundredths("pickup_latitude", config.LAT_MIN), F.lit(rows - 1)).alias("cell_row"),
        F.least(_hundredths("pickup_longitude", config.LON_MIN), F.lit(columns - 1)).alias("cell_column"),
        "pickup_hour",
    ).agg(F.count("*").alias("trip_count"))

    # Every cell adds its trips to all neighbours; only cells with trips of their own are reported.
    step = F.array(*map(F.lit, (-1, 0, 1)))
    spread = counts.select("*", F.explode(step).alias("up")).select("*", F.explode(step).alias("right"))
    spread = spread.select("*", F.explode(step).alias("later"))
    own = (F.col("up") == 0) & (F.col("right") == 0) & (F.col("later") == 0)
    near = spread.groupBy(
        (F.col("cell_row") + F.col("up")).alias("cell_row"),
        (F.col("cell_column") + F.col("right")).alias("cell_column"),
        F.pmod(F.col("pickup_hour") + F.col("later"), F.lit(_HOURS)).alias("pickup_hour"),
    ).agg(F.sum(F.when(own, F.col("trip_count"))).alias("trip_count"), F.sum("trip_count").cast("double").alias("around"))

    whole = Window.partitionBy()
    size = F.lit(float(cells))
    mean = F.sum("trip_count").over(whole) / size
    deviation = F.sqrt(F.sum(F.col("trip_count").cast("double") * F.col("trip_count")).over(whole) / size - mean * mean)

    def reach(cell: str, last: int) -> Column:
        return F.lit(3) - (F.col(cell) == 0).cast("int") - (F.col(cell) == last).cast("int")

    weight = (reach("cell_row", rows - 1) * reach("cell_column", columns - 1) * F.lit(3)).cast("double")
    expected = deviation * F.sqrt((size * weight - weight * weight) / (size - F.lit(1.0)))
    return near.where(F.col("trip_count").isNotNull()).select(
        *keys, "trip_count", F.try_divide(F.col("around") - weight * mean, expected).alias("z_score")
    )
