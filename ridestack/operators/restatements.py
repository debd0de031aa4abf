"""What each day's trips and revenue were known to be on every later date.

Corrected records replace earlier ones, so a figure published last week may
differ from today's. Every date on which a trip's current record changed takes
the old record's amount off its pickup date and adds the new one's; running
sums of these changes are what was known. Trips are never replayed date by date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack.operators.enrich import enrich_trips
from ridestack.operators.repair import is_valid
from ridestack.plans.correction_merge import newest_versions

#: Amounts up to 28 digits before the point are added exactly.
_AMOUNT = "decimal(38,10)"


def _counted(records: DataFrame, *kept: str) -> DataFrame:
    """Pickup date and amount with which each record counts; both are NULL for an invalid one."""
    amount = F.coalesce(F.col("total_amount").try_cast(_AMOUNT), F.lit(0).cast(_AMOUNT))
    return enrich_trips(records).select(
        *kept, *[F.when(is_valid(), value).alias(name) for name, value in (("pickup_date", F.col("pickup_date")), ("amount", amount))]
    )


def _change(trips: int, date: str, amount: Column) -> Column:
    return F.struct(F.col(date).alias("pickup_date"), F.lit(trips).alias("trips"), amount.alias("amount"))


def revenue_restatements(records: DataFrame) -> DataFrame:
    """``trips`` and ``revenue`` of a pickup date as known at the end of ``known_on``, wherever either changed.

    ``revenue_change`` is the difference from the date's previous row. Missing,
    NaN and infinite amounts count as 0. Records without a trip id are trips of
    their own. The largest groups are one trip's arrival dates and one pickup
    date's, both bounded by the calendar.
    """
    known_on = F.to_date("arrived_at").alias("known_on")
    versions = newest_versions(records, known_on).select("known_on", "version.*").drop("latest")
    by_trip = Window.partitionBy("trip_id").orderBy("known_on")
    current = _counted(versions, "trip_id", "known_on").select(
        "known_on",
        "pickup_date",
        "amount",
        F.lag("pickup_date").over(by_trip).alias("old_date"),
        F.lag("amount").over(by_trip).alias("old_amount"),
    )
    new, old = _change(1, "pickup_date", F.col("amount")), _change(-1, "old_date", -F.col("old_amount"))
    changes = current.select("known_on", F.inline(F.array(new, old)))
    unnamed = _counted(records.where(F.col("trip_id").isNull()).withColumn("known_on", known_on), "known_on")
    changes = changes.unionByName(unnamed.select("known_on", F.inline(F.array(new))))
    daily = (
        changes.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "known_on")
        .agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))
    )
    by_date = Window.partitionBy("pickup_date").orderBy("known_on")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select(
        "pickup_date", "known_on", F.sum("trips").over(so_far).alias("trips"), F.round(F.sum("amount").over(so_far), 2).alias("revenue")
    )
    before = {name: F.coalesce(F.lag(name).over(by_date), F.lit(0)) for name in ("trips", "revenue")}
    known = known.withColumns({"trips_change": F.col("trips") - before["trips"], "revenue_change": F.col("revenue") - before["revenue"]})
    return known.where("trips_change != 0 or revenue_change != 0").select(
        "pickup_date", "known_on", "trips", *[F.col(name).cast("double").alias(name) for name in ("revenue", "revenue_change")]
    )
