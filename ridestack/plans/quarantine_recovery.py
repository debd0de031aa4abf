"""Return quarantined trips to silver once their times and points are read as they were meant.

Works on the versioned table that holds silver and quarantine with the times as
received. Recovered rows leave quarantine and enter silver in one step: a run
that is stopped changes nothing, and a second run finds nothing more. Bronze
is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.operators.enrich import enrich_trips
from ridestack.operators.repair import is_valid, repair_records
from ridestack.plans.correction_merge import RECEIVED, SPARE_FILES, TRIP_STORE_SCHEMA, layered, trip_store
from ridestack.schema import SILVER_SCHEMA, TRIP_RECORD_SCHEMA
from ridestack.session import configure


def store_records(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Add trip records to silver and quarantine under ``root``, repeated ones as often as they occur."""
    configure(spark)
    store = trip_store(spark, root)
    store.commit(layered(records).hint("rebalance", *store.partitions))


def _repaired(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows enriched anew after repair, each with the row as ``stored``."""
    received = [F.col(RECEIVED.get(name, name)).alias(name) for name in TRIP_RECORD_SCHEMA.fieldNames()]
    stored = F.struct(*TRIP_STORE_SCHEMA.fieldNames()).alias("stored")
    return enrich_trips(repair_records(quarantine.select(*received, *RECEIVED.values(), "partition", stored)))


def recover_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Move every quarantined row that is valid after repair to silver; returns these rows with silver's columns.

    Only the months of quarantine that hold such a row are written again. The
    times as received stay beside the repaired ones. A later delivery of the
    same record is judged as received, so run this after each merge of new
    records.
    """
    configure(spark)
    store = trip_store(spark, root)
    names = TRIP_STORE_SCHEMA.fieldNames()
    quarantine = _repaired(store.read().where(F.col("layer") == "quarantine"))
    recovered = quarantine.where(is_valid()).withColumn("layer", F.lit("silver"))
    # One entry for each month of quarantine at most.
    touched = {row.partition for row in recovered.select("partition").distinct().collect()}
    if touched:
        left = _repaired(store.read(touched)).where(~is_valid()).select("stored.*")
        store.commit(recovered.select(*names).unionByName(left).hint("rebalance", *store.partitions), touched)
        store.compact(SPARE_FILES)
    return recovered.select(*SILVER_SCHEMA.fieldNames())
