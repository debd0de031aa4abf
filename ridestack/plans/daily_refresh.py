"""The daily run: landing files to checked gold tables.

In order, each step only after the previous one succeeded:

1. new landing files are ingested into bronze exactly once (file stream with
   a checkpoint, drained and stopped);
2. silver and quarantine are rebuilt from all of bronze behind the
   rejection-rate gate;
3. silver is reconciled against bronze (not empty, at least 90% of rows);
4. the gold tables are overwritten.

A failed gate raises ``QualityGateError`` and nothing after it is written,
so gold keeps its previous version. A rerun with no new files reproduces the
same tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.operators import quality
from ridestack.plans.gold_job import read_gold, run_gold
from ridestack.plans.silver_job import read_silver, run_silver
from ridestack.schema import BRONZE_SCHEMA
from ridestack.session import configure
from ridestack.sources.layers import check_distinct_paths
from ridestack.streaming.bronze_stream import ingest_bronze_incremental, read_bronze


@dataclass(frozen=True)
class LakeLayout:
    """Paths of every layer of one lake."""

    landing: str
    bronze: str
    bronze_checkpoint: str
    silver: str
    quarantine: str
    gold: str

    @classmethod
    def under(cls, root: str, landing: str) -> "LakeLayout":
        root = root.rstrip("/")
        return cls(
            landing=landing,
            bronze=f"{root}/bronze/trips",
            bronze_checkpoint=f"{root}/checkpoints/bronze_trips",
            silver=f"{root}/silver/trips",
            quarantine=f"{root}/silver/trips_rejected",
            gold=f"{root}/gold",
        )


def run_daily(spark: SparkSession, layout: LakeLayout, fmt: str = "csv") -> None:
    """Run ingest, silver with its gate, reconciliation and gold, stopping at the first failure."""
    configure(spark)
    check_distinct_paths(
        bronze=layout.bronze, silver=layout.silver, quarantine=layout.quarantine, gold=layout.gold
    )
    ingest_bronze_incremental(spark, layout.landing, layout.bronze, layout.bronze_checkpoint, fmt)
    bronze = read_bronze(spark, layout.bronze)
    run_silver(spark, bronze, layout.silver, layout.quarantine)
    silver = read_silver(spark, layout.silver, BRONZE_SCHEMA)
    report = quality.layer_reconciliation(bronze, silver).first()
    quality.assert_reconciled(report)
    run_gold(spark, silver, layout.gold)


def layer_row_counts(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """One row per layer with its row count, as one lazy union of counts."""
    frames = {
        "bronze": read_bronze(spark, layout.bronze),
        "silver": read_silver(spark, layout.silver, BRONZE_SCHEMA),
        "quarantine": read_silver(spark, layout.quarantine, BRONZE_SCHEMA),
        **read_gold(spark, layout.gold),
    }
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("layer"), "rows")
        for name, df in frames.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
