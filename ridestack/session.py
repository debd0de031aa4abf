"""Session settings the engine relies on.

Wall-clock trip times are stored as timestamps in UTC, so the session time
zone must be UTC. Adaptive execution coalesces small shuffle partitions and
splits skewed ones at run time.
"""

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of the engine to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(app_name: str = "ridestack", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the engine's settings; extra ``conf`` keys use dots replaced by ``__``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure(builder.getOrCreate())
