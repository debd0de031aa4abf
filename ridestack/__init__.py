"""ridestack: a Spark-native analytics engine for ride-hailing trip data.

Raw trip records land as files, become a bronze table with audit columns, are
parsed, enriched and validated into silver (with a quarantine for rejects),
and roll up into gold tables of hourly demand, vendor performance and surge
pricing. Analyses, insight reports and model features read those layers.

Every step is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can prune columns, push filters into the scan and
plan partial aggregation; I/O happens only at the edges, in ``sources``,
``plans`` and ``streaming``.
"""

__all__ = ["schema", "config"]
