"""Validity rules, the valid/rejected split and the data-quality gates.

Validity is a list of named rules. The valid rows, the rejected rows, the
per-rule failure counts and the rejection rate all derive from that one list,
so they can never disagree. A rule fails on NULL: a trip whose fare, distance
or coordinate is missing is rejected rather than silently lost, and valid plus
rejected always equals the input. ``on_unknown="drop"`` reproduces the
three-valued original, where such undecidable rows land in neither output.

Metrics are one-row DataFrames computed in a single pass (``count_if`` per
condition) so a gate costs one scan; ``assert_*`` functions collect that one
row and raise ``ValueError`` when a gate fails.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack import config

_INF = float("inf")


def _finite_positive(c: Column) -> Column:
    # Spark orders NaN above +inf, so "> 0 and < inf" excludes NaN and both infinities.
    return (c > F.lit(0.0)) & (c < F.lit(_INF))


def in_city_box(lat: Column, lon: Column) -> Column:
    """True when the point lies in the city box, edges included; NULL and NaN fail."""
    return lat.between(F.lit(config.LAT_MIN), F.lit(config.LAT_MAX)) & lon.between(
        F.lit(config.LON_MIN), F.lit(config.LON_MAX)
    )


def geo_bounds_ok() -> Column:
    """Both pickup and dropoff inside the city box (NULL when a coordinate is NULL)."""
    return in_city_box(F.col("pickup_latitude"), F.col("pickup_longitude")) & in_city_box(
        F.col("dropoff_latitude"), F.col("dropoff_longitude")
    )


@dataclass(frozen=True)
class Rule:
    """A named validity rule; ``passes`` may be NULL when an input is missing.

    ``implied_by`` names a rule that can only hold when this one holds, so a
    filter keeping valid rows may skip this rule.
    """

    name: str
    passes: Column
    implied_by: str | None = None


def validity_rules() -> list[Rule]:
    """The silver validity rules over enriched columns, in reporting order."""
    return [
        Rule("fare_not_positive", _finite_positive(F.col("fare_amount"))),
        Rule("distance_not_positive", _finite_positive(F.col("trip_distance"))),
        Rule("duration_not_positive", F.col("trip_duration_minutes") > F.lit(0.0)),
        Rule(
            "passengers_missing",
            F.col("passenger_count").isNotNull() & (F.col("passenger_count") > F.lit(0)),
        ),
        Rule("pickup_unparsed", F.col("pickup_datetime").isNotNull(), implied_by="duration_not_positive"),
        Rule("dropoff_unparsed", F.col("dropoff_datetime").isNotNull(), implied_by="duration_not_positive"),
        Rule("out_of_bounds", geo_bounds_ok()),
    ]


def valid_condition() -> Column:
    """Conjunction of all rules; NULL when a rule cannot be decided."""
    cond = None
    for rule in validity_rules():
        cond = rule.passes if cond is None else cond & rule.passes
    return cond


def geo_bounds_filter(df: DataFrame) -> DataFrame:
    """Rows whose pickup and dropoff both lie inside the city box."""
    return df.where(geo_bounds_ok())


def _valid_filter() -> Column:
    # A positive duration needs both parsed times, so those two rules add
    # nothing to the filter; leaving them out saves re-parsing every datetime
    # in the condition Catalyst pushes below the enrichment.
    cond = None
    for rule in validity_rules():
        if rule.implied_by is None:
            cond = rule.passes if cond is None else cond & rule.passes
    return cond


def valid_trips(enriched: DataFrame) -> DataFrame:
    """Enriched rows passing every rule (a NULL rule counts as failed).

    ``where`` drops rows whose condition is NULL, so the plain conjunction is
    the right filter and stays pushable into a Parquet scan.
    """
    return enriched.where(_valid_filter())


def rejected_trips(enriched: DataFrame, on_unknown: str = "reject") -> DataFrame:
    """Enriched rows failing at least one rule.

    ``on_unknown="reject"`` (default) also rejects rows where a rule cannot be
    decided because a value is NULL, so valid and rejected partition the input.
    ``on_unknown="drop"`` keeps only rows with a definite failure; rows whose
    only problem is a NULL fare, distance or coordinate are then in neither set.
    """
    if on_unknown == "reject":
        return enriched.where(~F.coalesce(_valid_filter(), F.lit(False)))
    if on_unknown == "drop":
        # Three-valued: the NULL-time rules are the definite failures here, so all rules stay.
        return enriched.where(~valid_condition())
    raise ValueError(f"on_unknown must be 'reject' or 'drop', not {on_unknown!r}")


def split_valid_rejected(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: disjoint, and together every input row exactly once."""
    return valid_trips(enriched), rejected_trips(enriched)


def rejection_reason_counts(enriched: DataFrame) -> DataFrame:
    """One row per rule with the number of enriched rows failing it (NULL fails).

    All counts come from one aggregate pass; the wide row is unpivoted so the
    result always has every rule, even for empty input.
    """
    rules = validity_rules()
    wide = enriched.agg(
        *[
            F.count_if(~F.coalesce(r.passes, F.lit(False))).alias(r.name)
            for r in rules
        ]
    )
    return wide.unpivot([], [r.name for r in rules], "rule", "failed_rows")


def rejection_rate_report(enriched: DataFrame, max_rate: float = config.MAX_REJECTION_RATE) -> DataFrame:
    """One row: ``total_rows``, ``rejected_rows``, ``rejection_rate`` and ``passed``.

    The rate is 0.0 for empty input, and exactly ``max_rate`` passes.
    """
    counts = enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.coalesce(_valid_filter(), F.lit(False))).alias("rejected_rows"),
    )
    rate = F.coalesce(
        F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows").cast("double")),
        F.lit(0.0),
    )
    return counts.select(
        "total_rows",
        "rejected_rows",
        rate.alias("rejection_rate"),
        (rate <= F.lit(max_rate)).alias("passed"),
    )


class QualityGateError(ValueError):
    """A data-quality gate failed; no later layer may be written."""


def assert_rejection_rate(report_row, max_rate: float = config.MAX_REJECTION_RATE) -> None:
    """Raise ``QualityGateError`` naming the rate when the report row failed."""
    if not report_row["passed"]:
        raise QualityGateError(
            f"{report_row['rejected_rows']} of {report_row['total_rows']} trips break a validity rule, "
            f"more than the {max_rate:.1%} allowed; see rejection_reason_counts for the rules, nothing was written"
        )


def bronze_quality_metrics(bronze: DataFrame) -> DataFrame:
    """One row: ``total_records``, ``null_trip_ids`` and ``null_rate``.

    An empty or blank trip id is not NULL. ``null_rate`` is the exact ratio
    rounded half to even to 4 places, 0.0 for an empty table.
    """
    counts = bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip_ids"),
    )
    ratio = F.try_divide(
        F.col("null_trip_ids").cast("decimal(20,0)"), F.col("total_records").cast("decimal(20,0)")
    )
    return counts.select(
        "total_records",
        "null_trip_ids",
        F.coalesce(F.bround(ratio, 4).cast("double"), F.lit(0.0)).alias("null_rate"),
    )


def layer_reconciliation(
    bronze: DataFrame, silver: DataFrame, min_ratio: float = config.MIN_SILVER_RATIO
) -> DataFrame:
    """One row: ``bronze_rows``, ``silver_rows``, ``ratio`` and ``passed``.

    Passes when silver is not empty and keeps at least ``min_ratio`` of bronze;
    the ratio is 0.0 for an empty bronze. Both counts are scalar subqueries,
    so no join is planned.
    """
    bronze_rows = bronze.agg(F.count(F.lit(1))).scalar()
    silver_rows = silver.agg(F.count(F.lit(1))).scalar()
    one = silver.sparkSession.range(1)
    out = one.select(bronze_rows.alias("bronze_rows"), silver_rows.alias("silver_rows"))
    ratio = F.coalesce(
        F.try_divide(F.col("silver_rows").cast("double"), F.col("bronze_rows").cast("double")),
        F.lit(0.0),
    )
    return out.select(
        "bronze_rows",
        "silver_rows",
        ratio.alias("ratio"),
        ((F.col("silver_rows") > F.lit(0)) & (ratio >= F.lit(min_ratio))).alias("passed"),
    )


def assert_reconciled(report_row, min_ratio: float = config.MIN_SILVER_RATIO) -> None:
    """Raise ``QualityGateError`` when silver is empty or keeps too few bronze rows."""
    if report_row["silver_rows"] == 0:
        raise QualityGateError(f"no valid trip in {report_row['bronze_rows']} bronze rows; check the newest landing files")
    if not report_row["passed"]:
        raise QualityGateError(
            f"silver has {report_row['silver_rows']} of {report_row['bronze_rows']} bronze rows, "
            f"fewer than {min_ratio:.0%}; compare quarantine before building gold"
        )


def source_file_quality(enriched: DataFrame) -> DataFrame:
    """Per landing file: rows, rejected rows, NULL trip ids and the file's rejection rate.

    Points at the landing files behind a rising rejection rate. One grouped
    aggregate; a file is one group, combined map-side before the shuffle.
    """
    rejected = ~F.coalesce(_valid_filter(), F.lit(False))
    out = enriched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip_ids"),
    )
    return out.withColumn(
        "rejection_rate", F.col("rejected_rows").cast("double") / F.col("rows").cast("double")
    )


def late_arrival_lag(enriched: DataFrame) -> DataFrame:
    """Valid trips per whole days between pickup date and arrival date, with their share.

    Shows how far back late data reaches, which sizes the partitions a
    refresh must rewrite. Negative lags are trips stamped after they arrived
    (a device clock running ahead). The share's total is a window over the
    aggregated rows, one per distinct lag, a set bounded by the calendar.
    """
    valid = enriched.where(_valid_filter())
    lag = F.datediff(F.to_date("arrived_at"), F.col("pickup_date"))
    per = valid.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("trips"))
    return per.withColumn(
        "share", F.col("trips").cast("double") / F.sum("trips").over(Window.partitionBy()).cast("double")
    )


def quarantine_reason_trend(enriched: DataFrame) -> DataFrame:
    """Per pickup date and validity rule: the rows failing it, to see when a defect started.

    Every date present (NULL when the pickup did not parse) gets all seven
    rules, zeros included. One grouped pass with a ``count_if`` per rule, then
    an unpivot of the per-date rows.
    """
    rules = validity_rules()
    wide = enriched.groupBy("pickup_date").agg(
        *[F.count_if(~F.coalesce(r.passes, F.lit(False))).alias(r.name) for r in rules]
    )
    return wide.unpivot(["pickup_date"], [r.name for r in rules], "rule", "failed_rows")
