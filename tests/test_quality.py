import pytest
from pyspark.sql import functions as F

from ridestack import reports
from ridestack.operators import quality
from ridestack.operators.enrich import enrich_trips
from tests.conftest import trips


def split(spark, *changes):
    enriched = enrich_trips(trips(spark, *changes))
    return quality.valid_trips(enriched).count(), quality.rejected_trips(enriched).count()


class TestFiltering:
    def test_default_trip_is_valid(self, spark):
        assert split(spark, {}) == (1, 0)

    @pytest.mark.parametrize(
        "change",
        [
            {"fare_amount": -5.0},
            {"fare_amount": 0.0},
            {"trip_distance": 0.0},
            {"passenger_count": 0},
            {"passenger_count": None},
            {"pickup_latitude": 51.0},
            {"dropoff_longitude": -80.0},
            {"pickup_datetime": "not-a-date"},
            {"dropoff_datetime": "2024-03-15 08:30:00"},
            {"fare_amount": float("nan")},
            {"fare_amount": float("inf")},
            {"trip_distance": float("nan")},
            {"pickup_latitude": float("nan")},
        ],
    )
    def test_defect_is_rejected(self, spark, change):
        assert split(spark, change) == (0, 1)

    @pytest.mark.parametrize(
        "change",
        [
            {"pickup_latitude": 40.4},
            {"pickup_latitude": 41.0},
            {"dropoff_longitude": -74.3},
            {"dropoff_longitude": -73.6},
        ],
    )
    def test_box_edges_are_valid(self, spark, change):
        assert split(spark, change) == (1, 0)

    def test_swapped_and_zero_coordinates_fail(self, spark):
        swapped = {"pickup_latitude": -73.985, "pickup_longitude": 40.748}
        zero = {"dropoff_latitude": 0.0, "dropoff_longitude": 0.0}
        assert split(spark, swapped, zero) == (0, 2)

    def test_other_columns_do_not_affect_validity(self, spark):
        change = {"vendor_id": None, "payment_type": "bogus", "tip_amount": None, "total_amount": None,
                  "tolls_amount": float("nan"), "pickup_borough": None, "rate_code": "99"}
        assert split(spark, change) == (1, 0)

    @pytest.mark.parametrize(
        "change", [{"fare_amount": None}, {"trip_distance": None}, {"pickup_latitude": None}]
    )
    def test_null_measure_is_rejected_or_dropped(self, spark, change):
        enriched = enrich_trips(trips(spark, change))
        assert quality.valid_trips(enriched).count() == 0
        assert quality.rejected_trips(enriched).count() == 1
        assert quality.rejected_trips(enriched, on_unknown="drop").count() == 0

    def test_drop_unknown_keeps_definite_failures(self, spark):
        enriched = enrich_trips(trips(spark, {"fare_amount": None, "passenger_count": None}, {"trip_distance": float("nan")}))
        assert quality.rejected_trips(enriched, on_unknown="drop").count() == 2

    def test_bad_option(self, spark):
        with pytest.raises(ValueError):
            quality.rejected_trips(enrich_trips(trips(spark)), on_unknown="keep")


def test_split_is_a_partition_of_the_input(spark, data_dir):
    folder = f"{data_dir}/odd"
    enriched = reports.enriched(spark, folder)
    valid, rejected = quality.split_valid_rejected(enriched)
    assert valid.count() + rejected.count() == enriched.count()
    assert valid.unionByName(rejected).exceptAll(enriched).count() == 0
    assert enriched.exceptAll(valid.unionByName(rejected)).count() == 0


def test_reason_counts_always_seven_rules(spark):
    empty = enrich_trips(trips(spark).limit(0))
    rows = quality.rejection_reason_counts(empty).collect()
    assert [r["rule"] for r in rows] == [r.name for r in quality.validity_rules()]
    assert all(r["failed_rows"] == 0 for r in rows)


def test_rows_failing_a_rule_are_the_rejects(spark, data_dir):
    enriched = reports.enriched(spark, f"{data_dir}/sf0.01")
    any_fail = None
    for rule in quality.validity_rules():
        fail = ~F.coalesce(rule.passes, F.lit(False))
        any_fail = fail if any_fail is None else any_fail | fail
    assert enriched.where(any_fail).count() == quality.rejected_trips(enriched).count()


class TestRejectionRate:
    def report(self, spark, total, rejected):
        bad = {"fare_amount": -1.0}
        df = enrich_trips(trips(spark, *([bad] * rejected + [{}] * (total - rejected))))
        if total == 0:
            df = df.limit(0)
        return quality.rejection_rate_report(df).first()

    @pytest.mark.parametrize("total,rejected", [(100, 9), (100, 10), (0, 0)])
    def test_passes(self, spark, total, rejected):
        row = self.report(spark, total, rejected)
        assert row["passed"]
        quality.assert_rejection_rate(row)

    def test_eleven_percent_fails(self, spark):
        row = self.report(spark, 100, 11)
        assert not row["passed"] and row["rejection_rate"] == pytest.approx(0.11)
        with pytest.raises(ValueError, match="validity rule"):
            quality.assert_rejection_rate(row)

    def test_empty_rate_is_zero(self, spark):
        assert self.report(spark, 0, 0)["rejection_rate"] == 0.0


def test_bronze_metrics(spark):
    df = trips(spark, {}, {"trip_id": None}, {"trip_id": ""}, {"trip_id": " "})
    row = quality.bronze_quality_metrics(df).first()
    assert (row["total_records"], row["null_trip_ids"], row["null_rate"]) == (4, 1, 0.25)
    empty = quality.bronze_quality_metrics(df.limit(0)).first()
    assert (empty["total_records"], empty["null_rate"]) == (0, 0.0)


def test_bronze_null_rate_rounds_half_to_even(spark):
    # 1 of 32 is 0.03125, a tie at four places.
    df = trips(spark, *([{"trip_id": None}] + [{}] * 31))
    assert quality.bronze_quality_metrics(df).first()["null_rate"] == 0.0312


class TestReconciliation:
    def test_passes_and_fails(self, spark):
        bronze = trips(spark, *([{}] * 10))
        ok = quality.layer_reconciliation(bronze, bronze.limit(9)).first()
        assert ok["passed"] and ok["ratio"] == pytest.approx(0.9)
        low = quality.layer_reconciliation(bronze, bronze.limit(8)).first()
        assert not low["passed"]
        with pytest.raises(ValueError, match="fewer than"):
            quality.assert_reconciled(low)

    def test_empty_silver_fails(self, spark):
        bronze = trips(spark)
        row = quality.layer_reconciliation(bronze, bronze.limit(0)).first()
        assert not row["passed"]
        with pytest.raises(ValueError, match="no valid trip"):
            quality.assert_reconciled(row)

    def test_empty_bronze_ratio_is_zero(self, spark):
        empty = trips(spark).limit(0)
        assert quality.layer_reconciliation(empty, empty).first()["ratio"] == 0.0


def test_valid_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = reports.silver(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan


def test_reason_trend_counts_each_rule_per_date(spark):
    rows = enrich_trips(trips(spark, {}, {"fare_amount": -1.0}, {"fare_amount": None, "trip_distance": 0.0}))
    found = {r["rule"]: r["failed_rows"] for r in quality.quarantine_reason_trend(rows).collect()}
    assert len(found) == 7 and sorted(found.values()) == [0] * 5 + [1, 2]
