"""Next-day demand forecast per (pickup_hour, pickup_borough) series.

Each demand feature row (daily trips, lags, rolling mean and deviation,
anomaly flag) is labelled with the trips of the same hour and borough on the
next calendar day: the next row's count when that row is dated the day after,
else 0. Rows on the last date of the data have no known next day and are not
trained on. A gradient-boosted regressor learns the label; the forecast
scores each series' most recent row for the day after it. Features, labels
and the latest row per series come from window functions over the daily
series, whose partitions hold one row per date, so no series is ever
collected.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.operators import timeseries

FEATURES = (
    "pickup_hour",
    "dow",
    "daily_trips",
    "trips_lag_1d",
    "trips_lag_7d",
    "rolling_7d_avg",
    "rolling_7d_stddev",
    "anomaly",
)


def labelled_features(daily: DataFrame) -> DataFrame:
    """Demand features over all history with ``next_day_trips``, NULL where the next day is unknown."""
    feats = timeseries.forecast_features(daily)
    w = timeseries.series_window()
    last_date = daily.agg(F.max("pickup_date")).scalar()
    # A missing lag or deviation (series start) becomes -1, a value the trees can split on.
    missing = {
        c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        for c in ("trips_lag_1d", "trips_lag_7d", "rolling_7d_stddev")
    }
    next_is_tomorrow = F.lead("pickup_date", 1).over(w) == F.date_add("pickup_date", 1)
    next_day = F.when(next_is_tomorrow, F.lead("daily_trips", 1).over(w)).otherwise(F.lit(0))
    return feats.withColumns(missing).select(
        "*",
        F.dayofweek("pickup_date").alias("dow"),
        F.col("is_demand_anomaly").cast("int").alias("anomaly"),
        F.when(F.col("pickup_date") < last_date, next_day).cast("double").alias("next_day_trips"),
        F.lead("pickup_date", 1).over(w).isNull().alias("is_latest"),
    )


def _pipeline(seed: int, max_iter: int, max_depth: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol="next_day_trips", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def train_demand_model(rows: DataFrame, seed: int = 42, max_iter: int = 20, max_depth: int = 4) -> PipelineModel:
    return _pipeline(seed, max_iter, max_depth).fit(rows.where(F.col("next_day_trips").isNotNull()))


def demand_forecast(daily: DataFrame, seed: int = 42, max_iter: int = 20, max_depth: int = 4) -> DataFrame:
    """Per series: its latest date, the forecast date (the day after) and the predicted trips."""
    rows = labelled_features(daily)
    model = train_demand_model(rows, seed, max_iter, max_depth)
    scored = model.transform(rows.where(F.col("is_latest")))
    return scored.select(
        "pickup_hour",
        "pickup_borough",
        F.col("pickup_date").alias("last_date"),
        F.date_add("pickup_date", 1).alias("forecast_date"),
        "daily_trips",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_trips"),
    )


def backtest(daily: DataFrame, seed: int = 42) -> DataFrame:
    """Mean absolute error on the last tenth of dates, trained on the rest, against two baselines.

    The baselines predict tomorrow as the rolling mean of the series, and as zero.
    """
    rows = labelled_features(daily).where(F.col("next_day_trips").isNotNull())
    cut = rows.agg(F.percentile_approx("pickup_date", 0.9, 10000)).scalar()
    model = train_demand_model(rows.where(F.col("pickup_date") < cut), seed)
    held = model.transform(rows.where(F.col("pickup_date") >= cut))
    truth = F.col("next_day_trips")
    return held.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - truth)).alias("mae"),
        F.avg(F.abs(F.col("rolling_7d_avg") - truth)).alias("rolling_mean_mae"),
        F.avg(F.abs(truth)).alias("zero_mae"),
    )
