"""Fare regression: learn fares of earlier trips, predict fares of later ones.

Training uses the fare feature rows dated before a split date, dirty values
included (absurd distances stay in; a tree ensemble isolates them instead of
letting them bend a global slope). Categorical features are indexed and
one-hot encoded; the finished trip's minutes are recovered from distance and
speed. The model is a random forest trained by ``pyspark.ml``: all trees grow
together, one distributed pass over the cached training rows per tree level,
and the rows are never collected; scoring is a per-row projection.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("pickup_borough", "dropoff_borough", "time_of_day", "day_type", "distance_category")
NUMERIC = (
    "passenger_count",
    "trip_distance",
    "pickup_hour",
    "pickup_dow",
    "speed_miles_per_min",
    "same_borough",
    "is_rush_hour",
    "trip_minutes",
)


#: Training rows in a partition at most, about; the forest keeps nearly 500 bytes in memory for each.
PARTITION_ROWS = 500_000


def in_small_partitions(rows: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """The rows dealt anew if a partition has over ``partition_rows``.

    They come in the same order every time, on which the forest's random choices depend.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).count()
    most, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (most or 0) <= partition_rows:
        return rows
    return rows.repartition(-(-total // partition_rows)).sortWithinPartitions(*rows.columns)


def with_model_columns(features: DataFrame) -> DataFrame:
    """Add ``trip_minutes`` (distance over speed; 0 when the rounded speed is 0)."""
    speed = F.col("speed_miles_per_min")
    return features.withColumn(
        "trip_minutes", F.when(speed > 0, F.col("trip_distance") / speed).otherwise(F.lit(0.0))
    )


def fare_pipeline(seed: int = 42, num_trees: int = 20, max_depth: int = 8) -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features", handleInvalid="keep"
    )
    forest = RandomForestRegressor(
        labelCol="target_fare", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def train_fare_model(features: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the fare pipeline on fare feature rows."""
    return fare_pipeline(seed).fit(with_model_columns(in_small_partitions(features)))


def predict_fares(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``trip_id``, ``target_fare`` and ``predicted_fare`` for every feature row."""
    scored = model.transform(with_model_columns(features))
    return scored.select("trip_id", "target_fare", F.col("prediction").alias("predicted_fare"))


def fare_model(features_with_date: DataFrame, split_date: dt.date, seed: int = 42) -> DataFrame:
    """Train on rows dated before ``split_date``; predict every row dated on or after it."""
    before = F.col("pickup_date") < F.lit(split_date)
    model = train_fare_model(features_with_date.where(before), seed)
    return predict_fares(model, features_with_date.where(~before))


def median_relative_error(predictions: DataFrame) -> DataFrame:
    """One row: median of |predicted - target| / target over scored rows."""
    rel = F.abs(F.col("predicted_fare") - F.col("target_fare")) / F.col("target_fare")
    return predictions.agg(F.percentile_approx(rel, 0.5, 10000).alias("median_relative_error"))
