"""Arrival times: learn trip minutes from earlier trips, predict those of later ones.

Only what is known at pickup is used: the time, both points and both boroughs.
The model is linear in the logarithms of minutes and distance, with a level
and a slope for each kind of hour, and fitted with a loss that wrong points or
times do not bend. Training is distributed gradient descent over Spark rows;
scoring is a projection.
"""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack import config
from ridestack.operators.movement import KNOWN_BOROUGHS, known_borough

#: Miles in a degree of latitude, and of longitude at the city's latitude.
MILES_NORTH, MILES_EAST = 69.0, 52.3
#: Predicted minutes stay within the range that trips are learned from.
MIN_MINUTES, MAX_MINUTES = 1.0, 240.0


def _borough_number(name: str) -> Column:
    """Place of the borough in the list of known ones from 1; 0 for any other text and NULL."""
    return F.coalesce(F.array_position(F.array(*map(F.lit, KNOWN_BOROUGHS)), known_borough(F.col(name))), F.lit(0)).cast("double")


def with_pickup_features(trips: DataFrame) -> DataFrame:
    """Numbers known at pickup: logarithm of the straight distance, hour of the week's kind of day, boroughs."""
    north = (F.col("pickup_latitude") - F.col("dropoff_latitude")) * MILES_NORTH
    east = (F.col("pickup_longitude") - F.col("dropoff_longitude")) * MILES_EAST
    weekend = F.dayofweek("pickup_datetime").isin(*config.WEEKEND_DAYS).cast("int")
    return trips.withColumns(
        {
            "log_miles": F.log(F.sqrt(north * north + east * east) + 0.1),
            "log_blocks": F.log(F.abs(north) + F.abs(east) + 0.1),
            "hour_kind": (F.hour("pickup_datetime") + 24 * weekend).cast("double"),
            "from_borough": _borough_number("pickup_borough"),
            "to_borough": _borough_number("dropoff_borough"),
        }
    )


def arrival_pipeline() -> Pipeline:
    kinds = ["hour_kind", "from_borough", "to_borough"]
    encoder = OneHotEncoder(inputCols=kinds, outputCols=[f"{k}_vec" for k in kinds], handleInvalid="keep")
    slopes = Interaction(inputCols=["log_miles", "hour_kind_vec"], outputCol="slopes")
    assembler = VectorAssembler(inputCols=["log_miles", "log_blocks", "slopes", *[f"{k}_vec" for k in kinds]], outputCol="features")
    line = LinearRegression(labelCol="log_minutes", loss="huber", regParam=0.001, maxIter=60)
    return Pipeline(stages=[encoder, slopes, assembler, line])


def arrival_model(silver: DataFrame, split_date: dt.date) -> DataFrame:
    """``trip_id``, ``actual_minutes`` and ``predicted_minutes`` of every trip from ``split_date`` on.

    The model learns from the trips before that date. Trips outside
    ``MIN_MINUTES`` to ``MAX_MINUTES`` are neither learned from nor scored.
    """
    minutes = F.col("trip_duration_minutes")
    trips = with_pickup_features(silver.where(minutes.between(MIN_MINUTES, MAX_MINUTES)))
    before = F.col("pickup_date") < F.lit(split_date)
    model = arrival_pipeline().fit(trips.where(before).withColumn("log_minutes", F.log(minutes)))
    predicted = F.least(F.greatest(F.exp("prediction"), F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES))
    return model.transform(trips.where(~before)).select(
        "trip_id", minutes.alias("actual_minutes"), predicted.alias("predicted_minutes")
    )
