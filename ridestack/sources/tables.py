"""Named Parquet tables in a folder, one ``<name>.parquet`` each, and layer views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridestack.schema import PAYMENT_CODES_SCHEMA, RATE_CODES_SCHEMA, TRIP_RECORD_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records as received (the bronze layout with landing file and arrival time)."""
    return read_table(spark, folder, "trip_records", TRIP_RECORD_SCHEMA)


def payment_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_codes", PAYMENT_CODES_SCHEMA)


def rate_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_codes", RATE_CODES_SCHEMA)


def register_layers(spark: SparkSession, layers: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views so analyses and ad hoc SQL can use table names."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
