"""Landing files to bronze: read raw trip files under the fixed schema and stamp audit columns.

Files are comma-separated with a header line, or JSON lines, and are always
read with ``RAW_TRIP_SCHEMA`` (never inferred). Reading is permissive:

* CSV cells bind to the columns by position; a file's first line is its
  header and is skipped, blank lines are skipped, missing trailing cells and
  empty cells are NULL and surplus cells are ignored. A cell that does not
  read as its column's number type is NULL in that column only.
* JSON keys bind by name; missing keys, JSON nulls and values of the wrong
  kind (a number in a text column, a number written as text) are NULL,
  unknown keys are ignored, and a line that is not exactly one complete JSON
  object yields a row of NULLs.

Every row gets ``ingested_at`` (one value per run, the current time unless
given) and ``source_file``, the full path of the file it came from.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.schema import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from ridestack.session import configure

FORMATS = ("csv", "json")


#: Kinds of JSON values that fit a column type.
JSON_KINDS = {"string": "STRING", "int": "BIGINT", "double": "BIGINT|DOUBLE|FLOAT|DECIMAL.*"}


def json_objects(line: str) -> Column:
    """The raw trip values of a text column as variants; NULL unless the text is exactly one complete JSON object."""
    values = ", ".join(f"{name} variant" for name in RAW_TRIP_COLUMNS)
    # Inside brackets, anything but a single complete value is no list of one object.
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{values}>>", {"mode": "PERMISSIVE"})
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """The 18 raw columns of each non-blank JSON text in ``value``."""
    parsed = lines.where(F.col("value").rlike(r"\S")).withColumn("object", json_objects("value"))
    columns = []
    for field in RAW_TRIP_SCHEMA.fields:
        kind, value = field.dataType.simpleString(), F.col("object")[field.name]
        right = F.schema_of_variant(value).rlike(f"^({JSON_KINDS[kind]})$")
        columns.append(F.when(right, F.try_variant_get(value, "$", kind)).alias(field.name))
    return parsed.select(*columns)


def landing_rows(reader, source_path: str, fmt: str) -> DataFrame:
    """Raw trip rows of all ``fmt`` files under a folder; ``reader`` is ``spark.read`` or ``spark.readStream``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}")
    if fmt == "json":
        return parse_json_lines(reader.text(source_path))
    # A doubled quote inside a quoted cell is one quote; a backslash is an ordinary character.
    return reader.schema(RAW_TRIP_SCHEMA).csv(source_path, header=True, mode="PERMISSIVE", escape='"')


def with_audit_columns(raw: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingested_at`` and ``source_file`` after the 18 raw columns."""
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return raw.select(
        *RAW_TRIP_COLUMNS,
        stamp.alias("ingested_at"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def read_landing(
    spark: SparkSession, source_path: str, fmt: str = "csv", ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Bronze rows of every ``*.csv`` or ``*.json`` file under ``source_path`` (batch)."""
    configure(spark)
    return with_audit_columns(landing_rows(spark.read, source_path, fmt), ingested_at)


def ingest_bronze(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    mode: str = "append",
    fmt: str = "csv",
    ingested_at: dt.datetime | None = None,
) -> None:
    """Batch-ingest landing files into the bronze Parquet folder with the caller's save mode.

    Appending the same files twice keeps both copies; nothing is deduplicated.
    Keep batch-written bronze apart from folders written by the incremental
    ingest, whose readers follow the stream's commit log.
    """
    read_landing(spark, source_path, fmt, ingested_at).write.mode(mode).parquet(bronze_path)
