"""Find landing-file lines whose values typed ingestion would lose or misplace.

Works on the text of the lines, so that the sender can be told which line of
which file to repair. A line is judged as the landing reader binds it: cells
of a comma-separated line by position, values of a JSON line by key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.schema import RAW_TRIP_SCHEMA
from ridestack.sources.landing import JSON_KINDS, json_objects

#: A cell in quotes, within which a quote is doubled; text may follow the closing quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
#: A cell after its comma: in quotes, opened by a quote that nothing closes, or plain.
_CELL = rf'(?s),({_QUOTED}[^,]*+|".*|[^,]*+)'


def _defect(reason: str, column: str | None = None) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column_name"))


def _found(*defects: tuple[Column, Column]) -> Column:
    """The defects whose condition holds."""
    return F.filter(F.array(*[F.when(condition, defect) for condition, defect in defects]), lambda d: d.isNotNull())


def _csv_defects() -> Column:
    cells = F.col("cells")
    bad = []
    for place, field in enumerate(RAW_TRIP_SCHEMA.fields):
        if field.dataType.simpleString() != "string":
            text = F.trim(F.regexp_replace(F.get(cells, F.lit(place)), '^"|"$', ""))
            bad.append(((text != "") & text.try_cast(field.dataType).isNull(), _defect("bad_value", field.name)))
    width = len(RAW_TRIP_SCHEMA.fields)
    open_quote = F.exists(cells, lambda cell: cell.startswith('"') & ~cell.rlike(f"^{_QUOTED}"))
    return F.when(open_quote, F.array(_defect("unreadable"))).otherwise(
        _found((F.size(cells) < width, _defect("too_few_cells")), (F.size(cells) > width, _defect("too_many_cells")), *bad)
    )


def _json_defects() -> Column:
    bad = []
    for field in RAW_TRIP_SCHEMA.fields:
        kind = F.schema_of_variant(F.col("values")[field.name])
        right = JSON_KINDS[field.dataType.simpleString()]
        wrong = ~kind.rlike(f"^({right}|VOID)$")
        if right == "BIGINT":
            wrong |= (kind == "BIGINT") & F.try_variant_get(F.col("values")[field.name], "$", "int").isNull()
        bad.append((wrong, _defect("bad_value", field.name)))
    return F.when(F.col("is_object"), _found(*bad)).otherwise(F.array(_defect("unreadable")))


def landing_line_defects(lines: DataFrame) -> DataFrame:
    """One row per defect of the non-blank ``lines``, headers of ``.csv`` files left out.

    Reasons are ``unreadable`` (an unclosed quote, or anything but one complete
    JSON object; then the line has no other defect), ``too_few_cells``,
    ``too_many_cells`` and ``bad_value`` with the column's name. Blank cells,
    JSON nulls, missing keys and unknown keys are no defects.
    """
    keys = ("line_id", "file_name", "line_no")
    filled = lines.where(F.col("line").rlike(r"\S"))
    csv = filled.where(F.col("file_name").endswith(".csv") & (F.col("line_no") > 1)).select(
        *keys, F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_CELL), F.lit(1)).alias("cells")
    )
    json = filled.where(F.col("file_name").endswith(".json")).select(*keys, json_objects("line").alias("values"))
    json = json.withColumn("is_object", F.col("values").isNotNull())
    found = csv.select(*keys, F.inline(_csv_defects())).unionByName(json.select(*keys, F.inline(_json_defects())))
    return found
