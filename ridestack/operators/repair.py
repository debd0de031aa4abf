"""Repair trip records whose times or points were only written in another form.

A repaired record reads as if it had been sent properly: its times are
``yyyy-MM-dd HH:mm:ss`` text, its points have latitude and longitude in place.
Nothing else is touched, so any other fault still rejects it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.operators.quality import in_city_box, valid_condition

TIMES = ("pickup_datetime", "dropoff_datetime")
ENDS = ("pickup", "dropoff")
#: Year, month, day and time of day; a fraction, a final ``Z`` and whatever follows a space are left out.
_ISO = r"(?s)\A(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d\d:\d\d:\d\d)(?:\.\d+)?Z?(?: .*)?\z"
#: Month, day, year, and hour with minute.
_US = r"(?s)\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)(?: .*)?\z"


def repaired_time(text: Column) -> Column:
    """``text`` as ``yyyy-MM-dd HH:mm:ss`` if it is a time in a known form, else unchanged.

    Impossible dates are rewritten too; parsing turns them into NULL afterwards.
    """

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group)

    iso = F.concat_ws("-", part(_ISO, 1), F.lpad(part(_ISO, 2), 2, "0"), F.lpad(part(_ISO, 3), 2, "0"))
    us = F.concat_ws("-", part(_US, 3), part(_US, 1), part(_US, 2))
    return (
        F.when(text.rlike(_ISO), F.concat_ws(" ", iso, part(_ISO, 4)))
        .when(text.rlike(_US), F.concat(us, F.lit(" "), part(_US, 4), F.lit(":00")))
        .otherwise(text)
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Trip records with times rewritten and swapped points turned round; every row and column stays.

    A point is swapped if it lies in the city once latitude and longitude change places.
    """
    repaired = {time: repaired_time(F.col(time)) for time in TIMES}
    for end in ENDS:
        latitude, longitude = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        swapped = in_city_box(longitude, latitude)
        repaired[f"{end}_latitude"] = F.when(swapped, longitude).otherwise(latitude)
        repaired[f"{end}_longitude"] = F.when(swapped, latitude).otherwise(longitude)
    return records.withColumns(repaired)


def is_valid() -> Column:
    """Whether an enriched row passes every rule; false where a rule can't be decided."""
    return F.coalesce(valid_condition(), F.lit(False))
