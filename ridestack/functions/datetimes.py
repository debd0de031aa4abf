"""Strict parsing of raw datetime text.

Raw files carry wall-clock text that is often malformed: ISO forms with ``T``
and ``Z``, fractional seconds, US layouts, unpadded fields, impossible dates
or trailing free text. Only text that is exactly ``yyyy-MM-dd HH:mm:ss`` and a
real calendar time becomes a timestamp; everything else is NULL, never an
error, so one bad row cannot fail a job under ANSI mode.

The session time zone should be UTC so that wall-clock text is stored and
read back without any shift (``ridestack.session`` sets it).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestack import config


def parse_strict_datetime(col: Column | str) -> Column:
    """Timestamp of ``col`` when it is exactly a valid ``yyyy-MM-dd HH:mm:ss`` time, else NULL.

    Spark's formatter already requires two ASCII digits for every field but the
    year and rejects leading or trailing text, impossible dates and other
    layouts; the only freedom left is a year of more than four digits, which
    the length check excludes. This is cheaper per row than a regular
    expression and accepts exactly the same texts.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        F.length(c) == F.lit(config.DATETIME_LENGTH),
        F.try_to_timestamp(c, F.lit(config.DATETIME_FORMAT)),
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a long; NULL when either is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_timestamp(e) - F.unix_timestamp(s)
