"""Business constants, each a default that callers can override.

These values define the meaning of the layers, so they are stated once here:
the datetime layout of raw files, the distance and hour bands, the city
bounding box, the quality thresholds and the surge cap.
"""

# Raw datetime text layout (Spark pattern) and its exact length in characters.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATETIME_LENGTH = 19

# Distance bands in miles: short below 2, medium below 10, long below 30,
# very_long otherwise (which includes NULL and NaN).
DISTANCE_BANDS = (("short", 2.0), ("medium", 10.0), ("long", 30.0))
DISTANCE_OTHERWISE = "very_long"

# Hour bands as [start, end) of the pickup hour; every other hour is night.
TIME_OF_DAY_BANDS = (
    ("morning_rush", 6, 10),
    ("daytime", 10, 16),
    ("evening_rush", 16, 20),
)
TIME_OF_DAY_OTHERWISE = "night"
# Display order of the time-of-day labels in reports.
TIME_OF_DAY_ORDER = ("morning_rush", "daytime", "evening_rush", "night")
RUSH_BANDS = ("morning_rush", "evening_rush")

# Day of week as Spark numbers it (1 = Sunday, 7 = Saturday); these are weekend.
WEEKEND_DAYS = (1, 7)

# City bounding box, inclusive on every edge.
LAT_MIN, LAT_MAX = 40.4, 41.0
LON_MIN, LON_MAX = -74.3, -73.6

# Quality gates: silver fails when more than this share is rejected, and the
# reconciliation fails when silver keeps less than this share of bronze.
MAX_REJECTION_RATE = 0.10
MIN_SILVER_RATIO = 0.90

# Payment codes that count as allowed, exact text.
ALLOWED_PAYMENT_TYPES = ("1", "2", "3", "4", "5", "6", "CRD", "CSH", "DIS", "NOC")

# Surge multiplier cap.
SURGE_CAP = 3.0
# Accuracy of the approximate quantile sketches. Reports promise a rank error
# of at most n / 10,000; Spark's sketch can exceed its nominal 1 / accuracy
# after partial sketches are merged, so the sketches run ten times tighter.
QUANTILE_ACCURACY = 100000

# Look-back windows of the analyses, in days (inclusive lower bound).
BUSIEST_ZONES_DAYS = 30
DURATION_DAYS = 7
FORECAST_DAYS = 90
# Rolling frame of the demand series: the current row and this many before it.
ROLLING_PRECEDING_ROWS = 6
ANOMALY_Z = 2

# The boroughs compared by the borough ratio report, exact text.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")
