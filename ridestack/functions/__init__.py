"""Column-level helpers: strict datetime parsing and exact half-up rounding."""

from ridestack.functions.datetimes import parse_strict_datetime, whole_seconds_between
from ridestack.functions.exact import (
    exact_decimal,
    exact_mean,
    exact_sum,
    round_half_up_ratio,
)

__all__ = [
    "parse_strict_datetime",
    "whole_seconds_between",
    "exact_decimal",
    "exact_mean",
    "exact_sum",
    "round_half_up_ratio",
]
