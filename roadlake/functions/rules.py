"""Labelling rules that turn a measure into a class.

Each rule is an ordered list of (comparison, threshold, label); the first
branch that holds wins, and the fallback label covers everything else,
NULL included unless the rule says otherwise. The rules look alike but cut
at different points and treat NULL differently, so each keeps its own list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, t: c > t,
    ">=": lambda c, t: c >= t,
    "<": lambda c, t: c < t,
    "<=": lambda c, t: c <= t,
}


def first_match(
    value: Column,
    branches: Sequence[tuple[str, float, str]],
    otherwise: str | None,
    null_label: str | None | bool = False,
) -> Column:
    """Build a CASE expression from ordered (op, threshold, label) branches.

    ``null_label`` set to anything but False gives NULL input that label
    (None meaning a NULL result); left False, NULL falls to ``otherwise``.
    """
    expr = None
    if null_label is not False:
        expr = F.when(value.isNull(), F.lit(null_label))
    for op, threshold, label in branches:
        cond = _OPS[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Congestion status of a zone from its unrounded mean occupancy (percent).
STATUS_RULE = ((">", 80, "CRITICAL"), (">", 50, "HIGH"), (">", 30, "MODERATE"))
# Traffic level from the rounded mean occupancy; a boundary goes up a class.
TRAFFIC_LEVEL_RULE = (("<", 20, "LOW"), ("<", 50, "MODERATE"), ("<", 80, "HIGH"))
# Speed category from a rounded mean speed (km/h), whatever the road type.
SPEED_CATEGORY_RULE = ((">", 80, "FAST"), (">", 50, "NORMAL"), (">", 30, "SLOW"))
# Congestion priority from the rounded congestion rate.
PRIORITY_RULE = ((">", 80, "URGENT"), (">", 50, "HIGH"), (">", 30, "MODERATE"))
# Per-reading traffic state from its own occupancy.
EVENT_STATUS_RULE = ((">", 80, "Congestion"), (">", 50, "Dense"))


def round2(value: Column) -> Column:
    """Round half up to 2 decimals of the value's shortest decimal form."""
    return F.round(value, 2)


def congestion_status(rate: Column) -> Column:
    return first_match(rate, STATUS_RULE, "LOW")


def traffic_level(rounded_occupancy: Column) -> Column:
    return first_match(rounded_occupancy, TRAFFIC_LEVEL_RULE, "CRITICAL")


def speed_category(rounded_speed: Column) -> Column:
    return first_match(rounded_speed, SPEED_CATEGORY_RULE, "VERY_SLOW")


def congestion_priority(rounded_rate: Column) -> Column:
    return first_match(rounded_rate, PRIORITY_RULE, "LOW")


def event_status(occupancy: Column) -> Column:
    return first_match(occupancy, EVENT_STATUS_RULE, "Fluide", null_label=None)


def alert_status(congestion_rate_pct: Column) -> Column:
    return F.when(congestion_rate_pct.isNotNull(), F.lit("ALERT")).otherwise(F.lit("NORMAL"))


def period_of_day(hour: Column) -> Column:
    """peak for hours 7-9 and 17-19, day for 10-16, night otherwise (inclusive)."""
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when(hour.between(7, 9) | hour.between(17, 19), F.lit("peak"))
        .when(hour.between(10, 16), F.lit("day"))
        .otherwise(F.lit("night"))
    )


# Expected speed bands in km/h by road type and occupancy level:
# (occupancy >= 90, occupancy >= 70, lower occupancy). Any other road type
# takes the Rue bands.
SPEED_BANDS = {
    "Autoroute": ((20.0, 50.0), (50.0, 80.0), (80.0, 140.0)),
    "Avenue": ((5.0, 25.0), (20.0, 40.0), (40.0, 60.0)),
    "Rue": ((2.0, 10.0), (10.0, 20.0), (20.0, 30.0)),
}
DEFAULT_BAND_TYPE = "Rue"


def _band_bound(road_type: Column, occupancy: Column, index: int) -> Column:
    def by_level(bands):
        return (
            F.when(occupancy >= 90, F.lit(bands[0][index]))
            .when(occupancy >= 70, F.lit(bands[1][index]))
            .otherwise(F.lit(bands[2][index]))
        )

    expr = F.when(occupancy.isNull(), F.lit(None).cast("double"))
    for name, bands in SPEED_BANDS.items():
        if name != DEFAULT_BAND_TYPE:
            expr = expr.when(road_type == F.lit(name), by_level(bands))
    return expr.otherwise(by_level(SPEED_BANDS[DEFAULT_BAND_TYPE]))


def speed_band(road_type: Column, occupancy: Column) -> tuple[Column, Column]:
    """(speed_lo, speed_hi) expected for a reading; NULL when occupancy is NULL."""
    return _band_bound(road_type, occupancy, 0), _band_bound(road_type, occupancy, 1)
