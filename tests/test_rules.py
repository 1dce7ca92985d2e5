"""Labelling rules at and around their boundaries, NULL included."""

from pyspark.sql import functions as F

from roadlake.functions import rules

BOUNDARIES = [
    # input, status, traffic_level (of the rounded value), speed_category, priority, event_status
    (19.99, "LOW", "LOW", "VERY_SLOW", "LOW", "Fluide"),
    (19.996, "LOW", "MODERATE", "VERY_SLOW", "LOW", "Fluide"),
    (20.0, "LOW", "MODERATE", "VERY_SLOW", "LOW", "Fluide"),
    (30.0, "LOW", "MODERATE", "VERY_SLOW", "LOW", "Fluide"),
    (30.004, "MODERATE", "MODERATE", "VERY_SLOW", "LOW", "Fluide"),
    (30.01, "MODERATE", "MODERATE", "SLOW", "MODERATE", "Fluide"),
    (50.0, "MODERATE", "HIGH", "SLOW", "MODERATE", "Fluide"),
    (50.01, "HIGH", "HIGH", "NORMAL", "HIGH", "Dense"),
    (80.0, "HIGH", "CRITICAL", "NORMAL", "HIGH", "Dense"),
    (80.004, "CRITICAL", "CRITICAL", "NORMAL", "HIGH", "Congestion"),
    (80.01, "CRITICAL", "CRITICAL", "FAST", "URGENT", "Congestion"),
    (None, "LOW", "CRITICAL", "VERY_SLOW", "LOW", None),
]


def test_rules_at_boundaries(spark):
    df = spark.createDataFrame([(b[0],) for b in BOUNDARIES], "x double")
    x = F.col("x")
    r = rules.round2(x)
    out = df.select(
        "x",
        rules.congestion_status(x).alias("status"),
        rules.traffic_level(r).alias("traffic_level"),
        rules.speed_category(r).alias("speed_category"),
        rules.congestion_priority(r).alias("priority"),
        rules.event_status(x).alias("event_status"),
    ).collect()
    got = {row.x: tuple(row)[1:] for row in out}
    for b in BOUNDARIES:
        assert got[b[0]] == b[1:], b


def test_round_half_up_of_shortest_form(spark):
    row = spark.sql("select 1.005d as a, 2.675d as b, 80.004999d as c").select(
        *[rules.round2(F.col(c)).alias(c) for c in "abc"]
    ).first()
    assert (row.a, row.b, row.c) == (1.01, 2.68, 80.0)


def test_period_of_day_bounds(spark):
    hours = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    got = dict(hours.select("h", rules.period_of_day(F.col("h")).alias("p")).collect())
    assert [got[h] for h in (6, 7, 9, 10, 16, 17, 19, 20)] == [
        "night", "peak", "peak", "day", "day", "peak", "peak", "night",
    ]
    assert got[None] is None


def test_speed_bands(spark):
    rows = [
        ("Autoroute", 95.0, 30.0, 20.0, 50.0, True),
        ("Autoroute", 70.0, 85.0, 50.0, 80.0, False),
        ("Avenue", 10.0, 60.0, 40.0, 60.0, True),
        ("avenue", 10.0, 60.0, 20.0, 30.0, False),
        (None, 90.0, 10.0, 2.0, 10.0, True),
        ("Rue", None, 10.0, None, None, None),
        ("Rue", 10.0, None, 20.0, 30.0, None),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "road_type string, occ double, speed double")
    lo, hi = rules.speed_band(F.col("road_type"), F.col("occ"))
    got = df.select(lo.alias("lo"), hi.alias("hi"), F.col("speed").between(lo, hi).alias("in")).collect()
    assert [tuple(g) for g in got] == [r[3:] for r in rows]
