"""Planning models: cluster separation and back-tested forecast accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from roadlake.operators import models
from roadlake.plans import inputs
from tests.conftest import data_dir


def test_clusters_separate_distinct_profiles(spark):
    # Made-up zones: two with morning peaks, two flat and low, one flat and high.
    rows = []
    day = dt.datetime(2026, 3, 2)
    shapes = {"m1": 1, "m2": 1, "f1": 0, "f2": 0, "h": 2}
    for zone, kind in shapes.items():
        for h in range(24):
            occ = {0: 10.0, 1: 90.0 if 7 <= h <= 9 else 15.0, 2: 95.0}[kind]
            rows.append((zone, day + dt.timedelta(hours=h), occ))
    df = spark.createDataFrame(rows, "zone string, event_ts timestamp_ntz, occupancy_rate double")
    got = {r.zone: r.cluster for r in models.zone_profile_clusters(df, k=3).collect()}
    assert got["m1"] == got["m2"] and got["f1"] == got["f2"]
    assert len({got["m1"], got["f1"], got["h"]}) == 3


def test_forecast_beats_overall_mean_on_held_out_hours(spark):
    readings = inputs.lake_readings(spark, data_dir("sf0.1"))
    hourly = models.hourly_zone_occupancy(readings).cache()
    cutoffs = [dt.datetime(2026, 3, 20, h) for h in (6, 8, 12, 17, 22)]
    model_err, mean_err, n = 0.0, 0.0, 0
    means = {r.zone: r.m for r in hourly.groupBy("zone").agg(F.avg("occupancy").alias("m")).collect()}
    actual = {(r.zone, r.hour_start): r.occupancy for r in hourly.collect()}
    for cut in cutoffs:
        for r in models.occupancy_forecast_next_hour(readings, as_of=cut).collect():
            if r.last_hour_start != cut:
                continue
            truth = actual.get((r.zone, r.forecast_hour_start))
            if truth is None:
                continue
            model_err += abs(r.forecast_occupancy - truth)
            mean_err += abs(means[r.zone] - truth)
            n += 1
    assert n >= 20
    assert model_err < mean_err


def test_backtest_beats_repeating_last_week(spark):
    tested = models.forecast_backtest(inputs.lake_readings(spark, data_dir("sf0.1")))
    error = [F.avg(F.abs(F.col(c) - F.col("actual"))) for c in ("forecast", "week_before")]
    count, forecasts, ours, repeated = tested.agg(F.count("actual"), F.count("forecast"), *error).first()
    assert count == forecasts > 1000
    assert ours < 0.95 * repeated


def test_backtest_forecasts_from_earlier_hours_as_the_next_hour_forecast_does(spark):
    # Made-up readings of one zone without a name: one an hour for nine days, then without its last hours.
    start = dt.datetime(2026, 3, 2)
    rows = [(None, start + dt.timedelta(hours=h), float((h * 37) % 101)) for h in range(216)]
    rows += [(None, start + dt.timedelta(hours=215), 400.0), (None, start + dt.timedelta(hours=215), None)]
    schema = "zone string, event_ts timestamp_ntz, occupancy_rate double"
    whole = {r.hour_start: r for r in models.forecast_backtest(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(whole) == [start + dt.timedelta(hours=h) for h in range(168, 216)]
    assert all(r.week_before == (((r.hour_start - start).total_seconds() // 3600 - 168) * 37) % 101 for r in whole.values())
    cut = spark.createDataFrame(rows[:200], schema)
    part = {r.hour_start: r.forecast for r in models.forecast_backtest(cut).collect()}
    assert all(whole[hour].forecast == forecast for hour, forecast in part.items())
    (ahead,) = models.occupancy_forecast_next_hour(cut).collect()
    assert ahead.forecast_hour_start == start + dt.timedelta(hours=200)
    assert abs(ahead.forecast_occupancy - whole[ahead.forecast_hour_start].forecast) < 1e-9
