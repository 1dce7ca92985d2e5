"""Planning models: zone profile clusters and next-hour occupancy forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions import timefn

HOURS = range(24)
_LAST_HOUR = "struct<hour_start: timestamp_ntz, occupancy: double>"


def zone_hour_profiles(readings: DataFrame) -> DataFrame:
    """Per zone: readings, mean occupancy and the 24 hourly mean occupancies.

    An hour without readings takes the zone's overall mean, so every
    profile has 24 values.
    """
    rows = readings.filter(F.col("event_ts").isNotNull() & F.col("occupancy_rate").isNotNull())
    hourly = rows.groupBy("zone", F.hour("event_ts").alias("hour")).agg(
        F.sum("occupancy_rate").alias("s"), F.count(F.lit(1)).alias("n")
    )
    per_zone = hourly.groupBy("zone").agg(
        F.sum("n").alias("readings"),
        (F.sum("s") / F.sum("n")).alias("mean_occupancy"),
        *[F.max(F.when(F.col("hour") == h, F.col("s") / F.col("n"))).alias(f"h{h}") for h in HOURS],
    )
    profile = F.array(*[F.coalesce(F.col(f"h{h}"), F.col("mean_occupancy")) for h in HOURS])
    return per_zone.select("zone", "readings", "mean_occupancy", profile.alias("profile"))


def zone_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group zones with similar 24-hour occupancy profiles (k-means, Spark ML).

    Returns zone, cluster, readings, mean_occupancy, peak_hour and the
    profile. k is capped at the number of zones.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    profiles = zone_hour_profiles(readings).withColumn("features", array_to_vector("profile"))
    zones = profiles.count()
    if zones == 0:
        return profiles.select("zone", F.lit(None).cast("int").alias("cluster"), "readings", "mean_occupancy",
                               F.lit(None).cast("int").alias("peak_hour"), "profile")
    model = KMeans(k=max(1, min(k, zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    clustered = model.transform(profiles)
    peak = F.array_position("profile", F.array_max("profile")) - 1
    return clustered.select(
        "zone",
        F.col("cluster").cast("int").alias("cluster"),
        "readings",
        "mean_occupancy",
        peak.cast("int").alias("peak_hour"),
        "profile",
    )


def hourly_zone_occupancy(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.col("event_ts").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy("zone", timefn.hour_start(F.col("event_ts")).alias("hour_start"))
        .agg(F.avg("occupancy_rate").alias("occupancy"))
        .withColumn("hod", F.hour("hour_start"))
    )


def with_forecast(hourly: DataFrame, history_days: int = 7, recent_hours: int = 3, weeks: int = 4) -> DataFrame:
    """Add to each zone's hours a ``forecast`` of ``occupancy`` that uses earlier hours alone.

    Two thirds are the mean of the same hour in up to ``weeks`` past weeks. One third
    is the mean of the same hour of day over ``history_days``, shifted by how far the
    last ``recent_hours`` ran above or below their own such means. Where one part is
    missing, the other stands alone; with neither, the forecast is NULL. Also adds
    ``week_before`` and ``history_hours``, the days behind the daily mean. The windows
    run over hourly means, of which a zone has some 9,000 a year.
    """
    hourly = hourly.withColumn("at", F.round(timefn.ntz_micros(F.col("hour_start")) / 3.6e9).cast("long"))
    hourly = hourly.withColumn("hour_of_week", F.pmod("at", F.lit(168)))
    zone = Window.partitionBy("zone").orderBy("at")
    same_hour = Window.partitionBy("zone", "hod").orderBy("at")
    same_weekday = Window.partitionBy("zone", "hour_of_week").orderBy("at")
    value, past_days = F.avg("occupancy"), same_hour.rangeBetween(-24 * history_days, -24)
    known = hourly.select(
        "*",
        value.over(same_weekday.rangeBetween(-168, -168)).alias("week_before"),
        value.over(same_weekday.rangeBetween(-168 * weeks, -168)).alias("weekly"),
        value.over(past_days).alias("daily"),
        F.count("occupancy").over(past_days).alias("history_hours"),
        value.over(same_hour.rangeBetween(-24 * (history_days - 1), 0)).alias("own_daily"),
    )
    level = F.avg(F.col("occupancy") - F.col("own_daily")).over(zone.rangeBetween(-recent_hours, -1))
    daily = F.col("daily") + F.coalesce("level", F.lit(0.0))
    forecast = F.coalesce((2 * F.col("weekly") + daily) / 3, daily, "weekly")
    return known.withColumn("level", level).withColumn("forecast", F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)))


def occupancy_forecast_next_hour(readings: DataFrame, as_of: dt.datetime | None = None, history_days: int = 7) -> DataFrame:
    """Forecast each zone's mean occupancy for the hour after its last observed hour, by :func:`with_forecast`.

    Without any history at that hour of day, the last observed hour is carried
    forward, within 0 to 100. ``as_of`` ignores hours after it.
    """
    hourly = hourly_zone_occupancy(readings)
    if as_of is not None:
        hourly = hourly.filter(F.col("hour_start") <= F.lit(as_of).cast("timestamp_ntz"))
    zone = Window.partitionBy("zone")
    ahead = F.struct(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("hour_start"),
        F.lit(None).cast("double").alias("occupancy"),
        F.struct("hour_start", "occupancy").alias("last"),
    )
    here = F.struct("hour_start", "occupancy", F.lit(None).cast(_LAST_HOUR).alias("last"))
    is_last = F.col("hour_start") == F.max("hour_start").over(zone)
    own = F.when(F.col("is_last"), F.array(here, ahead)).otherwise(F.array(here))
    hours = hourly.withColumn("is_last", is_last).select("zone", F.explode(own).alias("h"))
    hours = hours.select("zone", "h.*").withColumn("hod", F.hour("hour_start"))
    carried = F.least(F.greatest(F.col("last.occupancy"), F.lit(0.0)), F.lit(100.0))
    return with_forecast(hours, history_days).where("last is not null").select(
        "zone",
        F.col("last.hour_start").alias("last_hour_start"),
        F.col("hour_start").alias("forecast_hour_start"),
        F.coalesce("forecast", carried).alias("forecast_occupancy"),
        "history_hours",
    )


def forecast_backtest(readings: DataFrame) -> DataFrame:
    """What :func:`with_forecast` would have said for every past hour, and the hour one week before.

    Covers the hours that have a value and had one seven days earlier. Only readings
    with an occupancy from 0 to 100 count.
    """
    hourly = hourly_zone_occupancy(readings.where(F.col("occupancy_rate").between(0, 100)))
    return with_forecast(hourly).where("week_before is not null").select(
        "zone", "hour_start", F.col("occupancy").alias("actual"), "week_before", "forecast"
    )
