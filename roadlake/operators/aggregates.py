"""Grouped KPIs over readings.

Every aggregate here is a single groupBy with algebraic functions (count,
sum, avg, min, max, struct min/max), so Spark combines partial results on
the map side before the shuffle: a zone or sensor holding a large share of
the rows is pre-aggregated in every task and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions import decode, rules, timefn


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def zone_aggregate(readings: DataFrame) -> DataFrame:
    """Per zone: mean vehicle count, mean occupancy, row count and status.

    This single pass yields both processed zone tables (traffic and
    congestion); the congestion rate is the mean occupancy itself.
    """
    return (
        readings.groupBy("zone")
        .agg(
            F.avg("vehicle_count").alias("avg_vehicle_count"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
            F.count(F.lit(1)).alias("measurements_count"),
        )
        .withColumn("status", rules.congestion_status(F.col("avg_occupancy_rate")))
    )


PLACE = ("zone", "road_id", "road_type")
MEASURES = ("vehicle_count", "occupancy_rate", "average_speed")


def place_sums(readings: DataFrame, *also: str) -> DataFrame:
    """Sums and counts per (zone, road_id, road_type) and ``also``, from which zone and road means follow.

    Vehicle counts add up as doubles, as in a mean: a sensor may send any whole number.
    """
    return readings.groupBy(*also, *PLACE).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(m).cast("double")).alias(m) for m in MEASURES],
        *[F.count(m).alias(f"{m}_n") for m in MEASURES],
    )


SUMS = ("rows", *MEASURES, *[f"{m}_n" for m in MEASURES])


def added_place_sums(sums: DataFrame) -> DataFrame:
    """Several results of :func:`place_sums` in one table, added up."""
    return sums.groupBy(*PLACE).agg(*[F.sum(n).alias(n) for n in SUMS])


def sums_up_to(sums: DataFrame, keys: tuple[str, ...], runs: int) -> DataFrame:
    """Per key and ``run`` from its first up to number ``runs``, the sums of that run and all before it.

    ``sums`` holds what each run added. Runs that added nothing to a key repeat what it had.
    """
    added = sums.groupBy(*keys, "run").agg(*[F.sum(n).alias(n) for n in SUMS])
    order = Window.partitionBy(*keys).orderBy("run")
    until = F.coalesce(F.lead("run").over(order) - 1, F.lit(runs))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select(*keys, "run", until.alias("until"), *[F.sum(n).over(so_far).alias(n) for n in SUMS])
    return totals.select(*keys, F.explode(F.sequence("run", "until")).alias("run"), *SUMS)


def _mean(measure: str) -> F.Column:
    return F.sum(measure) / F.nullif(F.sum(f"{measure}_n"), F.lit(0))


def zone_aggregate_of(sums: DataFrame, *also: str) -> DataFrame:
    """The result of :func:`zone_aggregate` from :func:`place_sums`, for each value of ``also``."""
    means = sums.groupBy("zone", *also).agg(
        _mean("vehicle_count").alias("avg_vehicle_count"),
        _mean("occupancy_rate").alias("avg_occupancy_rate"),
        F.sum("rows").alias("measurements_count"),
    )
    return means.withColumn("status", rules.congestion_status(F.col("avg_occupancy_rate")))


def speed_by_road_of(sums: DataFrame, *also: str) -> DataFrame:
    """The result of :func:`speed_by_road` from :func:`place_sums`, for each value of ``also``."""
    return sums.groupBy("road_id", "road_type", *also).agg(_mean("average_speed").alias("avg_speed"))


def speed_by_road(readings: DataFrame) -> DataFrame:
    """Mean speed per (road_id, road_type), not weighted by vehicle counts."""
    return readings.groupBy("road_id", "road_type").agg(F.avg("average_speed").alias("avg_speed"))


def zone_daily_kpis(readings: DataFrame) -> DataFrame:
    agg = readings.groupBy("zone", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
    )
    occ = F.col("avg_occupancy_rate")
    return agg.withColumn("status", rules.congestion_status(occ)).withColumn(
        "congestion_priority", rules.congestion_priority(rules.round2(occ))
    )


def zone_hourly_traffic(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.col("event_ts").isNotNull())
        .withColumn("hour_start", timefn.hour_start(F.col("event_ts")))
        .groupBy("zone", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("vehicle_count").alias("avg_vehicle_count"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
            F.avg("average_speed").alias("avg_speed"),
        )
    )


def road_hourly_speed(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.col("event_ts").isNotNull())
        .withColumn("hour_start", timefn.hour_start(F.col("event_ts")))
        .groupBy("road_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("average_speed").alias("speed_readings"),
            F.avg("average_speed").alias("avg_speed"),
            F.min("average_speed").alias("min_speed"),
            F.max("average_speed").alias("max_speed"),
        )
    )


def _day_kind(ts) -> F.Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def hourly_profile_by_zone(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.col("event_ts").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy(
            "zone",
            _day_kind(F.col("event_ts")).alias("day_kind"),
            F.hour("event_ts").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        )
    )


def peak_hour_by_zone(readings: DataFrame) -> DataFrame:
    """Hour of day with the highest mean occupancy per zone (earliest on a tie)."""
    hourly = (
        readings.filter(F.col("event_ts").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy("zone", F.hour("event_ts").alias("hour"))
        .agg(F.avg("occupancy_rate").alias("avg"), F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("avg"), (-F.col("hour")).alias("neg_hour"), F.col("n"))).alias("best")
    return hourly.groupBy("zone").agg(best).select(
        "zone",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.avg").alias("peak_avg_occupancy"),
        F.col("best.n").alias("readings"),
    )


def period_congestion_by_zone(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.col("event_ts").isNotNull())
        .groupBy("zone", rules.period_of_day(F.hour("event_ts")).alias("period_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        )
        .withColumn("status", rules.congestion_status(F.col("avg_occupancy_rate")))
    )


def event_status_share(readings: DataFrame) -> DataFrame:
    label = rules.event_status(F.col("occupancy_rate"))
    agg = (
        readings.filter(F.col("occupancy_rate").isNotNull())
        .withColumn("_label", label)
        .groupBy("zone", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _count_if(F.col("_label") == "Congestion").alias("_c"),
            _count_if(F.col("_label") == "Dense").alias("_d"),
            _count_if(F.col("_label") == "Fluide").alias("_f"),
        )
    )
    n = F.col("readings")
    return agg.select(
        "zone",
        "date",
        "readings",
        (F.col("_c") / n).alias("congestion_share"),
        (F.col("_d") / n).alias("dense_share"),
        (F.col("_f") / n).alias("fluide_share"),
    )


def speed_category_distribution(readings: DataFrame) -> DataFrame:
    counts = (
        readings.filter(F.col("average_speed").isNotNull())
        .groupBy("road_type", rules.speed_category(F.col("average_speed")).alias("speed_category"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    # At most four categories per road type: the window works on the small
    # grouped result, not on readings.
    per_type = Window.partitionBy("road_type")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(per_type))


def traffic_rollup(readings: DataFrame) -> DataFrame:
    """Totals per (zone, road_type), per zone and city-wide in one rollup."""
    agg = readings.rollup("zone", "road_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.avg("average_speed").alias("avg_speed"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("zone_road_type"))
        .when(F.col("_gid") == 1, F.lit("zone"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"), "zone", "road_type", "readings", "avg_occupancy_rate", "avg_speed"
    )


def road_period_speed_pivot(readings: DataFrame) -> DataFrame:
    """Per road: mean speed at peak, day and night side by side.

    A conditional aggregate per period instead of ``pivot``: one pass, and
    no extra job to discover the period values.
    """
    period = rules.period_of_day(F.hour("event_ts"))
    speed = F.col("average_speed")
    return (
        readings.filter(F.col("event_ts").isNotNull() & speed.isNotNull())
        .withColumn("_p", period)
        .groupBy("road_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.when(F.col("_p") == "peak", speed)).alias("peak_avg_speed"),
            F.avg(F.when(F.col("_p") == "day", speed)).alias("day_avg_speed"),
            F.avg(F.when(F.col("_p") == "night", speed)).alias("night_avg_speed"),
        )
    )


def top_congested_roads_daily(readings: DataFrame, top_n: int = 10) -> DataFrame:
    daily = (
        readings.filter(F.col("road_id").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy("date", "road_id")
        .agg(F.avg("occupancy_rate").alias("avg_occupancy_rate"), F.count(F.lit(1)).alias("readings"))
    )
    # The window runs over per-(date, road) aggregates: one row per road in a day.
    by_day = Window.partitionBy("date").orderBy(F.desc("avg_occupancy_rate"), F.asc("road_id"))
    return (
        daily.withColumn("rank", F.row_number().over(by_day))
        .filter(F.col("rank") <= top_n)
        .select("date", "rank", "road_id", "avg_occupancy_rate", "readings")
    )


def zone_congestion_rank_daily(readings: DataFrame) -> DataFrame:
    daily = (
        readings.filter(F.col("zone").isNotNull() & F.col("occupancy_rate").isNotNull())
        .groupBy("date", "zone")
        .agg(F.avg("occupancy_rate").alias("avg_occupancy_rate"))
    )
    by_day = Window.partitionBy("date").orderBy(F.desc("avg_occupancy_rate"))
    return daily.withColumn("dense_rank", F.dense_rank().over(by_day))


def over_limit_share_by_road(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    classes = road_classes.select(F.col("road_type").alias("_t"), "max_speed")
    joined = readings.filter(F.col("average_speed").isNotNull()).join(
        classes, F.col("road_type") == F.col("_t"), "inner"
    )
    return (
        joined.groupBy("road_id", "road_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _count_if(F.col("average_speed") > F.col("max_speed")).alias("over_limit"),
        )
        .withColumn("over_limit_share", F.col("over_limit") / F.col("readings"))
    )


def occupancy_bucket(occ) -> F.Column:
    """Ten-point bucket; exactly 100 joins bucket 90; out of range gives -1."""
    return (
        F.when((occ < 0) | (occ > 100), F.lit(-1))
        .when(occ == 100, F.lit(90))
        .otherwise((F.floor(occ / 10) * 10).cast("int"))
    )


def occupancy_histogram(readings: DataFrame) -> DataFrame:
    occ = F.col("occupancy_rate")
    return (
        readings.filter(occ.isNotNull())
        .groupBy("zone", occupancy_bucket(occ).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def occupancy_speed_correlation(readings: DataFrame) -> DataFrame:
    x, y = F.col("occupancy_rate"), F.col("average_speed")
    agg = (
        readings.filter(x.isNotNull() & y.isNotNull())
        .groupBy("road_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.corr(x, y).alias("_r"),
            (F.min(x) == F.max(x)).alias("_x_const"),
            (F.min(y) == F.max(y)).alias("_y_const"),
        )
    )
    undefined = (F.col("n") < 2) | F.col("_x_const") | F.col("_y_const")
    return agg.select("road_type", "n", F.when(~undefined, F.col("_r")).alias("correlation"))


def speed_band_compliance(band_checked: DataFrame) -> DataFrame:
    return (
        band_checked.filter(F.col("in_band").isNotNull())
        .groupBy(
            decode.zone_directory(F.col("zone")).alias("zone"),
            "road_type",
            F.to_date("event_ts").alias("date"),
        )
        .agg(F.count(F.lit(1)).alias("checked"), _count_if(F.col("in_band")).alias("in_band"))
        .withColumn("in_band_share", F.col("in_band") / F.col("checked"))
    )


def road_utilisation_hourly(with_class: DataFrame) -> DataFrame:
    vc, cap = F.col("vehicle_count"), F.col("capacity")
    return (
        with_class.filter(vc.isNotNull() & cap.isNotNull())
        .groupBy("road_id", timefn.hour_start(F.col("event_ts")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(vc).alias("avg_vehicle_count"),
            F.avg(vc / cap).alias("utilisation"),
        )
    )
