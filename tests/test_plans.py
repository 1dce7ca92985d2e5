"""Physical plans: filters and columns reach the scan, aggregations stay in the JVM."""

from roadlake.plans import reports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_have_no_python_udf(spark):
    folder = data_dir("sf0.001")
    for query in (reports.zone_kpis_from_raw, reports.zone_daily_kpis, reports.ingest_quality_report, reports.traffic_rollup):
        plan = _plan(query(spark, folder))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.topic_throughput(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,broker_ts:timestamp,value:binary>" in plan
    plan = _plan(reports.road_zone_placements(spark, data_dir("sf0.001")))
    assert "installed_at" in plan and "lanes" not in plan


def test_flagship_takes_only_its_two_fields_out_of_the_json(spark):
    plan = _plan(reports.zone_kpis_from_raw(spark, data_dir("sf0.001")))
    assert "$.vehicle_count" in plan and "$.occupancy_rate" in plan
    assert "$.average_speed" not in plan and "$.event_time" not in plan
    assert plan.count(".parseJson(") == 1
