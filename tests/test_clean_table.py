"""The clean readings table after each batch equals one built from all lines so far."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlake.operators import clean_table, readings
from roadlake.plans import inputs
from roadlake.sources import files
from tests.conftest import data_dir


def rows_by_key(frame):
    return {(r.sensor_id, r.event_ts): tuple(r[c] for c in readings.READING_COLUMNS) for r in frame.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_equal_a_rebuild(spark, scratch, scale):
    lines = inputs.raw_lines(spark, data_dir(scale)).withColumn("part", F.pmod(F.xxhash64("date", "zone", "file_name"), F.lit(3)))
    before = {}
    for batch in (1, 2, 3):
        changes = clean_table.apply_batch(spark, scratch, batch, lines.where(F.col("part") == batch - 1).drop("part"))
        unique, _ = readings.clean_readings(lines.where(F.col("part") < batch).drop("part"))
        after = rows_by_key(unique)
        assert rows_by_key(clean_table.read_table(spark, scratch)) == after
        expected = {k: ("update" if k in before else "insert", v) for k, v in after.items() if before.get(k) != v}
        found = changes.collect()
        assert len(found) == len(expected)
        assert {k: (r.change, v) for r in found for k, v in rows_by_key_of(r)} == expected
        before = after
    again = clean_table.apply_batch(spark, scratch, 3, lines.drop("part"))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    assert rows_by_key(clean_table.read_table(spark, scratch)) == after


def rows_by_key_of(row):
    return [((row.sensor_id, row.event_ts), tuple(row[c] for c in readings.READING_COLUMNS))]


def test_a_new_spelling_updates_earlier_days_and_others_stay(spark, scratch):
    def line(day, zone, sensor):  # made up for the test
        text = f'{{"sensor_id": "{sensor}", "road_id": "R", "event_time": "2026-03-0{day}T08:00:00"}}'
        return f"2026-03-0{day}", zone, f"{day}{zone}{sensor}", text

    def apply(batch, rows):
        frame = spark.createDataFrame(rows, "date string, zone string, file_name string, line string")
        changes = clean_table.apply_batch(spark, scratch, batch, frame.withColumn("date", F.col("date").cast("date")))
        return sorted((r.change, r.sensor_id, r.zone) for r in changes.collect())

    assert apply(1, [line(1, "port", "a"), line(2, "Nord", "b"), ("2026-03-02", "Nord", "x", "junk")]) == [
        ("insert", "a", "port"), ("insert", "b", "Nord")
    ]
    assert apply(2, [line(3, "Port", "c"), line(3, "Port", "d")]) == [
        ("insert", "c", "Port"), ("insert", "d", "Port"), ("update", "a", "Port")
    ]
    assert [name for name in files.list_names(spark, f"{scratch}/rows/version=2") if name.startswith("day")] == ["day=2026-03-03"]
    assert apply(3, []) == []
    assert spark.read.parquet(f"{scratch}/refused/v=1").first().reason == "not_json"
