"""Re-send de-duplication keeps a copy only after an hour of silence for its bytes."""

import datetime as dt

from pyspark.sql import functions as F

from roadlake.operators import readings as R
from roadlake.streaming import aggregations as G


def test_chain_of_copies(spark, scratch):
    # Made-up payload repeated at 0, 50, 100 and 220 minutes, plus a distinct one.
    base = dt.datetime(2026, 3, 2, 8, 0)
    payload = b'{"sensor_id":"s1","zone":"Z","event_time":"2026-03-02T08:00:00"}'
    other = b'{"sensor_id":"s2","zone":"Z","event_time":"2026-03-02T08:00:00"}'
    rows = [(0, i, base + dt.timedelta(minutes=m), payload) for i, m in enumerate((0, 50, 100, 220))]
    rows.append((1, 0, base, other))
    schema = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, value binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/topic")
    query = (
        G.deduplicate_resends(R.accepted_readings(R.decode_messages(stream)))
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    kept = sorted((r.kafka_partition, r.kafka_offset) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert kept == [(0, 0), (0, 3), (1, 0)]
