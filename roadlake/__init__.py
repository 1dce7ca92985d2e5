"""roadlake: road-traffic sensor analytics on Apache Spark.

Sensor readings arrive as JSON messages on a topic, land in a raw lake of
JSON-lines files partitioned by date and zone, and are aggregated into
per-zone and per-road KPIs that dashboards read from Parquet stores and SQL
serving tables. Every stage is a DataFrame function, so the same code runs
in batch, on a stream, on a laptop or on a cluster.
"""

__version__ = "0.1.0"
