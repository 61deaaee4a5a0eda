"""hygrolake: Spark jobs for environmental sensor time series.

Temperature and humidity readings from a fleet of sensors flow through an
incremental bronze (gzipped CSV) and silver (deduplicated Parquet) lake, a
cleaned staging view, five summary marts, data-quality checks, dashboard
panel queries and a humidity alert with a cooldown.  Every operator is a
DataFrame -> DataFrame function keyed by ``sensor_id``; jobs in
:mod:`hygrolake.plans` compose them and handle files and cursors, and
:mod:`hygrolake.streaming` runs the live parts as Structured Streaming
queries.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
