"""Silver from the bronze files alone: first load, later runs, and files that land as a stream."""

import datetime as dt
import math
import os

from hygrolake.operators import lake
from hygrolake.plans.lake_jobs import load_lake
from hygrolake.sources import bronze
from hygrolake.streaming import silver as stream_silver
from hygrolake.streaming.sources import run_available
from tests.rows import readings, ts

INF, NAN = math.inf, math.nan
FIRST = [
    ("a", ts("2024-01-01T00:00:00.000001"), 0.1, 32.18, 50.0, ts("2024-01-02")),
    ("a", ts("2024-01-01T00:00:00.000001"), 0.2, None, 50.0, ts("2024-01-01")),  # stored earlier, so it stays
    ("a", ts("2024-01-31T23:59:59"), 1.0, 2.0, 3.0, ts("2024-02-01")),
    ("a", ts("2024-01-31T23:59:59"), None, 9.0, 9.0, ts("2024-02-01")),  # equal arrival: null before 1.0
    (' b"\n,c ', ts("2024-02-01"), NAN, INF, -INF, ts("2024-02-01")),
    ("", ts("2024-02-01"), 1e-300, 1 / 3, None, ts("2024-02-01")),
    ("old", ts("1969-12-31"), 1.0, 1.0, 1.0, ts("2024-02-01")),  # before all that is exported
    ("none", None, 1.0, 1.0, 1.0, ts("2024-02-01")),
]
SILVER = [
    ("2024", "01", "a", ts("2024-01-01T00:00:00.000001"), 0.2, None, 50.0),
    ("2024", "01", "a", ts("2024-01-31T23:59:59"), None, 9.0, 9.0),
    ("2024", "02", ' b"\n,c ', ts("2024-02-01"), NAN, INF, -INF),
    ("2024", "02", "", ts("2024-02-01"), 1e-300, 1 / 3, None),
]


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def stored_files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_first_load_and_later_runs(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    assert rows_of(load_lake(spark, readings(spark, FIRST), root, dt.datetime(2024, 2, 2))) == sorted(map(repr, SILVER))
    before = stored_files(root)
    assert rows_of(load_lake(spark, readings(spark, FIRST), root, dt.datetime(2024, 2, 3))) == sorted(map(repr, SILVER))
    assert stored_files(root) == before

    later = ("a", ts("2024-02-05"), 5.0, 41.0, 60.0)
    assert rows_of(load_lake(spark, readings(spark, [*FIRST, later]), root, dt.datetime(2024, 2, 6))) == sorted(
        map(repr, [*SILVER, ("2024", "02", *later)])
    )


def test_nothing_to_load(spark, scratch_dir):
    assert load_lake(spark, readings(spark, FIRST[-2:]), f"{scratch_dir}/lake").count() == 0
    assert not stored_files(f"{scratch_dir}/lake")


def test_files_land_in_any_order_with_a_restart(spark, scratch_dir):
    """The earliest run's line stays, though its file lands last and in a later start of the stream."""
    landing, silver, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "silver", "checkpoint"))
    time = ts("2024-01-01")
    for run, values in (("2", [20.0, 21.0]), ("3", [30.0]), ("1", [10.0, 11.0])):
        rows = [("a", time, value, None, None, time + dt.timedelta(hours=i)) for i, value in enumerate(values)]
        rows.append((f"only-{run}", time, 1.0, None, None, time))
        bronze.write_bronze(lake.assign_partitions(readings(spark, rows), "received_at"), landing, run)
        if run != "2":
            stream = bronze.stream_bronze_lines(spark, landing, 1)
            run_available(stream_silver.stream_bronze_to_silver(spark, stream, silver, checkpoint))
    found = stream_silver.read_merged_silver(spark, silver).select("sensor_id", "temperature_c")
    assert rows_of(found) == sorted(map(repr, [("a", 10.0), ("only-1", 1.0), ("only-2", 1.0), ("only-3", 1.0)]))
