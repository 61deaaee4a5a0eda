"""The nightly update and recovery from bronze, on made-up readings and bronze lines."""

import datetime as dt
import os

from hygrolake.plans import nightly
from hygrolake.sources import silver, tables
from tests.rows import readings, ts

AS_OF = ts("2024-02-03")
OLD_KEY = "raw/readings/year=2024/month=01/readings_20240101_000000_a.csv.gz"
LINES = [
    (OLD_KEY, 1, "a", "2024-01-01T12:00:00Z", "20.0", "68.0", "50.0"),
    (OLD_KEY, 2, "a", "no time", "20.0", "68.0", "50.0"),
    ("raw/readings/year=2024/month=02/x.csv.gz", 1, "a", "2024-01-01T12:00:00", "22.0", "71.6", "52.0"),  # another folder: counts again
]
NEW = [
    ("a", ts("2024-01-01T12:00:00"), 30.0, 86.0, 60.0, AS_OF),  # bronze has this time already, and the earlier file stays
    ("a", ts("2024-01-05T12:00:00"), 25.0, 77.0, 61.0, AS_OF),
    ("a", ts("2024-01-05T12:00:00"), 24.0, 75.2, 61.0, ts("2024-02-02")),  # received first
]


def bronze_tables(spark):
    lines = spark.createDataFrame(LINES, tables.BRONZE_LINES_SCHEMA)
    keys = sorted({line[0] for line in LINES})
    return spark.createDataFrame([(key, 1, AS_OF) for key in keys], "key string, size_bytes long, last_modified timestamp_ntz"), lines


def days(df):
    return sorted((str(r.day), r.reading_count, float(r.temp_c_avg)) for r in df.collect())


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_recovery_needs_bronze_alone(spark, scratch_dir):
    found = nightly.recover_from_bronze(spark, *bronze_tables(spark), scratch_dir, AS_OF)
    assert days(found) == [("2024-01-01", 2, 21.0)]
    assert spark.read.parquet(f"{scratch_dir}/{nightly.QUARANTINE}").count() == 1
    assert len(os.listdir(f"{scratch_dir}/{nightly.MARTS}")) == 5


def test_nights_in_a_row(spark, scratch_dir):
    no_state = spark.createDataFrame([], tables.JOB_STATE_SCHEMA)

    def night(rows, now):
        return nightly.nightly_update(spark, readings(spark, rows), *bronze_tables(spark), no_state, scratch_dir, AS_OF, now)

    first = [("2024-01-01", 2, 21.0), ("2024-01-05", 1, 24.0)]
    assert days(night(NEW, dt.datetime(2024, 2, 3))) == first
    tests = {r.test: r.status for r in spark.read.parquet(f"{scratch_dir}/{nightly.MARTS}/data_tests").collect()}
    assert len(tests) == 10

    stored = files(f"{scratch_dir}/raw") | files(f"{scratch_dir}/silver")
    assert days(night(NEW, dt.datetime(2024, 2, 4))) == first
    assert files(f"{scratch_dir}/raw") | files(f"{scratch_dir}/silver") == stored

    later = ("a", ts("2024-01-07T12:00:00"), 10.0, 50.0, 61.0)  # its month sorts before the newest key
    assert days(night([*NEW, later], dt.datetime(2024, 2, 5))) == [*first, ("2024-01-07", 1, 10.0)]
    assert silver.read_silver(spark, f"{scratch_dir}/{nightly.SILVER}").count() == 4
