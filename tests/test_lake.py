"""Bronze export, bronze files, silver rebuilds and cursors, on small made-up rows and lines."""

import datetime as dt
import glob
import gzip
import os
import re

from pyspark.sql import functions as F

from hygrolake.operators import lake
from hygrolake.plans import lake_jobs
from hygrolake.session import reliable_checkpoint
from hygrolake.sources import bronze, silver, state
from hygrolake.sources.tables import BRONZE_LINES_SCHEMA, BRONZE_OBJECTS_SCHEMA, JOB_STATE_SCHEMA
from tests.rows import readings, ts


def _state(spark, rows):
    return spark.createDataFrame(rows, JOB_STATE_SCHEMA)


def test_export_is_strictly_after_the_cursor_and_rerun_writes_nothing(spark, scratch_dir):
    cursor = "2024-03-01T00:00:00"
    raw = readings(
        spark,
        [
            ("s", ts("2024-02-29 23:59:59"), 20.0, 68.0, 50.0),
            ("s", ts("2024-03-01 00:00:00"), 20.0, 68.0, 50.0),
            ("s", ts("2024-03-01 00:00:00.000001"), 20.0, 68.0, 50.0),
            ("s", None, 20.0, 68.0, 50.0),
        ],
    )
    root, state_path = f"{scratch_dir}/raw", f"{scratch_dir}/state"
    first = _state(spark, [("export_readings", cursor, ts("2024-03-01 00:05:00"))])
    out = lake_jobs.export_incremental(spark, raw, first, root, state_path, now=ts("2024-03-02 00:00:00")).collect()
    assert [r.timestamp for r in out] == [ts("2024-03-01 00:00:00.000001")]
    saved = state.load_state(spark, state_path)
    assert state.read_cursor(saved, "export_readings")[0] == "2024-03-01T00:00:00.000001"
    files = glob.glob(f"{scratch_dir}/raw/year=2024/month=03/run=20240302_000000/*.csv.gz")
    assert files
    with gzip.open(files[0], "rt") as fh:
        assert fh.readline().strip() == "sensor_id,timestamp,temperature_c,temperature_f,humidity_percent"
    again = lake_jobs.export_incremental(spark, raw, saved, root, state_path, now=ts("2024-03-03 00:00:00"))
    assert again.count() == 0
    assert not os.path.exists(f"{scratch_dir}/raw/year=2024/month=03/run=20240303_000000")
    assert state.read_cursor(state.load_state(spark, state_path), "export_readings")[0] == "2024-03-01T00:00:00.000001"


def test_first_export_starts_at_the_epoch(spark, scratch_dir):
    raw = readings(spark, [("s", ts("1970-01-01 00:00:00"), 1.0, 2.0, 3.0), ("s", ts("2000-01-01 00:00:00"), 1.0, 2.0, 3.0)])
    empty = _state(spark, [])
    out = lake_jobs.export_incremental(spark, raw, empty, f"{scratch_dir}/raw", f"{scratch_dir}/state").collect()
    assert [(r.year, r.month) for r in out] == [("2000", "01")]


def test_bronze_round_trip_keeps_every_double(spark, scratch_dir):
    values = [1e-7, 123456789.123, 0.1 + 0.2, float("nan"), None, -0.0, 59.99600000000001]
    rows = [("s", ts("2024-01-31 23:59:59.999999") + dt.timedelta(microseconds=i), v, v, v) for i, v in enumerate(values)]
    df = lake.assign_partitions(readings(spark, rows))
    bronze.write_bronze(df, f"{scratch_dir}/raw", "20250401_000000", max_records=3)
    back = bronze.read_bronze_files(spark, f"{scratch_dir}/raw")
    got = sorted((r.timestamp, repr(r.temperature_c), r.year, r.month) for r in back.collect())
    want = sorted((r.timestamp, repr(r.temperature_c), r.year, r.month) for r in df.collect())
    assert got == want
    keys = {r.key for r in bronze.list_objects(spark, f"{scratch_dir}/raw").collect()}
    assert any(k.startswith("year=2024/month=01/run=20250401_000000/") and k.endswith(".csv.gz") for k in keys)


def _lines(spark, rows):
    return spark.createDataFrame(rows, BRONZE_LINES_SCHEMA)


def _listing(spark, keys):
    return spark.createDataFrame([(k, 100, ts("2024-01-01 00:00:00")) for k in keys], BRONZE_OBJECTS_SCHEMA)


def test_timestamp_text_rules(spark):
    texts = {
        "2024-03-01T07:30:00-05:00": ts("2024-03-01 12:30:00"),
        "2024-03-01T12:30:00Z": ts("2024-03-01 12:30:00"),
        "2024-03-01 12:30:00": ts("2024-03-01 12:30:00"),
        "2024-03-01T12:30:00.5+00:00": ts("2024-03-01 12:30:00.5"),
        "2024-01-31T23:30:00-05:00": ts("2024-02-01 04:30:00"),
        "2024-02-30T10:00:00": None,
        "2024-03-01T25:61:00+00:00": None,
        "2024-03-01T12:30:60": None,
        "1709294400": None,
        "nan": None,
        "": None,
        "2024/03/01 12:00": None,
        "T12:00:00": None,
    }
    rows = [(f"k/year=2024/month=03/f.csv.gz", i, "s", t, "1", "2", "3") for i, t in enumerate(texts)]
    got = {r.line_no: r.timestamp_utc for r in lake.normalize_timestamps(_lines(spark, rows)).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_silver_rebuild_discovery_and_dedup(spark, scratch_dir):
    jan_a = "raw/readings/year=2024/month=01/readings_20240131_000000_gw.csv.gz"
    jan_b = "raw/readings/year=2024/month=01/readings_20240201_000000_gw.csv.gz"
    feb = "raw/readings/year=2024/month=02/readings_20240301_000000_gw.csv.gz"
    late_jan = "raw/readings/year=2024/month=01/readings_20240115_000000_gw.csv.gz"
    lines = _lines(
        spark,
        [
            (jan_a, 1, "s", "2024-01-20T10:00:00", "20.0", "68.0", "40"),
            (jan_b, 1, "s", "2024-01-20T10:00:00", "21.0", "69.8", "70"),  # a correction: loses
            (jan_b, 2, "s", "2024-01-31T23:30:00-05:00", "nan", "", "50"),  # February in UTC, January folder
            (jan_b, 3, "s", "not a time", "1", "2", "3"),  # quarantined
            (feb, 1, "s", "2024-02-10T00:00:00Z", "1", "2", "3"),
            (late_jan, 1, "s", "2024-01-05T00:00:00", "5", "41", "30"),
        ],
    )
    listing = _listing(spark, [jan_a, jan_b, feb, late_jan, feb + ".tmp", "raw/readings/year=2024/month=02/_SUCCESS_x"])
    start = _state(spark, [("silver_readings", jan_b, ts("2024-02-02 00:00:00"))])
    root, state_path = f"{scratch_dir}/silver", f"{scratch_dir}/state"
    out = lake_jobs.refresh_silver(spark, listing, lines, start, root, state_path, f"{scratch_dir}/q").collect()
    assert {(r.year, r.month) for r in out} == {("2024", "02")}
    assert state.read_cursor(state.load_state(spark, state_path), "silver_readings")[0] == feb
    # The late January file sorts before the cursor: not discovered until January is rebuilt.
    months = spark.createDataFrame([("2024", "01")], "year string, month string")
    jan = lake_jobs.rebuild_months(spark, lines, months, root, f"{scratch_dir}/q")
    got = {(r.timestamp, r.humidity_percent) for r in jan.collect()}
    assert got == {(ts("2024-01-20 10:00:00"), 40.0), (ts("2024-02-01 04:30:00"), 50.0), (ts("2024-01-05 00:00:00"), 30.0)}
    assert silver.read_silver(spark, root).where(F.col("month") == "02").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/q").count() == 1


def test_refresh_without_new_files_writes_nothing(spark, scratch_dir):
    key = "raw/readings/year=2024/month=01/readings_20240131_000000_gw.csv.gz"
    lines = _lines(spark, [(key, 1, "s", "2024-01-20T10:00:00", "20.0", "68.0", "40")])
    start = _state(spark, [("silver_readings", key, ts("2024-02-02 00:00:00"))])
    out = lake_jobs.refresh_silver(spark, _listing(spark, [key]), lines, start, f"{scratch_dir}/silver", f"{scratch_dir}/state")
    assert out.count() == 0
    assert not os.path.exists(f"{scratch_dir}/silver") and not os.path.exists(f"{scratch_dir}/state")


def test_parse_errors_name_the_first_bad_field(spark):
    key = "raw/readings/year=2024/month=01/f.csv.gz"
    lines = _lines(
        spark,
        [
            (key, 1, "s", "2024-01-01T00:00:00", "1.5e3", "NaN", ""),
            (key, 2, "s", "2024-01-01T00:00:00", "abc", "x", "1"),
            (key, 3, "s", "bad", "abc", "1", "1"),
            (key, 4, "s", "2024-01-01T00:00:00", "1", "2", "--3"),
            ("raw/readings/year=2024/month=01/f.csv", 1, "s", "bad", "1", "1", "1"),
        ],
    )
    got = sorted(tuple(r) for r in lake.bronze_parse_errors(lines).collect())
    assert got == [(key, 2, "temperature_c", "abc"), (key, 3, "timestamp", "bad"), (key, 4, "humidity_percent", "--3")]


def test_bronze_reader_takes_flat_month_folders(spark, scratch_dir):
    import gzip as gz

    folder = f"{scratch_dir}/raw/readings/year=2024/month=02"
    os.makedirs(folder)
    with gz.open(f"{folder}/readings_20240301_000000.csv.gz", "wt") as fh:
        fh.write("sensor_id,timestamp,temperature_c,temperature_f,humidity_percent\n")
        fh.write("s,2024-02-10T00:00:00.000000,1.5,34.7,nan\n")
        fh.write("s,2024-02-11T00:00:00.000000,,,\n")
    rows = sorted(tuple(r) for r in bronze.read_bronze_files(spark, f"{scratch_dir}/raw").collect())
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in rows] == [
        ("s", ts("2024-02-10 00:00:00"), 1.5, "2024", "02"),
        ("s", ts("2024-02-11 00:00:00"), None, "2024", "02"),
    ]
    assert rows[0][4] != rows[0][4] and rows[1][4] is None


def test_bronze_files_give_back_every_text_and_number(spark, scratch_dir):
    # Sensor ids made up to be hard to write as CSV.
    ids = ["s", " s ", "", None, 'a"b', '"', "a,b", "line\nbreak", "back\\slash\\", "nan", "#1"]
    numbers = [1.5, None, float("inf"), float("-inf"), 1e25, -0.1]
    rows = [(name, ts(f"2024-01-01 00:{i:02d}:00"), numbers[i % 6], 2.0, numbers[-1 - i % 6]) for i, name in enumerate(ids)]
    bronze.write_bronze(lake.assign_partitions(readings(spark, rows)), f"{scratch_dir}/raw", "20240102_000000")
    back = bronze.read_bronze_files(spark, f"{scratch_dir}/raw").orderBy("timestamp").collect()
    assert [tuple(r)[:5] for r in back] == rows


def test_no_task_gets_all_lines_of_a_month(spark):
    """Lines are not shuffled by month, and are dealt out before the first sort."""
    key = "raw/year=2024/month=05/a.csv.gz"
    lines = spark.createDataFrame([(key, i, "s", "2024-05-01T00:00:00", "1", "1", "1") for i in range(10)], BRONZE_LINES_SCHEMA)
    months = reliable_checkpoint(spark.createDataFrame([("2024", "05")], "year string, month string"))
    kept = lake.dedup_readings(lake.parsed_lines(lake.read_bronze_months(lines, months)))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    keys = [re.findall(r"(\w+)#", text) for text in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]
    assert ["file_key", "line_no"] in keys and ["year", "month"] not in keys
    assert [r.line_no for r in kept.collect()] == [0]
