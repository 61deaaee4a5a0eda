"""Streams equal their batch counterparts across micro-batches, late rows and a restart.

Landing files are small made-up tables written one by one with increasing
modification times, the order in which the file source reads them.
"""

import datetime as dt
import os
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from hygrolake.operators import lake, staging, summaries
from hygrolake.sources.tables import BRONZE_LINES_SCHEMA, READINGS_SCHEMA, SENSOR_SAMPLES_SCHEMA
from hygrolake.streaming import alerts as stream_alert_jobs
from hygrolake.streaming import daily, ingest
from hygrolake.streaming import silver as stream_silver
from hygrolake.streaming.sources import parquet_stream, run_available
from tests.alert_rules import stream_alerts_brute_force
from tests.rows import readings

EPOCH = dt.datetime(1970, 1, 1)


def _arrow_type(field):
    return {
        "StringType()": pa.string(),
        "LongType()": pa.int64(),
        "IntegerType()": pa.int32(),
        "DoubleType()": pa.float64(),
        "TimestampNTZType()": pa.timestamp("us"),
    }[str(field.dataType)]


def land(folder, index, rows, schema):
    os.makedirs(folder, exist_ok=True)
    arrays = {f.name: pa.array([r[i] for r in rows], type=_arrow_type(f)) for i, f in enumerate(schema.fields)}
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(pa.table(arrays), path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def _micros(t):
    return int((t - EPOCH) / dt.timedelta(microseconds=1))


def _readings_rows(seed=3, n=600):
    rng = random.Random(seed)
    start = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(n):
        sensor = rng.choice(["a", "b", "c"])
        t = start + dt.timedelta(minutes=17 * i + rng.randint(0, 10))
        received = t + dt.timedelta(seconds=5)
        if rng.random() < 0.08:
            received += dt.timedelta(hours=rng.choice([3, 20, 200]))  # arrives late
        h = rng.choice([45.0, 57.5, 62.0, 80.0, float("nan"), None])
        rows.append((sensor, t, 20.0, 68.0, h, received))
        if rng.random() < 0.03:
            rows.append(rows[-1])
    rows.append(("a", None, 20.0, 68.0, 90.0, start))
    return sorted(rows, key=lambda r: (r[5], r[1] or EPOCH))


def _in_chunks(rows, k):
    size = (len(rows) + k - 1) // k
    return [rows[i : i + size] for i in range(0, len(rows), size)]


def test_alert_stream_matches_brute_force_across_restart(spark, scratch_dir):
    rows = _readings_rows()
    extremes = [1e25, float("inf"), -float("inf")]
    rows = [(*r[:4], extremes[i // 50 % 3], r[5]) if i % 50 == 49 else r for i, r in enumerate(rows)]
    chunks = _in_chunks(rows, 5)
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt"
    for i, chunk in enumerate(chunks[:3]):
        land(landing, i, chunk, READINGS_SCHEMA)
    run_available(stream_alert_jobs.stream_alerts(parquet_stream(spark, landing, READINGS_SCHEMA, "*.parquet", 1), out, ckpt))
    for i, chunk in enumerate(chunks[3:], start=3):
        land(landing, i, chunk, READINGS_SCHEMA)
    run_available(stream_alert_jobs.stream_alerts(parquet_stream(spark, landing, READINGS_SCHEMA, "*.parquet", 2), out, ckpt))
    got = {(r.sensor_id, _micros(r.alert_at)) for r in spark.read.parquet(out).collect()}
    ref_rows = [(s, None if t is None else _micros(t), _micros(rc), h) for s, t, _, _, h, rc in rows]
    want, _ = stream_alerts_brute_force(ref_rows)
    assert got == want and len(want) > 3


def test_daily_stream_equals_batch_with_late_rows(spark, scratch_dir):
    rows = _readings_rows(seed=5)
    rows = [r[:2] + (r[2] + (i % 7) * 0.5,) + r[3:] for i, r in enumerate(rows)]
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/daily", f"{scratch_dir}/ckpt"
    chunks = _in_chunks(rows, 4)
    for i, chunk in enumerate(chunks[:2]):
        land(landing, i, chunk, READINGS_SCHEMA)
    run_available(daily.maintain_daily_summary(spark, parquet_stream(spark, landing, READINGS_SCHEMA, "*.parquet", 1), table, ckpt))
    for i, chunk in enumerate(chunks[2:], start=2):
        land(landing, i, chunk, READINGS_SCHEMA)
    run_available(daily.maintain_daily_summary(spark, parquet_stream(spark, landing, READINGS_SCHEMA, "*.parquet", 1), table, ckpt))
    got = sorted(tuple(r) for r in daily.read_daily_summary(spark, table).collect())
    want = sorted(tuple(r) for r in summaries.daily_summary(staging.stg_readings(readings(spark, rows))).collect())
    assert got == want
    assert not os.path.exists(f"{ckpt}/state"), "the stored days are the only state"


def test_daily_stream_adds_each_batch_once(spark, scratch_dir):
    """A replayed micro-batch changes nothing, and a stream with a new checkpoint starts its days anew."""
    chunks = _in_chunks(_readings_rows(seed=8), 3)
    table = f"{scratch_dir}/daily"

    def add(chunk, stream_id, batch_id):
        daily.add_to_stored_days(summaries.daily_aggregates(staging.stg_readings(readings(spark, chunk))), table, stream_id, batch_id)

    for stream_id, batches in (("old", [0, 1]), ("new", [0, 1, 1, 2, 2])):
        for i in batches:
            add(chunks[i], stream_id, i)
    got = sorted(tuple(r) for r in daily.read_daily_summary(spark, table).collect())
    want = sorted(tuple(r) for r in summaries.daily_summary(staging.stg_readings(readings(spark, sum(chunks, [])))).collect())
    assert got == want


def test_ingest_stream_lands_each_sample_once(spark, scratch_dir):
    samples = []
    for i in range(50):
        failed = i % 9 == 0
        # Error texts are made up for the test.
        samples.append((1000 + i, "s", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), None if failed else 20.0 + i / 3,
                        None if failed else 50.0, "I2C read failed\nretrying" if failed else None))
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/readings", f"{scratch_dir}/ckpt"
    land(landing, 0, samples[:20], SENSOR_SAMPLES_SCHEMA)
    run_available(ingest.ingest_samples(parquet_stream(spark, landing, SENSOR_SAMPLES_SCHEMA), out, ckpt))
    land(landing, 1, samples[20:], SENSOR_SAMPLES_SCHEMA)
    run_available(ingest.ingest_samples(parquet_stream(spark, landing, SENSOR_SAMPLES_SCHEMA), out, ckpt))
    got = sorted((r.timestamp, r.temperature_f) for r in spark.read.parquet(out).collect())
    want = sorted((s[2], s[3] * 9 / 5 + 32) for s in samples if s[5] is None)
    assert got == want


def test_silver_stream_keeps_the_earliest_file_whatever_the_arrival_order(spark, scratch_dir):
    keys = [f"raw/readings/year=2024/month=0{m}/readings_2024{m:02d}{d:02d}_000000_gw.csv.gz" for m in (1, 2) for d in (3, 9, 20)]
    lines = []
    for k_i, key in enumerate(keys):
        for n in range(1, 6):
            t = f"2024-0{1 + k_i // 3}-0{n}T00:00:00" if n < 5 else "nonsense"
            lines.append((key, n, "s", t, str(k_i), "", f"{40 + k_i}"))
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt"
    for i, key in enumerate(reversed(keys)):
        land(landing, i, [ln for ln in lines if ln[0] == key], BRONZE_LINES_SCHEMA)
    query = stream_silver.stream_bronze_to_silver(
        spark, parquet_stream(spark, landing, BRONZE_LINES_SCHEMA, "*.parquet", 1), out, ckpt, f"{scratch_dir}/q"
    )
    run_available(query)
    got = sorted(tuple(r) for r in stream_silver.read_merged_silver(spark, out).collect())
    batch = lake.dedup_readings(lake.parsed_lines(lake.typed_lines(spark.createDataFrame(lines, BRONZE_LINES_SCHEMA))))
    want = sorted(tuple(r) for r in batch.select(*lake.SILVER_COLUMNS).collect())
    assert got == want and len(want) == 8
    assert spark.read.parquet(f"{scratch_dir}/q").count() == len(keys)


def test_silver_merge_keeps_no_copy_of_the_months_it_replaces(spark, scratch_dir):
    """A month is replaced from its own files; other months stay, and nothing is written beside silver."""
    key = "raw/readings/year=2024/month={}/readings_20240{}01_000000_gw.csv.gz"

    def line(month, run, day, value):
        return (key.format(month, run), 1, "s", f"2024-{month}-0{day}T00:00:00", value, "", "")

    spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    for batch in ([line("01", 5, 1, "5"), line("01", 5, 2, "5"), line("02", 5, 1, "5")], [line("01", 3, 1, "3"), line("01", 7, 2, "7")]):
        stream_silver.merge_into_silver(spark, spark.createDataFrame(batch, BRONZE_LINES_SCHEMA), f"{scratch_dir}/silver", None)
    got = stream_silver.read_merged_silver(spark, f"{scratch_dir}/silver").orderBy("timestamp").collect()
    assert [(r.month, r.timestamp.day, r.temperature_c) for r in got] == [("01", 1, 3.0), ("01", 2, 5.0), ("02", 1, 5.0)]
    assert not [files for _, _, files in os.walk(f"{scratch_dir}/checkpoints") if files]


def test_alert_buffer_is_cut_within_a_long_batch():
    """Dropping rows that no later one needs changes neither the alerts nor the state that is kept."""
    hour = 3_600_000_000
    rng = np.random.default_rng(5)
    times = np.arange(3000) * hour // 4 - rng.integers(0, 14, 3000) * hour * (rng.random(3000) < 0.2)
    rows = pd.DataFrame({"_r": np.arange(3000), "_t": times, "_h": 55 + 10 * np.sin(np.arange(3000) / 150) + rng.normal(0, 3, 3000)})

    def run(buffer_rows):
        kept = []
        state = SimpleNamespace(exists=False, update=kept.append)
        sent = pd.concat(stream_alert_jobs.alert_step(12 * hour, 55.0, 24 * hour, buffer_rows)(("s",), [rows], state))
        return sent.values.tolist(), kept

    assert run(8) == run(10_000)
    assert len(run(8)[0]) > 5
