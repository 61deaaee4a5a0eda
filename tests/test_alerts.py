"""The alert rules: trailing means, breaches, the cooldown and messages.

Inputs are made-up readings for one or two sensors.
"""

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hygrolake.functions.clock import MICROS_PER_HOUR
from hygrolake.operators import alerts
from tests.alert_rules import cooldown_brute_force
from tests.rows import readings, ts

T0 = ts("2024-05-01 00:00:00")


def _at(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


def fixture_rows():
    return [
        ("s", _at(0), 20.0, 68.0, 50.0),
        ("s", _at(1), 20.0, 68.0, 60.0),
        ("s", _at(12), 20.0, 68.0, 52.0),
        ("s", _at(24), 20.0, 68.0, 90.0),
        ("s", _at(35, 59), 20.0, 68.0, 90.0),
        ("s", _at(36), 20.0, 68.0, 90.0),
    ]


def test_breaches_and_cooldown_timeline(spark):
    raw = readings(spark, fixture_rows())
    breaches = alerts.threshold_breaches(raw)
    got = {r.timestamp: round(r.avg_humidity, 6) for r in breaches.collect()}
    # 1:00 has mean 55 exactly (strict), 12:00 excludes the row exactly 12 h old.
    assert _at(1) not in got and got[_at(12)] == 56.0
    found = [r.alert_at for r in alerts.cooldown_alerts(breaches).orderBy("alert_at").collect()]
    assert found == [_at(12), _at(36)]


def test_breaches_do_not_depend_on_bucket_width(spark):
    rng = random.Random(7)
    rows = []
    t = T0
    for _ in range(800):
        t += dt.timedelta(minutes=rng.choice([1, 5, 30, 240]))
        h = rng.choice([40.0, 58.0, 70.0, float("nan"), None])
        rows.append((rng.choice(["a", "b"]), t, 20.0, 68.0, h))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    raw = readings(spark, rows)

    def run(**kw):
        return sorted((r.sensor_id, r.timestamp, r.avg_humidity) for r in alerts.threshold_breaches(raw, **kw).collect())

    wide = run(bucket_hours=24 * 3650, target_rows=None)
    assert len(wide) > 10
    # Exact sums: any bucketing, including crowded buckets split, gives identical results.
    assert run(bucket_hours=1) == wide
    assert run(bucket_hours=24 * 3650, target_rows=9) == wide


def test_instant_without_humidity_still_gets_a_mean(spark):
    raw = readings(spark, [("s", _at(0), 20.0, 68.0, 70.0), ("s", _at(24, 30), 20.0, 68.0, 80.0),
                           ("s", _at(25), 20.0, 68.0, None), ("s", _at(25), 20.0, 68.0, float("nan"))])
    got = {r.timestamp: r.avg_humidity for r in alerts.threshold_breaches(raw, bucket_hours=1).collect()}
    assert got == {_at(0): 70.0, _at(24, 30): 80.0, _at(25): 80.0}


def test_pointer_doubling_equals_sequential_scan(spark):
    rng = random.Random(11)
    rows = []
    for sensor in ("a", "b", "c"):
        t = T0
        for _ in range(300):
            t += dt.timedelta(minutes=rng.choice([5, 60, 300, 1500, 2000]))
            rows.append((sensor, t, rng.uniform(56, 90)))
    breaches = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz, avg_humidity double")
    scan = sorted(tuple(r) for r in alerts.cooldown_alerts(breaches).collect())
    doubling = sorted(tuple(r) for r in alerts.cooldown_alerts(breaches, max_group_rows=0).collect())
    assert scan == doubling
    split = sorted(tuple(r) for r in alerts.cooldown_alerts(breaches, max_group_rows=0, target_rows=3).collect())
    assert scan == split
    for sensor in ("a", "b", "c"):
        times = [r[1] for r in rows if r[0] == sensor]
        micros = [int((x - dt.datetime(1970, 1, 1)).total_seconds() * 1e6) for x in times]
        want = cooldown_brute_force(micros)
        got = [int((r[1] - dt.datetime(1970, 1, 1)).total_seconds() * 1e6) for r in scan if r[0] == sensor]
        assert got == want


def test_trailing_mean_window_is_open_at_the_start(spark):
    raw = readings(spark, [("s", _at(0), 20.0, 68.0, 10.0), ("s", _at(0, 1), 20.0, 68.0, float("nan")),
                           ("s", _at(11), 20.0, 68.0, 70.0), ("s", _at(13), 20.0, 68.0, 80.0)])
    row = alerts.trailing_mean(raw, _at(12)).first()
    assert (row.avg_humidity, row.n_values) == (75.0, 2)
    check = alerts.alert_check_now(raw, _at(12)).first()
    assert check.alert is True


def test_means_are_rounded_from_their_exact_value(spark):
    means = [62.65, 62.25, 62.75, 60.0, 59.95, 99.95, 99.96, 55.00000000000001, 0.0, 1234567.85, *(55 + i / 80 for i in range(400))]
    found = spark.createDataFrame([(m,) for m in means], "m double").select(alerts.one_decimal(F.col("m"))).collect()
    assert [r[0] for r in found] == [f"{m:.1f}" for m in means]


def test_episodes_end_by_value_and_by_silence(spark):
    """Also where a spell reaches over several time buckets, or a bucket is split."""
    rng = random.Random(3)
    rows, t = [], T0
    for _ in range(500):
        t += dt.timedelta(minutes=rng.choice([5, 60, 200, 719, 720, 1500]))
        rows.append((rng.choice("ab"), t, rng.choice([50.0, 55.0, 60.0, 70.0, 80.0])))
    means = spark.createDataFrame([(*row, row[2] > 55) for row in rows], "sensor_id string, timestamp timestamp_ntz, avg_humidity double, exceeds boolean")
    sent = alerts.cooldown_alerts(means.where("exceeds"))
    told = {(r.sensor_id, r.alert_at) for r in sent.collect()}
    wanted = []
    for sensor in "ab":
        own, spell = [row for row in rows if row[0] == sensor], []
        for (_, time, mean), (_, later, _) in zip(own, [*own[1:], (None, dt.datetime.max, None)]):
            if mean > 55:
                spell.append((time, mean))
            silent = later - time >= dt.timedelta(hours=12)
            following = next((m for _, at, m in own if at == later), None)
            if spell and mean > 55 and (silent or following <= 55):
                times = [at for at, _ in spell]
                alerted = sum((sensor, at) in told for at in times)
                wanted.append((sensor, times[0], times[-1], None if silent else later, max(m for _, m in spell), len(spell), alerted))
                spell = []
    for bucket_hours, target_rows in ((24 * 7, None), (5, None), (24 * 400, 7)):
        found = alerts.alert_episodes(means, sent, bucket_hours=bucket_hours, target_rows=target_rows)
        assert sorted(map(tuple, found.collect())) == wanted


def test_episodes_go_through_the_times_once(spark):
    """The times meet their bucket's edges and nothing else: spells and alerts are matched on one row per spell and bucket."""
    rows = [("a", T0 + dt.timedelta(hours=i), 60.0, True) for i in range(5)]
    means = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz, avg_humidity double, exceeds boolean")
    sent = means.select("sensor_id", F.col("timestamp").alias("alert_at"), "avg_humidity").limit(1)
    plan = alerts.alert_episodes(means, sent)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_breaches_of_any_humidity(spark):
    """Very large and infinite values count while they are in the window, and leave no trace in later ones."""
    rng = random.Random(5)
    inf = float("inf")
    values = [50.0, 54.9, 60.0, None, 1e9, -1e9, 1e25, -1e25, 3e40, 1e300, -1e300, inf, -inf]
    rows, t = [], T0
    for _ in range(600):
        t += dt.timedelta(minutes=rng.choice([30, 200, 700]))
        rows.append((rng.choice("ab"), t, 20.0, 68.0, rng.choice(values if rng.random() < 0.3 else values[:3])))
    wanted = {}
    for sensor, time, *_ in rows:
        window = [h for s, at, _, _, h in rows if s == sensor and time - dt.timedelta(hours=12) < at <= time and h is not None]
        if not window:
            continue
        mean = sum(window) / len(window) if inf in window or -inf in window else float(sum(map(Fraction, window)) / len(window))
        if mean > 55:
            wanted[sensor, time] = mean
    found = {(r.sensor_id, r.timestamp): r.avg_humidity for r in alerts.threshold_breaches(readings(spark, rows), target_rows=50).collect()}
    assert found == pytest.approx(wanted, rel=1e-12)
    assert any(mean == inf for mean in wanted.values()) and any(1e20 < mean < inf for mean in wanted.values())
    texts = alerts.alert_messages(alerts.cooldown_alerts(alerts.threshold_breaches(readings(spark, rows)))).collect()
    assert any("average: Infinity%" in r.body for r in texts)


def test_messages(spark):
    found = spark.createDataFrame([("s1", _at(12), 56.25)], "sensor_id string, alert_at timestamp_ntz, avg_humidity double")
    msg = alerts.alert_messages(found).first()
    assert msg.subject == "High humidity: s1"
    assert msg.body.split("\n") == [
        "Humidity has been elevated.",
        "12-hour rolling average: 56.2%",
        "Threshold: 55.0%",
        "Detected at: 2024-05-01T12:00:00.000000",
    ]


def test_cooldown_units():
    assert alerts.COOLDOWN_HOURS * MICROS_PER_HOUR == 24 * 3_600_000_000


def test_a_cooldown_must_last(spark):
    breaches = spark.createDataFrame([("s", ts("2024-01-01 00:00:00"), 60.0)], "sensor_id string, timestamp timestamp_ntz, avg_humidity double")
    with pytest.raises(ValueError):
        alerts.cooldown_alerts(breaches, cooldown_hours=0)
