"""Plain-Python statements of the alert rules, used as brute-force versions in tests."""

from __future__ import annotations

import math

HOUR_US = 3_600_000_000


def stream_alerts_brute_force(rows, window_h=12, threshold=55.0, cooldown_h=24):
    """Alerts of the streaming rule with unbounded state.

    ``rows``: iterable of (sensor_id, t_us, received_us, humidity or None/NaN).
    Returns a set of (sensor_id, t_us) alerts and a dict of their means.
    """
    window, cooldown = window_h * HOUR_US, cooldown_h * HOUR_US
    ordered = sorted(
        (r for r in rows if r[1] is not None),
        key=lambda r: (r[2], r[1], -math.inf if r[3] is None or r[3] != r[3] else r[3]),
    )
    newest, buffers, alerts, means = {}, {}, {}, {}
    for sensor, t, _, h in ordered:
        if h is not None and h != h:
            h = None
        if sensor in newest and t <= newest[sensor] - window:
            continue
        buffers.setdefault(sensor, []).append((t, h))
        newest[sensor] = max(newest.get(sensor, t), t)
        vals = [v for (u, v) in buffers[sensor] if t - window < u <= t and v is not None]
        if vals and sum(vals) / len(vals) > threshold:
            if not any(a > t - cooldown for a in alerts.get(sensor, [])):
                alerts.setdefault(sensor, []).append(t)
                means[(sensor, t)] = sum(vals) / len(vals)
    return {(s, t) for s, ts in alerts.items() for t in ts}, means


def cooldown_brute_force(breach_times, cooldown_h=24):
    """Alert times among sorted breach times with the cooldown rule."""
    out, last = [], None
    for t in sorted(breach_times):
        if last is None or t - last >= cooldown_h * HOUR_US:
            out.append(t)
            last = t
    return out
