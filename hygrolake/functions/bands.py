"""Dashboard colour bands: a value gets the label of the highest step it reaches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour steps of the dashboard tiles: (lowest label, [(threshold, label), ...]).
TEMPERATURE_F_STEPS = ("blue", [(50, "green"), (85, "orange"), (95, "red")])
HUMIDITY_STEPS = ("green", [(50, "yellow"), (65, "orange"), (75, "red")])
FRESHNESS_STEPS = ("green", [(120, "red")])


def band(c, steps) -> Column:
    """Label of the highest step ``c`` reaches (``>=``); null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    base, thresholds = steps
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for threshold, label in sorted(thresholds, key=lambda t: t[0], reverse=True):
        expr = expr.when(x >= F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(base))
