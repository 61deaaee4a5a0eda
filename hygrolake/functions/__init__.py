"""Column expressions shared by the operators: exact decimal means, ISO-8601
parsing, number text parsing, colour bands and text formatting.  All are
built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen."""

from hygrolake.functions.bands import FRESHNESS_STEPS, HUMIDITY_STEPS, TEMPERATURE_F_STEPS, band
from hygrolake.functions.decimals import cents, mean_from_cents, mean_from_cents_double, to_dec2
from hygrolake.functions.text import (
    format_iso_micros,
    format_number,
    number_text_valid,
    parse_iso_utc,
    parse_number,
)

__all__ = [
    "FRESHNESS_STEPS",
    "HUMIDITY_STEPS",
    "TEMPERATURE_F_STEPS",
    "band",
    "cents",
    "mean_from_cents",
    "mean_from_cents_double",
    "to_dec2",
    "format_iso_micros",
    "format_number",
    "number_text_valid",
    "parse_iso_utc",
    "parse_number",
]
