"""Column helpers shared by the operators. All are built-in Spark expressions."""

from parityflow.functions.time import (
    epoch_seconds,
    iso_instant,
    iso_micros_z,
    iso_seconds_z,
    seconds_between,
    utc_ts,
    whole_seconds_between,
)
from parityflow.functions.text import (
    blank_to_null,
    fingerprint,
    normalized_id,
    render_text,
)

__all__ = [
    "blank_to_null",
    "epoch_seconds",
    "fingerprint",
    "iso_instant",
    "iso_micros_z",
    "iso_seconds_z",
    "normalized_id",
    "render_text",
    "seconds_between",
    "utc_ts",
    "whole_seconds_between",
]
