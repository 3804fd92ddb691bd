"""Time helpers. The stores keep times as ISO-8601 UTC text in several forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 text ('...SSZ', '...SS.ffffffZ', '...SS+00:00') to a TIMESTAMP.

    Text order is not time order across these forms, so versions are always
    compared as instants. '' and unparseable text give NULL.
    """
    return F.try_to_timestamp(_c(c))


def utc_ts(text: str) -> Column:
    """A literal instant given as ISO-8601 text."""
    return F.to_timestamp(F.lit(text))


def iso_seconds_z(ts: Column | str) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SSZ' (UTC, truncated to the second)."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_micros_z(ts: Column | str) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SS.ffffffZ' (UTC)."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_c(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, keeping microseconds, as DOUBLE."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds, truncated toward zero, as BIGINT."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return (diff / F.lit(1_000_000)).cast("bigint")
