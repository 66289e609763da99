"""Calendar and clock expressions; the session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(ts)


def day_label(ts: Column) -> Column:
    """UTC calendar day as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def clock_label(ts: Column) -> Column:
    """UTC time of day as ``HH:mm:ss``."""
    return F.date_format(ts, "HH:mm:ss")


def hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def iso_instant(text: Column) -> Column:
    """ISO-8601 date and time with ``Z`` or a numeric offset to an instant; NULL for any other text.

    A plain cast would also read a bare year, or a time of day as of today.
    """
    whole = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$")
    return F.when(whole, text.try_cast("timestamp"))
