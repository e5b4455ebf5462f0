"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down (floor division)."""
    return F.unix_millis(as_col(ts))


def latency_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, each time floored to the ms.

    Null when either side is null; negative values are kept.
    """
    return epoch_millis(later) - epoch_millis(earlier)


EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant as a TIMESTAMP_NTZ.

    Built from epoch arithmetic (epoch plus a day-time interval), so it does
    not depend on the session or on the zone a SQL function was created in.
    """
    micros = F.unix_micros(as_col(ts))
    secs = micros.cast("decimal(20,0)") / F.lit(1_000_000)
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session zone is."""
    return F.to_date(utc_wall_clock(ts))


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text (fraction dropped, i.e. floored)."""
    return F.date_format(utc_wall_clock(ts), fmt)
