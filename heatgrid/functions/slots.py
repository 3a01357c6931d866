"""Quarter-hour slot arithmetic and local-time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 15 * 60
# Offset of the local time used in file names and labels.
LOCAL_OFFSET = "+03:00"
LOCAL_SECONDS = 3 * 3600


def floor_quarter(ts: Column) -> Column:
    """Start of the quarter hour holding an instant."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SLOT_SECONDS)))


def slot_for_run(run_ts: Column, lag_minutes: int = 7) -> Column:
    """Latest complete slot at a run time: floor15(t - lag) minus one slot."""
    secs = F.unix_seconds(run_ts) - lag_minutes * 60
    start = secs - F.pmod(secs, F.lit(SLOT_SECONDS)) - SLOT_SECONDS
    return F.timestamp_seconds(start)


def local_format(ts: Column, fmt: str, offset: str = LOCAL_OFFSET) -> Column:
    """Format an instant as wall time at a fixed UTC offset, whatever the session zone."""
    shifted = F.to_utc_timestamp(F.from_utc_timestamp(ts, offset), F.current_timezone())
    return F.date_format(shifted, fmt)


def local_day(ts: Column) -> Column:
    """Date of an instant in local time."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(ts) + LOCAL_SECONDS) / 86_400).cast("int"))


def slot_label(ts: Column) -> Column:
    """Slot label yyyyMMdd.HHmm in local time."""
    return local_format(ts, "yyyyMMdd.HHmm")
