"""Event time, 5-second panes, time buckets and local days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Shanghai"
PANE_SECONDS = 5

# Unit names of time_bucket and their widths in seconds.
BUCKET_SECONDS = {"5s": 5, "10s": 10, "minute": 60, "hour": 3600}

# Largest epoch second that a timestamp of 64-bit microseconds can hold, less one.
_MAX_EPOCH_SECONDS = 9_223_372_036_853
_REQUEST_TIME = r"^\[?0*([0-9]{1,13}(\.[0-9]+)?)\]?\z"


def request_time_number(request_time: Column) -> Column:
    """The ``seconds[.fraction]`` text inside a bracketed request time, or null."""
    return F.when(request_time.rlike(_REQUEST_TIME), F.regexp_extract(request_time, _REQUEST_TIME, 1))


def number_millis(number: Column) -> Column:
    """Epoch milliseconds of a ``seconds[.fraction]`` text; extra digits are truncated."""
    secs = F.substring_index(number, ".", 1).cast("bigint")
    frac = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise(F.lit(""))
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0").cast("bigint")
    return F.when(secs <= _MAX_EPOCH_SECONDS, secs * 1000 + millis)


def request_time_millis(request_time: Column) -> Column:
    """Epoch milliseconds of a bracketed ``[seconds.fraction]`` text, else null.

    The fraction is optional; digits beyond the millisecond are truncated.
    """
    return number_millis(request_time_number(request_time))


def event_time(request_time: Column, arrived_at: Column) -> Column:
    """The collector's request time, or the arrival time when it does not parse."""
    return F.coalesce(F.timestamp_millis(request_time_millis(request_time)), arrived_at)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("bigint")


def time_bucket_start(ts: Column, seconds: int) -> Column:
    """Start (epoch seconds) of the ``seconds``-wide bucket holding ``ts``."""
    s = epoch_seconds(ts)
    return s - F.pmod(s, F.lit(seconds))


def time_bucket(ts: Column, unit: str) -> Column:
    """Bucket start for a named unit: ``5s``, ``10s``, ``minute`` or ``hour``."""
    if unit not in BUCKET_SECONDS:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {sorted(BUCKET_SECONDS)}")
    return time_bucket_start(ts, BUCKET_SECONDS[unit])


def window_end(ts: Column, seconds: int = PANE_SECONDS) -> Column:
    """End (epoch seconds) of the half-open ``seconds`` window holding ``ts``."""
    return time_bucket_start(ts, seconds) + seconds


def local_day_start(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of the midnight in ``tz`` that starts the local day of ``ts``.

    Works on instants only, so the session time zone does not matter.
    """
    wall = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    midnight = wall - F.pmod(wall, F.lit(86400))
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(midnight), tz))


def within_lookback(t: Column, as_of: Column | int, seconds: int = 3600) -> Column:
    """True for instants strictly newer than ``seconds`` before ``as_of``."""
    return t > (F.lit(as_of) if isinstance(as_of, int) else as_of) - seconds
