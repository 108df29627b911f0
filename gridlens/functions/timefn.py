"""Local calendar and block arithmetic as Spark column expressions.

All helpers expect the session time zone to be UTC (see
:func:`gridlens.session.ensure_utc`); they convert to and from the sites'
local zone explicitly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Amsterdam"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Block grids are anchored at local midnight of 1 January 2024 (winter time).
BLOCK_ORIGIN = datetime(2023, 12, 31, 23, 0, tzinfo=timezone.utc)
BLOCK_MINUTES = 10
# A day slice starts this long before local midnight and lasts 24 elapsed hours.
DAY_LEAD_MINUTES = 2


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Timestamp as microseconds since the epoch."""
    return F.unix_micros(col(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def epoch_micros(dt: datetime) -> int:
    """A Python datetime (naive = UTC) as epoch microseconds."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(dt: datetime) -> Column:
    """A timestamp literal for a Python datetime (naive = UTC)."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def local_date(ts: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in the local zone."""
    return F.to_date(F.from_utc_timestamp(col(ts), tz))


def local_midnight(day: str | Column, tz: str = LOCAL_TZ) -> Column:
    """The UTC instant of 00:00 local time on ``day``."""
    return F.to_utc_timestamp(col(day).cast("timestamp"), tz)


def slice_start_micros(day: str | Column, lead_minutes: int = DAY_LEAD_MINUTES,
                       tz: str = LOCAL_TZ) -> Column:
    return micros(local_midnight(day, tz)) - F.lit(lead_minutes * MICROS_PER_MINUTE)


def day_slices(ts: str | Column, lead_minutes: int = DAY_LEAD_MINUTES,
               tz: str = LOCAL_TZ) -> Column:
    """Dates whose day slice holds ``ts``.

    The slice of local date D is [local midnight of D minus the lead,
    + 24 elapsed hours], closed. A reading can fall in two slices (near
    midnight, and for an hour after the spring clock change) or in none
    (for an hour after the autumn change).
    """
    ld = local_date(ts, tz)
    u = micros(ts)

    def inside(d: Column) -> Column:
        s = slice_start_micros(d, lead_minutes, tz)
        return (u >= s) & (u <= s + F.lit(MICROS_PER_DAY))

    return F.filter(F.array(F.date_sub(ld, 1), ld, F.date_add(ld, 1)), inside)


def block_index(ts: str | Column, origin: datetime = BLOCK_ORIGIN,
                minutes: int = BLOCK_MINUTES) -> Column:
    """Index k of the half-open block [origin + kL, origin + (k+1)L) holding ts."""
    length = minutes * MICROS_PER_MINUTE
    return F.floor((micros(ts) - F.lit(epoch_micros(origin))) / F.lit(length)).cast("long")


def closed_blocks(ts: str | Column, origin: datetime = BLOCK_ORIGIN,
                  minutes: int = BLOCK_MINUTES) -> Column:
    """Indexes of the closed blocks [origin + kL, origin + (k+1)L] holding ts.

    A reading exactly on an edge belongs to the blocks on both sides.
    """
    length = minutes * MICROS_PER_MINUTE
    offset = micros(ts) - F.lit(epoch_micros(origin))
    k = F.floor(offset / F.lit(length)).cast("long")
    on_edge = F.pmod(offset, F.lit(length)) == 0
    return F.when(on_edge, F.array(k - 1, k)).otherwise(F.array(k))


def block_start(k: str | Column, origin: datetime = BLOCK_ORIGIN,
                minutes: int = BLOCK_MINUTES) -> Column:
    return from_micros(F.lit(epoch_micros(origin)) + col(k) * F.lit(minutes * MICROS_PER_MINUTE))


def last_block_before(as_of: datetime, origin: datetime = BLOCK_ORIGIN,
                      minutes: int = BLOCK_MINUTES) -> int:
    """Index of the last block whose end lies strictly before ``as_of``."""
    length = minutes * MICROS_PER_MINUTE
    return (epoch_micros(as_of) - epoch_micros(origin) - 1) // length - 1


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds (double, microsecond precision) from earlier to later."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
