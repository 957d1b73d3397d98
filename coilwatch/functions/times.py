"""UTC-based date and timestamp expressions, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coilwatch.settings import INDIA_TIME, RUN_START_UTC

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column | str, interval: timedelta) -> Column:
    """Return the index, from the epoch, of the ``interval``-wide bucket containing ``instant``."""
    return _floor_divide(F.unix_micros(instant), to_micros(interval))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def is_between(day: str, start_date: date, end_date: date) -> Column:
    """Check whether a date column is in an inclusive range. Unlike ``lit``, supports any year."""
    return F.expr(f"{day} >= date '{start_date}' and {day} <= date '{end_date}'")


def date_constant(day: date) -> Column:
    """Return a date literal; any year is supported."""
    return F.expr(f"date '{day}'")


def day_start(day: date) -> Column:
    """Return 00:00 UTC on ``day`` as a constant that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(to_micros(day - date(1970, 1, 1))))


def run_start(day: Column | str) -> Column:
    """Return the start timestamp of the daily run for ``day``."""
    midnight_micros = F.unix_date(day).cast("bigint") * to_micros(DAY)
    return F.timestamp_micros(midnight_micros + to_micros(RUN_START_UTC))


def india_date(instant: Column | str) -> Column:
    """Return the date of a timestamp in India Standard Time."""
    return utc_date(shift_timestamp(instant, INDIA_TIME.utcoffset(None)))


def india_time_text(instant: Column | str) -> Column:
    """Format a timestamp for reports, e.g. ``05 Jun 2025, 16:07 IST``."""
    local_ts = shift_timestamp(instant, INDIA_TIME.utcoffset(None))
    hour = F.pmod(time_bucket(local_ts, timedelta(hours=1)), F.lit(24))
    minute = F.pmod(time_bucket(local_ts, timedelta(minutes=1)), F.lit(60))
    date_text = F.date_format(india_date(instant), "dd MMM yyyy")
    return F.format_string("%s, %02d:%02d IST", date_text, hour, minute)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def _floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide integers. Exact for all 64-bit values, unlike floating-point division."""
    divisor_col = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)
