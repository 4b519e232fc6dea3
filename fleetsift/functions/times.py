"""Epoch conversion, timestamp parsing and formatting, and date arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC, so results never depend on the session time zone.
Epochs outside the years 1 to 9999 are invalid and convert to null.
"""

import calendar
import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR
NANOS_PER_MS = 1_000_000

EPOCH = datetime(1970, 1, 1)

# Larger epochs are treated as milliseconds; as seconds they would fall in the year 2286 or later.
MAX_EPOCH_SECONDS = 10**10

_UNITS = {
    "SECOND": timedelta(seconds=1),
    "MILLISECOND": timedelta(milliseconds=1),
    "MICROSECOND": timedelta(microseconds=1),
}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)\z"
)


def to_epoch_nanos(moment: datetime) -> int:
    return (moment - EPOCH) // _UNITS["MICROSECOND"] * 1000


def first_of_month(nanos: int) -> date:
    return (EPOCH + timedelta(microseconds=nanos // 1000)).date().replace(day=1)


def parse_day(text: str) -> datetime:
    """Parse ``YYYY-MM-DD`` as midnight on that date; raise ``ValueError`` for any other format."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII):
        raise ValueError(f"expected a date written YYYY-MM-DD, got {text!r}")
    return datetime.fromisoformat(text)


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the resulting month."""
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def time_literal(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic; ``/`` would lose precision on nanosecond keys."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def _from_epoch(value: Column, unit: str) -> Column:
    lower, upper = (
        (bound - EPOCH) // _UNITS[unit] for bound in (datetime.min, datetime.max)
    )
    return F.when(
        value.between(lower, upper), F.timestamp_add(unit, value, time_literal(EPOCH))
    )


def from_epoch_ms(ms: Column) -> Column:
    return _from_epoch(ms, "MILLISECOND")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to microseconds. Any bigint is in range."""
    return F.timestamp_add("MICROSECOND", floor_div(nanos, 1000), time_literal(EPOCH))


def from_epoch_by_size(epoch: Column) -> Column:
    """Convert an epoch to a timestamp, inferring milliseconds or seconds from its magnitude."""
    is_ms = epoch > MAX_EPOCH_SECONDS
    return F.when(is_ms, from_epoch_ms(epoch)).otherwise(_from_epoch(epoch, "SECOND"))


def from_epoch_by_digits(epoch: Column) -> Column:
    """Convert an epoch of 19 (ns), 16 (us), 13 (ms) or 10 (s) digits to a timestamp."""

    def has_digits(n_digits: int) -> Column:
        return epoch.between(10 ** (n_digits - 1), 10**n_digits - 1)

    return (
        F.when(epoch >= 10**18, from_epoch_nanos(epoch))
        .when(has_digits(16), _from_epoch(epoch, "MICROSECOND"))
        .when(has_digits(13), from_epoch_ms(epoch))
        .when(has_digits(10), _from_epoch(epoch, "SECOND"))
    )


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fff]`` with ``Z`` or an offset to UTC; otherwise return null."""
    instant = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
    return from_epoch_ms(F.unix_millis(instant))


def ms_between(start: Column, end: Column) -> Column:
    """Return whole elapsed milliseconds; ``timestamp_diff`` would apply the session time zone."""
    return ((end - start).cast("decimal(18,6)") * 1000).cast("bigint")


def time_text(time: Column) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss.fff``; ``date_format`` would apply the session time zone."""
    text = time.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 23, "0"
    )


def trunc_to_month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def trunc_nanos_to_month(nanos: Column) -> Column:
    days = floor_div(nanos, MS_PER_DAY * NANOS_PER_MS)
    return trunc_to_month(F.date_from_unix_date(days.cast("int")))


def days_until(day: date, time: Column) -> Column:
    """Return calendar days from ``time`` to ``day``; negative if ``time`` is on a later date."""
    return F.datediff(F.lit(day.isoformat()).cast("date"), time.cast("date")).cast(
        "bigint"
    )


def elapsed_time(start_ms: Column, end_ms: Column, unit_ms: int) -> Column:
    """Return the fractional duration between two epochs in a unit such as ``MS_PER_HOUR``."""
    return (end_ms.cast("double") - start_ms) / unit_ms
