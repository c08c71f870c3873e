"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  They encode the few parsing and
rounding rules that the whole library agrees on:

* money is text such as ``$129.73``; every ``$`` is removed and the rest is
  read as a number, anything else (a thousands comma, letters) gives null;
* event time is ``yyyy-MM-dd HH:mm:ss`` wall-clock time with no zone, so it
  is read as ``timestamp_ntz`` and never shifted by the session time zone;
* a payment failed when ``errors`` is neither null nor empty text;
* a payment was made in person when the city is neither null nor ``ONLINE``;
* rates and shares of integer counts are rounded half-up exactly, with
  integer arithmetic, never through a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ONLINE_CITY = "ONLINE"
MONEY_TYPE = "decimal(18,2)"
WIDE = "decimal(38,0)"
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# English weekday names, Sunday first, matching dayofweek() = 1..7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Text money without its ``$`` signs, as a number; null unless it is plain digits with an optional sign and decimals."""
    digits = F.replace(_col(c), F.lit("$"), F.lit(""))
    return F.when(digits.rlike(PLAIN_NUMBER), digits.try_cast(data_type))


def event_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as wall-clock ``timestamp_ntz``; null when unreadable.

    The text must match the pattern exactly; it is then cast natively to
    ``timestamp_ntz``, a zone-free parse that yields null for impossible
    values (30 February, hour 24, second 60).  No session time zone can move
    the value, unlike parsing to ``timestamp``.
    """
    d = _col(c)
    return F.when(d.rlike(TIMESTAMP_PATTERN), d.try_cast("timestamp_ntz"))


def is_error(c: Column | str = "errors") -> Column:
    """True for a failed payment: errors neither null nor empty text (a space counts)."""
    e = _col(c)
    return e.isNotNull() & (e != F.lit(""))


def is_in_person(c: Column | str = "merchant_city") -> Column:
    """True when the city is a real place: neither null nor exactly ``ONLINE``."""
    city = _col(c)
    return city.isNotNull() & (city != F.lit(ONLINE_CITY))


def in_person_city(c: Column | str = "merchant_city") -> Column:
    """The city for in-person payments, null otherwise (so count(distinct) skips it)."""
    return F.when(is_in_person(c), _col(c))


def yes_no(c: Column | str) -> Column:
    """``yes``/``no`` text, trimmed and in any case, as boolean; anything else null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "yes", F.lit(True)).when(v == "no", F.lit(False))


def _div(a: Column, b: Column) -> Column:
    """Exact integer division of longs (SQL ``a div b``), truncating toward zero."""
    return F.call_function("div", a, b)


def ratio_units(num: Column | str, den: Column | str, digits: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half-up to ``digits`` decimals, as a whole number of units.

    ``num`` and ``den`` are integers (counts, or products of counts).  With
    ``f = scale * 10**digits`` the result is ``(2 f |num| + den) div (2 den)``
    with the sign of ``num`` restored, computed in 38-digit decimals so that
    it is exact and cannot overflow.  Null when ``den`` is 0 or null.
    """
    n = _col(num).cast(WIDE)
    d = F.nullif(_col(den).cast(WIDE), F.lit(0))
    factor = F.lit(2 * scale * 10**digits).cast(WIDE)
    units = _div(F.abs(n) * factor + d, d * 2)
    return F.when(n < 0, -units).otherwise(units)


def units_to_double(units: Column, digits: int = 2) -> Column:
    """A whole number of 10**-digits units as the double nearest that decimal."""
    if digits == 0:
        return units.cast("double")
    return (units.cast("decimal(38,0)") / F.lit(10**digits)).cast("double")


def round_ratio(num: Column | str, den: Column | str, digits: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` of two counts, rounded half-up to ``digits`` decimals, as double."""
    return units_to_double(ratio_units(num, den, digits, scale), digits)


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """Percentage ``100 num / den`` of two counts, rounded half-up; null when den is 0."""
    return round_ratio(num, den, digits, scale=100)


def pct_units(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``pct`` as an exact whole number of 10**-digits units (hundredths by default)."""
    return ratio_units(num, den, digits, scale=100)


def decimal_mean(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean of a decimal sum over a count, as double; null for no values."""
    c = _col(count)
    return F.when(c > 0, _col(total).cast("double") / c.cast("double"))


def epoch_seconds(c: Column | str = "ts") -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``, free of any time zone.

    Built from the day count and the clock fields, because interval
    arithmetic on timestamps may pass through the session zone and gain or
    lose an hour around daylight-saving changes.
    """
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (wall-clock, zone-free)."""
    return epoch_seconds(later) - epoch_seconds(earlier)
