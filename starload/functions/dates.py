"""Payment dates written in several styles.

Each text is tried in order: 'M/d/yyyy', 'd/M/yyyy', 'yyyy-MM-dd' and
'yyyy-MM-dd HH:mm:ss'.  The first style that matches the whole text and names a
real calendar date wins, so '05/06/2020' is 6 May unless ``day_first`` swaps
the first two styles.  All of it is built-in expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).try_cast("int")


def _slash_parts(c: Column) -> list[Column]:
    """The three numbers of a text that matches ``_SLASH``."""
    middle = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    return [part.try_cast("int") for part in (F.substring_index(c, "/", 1), middle, F.substring_index(c, "/", -1))]


def _iso_parts(c: Column, count: int) -> list[Column]:
    """The first numbers of a text that matches ``_ISO_DATE`` or ``_ISO_TIME``."""
    places = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    return [F.substring(c, at, size).try_cast("int") for at, size in places[:count]]


def _ts(y: Column, m: Column, d: Column, hh=None, mm=None, ss=None) -> Column:
    zero = F.lit(0)
    made = F.try_make_timestamp_ntz(
        y, m, d, hh if hh is not None else zero, mm if mm is not None else zero,
        ss if ss is not None else zero,
    )
    # Each impossible date costs Spark an exception, and most are a day read as a month.
    return F.when(m.between(1, 12), made)


def month_first(c: Column) -> Column:
    month, day, year = _slash_parts(c)
    return F.when(c.rlike(_SLASH), _ts(year, month, day))


def day_first_(c: Column) -> Column:
    day, month, year = _slash_parts(c)
    return F.when(c.rlike(_SLASH), _ts(year, month, day))


def iso_date(c: Column) -> Column:
    return F.when(c.rlike(_ISO_DATE), _ts(*_iso_parts(c, 3)))


def iso_datetime(c: Column) -> Column:
    y, mo, d, hh, mi, ss = _iso_parts(c, 6)
    return F.when(c.rlike(_ISO_TIME), _ts(y, mo, d, hh, mi, ss.cast("decimal(8,6)")))


def parse_payment_date(c: Column, day_first: bool = False) -> Column:
    """TIMESTAMP_NTZ of the first style that fits, else null."""
    first, second = (day_first_, month_first) if day_first else (month_first, day_first_)
    return F.coalesce(first(c), second(c), iso_date(c), iso_datetime(c))


def is_unparseable_date(c: Column, day_first: bool = False) -> Column:
    """True for non-null text that no style parses, such as '31/02/2025' or 'TBC'."""
    return c.isNotNull() & parse_payment_date(c, day_first).isNull()


def is_order_ambiguous(c: Column) -> Column:
    """True when the text is a valid date both month-first and day-first, on different days."""
    a, b = month_first(c), day_first_(c)
    return F.coalesce(a.isNotNull() & b.isNotNull() & (a != b), F.lit(False))


def billing_day(code: Column) -> Column:
    """The text after the last '-' of a billing code: the true payment day."""
    return F.substring_index(code, "-", -1)


_CODE_DAY = r"-((?!0000)[0-9]{4})([0-9]{2})([0-9]{2})\z"


def corrected_by_code(date: Column, code: Column) -> Column:
    """The date moved to the day that ends the billing code, at its own time of day.

    A null date becomes midnight of that day. If the code ends in no real calendar
    day (``-yyyyMMdd``), the date stays.
    """
    day = _ts(*[_part(code, _CODE_DAY, i) for i in (1, 2, 3)])
    since_midnight = date - date.cast("date").cast("timestamp_ntz")
    return F.coalesce(day + since_midnight, F.when(date.isNull(), day), date)


DATE_ONLY = "yyyy-MM-dd"
DATE_TIME = "yyyy-MM-dd HH:mm:ss"


def is_midnight(ts: Column) -> Column:
    return F.date_trunc("day", ts) == ts
