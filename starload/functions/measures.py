"""Reading money and counts from feed text.

Prices are unsigned decimals ('12', '12.50'); a quantity is digits optionally
followed by '.' and zeros ('3.0' reads as 3).  Anything else is unreadable,
and one unreadable line rejects its whole file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schema import MAX_MONEY, MONEY_TYPE

PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
QUANTITY_PATTERN = r"^[0-9]+(\.0+)?$"


def is_price_text(c: Column) -> Column:
    return c.rlike(PRICE_PATTERN)


def price(c: Column) -> Column:
    """DOUBLE when the text is an unsigned decimal, else null."""
    return F.when(is_price_text(c), c.cast("double"))


def exact_price(c: Column, precision: int = 38, scale: int = 10) -> Column:
    """The price as an exact decimal, for sums that must not drift."""
    return F.when(is_price_text(c), c.try_cast(f"decimal({precision},{scale})"))


def quantity(c: Column) -> Column:
    """BIGINT when the text is a whole number ('3.0' gives 3), else null."""
    return F.when(c.rlike(QUANTITY_PATTERN), F.substring_index(c, ".", 1).try_cast("bigint"))


def readable(quantity_read: Column, *prices: tuple[Column, Column]) -> Column:
    """False when the quantity is missing or not whole, or a price is not a number.

    Takes the quantity as read, and each price as its text and as read.
    """
    fine = quantity_read.isNotNull()
    for written, read in prices:
        fine = fine & (written.isNull() | read.isNotNull())
    return fine


def money(c: Column) -> Column:
    """A DOUBLE price as DECIMAL(10,2); null when it does not fit."""
    return c.try_cast(MONEY_TYPE)


def over_money_bound(c: Column) -> Column:
    """True when a DOUBLE price exceeds 99,999,999.99."""
    return c > F.lit(float(MAX_MONEY))


def needs_rounding(c: Column) -> Column:
    """True when a DOUBLE price changes when rounded to two decimals."""
    exact = c.try_cast("decimal(38,10)")
    return exact != F.round(exact, 2)
