"""Ages, age bands and sale amounts.

Ages follow the warehouse rule: elapsed time in days, time of day counted,
divided by 365.25 and truncated toward zero.  Someone born on 15 June 1980 is
therefore still 29 at midnight on 15 June 2010.  The arithmetic is done on
whole microseconds so that no floating-point rounding can move a birthday.

Amounts are exact decimals: quantity x unit price x (1 - discount / 100),
the discount being a percentage.  Multiplying by 0.01 instead of dividing by
100 keeps every intermediate exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# 365.25 days, the average year of the age rule
MICROS_PER_AGE_YEAR = 31_557_600_000_000

AMOUNT_TYPE = "decimal(38,6)"

# Age band labels, youngest first, and their inclusive upper bounds
AGE_BANDS = (("<30 ans", 29), ("30-45 ans", 45), ("46-60 ans", 60))
OLDEST_BAND = ">60 ans"


def _micros_of_day(ts: Column) -> Column:
    whole_minutes = F.hour(ts) * 60 + F.minute(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction
    return whole_minutes.cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without time zone),
    as wall-clock time: whole days between the dates plus the difference of
    the times of day.  It does not depend on the session time zone, so a
    daylight-saving change between the two never shifts it by an hour."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + (_micros_of_day(end) - _micros_of_day(start))


def age_in_years(birth: Column, at: Column) -> Column:
    """Whole years from ``birth`` to ``at``, truncated toward zero; NULL if either is."""
    micros = elapsed_micros(birth, at)
    whole = micros - (micros % F.lit(MICROS_PER_AGE_YEAR))
    return (whole / F.lit(MICROS_PER_AGE_YEAR)).cast("int")


def age_band(age: Column) -> Column:
    """Band label of an age.  Negative ages are in the first band; a NULL age
    falls through to the last one."""
    expr = None
    for label, upper in AGE_BANDS:
        expr = (F.when if expr is None else expr.when)(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def line_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Discounted line total, exact; NULL when any operand is NULL."""
    factor = F.lit(1) - discount_pct * F.lit(Decimal("0.01"))
    return (quantity * unit_price * factor).cast(AMOUNT_TYPE)


def gross_value(quantity: Column, unit_price: Column) -> Column:
    """Undiscounted value quantity x unit price, exact."""
    return quantity * unit_price
