"""Calendar attributes of a day and the textual day key of the warehouse.

The day key is the day of the year without leading zeros, a dash and the
year, for example ``5-2009``.  Weeks are counted from 1 January: days 1-7 are
week 1 and 31 December is in week 53 (this is not the ISO week).  Day names
are English, upper case and blank-padded to nine characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAME_WIDTH = 9


def day_key(day: Column) -> Column:
    """``<day of year>-<year>`` of a date or timestamp."""
    return F.concat_ws("-", F.dayofyear(day).cast("string"), F.year(day).cast("string"))


def week_from_january_first(day_of_year: Column) -> Column:
    return (F.floor((day_of_year - 1) / 7) + 1).cast("int")


def day_name(day: Column) -> Column:
    return F.rpad(F.upper(F.date_format(day, "EEEE")), DAY_NAME_WIDTH, " ")


def date_of(year: Column, day_of_year: Column) -> Column:
    """The date that is day ``day_of_year`` of ``year``."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1)


def calendar_columns(day: Column) -> list[Column]:
    """The seven calendar dimension columns of a date, in table order."""
    doy = F.dayofyear(day)
    return [
        day_key(day).alias("day_id"),
        doy.alias("day_of_year"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        week_from_january_first(doy).alias("week"),
        day_name(day).alias("day_name"),
    ]
