"""Date text of the raw feeds, and the calendar attributes of a day.

The feeds carry dates as month/day/year text. A text is *valid* when it is
exactly one or two digits of month, one or two digits of day and four digits of
year, separated by slashes, and names a real calendar day. It is *missing* when
it is null, empty or only spaces. Anything else is *malformed*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact month/day/year shape: 1-2 digit month, 1-2 digit day, 4 digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"

VALID, MISSING, MALFORMED = "valid", "missing", "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(text: Column | str) -> Column:
    """The date named by a valid text, else null. Never raises."""
    t = _col(text)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, MDY_FORMAT))


def is_missing(text: Column | str) -> Column:
    t = _col(text)
    return t.isNull() | (F.trim(t) == "")


def date_status(text: Column | str) -> Column:
    """'missing', 'valid' or 'malformed' for a raw date text."""
    t = _col(text)
    return (F.when(is_missing(t), F.lit(MISSING))
            .when(parse_mdy(t).isNotNull(), F.lit(VALID))
            .otherwise(F.lit(MALFORMED)))


def is_malformed(text: Column | str) -> Column:
    t = _col(text)
    return ~is_missing(t) & parse_mdy(t).isNull()


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """The date of a yyyyMMdd integer key."""
    k = _col(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def key_year(key: Column | str) -> Column:
    return (_col(key) / 10000).cast("int")


def key_yearmo(key: Column | str) -> Column:
    return (_col(key) / 100).cast("int")


def same_day_year_ago(d: Column | str) -> Column:
    """Same month and day one year earlier; 29 February maps to 1 March."""
    d = _col(d)
    leap_day = (F.month(d) == 2) & (F.dayofmonth(d) == 29)
    return F.when(leap_day, F.make_date(F.year(d) - 1, F.lit(3), F.lit(1))).otherwise(
        F.add_months(d, -12))


def week_begin(d: Column | str) -> Column:
    """The Monday on or before the day."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def calendar_columns(d: Column | str, first_day: Column) -> list[Column]:
    """The calendar attributes of day ``d`` in a calendar starting on ``first_day``."""
    d = _col(d)
    day_name = F.date_format(d, "EEEE")
    month_name = F.date_format(d, "MMMM")
    wb = week_begin(d)
    return [
        d.alias("Full_date"),
        date_key(d).alias("Date_key"),
        (F.weekday(d) + 1).cast("int").alias("Day_of_week"),
        F.dayofmonth(d).cast("int").alias("Day_num_in_month"),
        (F.datediff(d, first_day) + 1).cast("int").alias("Day_num_overall"),
        day_name.alias("Day_name"),
        F.substring(day_name, 1, 3).alias("Day_abbrev"),
        F.when(F.weekday(d) < 5, F.lit("Weekday")).otherwise(F.lit("Weekend")).alias("Weekday_flag"),
        F.weekofyear(d).cast("int").alias("Week_num_in_year"),
        wb.alias("Week_begin_date"),
        date_key(wb).alias("Week_begin_date_key"),
        F.month(d).cast("int").alias("Month_"),
        month_name.alias("Month_name"),
        F.substring(month_name, 1, 3).alias("Month_abbrev"),
        F.quarter(d).cast("int").alias("Quarter_"),
        F.year(d).cast("int").alias("Year_"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("Yearmo"),
        F.when(d == F.last_day(d), F.lit("Month End")).otherwise(F.lit("Not Month End"))
        .alias("Month_end_flag"),
        same_day_year_ago(d).alias("Same_day_year_ago"),
    ]
