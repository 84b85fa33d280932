"""Gregorian and Solar Hijri (Persian) calendar columns, computed with integer arithmetic.

The Persian calendar uses the 33-year arithmetic leap cycle, which agrees with the
astronomical calendar used in Iran for the years this warehouse covers. Everything is a
built-in column expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persian month names, Farvardin (month 1) to Esfand (month 12).
PERSIAN_MONTH_NAMES = ["Farvardin", "Ordibehesht", "Khordad", "Tir", "Mordad", "Shahrivar",
                       "Mehr", "Aban", "Azar", "Dey", "Bahman", "Esfand"]
# Persian weekday names, Saturday (day 1 of the Persian week) to Friday (day 7).
PERSIAN_DAY_NAMES = ["Shanbeh", "Yekshanbeh", "Doshanbeh", "Seshanbeh", "Chaharshanbeh",
                     "Panjshanbeh", "Jomeh"]

# Day number of 1970-01-01 counted from the epoch of the arithmetic Persian calendar.
_PERSIAN_EPOCH_OFFSET = 492268


def _div(a: Column, b: int) -> Column:
    """Floor division of a non-negative integer column by a positive constant, exactly."""
    return ((a - F.pmod(a, F.lit(b))) / b).cast("long")


def gregorian_columns(d: Column) -> dict[str, Column]:
    """The Gregorian date-dimension columns for date column ``d``."""
    doy = F.dayofyear(d)
    dow = F.dayofweek(d)  # 1 = Sunday .. 7 = Saturday
    jan1_dow = F.dayofweek(F.make_date(F.year(d), F.lit(1), F.lit(1)))
    week = _div(doy - 1 + jan1_dow - 1, 7) + 1
    month = F.month(d)
    small = "smallint"
    return {
        "TimeKey": (F.year(d) * 10000 + month * 100 + F.dayofmonth(d)).cast("int"),
        "FullDateAlternateKey": F.date_format(d, "yyyy-MM-dd"),
        "DayNumberOfWeek": dow.cast(small),
        "EnglishDayNameOfWeek": F.date_format(d, "EEEE"),
        "DayNumberOfMonth": F.dayofmonth(d).cast(small),
        "DayNumberOfYear": doy.cast(small),
        "WeekNumberOfYear": week.cast(small),
        "EnglishMonthName": F.date_format(d, "MMMM"),
        "MonthNumberOfYear": month.cast(small),
        "CalendarQuarter": F.quarter(d).cast(small),
        "CalendarYear": F.year(d).cast(small),
        "CalendarSemester": F.when(month <= 6, 1).otherwise(2).cast(small),
    }


def persian_parts(d: Column) -> dict[str, Column]:
    """Persian year, month, day and zero-based day of year for date column ``d``."""
    n = F.unix_date(d).cast("long") + _PERSIAN_EPOCH_OFFSET
    year = _div(n * 33 + 3, 12053) + 1
    k = n - ((year - 1) * 365 + _div(year * 8 + 21, 33))
    first_half = k < 186
    month = F.when(first_half, _div(k, 31) + 1).otherwise(_div(k - 6, 30) + 1)
    day = F.when(first_half, F.pmod(k, F.lit(31)) + 1).otherwise(F.pmod(k - 6, F.lit(30)) + 1)
    return {"year": year, "month": month, "day": day, "day_of_year0": k}


def persian_columns(d: Column) -> dict[str, Column]:
    """The Persian date-dimension columns for date column ``d``."""
    p = persian_parts(d)
    pdow = F.pmod(F.dayofweek(d), F.lit(7)) + 1  # 1 = Saturday .. 7 = Friday
    first_dow = F.pmod(pdow - 1 - p["day_of_year0"], F.lit(7)) + 1
    week = _div(p["day_of_year0"] + first_dow - 1, 7) + 1
    month_names = F.array(*[F.lit(x) for x in PERSIAN_MONTH_NAMES])
    day_names = F.array(*[F.lit(x) for x in PERSIAN_DAY_NAMES])
    small = "smallint"
    return {
        "PersianFullDateAlternateKey": F.format_string(
            "%04d/%02d/%02d", p["year"].cast("int"), p["month"].cast("int"), p["day"].cast("int")),
        "PersianDayNumberOfWeek": pdow.cast(small),
        "PersianDayNameOfWeek": F.element_at(day_names, pdow.cast("int")),
        "PersianDayNumberOfMonth": p["day"].cast(small),
        "PersianDayNumberOfYear": (p["day_of_year0"] + 1).cast(small),
        "PersianWeekNumberOfYear": week.cast(small),
        "PersianMonthName": F.element_at(month_names, p["month"].cast("int")),
        "PersianMonthNumberOfYear": p["month"].cast(small),
        "PersianCalendarQuarter": (_div(p["month"] - 1, 3) + 1).cast(small),
        "PersianCalendarYear": p["year"].cast(small),
        "PersianCalendarSemester": F.when(p["month"] <= 6, 1).otherwise(2).cast(small),
    }
