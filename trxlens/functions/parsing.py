"""Column expressions that read the raw text fields of a transaction record.

Transaction exports carry the date and the time of day as text with varying
separators (``2024-06-30``, ``2024/06/30``, ``2024.06.30 00:00:00``;
``10:15:00``, ``10.15.00``). The readers here take the digits by position and
ignore the separator characters, so one expression serves every layout. All of
them are built-in Spark expressions: they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits at characters 1-4, 6-7 and 9-10; characters 5 and 8 may be anything.
DATE_SHAPE = r"^[0-9]{4}(?s:.)[0-9]{2}(?s:.)[0-9]{2}"
# Digits at characters 1-2, 4-5 and 7-8; characters 3 and 6 may be anything.
TIME_SHAPE = r"^[0-9]{2}(?s:.)[0-9]{2}(?s:.)[0-9]{2}"
# An optional sign followed by decimal digits, nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
MINUS_DIGITS = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_parts(c: str | Column) -> tuple[Column, Column, Column, Column]:
    """Whether characters 1-4, 6-7, 9-10 form a real day (proleptic Gregorian), and their texts.

    Once the shape check has seen digits, month and day ranges are plain
    text comparisons; the leap-year arithmetic runs only for days 29-31.
    """
    s = _col(c)
    year_t, month_t, day_t = F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2)
    year = year_t.try_cast("int")
    month = month_t.try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    day_ok = (day_t >= F.lit("01")) & ((day_t <= F.lit("28")) | (day_t.try_cast("int") <= month_days))
    valid = s.rlike(DATE_SHAPE) & month_t.between(F.lit("01"), F.lit("12")) & day_ok
    return valid, year_t, month_t, day_t


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer of the date read from characters 1-4, 6-7 and 9-10; NULL when unreadable.

    Pure integer arithmetic, cheaper than building a DATE; keys order like the dates.
    """
    valid, year_t, month_t, day_t = _date_parts(c)
    return F.when(valid, F.concat(year_t, month_t, day_t).try_cast("int"))


def trx_date(c: str | Column) -> Column:
    """Calendar date read from characters 1-4, 6-7 and 9-10 of a date text.

    NULL when the text is NULL, too short, has a non-digit in those places or
    names no real day (``2024-02-30``, ``2024-13-45``). Anything from
    character 11 on, such as a time, is ignored.
    """
    valid, year_t, month_t, day_t = _date_parts(c)
    return F.when(valid, F.make_date(year_t.try_cast("int"), month_t.try_cast("int"), day_t.try_cast("int")))


def date_to_key(value) -> int:
    """``yyyyMMdd`` integer of a Python date, comparable with :func:`date_key`."""
    return value.year * 10000 + value.month * 100 + value.day


def _time_parts(c: str | Column) -> tuple[Column, Column, Column, Column]:
    s = _col(c)
    shaped = s.rlike(TIME_SHAPE)
    hour = F.substring(s, 1, 2).try_cast("int")
    minute = F.substring(s, 4, 2).try_cast("int")
    second = F.substring(s, 7, 2).try_cast("int")
    valid = shaped & (hour <= 23) & (minute <= 59) & (second <= 59)
    return valid, hour, minute, second


def time_key(c: str | Column) -> Column:
    """``HHmmss`` integer key read from characters 1-2, 4-5 and 7-8 of a time text.

    NULL when the text is NULL, shorter than eight characters, has a non-digit
    in those places or is out of range (hour above 23, minute or second above
    59, so ``24:00:00`` has no key).
    """
    valid, hour, minute, second = _time_parts(c)
    return F.when(valid, hour * 10000 + minute * 100 + second)


def trx_hour(c: str | Column) -> Column:
    """Hour of the day (0-23) of a time text, NULL under the same rules as :func:`time_key`."""
    valid, hour, _, _ = _time_parts(c)
    return F.when(valid, hour)


def slot_of_hour(hour: Column, slot_hours: int = 2) -> Column:
    """Index of the ``slot_hours``-long slot of the day that holds ``hour``."""
    return (hour / F.lit(slot_hours)).cast("int")


def strict_int(c: str | Column, sql_type: str = "int", minus_only: bool = False) -> Column:
    """Integer read from text that is only an optional sign and digits.

    Blanks, decimal points, exponents and values outside the target type give
    NULL; Spark's own cast would accept some of them (``' 12'``).
    """
    s = _col(c)
    shape = MINUS_DIGITS if minus_only else SIGNED_DIGITS
    return F.when(s.rlike(shape), s.try_cast(sql_type))


def year_floor_text(year: int) -> str:
    """Smallest text that a date of ``year`` or later can start with.

    ``date_text >= year_floor_text(y)`` holds for every well-formed date text
    of year ``y`` or later, whatever its separators, so the comparison is a
    safe pre-filter that Spark can push into the Parquet scan.
    """
    return f"{year:04d}"
