"""Scalar column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.schemas import MONEY

# Shape of a transaction time in the dropped files: yyyy-MM-dd HH:mm:ss.
TRANS_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Shape of a valid amount: digits, optionally a decimal comma and one or two digits.
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"
# Date stamp inside a dropped file's name, e.g. transactions_20240301.csv.
FILE_DAY_PATTERN = r"_(\d{8})\.[^.]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    return F.lit(value.isoformat(sep=" ", timespec="seconds")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def interval(text: str) -> Column:
    """A day-time interval such as ``'1 hour'`` or ``'20 minutes'``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s").upper()
    return F.expr(f"INTERVAL '{int(amount)}' {unit}")


def change_time(update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """When a source row last changed: its update time, else its creation time."""
    return F.coalesce(F.col(update_col), F.col(create_col))


def changed_after(watermark: dt.datetime | None, update_col: str = "update_dt",
                  create_col: str = "create_dt") -> Column:
    """``change_time > watermark`` spelled so that file and JDBC sources can push it down.

    A missing watermark means everything is new.
    """
    if watermark is None:
        return F.lit(True)
    w = ts_literal(watermark)
    u, c = F.col(update_col), F.col(create_col)
    return (u > w) | (u.isNull() & (c > w))


def full_name(last: str = "last_name", first: str = "first_name",
              patronymic: str = "patronymic") -> Column:
    """Last, first and patronymic names joined by single spaces, NULL read as empty text.

    Both spaces always stay, so a missing patronymic leaves a trailing space.
    """
    return F.concat_ws(
        " ",
        F.coalesce(F.col(last), F.lit("")),
        F.coalesce(F.col(first), F.lit("")),
        F.coalesce(F.col(patronymic), F.lit("")),
    )


def parse_trans_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; NULL when it is not such a time."""
    t = _col(text)
    return F.when(t.rlike(TRANS_DATE_PATTERN), t.try_cast("timestamp_ntz"))


def amount_is_wellformed(text: Column | str) -> Column:
    t = _col(text)
    return t.isNull() | t.rlike(AMOUNT_PATTERN)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount written with a decimal comma (``1046,40`` is 1046.40)."""
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN),
                  F.regexp_replace(t, ",", ".").try_cast(MONEY))


def file_day(file_name: Column | str = "file_name") -> Column:
    """The run day stamped in a dropped file's name, or NULL."""
    digits = F.regexp_extract(_col(file_name), FILE_DAY_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def file_of_day(day: dt.date, file_name: Column | str = "file_name") -> Column:
    """Rows of the file stamped with ``day``.

    The ``contains`` test reaches the Parquet reader as a pushed filter; the exact
    comparison then rules out odd names.
    """
    fn = _col(file_name)
    return fn.contains(f"_{day:%Y%m%d}.") & (file_day(fn) == date_literal(day))


def shift_days(ts: Column | str, days: int) -> Column:
    """Move a timestamp by whole days, keeping its time of day."""
    c = _col(ts)
    if days >= 0:
        return c + F.expr(f"INTERVAL '{days}' DAY")
    return c - F.expr(f"INTERVAL '{-days}' DAY")


def less_apart_than(earlier: Column | str, later: Column | str, gap: str) -> Column:
    """``later - earlier < gap``, strictly."""
    return (_col(later) - _col(earlier)) < interval(gap)


def date_as_timestamp(d: Column | str) -> Column:
    """A calendar date read as its midnight."""
    return _col(d).cast("timestamp_ntz")
