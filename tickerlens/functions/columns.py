"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on session settings such as the time zone
or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "missing" found in the company and price files, besides null.
MISSING_TOKENS = ("", "nan", "N/A", "None")

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(start: str | Column, end: str | Column) -> Column:
    """((end - start) / start) * 100 in double; null when start is 0 or null."""
    s, e = col(start).cast("double"), col(end).cast("double")
    return F.when(s != 0, ((e - s) / s) * F.lit(100.0))


def milli(x: str | Column) -> Column:
    """x * 1000 rounded half away from zero to a whole number (BIGINT)."""
    v = col(x).cast("double") * F.lit(1000.0)
    return (F.signum(v) * F.floor(F.abs(v) + F.lit(0.5))).cast("bigint")


def from_milli(m: str | Column) -> Column:
    """Whole thousandths back to a double; 0 is written without a sign."""
    return col(m).cast("double") / F.lit(1000.0)


def round3(x: str | Column) -> Column:
    """Round half away from zero to three decimals, as a double."""
    return from_milli(milli(x))


def fixed3(x: str | Column) -> Column:
    """Text with exactly three decimals, rounded half away from zero.

    Built from whole thousandths so the result never depends on how a
    formatter rounds binary fractions, and negative zero prints as 0.000.
    """
    m = milli(x)
    a = F.abs(m)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(
        sign,
        (a / 1000).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad((a % 1000).cast("string"), 3, "0"),
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def epoch_seconds(date: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's UTC midnight."""
    return F.unix_date(col(date)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def iso_date(date: str | Column) -> Column:
    """The date written yyyy-MM-dd (time-zone free for a DATE value)."""
    return F.date_format(col(date), "yyyy-MM-dd")


def iso_weekday(date: str | Column) -> Column:
    """ISO day of week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(date)) + F.lit(1)).cast("int")


def month_start(date: str | Column) -> Column:
    return F.trunc(col(date), "month")


def missing_to_null(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the value is null or one of the missing-value spellings."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    c = col(c)
    return c.isNull() | c.isin(*tokens)


# A decimal number with optional sign, fraction and exponent: 12, -1.5, .5, 1e-05.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# A date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_double(text: str | Column) -> Column:
    """A decimal number as double; null for anything else (nan, N/A, 1,5, abc)."""
    t = col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_long(text: str | Column) -> Column:
    """A whole number as BIGINT; null for fractions, words or overflow."""
    t = col(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def parse_iso_date(text: str | Column) -> Column:
    """A valid calendar date written yyyy-MM-dd; null otherwise (2017-02-30 too)."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
