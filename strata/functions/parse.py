"""Lenient parsers that turn landed text into typed silver values.

Raw exports carry every value as text. Silver typing follows one rule set whatever the
session's ANSI setting, so a bad value becomes NULL instead of failing the job:

* integers: spaces around allowed, an optional sign, digits, and an optional ``.`` with
  digits; the fraction is dropped toward zero (``"12.7"`` gives 12, ``"-12.7"`` gives -12,
  ``".5"`` has no digits before the point and is NULL); anything else, or a value out of range, is NULL;
* money: decimal text, with or without an exponent and with spaces around allowed, rounded half up to two
  places (``"1e2"`` gives 100.00); ``$``, thousands separators, other letters or values of 10^8 and above are NULL;
* dates: exactly ``yyyy-MM-dd`` naming a real day; any other shape is NULL. Typed dates pass
  through and timestamps lose their time of day; ``day`` specs also accept date text followed
  by a time of day, for datetime columns exported from a database.

All parsers are built-in Spark expressions, so they stay inside whole-stage code generation.
Columns that already arrive as integers (keys exported as ``bigint``) are range-checked only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shapes accepted by the parsers.
INTEGER_TEXT = r"^ *[+-]?\d+(\.\d*)? *\z"
INTEGER_PARTS = r"^ *([+-]?)(\d*)(\.\d*)? *\z"
MONEY_TEXT = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
DATE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"

MONEY_TYPE = "decimal(10,2)"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(col: Column | str, type_name: str = "int") -> Column:
    """Parse integer text; the fraction is truncated toward zero, bad text is NULL."""
    c = _as_column(col)
    # the range check is left to try_cast
    whole = F.regexp_replace(c, INTEGER_PARTS, "$10$2")
    # most numbers are plain digits, which read back as they were and need no patterns
    plain = c.try_cast(type_name)
    return F.when(plain.cast("string") == c, plain).when(c.rlike(INTEGER_TEXT), whole.try_cast(type_name))


def parse_money(col: Column | str) -> Column:
    """Parse decimal text to decimal(10,2), rounding half up; anything else is NULL."""
    c = _as_column(col)
    return F.when(c.rlike(MONEY_TEXT), c.try_cast(MONEY_TYPE))


def parse_date(col: Column | str) -> Column:
    """Parse exact ``yyyy-MM-dd`` text naming a real day; anything else is NULL."""
    c = _as_column(col)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def parse_date_time(col: Column | str) -> Column:
    """The day of ``yyyy-MM-dd`` text with an optional time of day, which is dropped.

    For source datetime columns, which land as ``2020-01-05 00:00:00.0000000``. Silver typing
    keeps the stricter ``parse_date``; this parser is opted into per column (kind ``day``).
    """
    c = _as_column(col)
    return F.when(c.rlike(DATE_TIME_TEXT), F.substring(c, 1, 10).try_cast("date"))


def to_integer(df: DataFrame, name: str, type_name: str = "int") -> Column:
    """Integer value of a column that arrives either as text or as an integral number."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_integer(df[name], type_name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return df[name].try_cast(type_name)
    return parse_integer(df[name].cast("string"), type_name)


def to_money(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_money(df[name])
    return parse_money(df[name].cast("string"))


def to_date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return df[name]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(df[name])
    if isinstance(dtype, T.StringType):
        return parse_date(df[name])
    return parse_date(df[name].cast("string"))


def to_day(df: DataFrame, name: str) -> Column:
    """Date of a column holding dates, timestamps, or date text with an optional time of day."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(df[name])
    return parse_date_time(df[name].cast("string"))


# Parsers by silver type name, used by cast specs such as {"ProductKey": "int"}.
PARSERS = {
    "int": lambda df, n: to_integer(df, n, "int"),
    "bigint": lambda df, n: to_integer(df, n, "bigint"),
    "money": to_money,
    "date": to_date,
    "day": to_day,
}


def _resolve(df: DataFrame, name: str) -> str:
    """The frame's own spelling of a column, matched without regard to case."""
    for existing in df.columns:
        if existing.lower() == name.lower():
            return existing
    raise ValueError(f"column {name!r} not found among {df.columns}")


def apply_cast_spec(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Type the columns named in ``spec`` in place; all other columns pass through untouched.

    Names match without regard to case and keep the frame's own spelling and position.
    All casts go into one projection.
    """
    typed = {}
    for name, kind in spec.items():
        actual = _resolve(df, name)
        typed[actual] = PARSERS[kind](df, actual)
    return df.withColumns(typed)


def cast_failures(df: DataFrame, spec: dict[str, str]) -> dict[str, tuple[Column, Column]]:
    """Per spec column, (present, failed) flags: the raw value is set, but its typed value is NULL."""
    out = {}
    for name, kind in spec.items():
        actual = _resolve(df, name)
        raw = df[actual]
        typed = PARSERS[kind](df, actual)
        out[name] = (raw.isNotNull(), raw.isNotNull() & typed.isNull())
    return out
