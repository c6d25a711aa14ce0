"""Scalar column expressions: payload decoding, rounding, casts and time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(c: ColumnOrName, schema: str) -> Column:
    """Decode a JSON text into ``schema``; NULL if it is anything but one JSON value.

    Read as the only element of an array, because a plain read ignores what
    follows the value.
    """
    values = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"array<{schema}>")
    return F.when(F.size(values) == 1, F.get(values, 0))


def first_element(c: ColumnOrName) -> Column:
    """First array element, NULL for an empty or NULL array (never an error)."""
    return F.get(_col(c), 0)


def epoch_to_utc(c: ColumnOrName) -> Column:
    """Epoch seconds to a naive UTC timestamp (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", _col(c).cast("bigint"), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))


def round_measure(c: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """Round a DOUBLE to ``scale`` decimals by its exact binary value.

    2.675 is stored as 2.67499999... and so gives 2.67, as Python's ``round``
    does; an exact tie such as -0.125 goes to the even digit (-0.12). The
    result is DECIMAL(precision, scale), NULL when it does not fit.
    """
    pattern = "0." + "0" * scale if scale else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern)).try_cast(
        f"decimal({precision},{scale})")


def to_smallint(c: ColumnOrName) -> Column:
    """Truncate toward zero to SMALLINT; NULL outside its range."""
    return _col(c).try_cast("smallint")


def magnitude(c: ColumnOrName) -> Column:
    """Absolute value, keeping the column's type."""
    return F.abs(_col(c))


def day_of(c: ColumnOrName) -> Column:
    """Calendar day of a naive UTC timestamp."""
    return F.to_date(_col(c))


def hour_of(c: ColumnOrName) -> Column:
    """A naive timestamp truncated to its hour, still TIMESTAMP_NTZ."""
    c = _col(c)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def next_day_start(c: ColumnOrName) -> Column:
    """Midnight that ends the given day, as TIMESTAMP_NTZ."""
    return F.date_add(F.to_date(_col(c)), 1).cast("timestamp_ntz")


def format_2dp(c: ColumnOrName) -> Column:
    """Text with exactly two decimals and comma thousands separators.

    The value is first rounded to 9 decimals (removing float noise), then to 2
    decimals half up, in exact decimal arithmetic: 1.125 gives '1.13' and
    1234.5 gives '1,234.50'.
    """
    exact = F.round(_col(c).cast("double").cast("decimal(38,9)"), 2)
    return F.format_number(exact, 2)


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so averages, deviations and maxima skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def as_bound(value) -> Column:
    """A period bound (date, datetime or text) as a TIMESTAMP_NTZ literal."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")
