"""Row selection by period, by days and by natural key; measure casts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulo.functions import as_bound, fold_python, fold_text

# The reporting period the jobs answer by default: the calendar year 2024,
# both bounds exclusive (a reading at exactly 2024-01-01 00:00:00 is out).
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2025-01-01 00:00:00"

MEASURES = ("temperature_c", "feels_temp_c", "wind_speed", "humidity", "clouds")


def _as_day(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def in_period(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    """Rows with ``start < col < end``; both bounds exclusive.

    When the frame carries a ``day`` column (the partition column of stored
    fact tables), the matching day range is added too, so whole day folders
    outside the period are never listed or read.
    """
    cond = (F.col(col) > as_bound(start)) & (F.col(col) < as_bound(end))
    if "day" in df.columns and not isinstance(start, Column) and not isinstance(end, Column):
        cond = cond & F.col("day").between(F.lit(_as_day(start).isoformat()).cast("date"),
                                           F.lit(_as_day(end).isoformat()).cast("date"))
    return df.where(cond)


def day_bounds(first, last) -> tuple[str, str]:
    """Exclusive timestamp bounds of the whole days ``first`` .. ``last``."""
    start = _as_day(first)
    end = _as_day(last) + _dt.timedelta(days=1)
    return f"{start.isoformat()} 00:00:00", f"{end.isoformat()} 00:00:00"


def in_days(df: DataFrame, first, last, col: str = "date") -> DataFrame:
    """Rows after midnight starting ``first`` and before the midnight ending ``last``."""
    start, end = day_bounds(first, last)
    return in_period(df, start, end, col)


def match_city_key(city: DataFrame, name: str, state: str | None, country_code: int) -> DataFrame:
    """City rows whose key equals (name, state, country_code) ignoring case and accents.

    A NULL ``state`` matches only NULL. Values are compared as data, never
    spliced into SQL text, so apostrophes need no escaping.
    """
    folded_state = fold_python(state)
    state_match = (F.col("state").isNull() if state is None
                   else fold_text(F.col("state")) == F.lit(folded_state))
    return (city.where(F.col("country_code") == F.lit(country_code))
                .where((fold_text(F.col("name")) == F.lit(fold_python(name))) & state_match))


def measures_as_double(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Cast the decimal measures present in ``df`` to DOUBLE for charting."""
    present = {c: F.col(c).cast("double") for c in cols if c in df.columns}
    return df.withColumns(present) if present else df
