"""Series behind the two dashboard pages, as DataFrames (no per-city loops).

* temperature history of every known city, for all time;
* the available period (first and last reading of the climate table);
* the mean temperature per city over chosen whole days;
* the wind history of the cities that were active in those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.operators.aggregates import date_bounds, exact_mean_double
from cumulo.operators.joins import of_active_cities, with_city
from cumulo.operators.period import in_days, match_city_key, measures_as_double
from cumulo.sources import WeatherTables


def temperature_history(tables: WeatherTables) -> DataFrame:
    """Every temperature reading of a known city, with its name, as DOUBLE."""
    facts = tables.temperature.select("city_id", "date", "temperature_c", "feels_temp_c")
    named = with_city(facts, tables.city)
    return measures_as_double(named).select("city_id", "name", "date", "temperature_c",
                                            "feels_temp_c")


TEMPERATURE_HISTORY_SQL = """
SELECT t.city_id, c.name, t.date, CAST(t.temperature_c AS DOUBLE) AS temperature_c,
       CAST(t.feels_temp_c AS DOUBLE) AS feels_temp_c
FROM temperature t JOIN city c ON c.city_id = t.city_id
"""


def available_period(tables: WeatherTables) -> DataFrame:
    """First and last reading time of the climate table (the default date range)."""
    return date_bounds(tables.climate_condition.select("date"))


AVAILABLE_PERIOD_SQL = """
SELECT MIN(date) AS first_available_date, MAX(date) AS last_available_date FROM climate_condition
"""


def default_days(tables: WeatherTables):
    """The days of :func:`available_period`, as two dates (None when empty)."""
    row = available_period(tables).first()
    if row is None or row["first_available_date"] is None:
        return None, None
    return row["first_available_date"].date(), row["last_available_date"].date()


def _days(tables: WeatherTables, first, last):
    if first is None or last is None:
        d_first, d_last = default_days(tables)
        first = d_first if first is None else first
        last = d_last if last is None else last
    return first, last


def active_cities(tables: WeatherTables, first, last) -> DataFrame:
    """Known cities with at least one temperature reading in the days."""
    active = in_days(tables.temperature, first, last).select("city_id").distinct()
    return active.join(tables.city.select("city_id"), "city_id", "left_semi")


def avg_temperature_for_days(tables: WeatherTables, first=None, last=None) -> DataFrame:
    """Mean temperature per known city over whole days ``first``..``last``.

    A reading at exactly midnight starting ``first`` is out. Namesakes give
    separate rows with the same ``city`` label. The days default to the
    available period.
    """
    first, last = _days(tables, first, last)
    if first is None:
        return tables.spark.createDataFrame([], "city string, avg_temperature_c double")
    facts = in_days(tables.temperature, first, last)
    means = facts.groupBy("city_id").agg(exact_mean_double("temperature_c").alias("avg_temperature_c"))
    return with_city(means, tables.city, name_as="city").select("city", "avg_temperature_c")


AVG_TEMPERATURE_FOR_DAYS_SQL = """
WITH b AS (SELECT CAST(CAST(MIN(date) AS DATE) AS TIMESTAMP) AS lo,
                  CAST(CAST(MAX(date) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS hi
           FROM climate_condition)
SELECT c.name AS city, CAST(SUM(t.temperature_c) AS DOUBLE) / COUNT(t.temperature_c) AS avg_temperature_c
FROM temperature t JOIN city c ON c.city_id = t.city_id, b
WHERE t.date > b.lo AND t.date < b.hi
GROUP BY t.city_id, c.name
"""


def wind_history(tables: WeatherTables, first=None, last=None, clip: bool = False) -> DataFrame:
    """Wind speed of the cities active in the days.

    By default the days only choose the cities and every climate reading of
    those cities is returned, as the dashboard plots it; ``clip=True`` keeps
    only readings inside the days.
    """
    first, last = _days(tables, first, last)
    if first is None:
        return tables.spark.createDataFrame(
            [], "city_id bigint, name string, date timestamp_ntz, wind_speed double")
    climate = tables.climate_condition
    if clip:
        climate = in_days(climate, first, last)
    chosen = of_active_cities(climate.select("city_id", "date", "wind_speed"),
                              active_cities(tables, first, last))
    named = with_city(chosen, tables.city)
    return measures_as_double(named, ("wind_speed",)).select("city_id", "name", "date", "wind_speed")


def wind_history_clipped(tables: WeatherTables, first=None, last=None) -> DataFrame:
    """:func:`wind_history` restricted to readings inside the days."""
    return wind_history(tables, first, last, clip=True)


_WIND = """
WITH b AS (SELECT CAST(CAST(MIN(date) AS DATE) AS TIMESTAMP) AS lo,
                  CAST(CAST(MAX(date) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS hi
           FROM climate_condition),
active AS (SELECT DISTINCT t.city_id FROM temperature t, b
           WHERE t.date > b.lo AND t.date < b.hi)
SELECT w.city_id, c.name, w.date, CAST(w.wind_speed AS DOUBLE) AS wind_speed
FROM climate_condition w JOIN city c ON c.city_id = w.city_id, b
WHERE w.city_id IN (SELECT city_id FROM active)
"""
WIND_HISTORY_SQL = _WIND
WIND_HISTORY_CLIPPED_SQL = _WIND + " AND w.date > b.lo AND w.date < b.hi"


def readings_for_city(tables: WeatherTables, name: str, state: str | None,
                      country_code: int) -> DataFrame:
    """Temperature readings of the city with this natural key.

    Name and state compare ignoring case and accents; a NULL state matches
    only NULL. Values are bound as data, so apostrophes are ordinary text.
    """
    chosen = match_city_key(tables.city, name, state, country_code).select("city_id")
    return (tables.temperature.join(chosen, "city_id", "left_semi")
            .select("temperature_id", "city_id", "date", "temperature_c", "feels_temp_c"))


def dashboard_pages(tables: WeatherTables, first=None, last=None) -> DataFrame:
    """All dashboard series in one long (tidy) frame for a charting client.

    Columns: ``series``, ``city_id``, ``name``, ``date``, ``measure``,
    ``value``. Series are ``temperature_history`` (measures temperature_c and
    feels_temp_c), ``available_period`` (measures first and last, in
    ``date``), ``avg_temperature`` and ``wind_history``.
    """
    first, last = _days(tables, first, last)
    history = temperature_history(tables).select(
        F.lit("temperature_history").alias("series"), "city_id", "name", "date",
        F.explode(F.array(
            F.struct(F.lit("temperature_c").alias("measure"), F.col("temperature_c").alias("value")),
            F.struct(F.lit("feels_temp_c").alias("measure"), F.col("feels_temp_c").alias("value")),
        )).alias("m")).select("series", "city_id", "name", "date", "m.measure", "m.value")
    period = available_period(tables).select(
        F.lit("available_period").alias("series"), F.lit(None).cast("bigint").alias("city_id"),
        F.lit(None).cast("string").alias("name"),
        F.explode(F.array(
            F.struct(F.col("first_available_date").alias("date"), F.lit("first").alias("measure")),
            F.struct(F.col("last_available_date").alias("date"), F.lit("last").alias("measure")),
        )).alias("m")).select("series", "city_id", "name", "m.date", "m.measure",
                              F.lit(None).cast("double").alias("value"))
    parts = [history, period]
    if first is not None:
        facts = in_days(tables.temperature, first, last)
        means = facts.groupBy("city_id").agg(exact_mean_double("temperature_c").alias("value"))
        parts.append(with_city(means, tables.city).select(
            F.lit("avg_temperature").alias("series"), "city_id", "name",
            F.lit(None).cast("timestamp_ntz").alias("date"),
            F.lit("avg_temperature_c").alias("measure"), "value"))
        parts.append(wind_history(tables, first, last).select(
            F.lit("wind_history").alias("series"), "city_id", "name", "date",
            F.lit("wind_speed").alias("measure"), F.col("wind_speed").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
