"""Analytics reports over the whole history or a period.

All are grouped aggregates with partial aggregation before the shuffle; the
per-day "top city" reports rank already-aggregated (day, city) rows, so each
window partition holds at most one row per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.functions import day_of, hour_of, magnitude
from cumulo.operators.aggregates import exact_mean_double
from cumulo.operators.joins import with_city
from cumulo.operators.period import DEFAULT_END, DEFAULT_START, in_period
from cumulo.operators.ranking import top_per_group
from cumulo.sources import WeatherTables

_PERIOD = f"date > TIMESTAMP '{DEFAULT_START}' AND date < TIMESTAMP '{DEFAULT_END}'"


def daily_city_summary(tables: WeatherTables) -> DataFrame:
    """One row per city and UTC day: temperature range and mean, strongest wind, top condition.

    The most frequent condition breaks ties toward the smallest label. A day
    seen by only one of the fact tables gets 0 counts and NULL values for the
    other.
    """
    temp = (tables.temperature.withColumn("day", day_of("date")).groupBy("city_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("temperature_c").alias("min_temperature_c"),
                 F.max("temperature_c").alias("max_temperature_c"),
                 exact_mean_double("temperature_c").alias("avg_temperature_c")))
    climate = tables.climate_condition.withColumn("day", day_of("date"))
    wind = climate.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("climate_readings"), F.max("wind_speed").alias("max_wind_speed"))
    per_condition = (climate.where(F.col("weather_condition").isNotNull())
                     .groupBy("city_id", "day", "weather_condition").agg(F.count(F.lit(1)).alias("n")))
    top = per_condition.groupBy("city_id", "day").agg(
        F.min_by("weather_condition", F.struct(-F.col("n"), F.col("weather_condition")))
         .alias("top_condition"))
    climate_side = wind.join(top, ["city_id", "day"], "left")
    joined = temp.join(climate_side, ["city_id", "day"], "full_outer")
    return joined.select(
        "city_id", "day", F.coalesce("readings", F.lit(0)).alias("readings"),
        "min_temperature_c", "max_temperature_c", "avg_temperature_c",
        F.coalesce("climate_readings", F.lit(0)).alias("climate_readings"),
        "max_wind_speed", "top_condition")


DAILY_CITY_SUMMARY_SQL = """
WITH t AS (
  SELECT city_id, CAST(date AS DATE) AS day, COUNT(*) AS readings, MIN(temperature_c) AS mn,
         MAX(temperature_c) AS mx, CAST(SUM(temperature_c) AS DOUBLE) / COUNT(temperature_c) AS av
  FROM temperature GROUP BY 1, 2),
w AS (
  SELECT city_id, CAST(date AS DATE) AS day, COUNT(*) AS climate_readings, MAX(wind_speed) AS wind
  FROM climate_condition GROUP BY 1, 2),
c AS (
  SELECT city_id, CAST(date AS DATE) AS day, weather_condition, COUNT(*) AS n
  FROM climate_condition WHERE weather_condition IS NOT NULL GROUP BY 1, 2, 3),
top AS (
  SELECT city_id, day, weather_condition AS top_condition FROM c
  QUALIFY ROW_NUMBER() OVER (PARTITION BY city_id, day ORDER BY n DESC, weather_condition) = 1)
SELECT COALESCE(t.city_id, w.city_id) AS city_id, COALESCE(t.day, w.day) AS day,
       COALESCE(t.readings, 0) AS readings, t.mn AS min_temperature_c, t.mx AS max_temperature_c,
       t.av AS avg_temperature_c, COALESCE(w.climate_readings, 0) AS climate_readings,
       w.wind AS max_wind_speed, top.top_condition
FROM t FULL OUTER JOIN w ON t.city_id = w.city_id AND t.day = w.day
LEFT JOIN top ON top.city_id = COALESCE(t.city_id, w.city_id) AND top.day = COALESCE(t.day, w.day)
"""


def monthly_country_temperature(tables: WeatherTables) -> DataFrame:
    """Mean temperature per country and calendar month over all history.

    A reading repeated under another id (same city, time and values) counts
    once; readings of cities missing from ``city`` are dropped.
    """
    readings = tables.temperature.select("city_id", "date", "temperature_c", "feels_temp_c").distinct()
    cities = tables.city.select("city_id", "country_code")
    joined = readings.join(cities, "city_id", "inner").withColumn(
        "month", F.trunc(day_of("date"), "month"))
    return joined.groupBy("country_code", "month").agg(
        F.count("temperature_c").alias("readings"), F.count_distinct("city_id").alias("cities"),
        exact_mean_double("temperature_c").alias("avg_temperature_c"))


MONTHLY_COUNTRY_TEMPERATURE_SQL = """
WITH r AS (SELECT DISTINCT city_id, date, temperature_c, feels_temp_c FROM temperature)
SELECT c.country_code, CAST(date_trunc('month', r.date) AS DATE) AS month,
       COUNT(r.temperature_c) AS readings, COUNT(DISTINCT r.city_id) AS cities,
       CAST(SUM(r.temperature_c) AS DOUBLE) / COUNT(r.temperature_c) AS avg_temperature_c
FROM r JOIN city c ON c.city_id = r.city_id GROUP BY 1, 2
"""


def condition_share_by_country(tables: WeatherTables, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    """Share of each condition among a country's readings in the period."""
    climate = in_period(tables.climate_condition, start, end).where(
        F.col("weather_condition").isNotNull()).select("city_id", "weather_condition")
    joined = climate.join(tables.city.select("city_id", "country_code"), "city_id", "inner")
    counts = joined.groupBy("country_code", "weather_condition").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("country_code"))
    return counts.withColumn("share", F.col("readings") / total)


CONDITION_SHARE_BY_COUNTRY_SQL = f"""
WITH k AS (
  SELECT c.country_code, w.weather_condition, COUNT(*) AS readings
  FROM climate_condition w JOIN city c ON c.city_id = w.city_id
  WHERE {_PERIOD.replace('date', 'w.date')} AND w.weather_condition IS NOT NULL GROUP BY 1, 2)
SELECT country_code, weather_condition, readings,
       readings / SUM(readings) OVER (PARTITION BY country_code) AS share
FROM k
"""


def feels_like_gap_by_city(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Felt minus measured temperature per city over the period's complete pairs."""
    pairs = in_period(tables.temperature, start, end).where(
        F.col("temperature_c").isNotNull() & F.col("feels_temp_c").isNotNull())
    gap = F.col("feels_temp_c") - F.col("temperature_c")
    return pairs.withColumn("_gap", gap).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("pairs"), exact_mean_double("_gap").alias("avg_gap"),
        F.min("_gap").alias("min_gap"), F.max("_gap").alias("max_gap"))


FEELS_LIKE_GAP_BY_CITY_SQL = f"""
SELECT city_id, COUNT(*) AS pairs,
       CAST(SUM(feels_temp_c - temperature_c) AS DOUBLE) / COUNT(*) AS avg_gap,
       CAST(MIN(feels_temp_c - temperature_c) AS DECIMAL(6,2)) AS min_gap,
       CAST(MAX(feels_temp_c - temperature_c) AS DECIMAL(6,2)) AS max_gap
FROM temperature
WHERE {_PERIOD} AND temperature_c IS NOT NULL AND feels_temp_c IS NOT NULL GROUP BY city_id
"""


def city_poll_coverage(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Readings, hours with readings and repeated observation times per city.

    Counted in stages, each on already-reduced rows: readings per exact time,
    then per hour, then per city.
    """
    facts = in_period(tables.temperature, start, end).select("city_id", "date")
    per_time = facts.groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_time.withColumn("_hour", hour_of("date")).groupBy("city_id", "_hour").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("times"))
    per_city = per_hour.groupBy("city_id").agg(
        F.sum("n").cast("long").alias("readings"), F.count(F.lit(1)).alias("hours_with_readings"),
        F.sum("times").cast("long").alias("_times"))
    return per_city.select("city_id", "readings", "hours_with_readings",
                           (F.col("readings") - F.col("_times")).alias("repeated"))


CITY_POLL_COVERAGE_SQL = f"""
SELECT city_id, COUNT(*) AS readings, COUNT(DISTINCT date_trunc('hour', date)) AS hours_with_readings,
       COUNT(*) - COUNT(DISTINCT date) AS repeated
FROM temperature WHERE {_PERIOD} GROUP BY city_id
"""


def _daily_top(facts: DataFrame, tables: WeatherTables, value, out: str) -> DataFrame:
    per_city = facts.withColumn("day", day_of("date")).groupBy("day", "city_id").agg(
        F.max(value).alias(out))
    named = with_city(per_city, tables.city, name_as="city_name")
    return top_per_group(named, ["day"], F.col(out), [F.col("city_id")]).select(
        "day", "city_id", "city_name", out)


def daily_top_wind(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """For every day of the period, the known city with the strongest wind."""
    return _daily_top(in_period(tables.climate_condition, start, end), tables,
                      F.col("wind_speed"), "max_wind_speed")


def daily_top_abs_temperature(tables: WeatherTables, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """For every day of the period, the known city with the largest temperature magnitude."""
    return _daily_top(in_period(tables.temperature, start, end), tables,
                      magnitude("temperature_c"), "max_abs_temperature_c")


_DAILY_TOP = """
WITH k AS (
  SELECT CAST(f.date AS DATE) AS day, f.city_id, c.name AS city_name, MAX({value}) AS {out}
  FROM {table} f JOIN city c ON c.city_id = f.city_id
  WHERE {period} GROUP BY 1, 2, 3)
SELECT day, city_id, city_name, {out} FROM k
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY {out} DESC NULLS LAST, city_id) = 1
"""
DAILY_TOP_WIND_SQL = _DAILY_TOP.format(value="f.wind_speed", out="max_wind_speed",
                                       table="climate_condition", period=_PERIOD.replace("date", "f.date"))
DAILY_TOP_ABS_TEMPERATURE_SQL = _DAILY_TOP.format(
    value="abs(f.temperature_c)", out="max_abs_temperature_c", table="temperature",
    period=_PERIOD.replace("date", "f.date"))


def approx_reporting_cities_per_day(tables: WeatherTables, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct reporting cities per UTC day (HyperLogLog++ sketches).

    Sketches merge across partitions, so a day's estimate never needs its
    rows in one place; the default 1% relative error keeps estimates well
    within 5% of the exact count.
    """
    return (tables.temperature.withColumn("day", day_of("date")).groupBy("day")
            .agg(F.approx_count_distinct("city_id", relative_error).cast("double")
                 .alias("reporting_cities")))


def approx_city_temperature_median(tables: WeatherTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median temperature per city over all history.

    ``percentile_approx`` keeps a mergeable quantile summary per city and
    partition; with the default accuracy the rank error is at most n/10,000.
    """
    facts = tables.temperature.where(F.col("temperature_c").isNotNull())
    return facts.groupBy("city_id").agg(
        F.percentile_approx("temperature_c", 0.5, accuracy).alias("median_temperature_c"))


def city_wind_rose(tables: WeatherTables) -> DataFrame:
    """Readings and wind speed per city and compass direction, over all history.

    ``sector`` is the nearest of 16 directions, clockwise from 0 for north. Only readings
    with both a direction and a speed count.
    """
    sector = F.floor((F.pmod(F.col("wind_deg").cast("int"), F.lit(360)) + 11.25) / 22.5).cast("int") % 16
    found = (tables.climate_condition.where(F.col("wind_deg").isNotNull() & F.col("wind_speed").isNotNull())
             .groupBy("city_id", sector.alias("sector"))
             .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("wind_speed").cast("double")).alias("avg_wind_speed"),
                  F.max("wind_speed").alias("max_wind_speed")))
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("city_id"))
    return found.select("city_id", "sector", "readings", share.alias("share"), "avg_wind_speed", "max_wind_speed")


CITY_WIND_ROSE_SQL = """
SELECT city_id, CAST(floor((((wind_deg % 360) + 360) % 360 + 11.25) / 22.5) AS INT) % 16 AS sector, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share, avg(CAST(wind_speed AS DOUBLE)) AS avg_wind_speed,
       max(wind_speed) AS max_wind_speed
FROM climate_condition WHERE wind_deg IS NOT NULL AND wind_speed IS NOT NULL GROUP BY 1, 2
"""
