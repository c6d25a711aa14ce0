"""Integrity reports over the weather tables.

Parquet tables do not enforce the declared NOT NULL, length, primary, unique
and foreign keys, so these reports find what a constrained database would
have refused, plus ingest-specific anomalies: the log disagreeing with the
facts, repeated readings, late arrivals, namesakes and moved coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.functions import fold_text
from cumulo.operators.joins import orphans
from cumulo.operators.quality import late_arrivals, max_length, min_length, not_null, repeated_keys, rule_violations
from cumulo.sources import WeatherTables


def _union(frames):
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def invalid_rows(tables: WeatherTables) -> DataFrame:
    """Rows breaking the declared NOT NULL and length rules of the five tables.

    Lengths count characters. ``country_alpha_2`` is a two-character code, so a
    longer value is 'too_long' and a shorter one 'too_short'.
    """
    return _union([
        rule_violations(tables.country, "country", F.col("country_code"), [
            not_null("country_code"), not_null("country"), not_null("country_alpha_2"),
            max_length("country", 255), max_length("country_alpha_2", 2),
            min_length("country_alpha_2", 2)]),
        rule_violations(tables.city, "city", F.col("city_id"), [
            not_null("city_id"), not_null("country_code"), not_null("name"),
            max_length("name", 255), max_length("state", 255)]),
        rule_violations(tables.city_location, "city_location", F.col("location_id"), [
            not_null("location_id"), not_null("city_id"), not_null("latitude"),
            not_null("longitude")]),
        rule_violations(tables.temperature, "temperature", F.col("temperature_id"), [
            not_null("temperature_id"), not_null("city_id"), not_null("date")]),
        rule_violations(tables.climate_condition, "climate_condition", F.col("climate_condition_id"), [
            not_null("climate_condition_id"), not_null("city_id"), not_null("date"),
            max_length("weather_condition", 255)]),
    ])


INVALID_ROWS_SQL = """
SELECT 'country' AS table_name, CAST(country_code AS BIGINT) AS row_id, c AS column_name, r AS rule
FROM (SELECT country_code, unnest([
        CASE WHEN country_code IS NULL THEN {'c': 'country_code', 'r': 'not_null'} END,
        CASE WHEN country IS NULL THEN {'c': 'country', 'r': 'not_null'} END,
        CASE WHEN country_alpha_2 IS NULL THEN {'c': 'country_alpha_2', 'r': 'not_null'} END,
        CASE WHEN length(country) > 255 THEN {'c': 'country', 'r': 'too_long'} END,
        CASE WHEN length(country_alpha_2) > 2 THEN {'c': 'country_alpha_2', 'r': 'too_long'} END,
        CASE WHEN length(country_alpha_2) < 2 THEN {'c': 'country_alpha_2', 'r': 'too_short'} END
      ], recursive := true) FROM country) WHERE c IS NOT NULL
UNION ALL
SELECT 'city', city_id, c, r
FROM (SELECT city_id, unnest([
        CASE WHEN city_id IS NULL THEN {'c': 'city_id', 'r': 'not_null'} END,
        CASE WHEN country_code IS NULL THEN {'c': 'country_code', 'r': 'not_null'} END,
        CASE WHEN name IS NULL THEN {'c': 'name', 'r': 'not_null'} END,
        CASE WHEN length(name) > 255 THEN {'c': 'name', 'r': 'too_long'} END,
        CASE WHEN length(state) > 255 THEN {'c': 'state', 'r': 'too_long'} END
      ], recursive := true) FROM city) WHERE c IS NOT NULL
UNION ALL
SELECT 'city_location', location_id, c, r
FROM (SELECT location_id, unnest([
        CASE WHEN location_id IS NULL THEN {'c': 'location_id', 'r': 'not_null'} END,
        CASE WHEN city_id IS NULL THEN {'c': 'city_id', 'r': 'not_null'} END,
        CASE WHEN latitude IS NULL THEN {'c': 'latitude', 'r': 'not_null'} END,
        CASE WHEN longitude IS NULL THEN {'c': 'longitude', 'r': 'not_null'} END
      ], recursive := true) FROM city_location) WHERE c IS NOT NULL
UNION ALL
SELECT 'temperature', temperature_id, c, r
FROM (SELECT temperature_id, unnest([
        CASE WHEN temperature_id IS NULL THEN {'c': 'temperature_id', 'r': 'not_null'} END,
        CASE WHEN city_id IS NULL THEN {'c': 'city_id', 'r': 'not_null'} END,
        CASE WHEN date IS NULL THEN {'c': 'date', 'r': 'not_null'} END
      ], recursive := true) FROM temperature) WHERE c IS NOT NULL
UNION ALL
SELECT 'climate_condition', climate_condition_id, c, r
FROM (SELECT climate_condition_id, unnest([
        CASE WHEN climate_condition_id IS NULL THEN {'c': 'climate_condition_id', 'r': 'not_null'} END,
        CASE WHEN city_id IS NULL THEN {'c': 'city_id', 'r': 'not_null'} END,
        CASE WHEN date IS NULL THEN {'c': 'date', 'r': 'not_null'} END,
        CASE WHEN length(weather_condition) > 255 THEN {'c': 'weather_condition', 'r': 'too_long'} END
      ], recursive := true) FROM climate_condition) WHERE c IS NOT NULL
"""


def orphan_rows(tables: WeatherTables) -> DataFrame:
    """Rows whose foreign key points at a missing parent (NULL keys are not orphans)."""
    city = tables.city
    refs = [
        ("city", city, "city_id", "country_code", tables.country, "country_code"),
        ("city_location", tables.city_location, "location_id", "city_id", city, "city_id"),
        ("temperature", tables.temperature, "temperature_id", "city_id", city, "city_id"),
        ("climate_condition", tables.climate_condition, "climate_condition_id", "city_id", city,
         "city_id"),
    ]
    return _union([
        orphans(child.select(pk, fk), parent, fk, parent_key).select(
            F.lit(name).alias("child_table"), F.col(pk).cast("bigint").alias("child_id"),
            F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value"))
        for name, child, pk, fk, parent, parent_key in refs])


ORPHAN_ROWS_SQL = """
SELECT 'city' AS child_table, city_id AS child_id, 'country_code' AS fk_column,
       CAST(country_code AS BIGINT) AS fk_value
FROM city WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM country WHERE country_code IS NOT NULL)
UNION ALL
SELECT 'city_location', location_id, 'city_id', city_id FROM city_location
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'temperature', temperature_id, 'city_id', city_id FROM temperature
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'climate_condition', climate_condition_id, 'city_id', city_id FROM climate_condition
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
"""


def _folded_city(city: DataFrame) -> DataFrame:
    return city.withColumns({"_name_key": fold_text("name"), "_state_key": fold_text("state")})


def duplicate_keys(tables: WeatherTables) -> DataFrame:
    """Rows sharing a primary or unique key with another row.

    City names and states compare case- and accent-insensitively; a NULL
    component never equals anything, so a NULL state is never a duplicate.
    """
    return _union([
        repeated_keys(tables.country, "country", "primary", "country_code", ["country_code"]),
        repeated_keys(tables.city, "city", "primary", "city_id", ["city_id"]),
        repeated_keys(tables.city_location, "city_location", "primary", "location_id", ["location_id"]),
        repeated_keys(tables.temperature, "temperature", "primary", "temperature_id",
                      ["temperature_id"]),
        repeated_keys(tables.climate_condition, "climate_condition", "primary",
                      "climate_condition_id", ["climate_condition_id"]),
        repeated_keys(_folded_city(tables.city), "city", "unique", "city_id",
                      ["country_code", "_name_key", "_state_key"]),
        repeated_keys(tables.city_location, "city_location", "unique", "location_id",
                      ["city_id", "latitude", "longitude"]),
    ])


def log_vs_facts_mismatch(tables: WeatherTables) -> DataFrame:
    """(city_id, date) points where the log, temperature and climate counts differ.

    The three tables are stacked and counted in one grouped aggregate, so no
    row-by-row join (which would fan out on repeated readings) is needed.
    NULL keys of the log are counted under a NULL group.
    """
    def tagged(df, which):
        return df.select("city_id", "date", *[F.lit(1 if w == which else 0).alias(w)
                                              for w in ("log", "temp", "clim")])
    stacked = _union([tagged(tables.observations, "log"), tagged(tables.temperature, "temp"),
                      tagged(tables.climate_condition, "clim")])
    counts = stacked.groupBy("city_id", "date").agg(
        F.sum("log").cast("long").alias("log_rows"), F.sum("temp").cast("long").alias("temperature_rows"),
        F.sum("clim").cast("long").alias("climate_rows"))
    return counts.where((F.col("log_rows") != F.col("temperature_rows"))
                        | (F.col("log_rows") != F.col("climate_rows")))


LOG_VS_FACTS_MISMATCH_SQL = """
WITH s AS (
  SELECT city_id, date, 1 AS l, 0 AS t, 0 AS c FROM observations
  UNION ALL SELECT city_id, date, 0, 1, 0 FROM temperature
  UNION ALL SELECT city_id, date, 0, 0, 1 FROM climate_condition)
SELECT city_id, date, CAST(SUM(l) AS BIGINT) AS log_rows, CAST(SUM(t) AS BIGINT) AS temperature_rows,
       CAST(SUM(c) AS BIGINT) AS climate_rows
FROM s GROUP BY city_id, date HAVING SUM(l) <> SUM(t) OR SUM(l) <> SUM(c)
"""


def repeated_readings(tables: WeatherTables) -> DataFrame:
    """(city_id, date) points held by two or more temperature rows."""
    return (tables.temperature.groupBy("city_id", "date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(F.struct("temperature_c", "feels_temp_c")).alias("distinct_values"))
            .where(F.col("readings") >= 2))


REPEATED_READINGS_SQL = """
SELECT city_id, date, COUNT(*) AS readings,
       COUNT(DISTINCT {'t': temperature_c, 'f': feels_temp_c}) AS distinct_values
FROM temperature GROUP BY city_id, date HAVING COUNT(*) >= 2
"""


def late_readings(tables: WeatherTables, block_size: int = 1 << 20) -> DataFrame:
    """Readings older than a reading of the same city that arrived before them."""
    return late_arrivals(tables.temperature, "city_id", "temperature_id", "date", block_size)


LATE_READINGS_SQL = """
SELECT temperature_id, city_id, date, latest_before,
       CAST(date_diff('second', date, latest_before) AS BIGINT) AS lateness_seconds
FROM (SELECT *, MAX(date) OVER (PARTITION BY city_id ORDER BY temperature_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM temperature)
WHERE date < latest_before
"""


def namesake_cities(tables: WeatherTables) -> DataFrame:
    """City rows that are one city under case- and accent-insensitive keys."""
    group = Window.partitionBy("country_code", "_name_key", "_state_key")
    folded = _folded_city(tables.city)
    return (folded.select("city_id", F.min("city_id").over(group).alias("group_city_id"),
                          F.count(F.lit(1)).over(group).alias("group_size"))
                  .where(F.col("group_size") >= 2))


NAMESAKE_CITIES_SQL = """
SELECT city_id, MIN(city_id) OVER g AS group_city_id, COUNT(*) OVER g AS group_size
FROM city
WINDOW g AS (PARTITION BY country_code, lower(strip_accents(name)), lower(strip_accents(state)))
QUALIFY COUNT(*) OVER g >= 2
"""


def cities_with_moved_locations(tables: WeatherTables) -> DataFrame:
    """Cities with two or more distinct coordinate pairs, and their spread."""
    points = tables.city_location.select("city_id", "latitude", "longitude").distinct()
    return (points.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("locations"),
                 (F.max("latitude") - F.min("latitude")).alias("lat_span"),
                 (F.max("longitude") - F.min("longitude")).alias("lon_span"))
            .where(F.col("locations") >= 2))


CITIES_WITH_MOVED_LOCATIONS_SQL = """
SELECT city_id, COUNT(*) AS locations,
       CAST(MAX(latitude) - MIN(latitude) AS DECIMAL(11,8)) AS lat_span,
       CAST(MAX(longitude) - MIN(longitude) AS DECIMAL(12,8)) AS lon_span
FROM (SELECT DISTINCT city_id, latitude, longitude FROM city_location)
GROUP BY city_id HAVING COUNT(*) >= 2
"""


DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'country' AS table_name, 'primary' AS key_name, CAST(country_code AS BIGINT) AS row_id,
         COUNT(*) OVER (PARTITION BY country_code) AS group_size FROM country WHERE country_code IS NOT NULL
  UNION ALL SELECT 'city', 'primary', city_id, COUNT(*) OVER (PARTITION BY city_id)
  FROM city WHERE city_id IS NOT NULL
  UNION ALL SELECT 'city_location', 'primary', location_id, COUNT(*) OVER (PARTITION BY location_id)
  FROM city_location WHERE location_id IS NOT NULL
  UNION ALL SELECT 'temperature', 'primary', temperature_id, COUNT(*) OVER (PARTITION BY temperature_id)
  FROM temperature WHERE temperature_id IS NOT NULL
  UNION ALL SELECT 'climate_condition', 'primary', climate_condition_id,
         COUNT(*) OVER (PARTITION BY climate_condition_id)
  FROM climate_condition WHERE climate_condition_id IS NOT NULL
  UNION ALL SELECT 'city', 'unique', city_id,
         COUNT(*) OVER (PARTITION BY country_code, lower(strip_accents(name)), lower(strip_accents(state)))
  FROM city WHERE country_code IS NOT NULL AND name IS NOT NULL AND state IS NOT NULL
  UNION ALL SELECT 'city_location', 'unique', location_id,
         COUNT(*) OVER (PARTITION BY city_id, latitude, longitude)
  FROM city_location WHERE city_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT table_name, key_name, row_id, CAST(group_size AS BIGINT) AS group_size FROM k WHERE group_size > 1
"""
