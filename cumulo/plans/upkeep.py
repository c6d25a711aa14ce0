"""Correcting and compacting stored weather tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import day_of, nan_to_null, round_measure, to_smallint
from cumulo.operators.sequence import materialize, number_rows
from cumulo.plans.integrity import namesake_cities
from cumulo.sources import WeatherTables
from cumulo.sources.id_ranges import ID_COLUMNS, IdRanges
from cumulo.sources.tables import write_batch

ROWS_IN_FILE = 10_000_000


def _change_id(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _plain(df: DataFrame, name: str) -> DataFrame:
    """The columns that are stored: those of the schema, and the day of facts."""
    return df.select(*schemas.TABLES[name].names, *(["day"] if name in schemas.FACT_TABLES else []))


def merge_duplicate_cities(tables: WeatherTables, change_id: str | None = None) -> DataFrame:
    """Merge city rows that stand for the same city, and move all that refers to them.

    Cities are the same if their country is equal, and name and state are ignoring case and
    accents. The lowest id stays. Readings and log rows of the others move to it, and so
    do their locations, of which equal coordinates stay once. All five tables are replaced
    in one step; with nothing to merge they are left alone.

    Returns a row for each stored row that was moved or removed.
    """
    groups = materialize(namesake_cities(tables).select("city_id", F.col("group_city_id").alias("new_city_id")))
    merged = groups.where("city_id <> new_city_id")
    # Read before anything is replaced: the report lists the rows as they were.
    before = {name: tables.read(name) for name in ID_COLUMNS}
    grouped = before["city_location"].join(groups, "city_id")
    kept = grouped.groupBy("new_city_id", "latitude", "longitude").agg(F.min("location_id").alias("location_id"))
    doubled = materialize(grouped.select("location_id").join(kept, "location_id", "left_anti"))

    if not (merged.isEmpty() and doubled.isEmpty()):
        moved = {name: df.join(merged, "city_id", "left").withColumn("city_id", F.coalesce("new_city_id", "city_id"))
                 for name, df in before.items()}
        moved["city"] = before["city"].join(merged, "city_id", "left_anti")
        moved["city_location"] = moved["city_location"].join(doubled, "location_id", "left_anti")
        by_day = lambda df, name: df.repartitionByRange("day", ID_COLUMNS[name]).sortWithinPartitions("day")
        tables.replace({name: by_day(_plain(df, name), name) if name in schemas.FACT_TABLES else _plain(df, name)
                        for name, df in moved.items()}, change_id or _change_id("merge"))

    listed = lambda name, df, action: df.select(
        F.lit(name).alias("table_name"), F.col(ID_COLUMNS[name]).alias("row_id"), F.col("city_id").alias("old_city_id"),
        "new_city_id", action.alias("action"))
    places = grouped.join(doubled.withColumn("doubled", F.lit(True)), "location_id", "left").where("doubled or city_id <> new_city_id")
    changes = [listed("city_location", places, F.when(F.col("doubled"), "removed").otherwise("moved"))]
    changes += [listed(name, before[name].join(merged, "city_id"), F.lit("removed" if name == "city" else "moved"))
                for name in before if name != "city_location"]
    return reduce(DataFrame.unionByName, changes)


MERGE_DUPLICATE_CITIES_SQL = """
WITH grouped AS (
  SELECT city_id, min(city_id) OVER g AS new_city_id FROM city
  WINDOW g AS (PARTITION BY country_code, lower(strip_accents(name)), lower(strip_accents(state)))
  QUALIFY count(*) OVER g >= 2),
merged AS (SELECT * FROM grouped WHERE city_id <> new_city_id),
places AS (
  SELECT location_id, city_id, new_city_id,
         location_id > min(location_id) OVER (PARTITION BY new_city_id, latitude, longitude) AS doubled
  FROM city_location JOIN grouped USING (city_id))
SELECT 'city' AS table_name, city_id AS row_id, city_id AS old_city_id, new_city_id, 'removed' AS action FROM merged
UNION ALL SELECT 'city_location', location_id, city_id, new_city_id, CASE WHEN doubled THEN 'removed' ELSE 'moved' END
FROM places WHERE doubled OR city_id <> new_city_id
UNION ALL SELECT 'temperature', temperature_id, city_id, new_city_id, 'moved' FROM temperature JOIN merged USING (city_id)
UNION ALL SELECT 'climate_condition', climate_condition_id, city_id, new_city_id, 'moved' FROM climate_condition JOIN merged USING (city_id)
UNION ALL SELECT 'observations', obs_seq, city_id, new_city_id, 'moved' FROM observations JOIN merged USING (city_id)
"""


def _by_day(tables: WeatherTables, name: str) -> DataFrame:
    """Rows, smallest and largest id, and data files of each day of a table."""
    row_id = F.col(ID_COLUMNS[name])
    return (tables.read(name, with_file=True).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(row_id).alias("first_id"), F.max(row_id).alias("last_id"),
                 F.count_distinct("file").alias("files")))


def compact_weather_store(tables: WeatherTables, change_id: str | None = None) -> DataFrame:
    """Merge the small files that repeated loads leave into few for each day.

    A day gets one file for every ``ROWS_IN_FILE`` rows, and never more than it had. Rows
    are copied as they are; the three fact tables are replaced in one step, so readers
    find every row once at any time, and later loads append to the new folders.

    Returns, for each table and day, what the compacted store holds (``rows``, ``first_id``,
    ``last_id``) and the number of data files before and after.
    """
    before = {name: materialize(_by_day(tables, name)) for name in schemas.FACT_TABLES}
    contents = {}
    for name, days in before.items():
        files = F.least("files", F.ceil(F.col("rows") / ROWS_IN_FILE))
        slots = days.select(F.col("day").alias("_day"), files.alias("_files"))
        rows = tables.read(name).join(slots, F.col("day").eqNullSafe(F.col("_day")))
        slot = F.pmod(F.xxhash64(ID_COLUMNS[name]), "_files")
        # All rows of a day and slot meet in one task, which writes them to one file.
        by_day = rows.withColumn("_slot", slot).repartitionByRange("day", "_slot").sortWithinPartitions("day")
        contents[name] = _plain(by_day, name)
    tables.replace(contents, change_id or _change_id("compact"))
    reports = []
    for name, days in before.items():
        earlier = days.select(F.col("day").alias("_day"), F.col("files").alias("files_before"))
        found = _by_day(tables, name).join(earlier, F.col("day").eqNullSafe(F.col("_day")))
        reports.append(found.select(F.lit(name).alias("table_name"), "day", "rows", "first_id", "last_id", "files_before",
                                    F.col("files").alias("files_after")))
    return reduce(DataFrame.unionByName, reports)


# Log columns of each fact table, with how they are stored there.
_FACTS_IN_LOG = {
    "temperature": {"temperature_c": lambda c: round_measure(c, 5), "feels_temp_c": lambda c: round_measure(c, 5)},
    "climate_condition": {
        "weather_condition": F.col, "wind_speed": lambda c: round_measure(c, 8), "wind_deg": to_smallint,
        "humidity": lambda c: round_measure(c, 5), "clouds": lambda c: round_measure(c, 8)},
}


def restore_facts_from_log(tables: WeatherTables, batch_id: str | None = None) -> DataFrame:
    """Put readings back that the wide log has and a fact table lost.

    A log row is missing from a table that has no row of its city and date. Missing rows
    that agree in city, date and the table's measures are one reading, taken from the
    first of them. Readings of unknown cities, or with a measure that does not fit its
    column, stay out. New ids follow the existing ones in log order.

    Each table gets its readings as one batch: a stopped run is repeated with the same
    ``batch_id``, and another run finds nothing more to restore. Returns the restored readings.
    """
    batch_id = batch_id or _change_id("restore")
    log = (tables.observations.where("city_id is not null and date is not null")
           .join(tables.city.select("city_id"), "city_id", "left_semi"))
    doubles = ["wind_speed", "humidity", "clouds", "temperature_c", "feels_temp_c"]
    log = log.withColumns({c: nan_to_null(c) for c in doubles})
    ids, restored = IdRanges(tables, batch_id), {}
    for name, measures in _FACTS_IN_LOG.items():
        stored = tables.read(name, with_batch=True).where(~F.col("batch").eqNullSafe(F.lit(batch_id)))
        missing = (log.join(stored.select("city_id", "date"), ["city_id", "date"], "left_anti")
                   .groupBy("city_id", "date", *measures).agg(F.min("obs_seq").alias("obs_seq")))
        fitted = missing.select("obs_seq", "city_id", "date", *(F.struct(F.col(c).alias("logged"), put(c).alias("stored")).alias(c)
                                                                for c, put in measures.items()))
        fits = reduce(lambda a, b: a & b, [F.col(c)["logged"].isNull() | F.col(c)["stored"].isNotNull() for c in measures])
        rows = number_rows(fitted.where(fits), [F.col("obs_seq")], 0, "_rank")
        first = ids.take(name, rows.count())
        restored[name] = rows.select((F.col("_rank") + first).alias(ID_COLUMNS[name]), "obs_seq", "city_id", "date",
                                     *(F.col(c)["stored"].alias(c) for c in measures))
    ids.save()
    for name, rows in restored.items():
        write_batch(_plain(rows.withColumn("day", day_of("date")), name), tables.store_path(name), batch_id, "day")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(ID_COLUMNS[name]).alias("row_id"), "obs_seq", "city_id", "date")
        for name, rows in restored.items()])


RESTORE_FACTS_FROM_LOG_SQL = """
WITH log AS (
  SELECT obs_seq, city_id, date, weather_condition, wind_deg, CASE WHEN NOT isnan(wind_speed) THEN wind_speed END AS wind_speed,
         CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity, CASE WHEN NOT isnan(clouds) THEN clouds END AS clouds,
         CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
         CASE WHEN NOT isnan(feels_temp_c) THEN feels_temp_c END AS feels_temp_c
  FROM observations WHERE date IS NOT NULL AND city_id IN (SELECT city_id FROM city)),
warmth AS (
  SELECT min(obs_seq) AS obs_seq, city_id, date FROM log ANTI JOIN temperature USING (city_id, date)
  WHERE coalesce(abs(round(temperature_c, 2)) < 1000, true) AND coalesce(abs(round(feels_temp_c, 2)) < 1000, true)
  GROUP BY city_id, date, temperature_c, feels_temp_c),
climate AS (
  SELECT min(obs_seq) AS obs_seq, city_id, date FROM log ANTI JOIN climate_condition USING (city_id, date)
  WHERE coalesce(abs(round(humidity, 2)) < 1000, true) AND coalesce(abs(round(wind_speed, 2)) < 1000000, true)
    AND coalesce(abs(round(clouds, 2)) < 1000000, true) AND coalesce(wind_deg BETWEEN -32768 AND 32767, true)
  GROUP BY city_id, date, weather_condition, wind_speed, wind_deg, humidity, clouds)
SELECT 'temperature' AS table_name, (SELECT coalesce(max(temperature_id), 0) FROM temperature)
         + row_number() OVER (ORDER BY obs_seq) AS row_id, obs_seq, city_id, date FROM warmth
UNION ALL
SELECT 'climate_condition', (SELECT coalesce(max(climate_condition_id), 0) FROM climate_condition)
         + row_number() OVER (ORDER BY obs_seq), obs_seq, city_id, date FROM climate
"""
