"""Weather spells: unbroken runs of readings with the same condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.functions import day_of
from cumulo.sources import WeatherTables

WEATHER_SPELLS_SQL = """
WITH marked AS (
  SELECT *, weather_condition IS DISTINCT FROM lag(weather_condition) OVER w AS begins
  FROM climate_condition WHERE weather_condition IS NOT NULL
  WINDOW w AS (PARTITION BY city_id ORDER BY date, climate_condition_id)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY city_id ORDER BY date, climate_condition_id) AS spell FROM marked)
SELECT arg_min(climate_condition_id, (date, climate_condition_id)) AS first_id, city_id,
       any_value(weather_condition) AS weather_condition, min(date) AS first_date, max(date) AS last_date,
       count(*) AS readings
FROM numbered GROUP BY city_id, spell
"""


def weather_spells(tables: WeatherTables) -> DataFrame:
    """One row per longest run of consecutive readings of a city with the same condition.

    Readings follow each other by date, then id; those without a condition are left
    out, and gaps in time end no spell. Runs are found within each city and day first. A
    run at the start of a day that continues the city's last run before it is then added
    to that, over one row per city and day. So no task sees all readings of a busy city.
    """
    rows = tables.climate_condition.where(F.col("weather_condition").isNotNull()).select(
        "city_id", day_of("date").alias("day"), "date", F.col("climate_condition_id").alias("id"),
        F.col("weather_condition").alias("condition"))
    order = Window.partitionBy("city_id", "day").orderBy("date", "id")
    begins = ~F.col("condition").eqNullSafe(F.lag("condition").over(order))
    runs = (rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
            .groupBy("city_id", "day", "run").agg(
                F.min(F.struct("date", "id")).alias("first"), F.max("date").alias("last_date"),
                F.first("condition").alias("condition"), F.count(F.lit(1)).alias("readings")))

    # For each city and day: which run is open at its end, and whether its first run goes on from before.
    days = runs.groupBy("city_id", "day").agg(
        F.min_by("condition", "run").alias("opening"), F.max_by("condition", "run").alias("closing"),
        F.max_by("first", "run").alias("last_run"), F.max("run").alias("runs"))
    by_day = Window.partitionBy("city_id").orderBy("day")
    days = days.withColumn("goes_on", F.coalesce(F.col("opening") == F.lag("closing").over(by_day), F.lit(False)))
    begun = F.when(~(F.col("goes_on") & (F.col("runs") == 1)), F.col("last_run"))
    days = days.withColumn("open", F.last(begun, ignorenulls=True).over(by_day))
    days = days.withColumn("before", F.lag("open").over(by_day)).where("goes_on").select(
        "city_id", "day", F.lit(1).cast("long").alias("run"), "before")
    joined = runs.join(days, ["city_id", "day", "run"], "left").withColumn("spell", F.coalesce("before", "first"))
    return joined.groupBy("city_id", "spell").agg(
        F.first("condition").alias("weather_condition"), F.max("last_date").alias("last_date"),
        F.sum("readings").alias("readings")).select(
        F.col("spell.id").alias("first_id"), "city_id", "weather_condition", F.col("spell.date").alias("first_date"),
        "last_date", "readings")
