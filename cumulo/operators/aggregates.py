"""Grouped aggregates of the period questions and reports.

All are algebraic (count, sum, min, max, moments), so Spark computes partial
aggregates before the shuffle; a city holding a large share of the readings
costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulo.functions import day_of, magnitude


def count_conditions(df: DataFrame, count_null: bool) -> DataFrame:
    """Distinct weather conditions; with ``count_null`` a NULL counts as one value."""
    distinct = F.count_distinct("weather_condition")
    if count_null:
        has_null = F.coalesce(F.max(F.col("weather_condition").isNull().cast("long")), F.lit(0))
        distinct = distinct + has_null
    return df.agg(distinct.cast("long").alias("distinct_weather_conditions"))


def city_conditions(df: DataFrame) -> DataFrame:
    """Distinct (city_id, weather_condition) pairs; NULL is a condition of its own."""
    return df.select("city_id", "weather_condition").distinct()


def condition_counts(df: DataFrame, keys=("city_id", "weather_condition"),
                     out: str = "readings") -> DataFrame:
    """Rows per key, dropping rows with a NULL key component."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def exact_mean_double(c: Column | str) -> Column:
    """Mean of a DECIMAL column as DOUBLE, independent of summation order.

    The decimal sum is exact; one conversion and one division follow, so the
    value is the same on any partitioning.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def city_avg_temperature(df: DataFrame, keys=("city_id",), as_double: bool = False) -> DataFrame:
    """Unweighted mean temperature per key.

    DECIMAL input keeps Spark's DECIMAL(9,6) average (rounded half up) unless
    ``as_double``; DOUBLE input gives a DOUBLE mean.
    """
    t = F.col("temperature_c")
    mean = exact_mean_double(t) if as_double else F.avg(t)
    return df.groupBy(*keys).agg(mean.alias("avg_temperature_c"))


def city_max_abs_temperature(df: DataFrame, keys=("city_id",)) -> DataFrame:
    """Largest temperature magnitude per key; the sign is dropped."""
    return df.groupBy(*keys).agg(F.max(magnitude("temperature_c")).alias("max_abs_temperature_c"))


def city_max_wind(df: DataFrame, keys=("city_id",)) -> DataFrame:
    """Highest wind speed per key."""
    return df.groupBy(*keys).agg(F.max("wind_speed").alias("max_wind_speed"))


def daily_stddev(df: DataFrame, population: bool, keys=("city_id",), out: str | None = None,
                 day_col: str = "day") -> DataFrame:
    """Temperature standard deviation per key and calendar day.

    Population deviation is 0 for one value; sample deviation is NULL for
    fewer than two. ``readings`` counts the non-NULL temperatures.
    """
    t = F.col("temperature_c").cast("double")
    fn = F.stddev_pop if population else F.stddev_samp
    out = out or ("stddev_pop" if population else "stddev_samp")
    return (df.withColumn(day_col, day_of("date"))
              .groupBy(*keys, day_col)
              .agg(F.count("temperature_c").alias("readings"), fn(t).alias(out)))


def date_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest ``date`` of a table, unfiltered."""
    return df.agg(F.min("date").alias("first_available_date"),
                  F.max("date").alias("last_available_date"))


def first_appearance(df: DataFrame, key: str = "city_id", seq: str = "obs_seq") -> DataFrame:
    """Each non-NULL key with the smallest sequence number of its rows."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.min(seq).alias(f"first_{seq}")))
