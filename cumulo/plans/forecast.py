"""Forecasts of temperature and weather condition per city.

Both models are fitted with grouped aggregates and equi-joins on
(city, hour), so no task ever holds a city's whole history:

* **Temperature**: an hour-of-day profile per city (mean of each city's
  hourly means at that hour of day) plus an AR(1) anomaly that decays from
  the last observed hour, ``T(h + k) = profile(hour(h + k)) + phi^k * a(h)``.
  ``phi`` is the least-squares slope of next-hour anomaly on anomaly,
  computed from per-city sums over consecutive hours.
* **Condition**: a first-order Markov chain per city over the hourly
  condition (the most frequent one in each hour); the forecast is the most
  likely successor of the city's last condition, falling back to the
  all-city chain where a city has no transitions from that condition.

* **Temperature, weeks ahead**: a curve over the year and one over the day for each
  city, fitted by least squares. Its sums come from one grouped aggregate, so only
  solving the equations, one small system for each city, runs in Python.

``evaluate_*`` train on readings before a cutoff and score the forecasts on
the readings after it, next to a simple baseline.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulo.functions import hour_of
from cumulo.sources import WeatherTables


def _as_ts(value):
    return F.lit(str(value)).cast("timestamp_ntz")


def hourly_temperature(temperature: DataFrame) -> DataFrame:
    """Mean temperature per city and hour (hours with a value only)."""
    return (temperature.where(F.col("temperature_c").isNotNull())
            .groupBy("city_id", hour_of("date").alias("hour"))
            .agg(F.avg(F.col("temperature_c").cast("double")).alias("temp")))


def fit_temperature_model(hourly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(profile per city and hour of day, per-city phi and last anomaly)."""
    profile = (hourly.groupBy("city_id", F.hour("hour").alias("hod"))
               .agg(F.avg("temp").alias("profile")))
    anomalies = (hourly.withColumn("hod", F.hour("hour"))
                 .join(profile, ["city_id", "hod"], "inner")
                 .select("city_id", "hour", (F.col("temp") - F.col("profile")).alias("a")))
    following = anomalies.select("city_id", F.timestamp_add("HOUR", F.lit(-1), "hour").alias("hour"),
                                 F.col("a").alias("a_next"))
    pairs = anomalies.join(following, ["city_id", "hour"], "inner")
    phi = pairs.groupBy("city_id").agg(
        F.least(F.greatest(F.try_divide(F.sum(F.col("a") * F.col("a_next")), F.sum(F.col("a") * F.col("a"))),
                           F.lit(0.0)), F.lit(1.0)).alias("phi"))
    last = anomalies.groupBy("city_id").agg(F.max_by(F.struct("hour", "a"), "hour").alias("last"))
    state = last.select("city_id", F.col("last.hour").alias("last_hour"), F.col("last.a").alias("last_anomaly")) \
        .join(phi, "city_id", "left").fillna({"phi": 0.0})
    return profile, state


def temperature_forecast(tables: WeatherTables, horizon_hours: int = 24, until=None) -> DataFrame:
    """Forecast each city's hourly temperature for the ``horizon_hours`` after its last hour.

    ``until`` (exclusive) limits the readings used for training.
    """
    facts = tables.temperature
    if until is not None:
        facts = facts.where(F.col("date") < _as_ts(until))
    profile, state = fit_temperature_model(hourly_temperature(facts))
    steps = state.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon"))
    steps = steps.withColumn("forecast_hour", F.timestamp_add("HOUR", F.col("horizon"), "last_hour")) \
        .withColumn("hod", F.hour("forecast_hour"))
    out = steps.join(profile, ["city_id", "hod"], "left")
    return out.select("city_id", "forecast_hour", "horizon",
                      (F.col("profile") + F.pow(F.col("phi"), F.col("horizon")) * F.col("last_anomaly"))
                      .alias("temperature_c"), "phi")


def evaluate_temperature_forecast(tables: WeatherTables, cutoff, horizon_hours: int = 24) -> DataFrame:
    """Mean absolute error after ``cutoff`` for the model and for persistence.

    Persistence repeats each city's last hourly mean before the cutoff.
    """
    forecast = temperature_forecast(tables, horizon_hours, until=cutoff)
    actual = hourly_temperature(tables.temperature.where(F.col("date") >= _as_ts(cutoff))).withColumnRenamed(
        "hour", "forecast_hour")
    before = hourly_temperature(tables.temperature.where(F.col("date") < _as_ts(cutoff)))
    last = before.groupBy("city_id").agg(F.max_by("temp", "hour").alias("last_temp"))
    scored = forecast.join(actual, ["city_id", "forecast_hour"], "inner").join(last, "city_id", "inner")
    return scored.agg(F.count(F.lit(1)).alias("scored_hours"),
                      F.avg(F.abs(F.col("temperature_c") - F.col("temp"))).alias("model_mae"),
                      F.avg(F.abs(F.col("last_temp") - F.col("temp"))).alias("persistence_mae"))


def hourly_condition(climate: DataFrame) -> DataFrame:
    """The most frequent condition per city and hour (ties to the smallest label)."""
    counts = (climate.where(F.col("weather_condition").isNotNull())
              .groupBy("city_id", hour_of("date").alias("hour"), "weather_condition")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("city_id", "hour").agg(
        F.min_by("weather_condition", F.struct(-F.col("n"), F.col("weather_condition"))).alias("condition"))


def fit_condition_model(hourly: DataFrame) -> DataFrame:
    """Most likely next condition per (city, condition), with the all-city chain as fallback.

    Returns ``city_id`` (NULL for the all-city chain), ``condition``,
    ``next_condition`` and ``probability``.
    """
    nxt = hourly.select("city_id", F.timestamp_add("HOUR", F.lit(-1), "hour").alias("hour"),
                        F.col("condition").alias("next_condition"))
    pairs = hourly.join(nxt, ["city_id", "hour"], "inner")
    per_city = pairs.groupBy("city_id", "condition", "next_condition").agg(F.count(F.lit(1)).alias("n"))
    overall = per_city.groupBy("condition", "next_condition").agg(F.sum("n").alias("n")) \
        .withColumn("city_id", F.lit(None).cast("bigint"))
    both = per_city.unionByName(overall)
    totals = Window.partitionBy("city_id", "condition")
    best = Window.partitionBy("city_id", "condition").orderBy(F.col("n").desc(), "next_condition")
    return (both.withColumn("probability", F.col("n") / F.sum("n").over(totals))
                .withColumn("_r", F.row_number().over(best)).where("_r = 1")
                .select("city_id", "condition", "next_condition", "probability"))


def _predict_next(model: DataFrame, current: DataFrame) -> DataFrame:
    own = model.where(F.col("city_id").isNotNull())
    shared = model.where(F.col("city_id").isNull()).select(
        "condition", F.col("next_condition").alias("_shared_next"), F.col("probability").alias("_shared_p"))
    out = current.join(own, ["city_id", "condition"], "left").join(shared, "condition", "left")
    return out.withColumns({"next_condition": F.coalesce("next_condition", "_shared_next"),
                            "probability": F.coalesce("probability", "_shared_p")}) \
        .drop("_shared_next", "_shared_p")


def condition_forecast(tables: WeatherTables, until=None) -> DataFrame:
    """Each city's most likely condition in the hour after its last observed hour."""
    climate = tables.climate_condition
    if until is not None:
        climate = climate.where(F.col("date") < _as_ts(until))
    hourly = hourly_condition(climate)
    model = fit_condition_model(hourly)
    last = hourly.groupBy("city_id").agg(F.max_by(F.struct("hour", "condition"), "hour").alias("l")) \
        .select("city_id", F.col("l.hour").alias("last_hour"), F.col("l.condition").alias("condition"))
    return _predict_next(model, last).select(
        "city_id", "last_hour", F.col("condition").alias("last_condition"),
        F.timestamp_add("HOUR", F.lit(1), "last_hour").alias("forecast_hour"), "next_condition",
        "probability")


def evaluate_condition_forecast(tables: WeatherTables, cutoff) -> DataFrame:
    """Next-hour accuracy after ``cutoff`` for the chain and for "same as this hour"."""
    climate = tables.climate_condition
    model = fit_condition_model(hourly_condition(climate.where(F.col("date") < _as_ts(cutoff))))
    later = hourly_condition(climate.where(F.col("date") >= _as_ts(cutoff)))
    nxt = later.select("city_id", F.timestamp_add("HOUR", F.lit(-1), "hour").alias("hour"),
                       F.col("condition").alias("actual"))
    pairs = later.join(nxt, ["city_id", "hour"], "inner")
    predicted = _predict_next(model, pairs)
    return predicted.agg(
        F.count(F.lit(1)).alias("scored_hours"),
        F.avg((F.col("next_condition") == F.col("actual")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("condition") == F.col("actual")).cast("double")).alias("persistence_accuracy"))


TEST_DAYS = 14
# Pulls the curves of cities with few readings towards their mean.
CURVE_PENALTY = 2.0


def _curves(date: str) -> list[Column]:
    """A constant, the yearly wave and the daily wave at a time."""
    year = 2 * math.pi * F.dayofyear(date) / 365.25
    day = 2 * math.pi * (F.hour(date) + F.minute(date) / 60) / 24
    return [F.lit(1.0), F.cos(year), F.sin(year), F.cos(day), F.sin(day)]


def _solver(size: int):
    def solve(products: pd.Series, targets: pd.Series) -> pd.Series:
        left = np.stack(products.to_numpy()).reshape(-1, size, size) + np.diag([0.0] + [CURVE_PENALTY] * (size - 1))
        found = np.linalg.solve(left, np.stack(targets.to_numpy())[..., None])[..., 0]
        return pd.Series(list(found))

    return F.pandas_udf(solve, "array<double>")


def fit_seasonal_model(readings: DataFrame) -> DataFrame:
    """The curves of each city with readings: ``city_id`` and ``curve``, a factor for each part."""
    parts, value = _curves("date"), F.col("temperature_c").cast("double")
    sums = readings.where("temperature_c is not null").groupBy("city_id").agg(
        F.array(*(F.sum(a * b) for a in parts for b in parts)).alias("products"),
        F.array(*(F.sum(a * value) for a in parts)).alias("targets"))
    return sums.select("city_id", _solver(len(parts))("products", "targets").alias("curve"))


def temperature_forecast_backtest(tables: WeatherTables, days: int = TEST_DAYS) -> DataFrame:
    """How far a seasonal forecast misses the last ``days`` days, per city.

    The model knows only readings from before. ``baseline_mae`` is the mean error of
    repeating the city's last temperature, ``model_mae`` that of the forecast. Cities
    without earlier temperatures are left out.
    """
    facts = tables.temperature.where("date is not null and city_id is not null")
    last_day = facts.agg(F.max("date")).first()[0]
    if last_day is None:
        return tables.spark.createDataFrame([], "city_id long, readings long, baseline_mae double, model_mae double")
    start = F.date_sub(F.lit(last_day.date().isoformat()).cast("date"), days - 1).cast("timestamp_ntz")
    known = facts.where("temperature_c is not null")
    earlier = known.where(F.col("date") < start)
    last = earlier.groupBy("city_id").agg(
        F.max_by("temperature_c", F.struct("date", "temperature_id")).cast("double").alias("last"))
    tested = known.where(F.col("date") >= start).join(last.join(fit_seasonal_model(earlier), "city_id"), "city_id")
    forecast = sum((F.col("curve")[i] * part for i, part in enumerate(_curves("date"))), F.lit(0.0))
    actual = F.col("temperature_c").cast("double")
    return tested.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.abs(actual - F.col("last"))).alias("baseline_mae"),
        F.avg(F.abs(actual - forecast)).alias("model_mae"))
