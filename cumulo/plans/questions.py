"""The six period questions, in both forms.

The *normalised* form reads ``temperature``, ``climate_condition`` and
``city``; the *log* form reads the wide ``observations`` log. They differ on
purpose where the two original question sets differ: NULL handling, ranking
by label versus by count, population versus sample deviation, and how ties
are broken. Every question keeps rows with ``start < date < end``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views, for the default period; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.functions import day_of, fold_text, format_2dp, magnitude, nan_to_null
from cumulo.operators import aggregates as agg
from cumulo.operators.joins import with_city
from cumulo.operators.period import DEFAULT_END, DEFAULT_START, MEASURES, in_period
from cumulo.operators.ranking import first_argmax, rank_by_count, rank_by_label, top_row
from cumulo.operators.sequence import number_rows
from cumulo.sources import WeatherTables

_PERIOD = f"date > TIMESTAMP '{DEFAULT_START}' AND date < TIMESTAMP '{DEFAULT_END}'"


def clean_observations(log: DataFrame) -> DataFrame:
    """The wide log with NaN measures turned into NULL (missing)."""
    return log.withColumns({c: nan_to_null(c) for c in MEASURES})


def scan_observation_log(tables: WeatherTables) -> DataFrame:
    """All rows of the wide log, NaN measures as NULL, in ``obs_seq`` order."""
    return clean_observations(tables.observations).drop("day")


SCAN_OBSERVATION_LOG_SQL = """
SELECT obs_seq, city_id, city_name, city_state, city_country, date, weather_condition,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed, wind_deg,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(clouds) THEN NULL ELSE clouds END AS clouds,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
       CASE WHEN isnan(feels_temp_c) THEN NULL ELSE feels_temp_c END AS feels_temp_c
FROM observations
"""

_CLEAN_LOG = f"""
SELECT obs_seq, city_id, city_name, date, weather_condition,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c
FROM observations WHERE {_PERIOD}
"""


# ---------------------------------------------------------------- question 1
def distinct_conditions(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct non-NULL conditions in the climate table during the period."""
    return agg.count_conditions(in_period(tables.climate_condition, start, end), count_null=False)


DISTINCT_CONDITIONS_SQL = f"""
SELECT COUNT(DISTINCT weather_condition) AS distinct_weather_conditions
FROM climate_condition WHERE {_PERIOD}
"""


def distinct_conditions_with_null(tables: WeatherTables, start=DEFAULT_START,
                                  end=DEFAULT_END) -> DataFrame:
    """Distinct conditions in the log during the period; a NULL counts once."""
    return agg.count_conditions(in_period(tables.observations, start, end), count_null=True)


DISTINCT_CONDITIONS_WITH_NULL_SQL = f"""
SELECT COUNT(DISTINCT weather_condition)
       + COALESCE(MAX(CASE WHEN weather_condition IS NULL THEN 1 ELSE 0 END), 0)
       AS distinct_weather_conditions
FROM observations WHERE {_PERIOD}
"""


def city_conditions_distinct(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct (city_id, condition) pairs of the period; no join to ``city``."""
    return agg.city_conditions(in_period(tables.climate_condition, start, end))


CITY_CONDITIONS_DISTINCT_SQL = f"""
SELECT DISTINCT city_id, weather_condition FROM climate_condition WHERE {_PERIOD}
"""


# ---------------------------------------------------------------- question 2
def condition_counts(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Readings per city and non-NULL condition in the period."""
    return agg.condition_counts(in_period(tables.climate_condition, start, end))


CONDITION_COUNTS_SQL = f"""
SELECT city_id, weather_condition, COUNT(*) AS readings
FROM climate_condition WHERE {_PERIOD} AND weather_condition IS NOT NULL
GROUP BY city_id, weather_condition
"""


def condition_rank_alphabetical(tables: WeatherTables, start=DEFAULT_START,
                                end=DEFAULT_END) -> DataFrame:
    """Conditions of each city name ranked alphabetically, as the SQL question does.

    Namesake cities (names equal ignoring case and accents) share one ranking;
    a NULL condition ranks first. It ranks labels, it does not count them.
    """
    pairs = agg.city_conditions(in_period(tables.climate_condition, start, end))
    names = tables.city.select("city_id", F.col("name").alias("city_name"),
                               fold_text("name").alias("_name_key"))
    ranked = rank_by_label(pairs.join(names, "city_id", "inner"), "_name_key",
                           "weather_condition", "weather_condition_rank")
    return ranked.select("city_name", "weather_condition", "weather_condition_rank")


CONDITION_RANK_ALPHABETICAL_SQL = f"""
WITH pairs AS (SELECT DISTINCT city_id, weather_condition FROM climate_condition WHERE {_PERIOD})
SELECT c.name AS city_name, p.weather_condition,
       CAST(RANK() OVER (PARTITION BY lower(strip_accents(c.name))
                         ORDER BY p.weather_condition ASC NULLS FIRST) AS INTEGER)
         AS weather_condition_rank
FROM pairs p JOIN city c ON c.city_id = p.city_id
"""


def condition_rank_by_frequency(tables: WeatherTables, start=DEFAULT_START,
                                end=DEFAULT_END) -> DataFrame:
    """Conditions of each city ranked by count from the log; ties share the mean rank."""
    counts = agg.condition_counts(in_period(tables.observations, start, end),
                                  keys=("city_id", "city_name", "weather_condition"), out="count")
    ranked = rank_by_count(counts, "city_id", "count", "rank")
    return ranked.select("city_id", "city_name", "weather_condition", "count", "rank")


CONDITION_RANK_BY_FREQUENCY_SQL = f"""
WITH c AS (
  SELECT city_id, city_name, weather_condition, COUNT(*) AS count
  FROM observations
  WHERE {_PERIOD} AND city_id IS NOT NULL AND city_name IS NOT NULL AND weather_condition IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT city_id, city_name, weather_condition, count,
       CAST(RANK() OVER (PARTITION BY city_id ORDER BY count DESC) AS DOUBLE)
       + (COUNT(*) OVER (PARTITION BY city_id, count) - 1) / 2.0 AS rank
FROM c
"""


# ---------------------------------------------------------------- question 3
def avg_temperature_ranked(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean temperature per known city, warmest first, as DECIMAL(9,6)."""
    means = agg.city_avg_temperature(in_period(tables.temperature, start, end))
    named = with_city(means, tables.city, name_as="city_name")
    return (named.orderBy(F.col("avg_temperature_c").desc_nulls_last(), "city_id")
                 .select("city_name", "avg_temperature_c"))


# The mean is rounded half away from zero to 6 decimals in integer arithmetic.
AVG_TEMPERATURE_RANKED_SQL = f"""
WITH s AS (
  SELECT city_id, CAST(SUM(temperature_c) * 100 AS HUGEINT) AS cents, COUNT(temperature_c) AS n
  FROM temperature WHERE {_PERIOD} GROUP BY city_id)
SELECT c.name AS city_name,
       CASE WHEN n = 0 THEN NULL ELSE CAST(
         CAST(sign(cents) * ((abs(cents) * 10000 * 2 + n) // (2 * n)) AS DECIMAL(18,0))
         / 1000000 AS DECIMAL(9,6)) END AS avg_temperature_c
FROM s JOIN city c ON c.city_id = s.city_id
ORDER BY avg_temperature_c DESC NULLS LAST
"""


def avg_temperature_by_city(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean temperature per (city_id, logged name) from the log; NaN is missing."""
    log = clean_observations(in_period(tables.observations, start, end))
    log = log.where(F.col("city_id").isNotNull() & F.col("city_name").isNotNull())
    return agg.city_avg_temperature(log, keys=("city_id", "city_name"))


AVG_TEMPERATURE_BY_CITY_SQL = f"""
SELECT city_id, city_name, AVG(temperature_c) AS avg_temperature_c
FROM ({_CLEAN_LOG}) WHERE city_id IS NOT NULL AND city_name IS NOT NULL
GROUP BY city_id, city_name
"""


# ---------------------------------------------------------------- question 4
def city_max_abs_temperature(tables: WeatherTables, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Largest temperature magnitude per city id in the period."""
    return agg.city_max_abs_temperature(in_period(tables.temperature, start, end))


CITY_MAX_ABS_TEMPERATURE_SQL = f"""
SELECT city_id, MAX(abs(temperature_c)) AS max_abs_temperature_c
FROM temperature WHERE {_PERIOD} GROUP BY city_id
"""


def top_abs_temperature(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The known city with the largest temperature magnitude; ties to the lowest id."""
    per_city = agg.city_max_abs_temperature(in_period(tables.temperature, start, end))
    named = with_city(per_city, tables.city, name_as="city_name")
    return (top_row(named, F.col("max_abs_temperature_c"), [F.col("city_id")])
            .select("city_name", "max_abs_temperature_c"))


TOP_ABS_TEMPERATURE_SQL = f"""
SELECT c.name AS city_name, MAX(abs(t.temperature_c)) AS max_abs_temperature_c
FROM temperature t JOIN city c ON c.city_id = t.city_id
WHERE {_PERIOD.replace('date', 't.date')}
GROUP BY t.city_id, c.name
ORDER BY max_abs_temperature_c DESC NULLS LAST, t.city_id LIMIT 1
"""


def top_abs_temperature_city(tables: WeatherTables, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Name of the first logged reading with the largest temperature magnitude."""
    log = clean_observations(in_period(tables.observations, start, end))
    return (first_argmax(log, magnitude("temperature_c"), [F.col("obs_seq")])
            .select("city_name"))


TOP_ABS_TEMPERATURE_CITY_SQL = f"""
SELECT city_name FROM ({_CLEAN_LOG}) WHERE temperature_c IS NOT NULL
ORDER BY abs(temperature_c) DESC, obs_seq LIMIT 1
"""


# ---------------------------------------------------------------- question 5
def daily_temperature_stddev_pop(tables: WeatherTables, start=DEFAULT_START,
                                 end=DEFAULT_END) -> DataFrame:
    """Population deviation per city and UTC day; edge days are partial."""
    return agg.daily_stddev(in_period(tables.temperature, start, end), population=True)


DAILY_TEMPERATURE_STDDEV_POP_SQL = f"""
SELECT city_id, CAST(date AS DATE) AS day, COUNT(temperature_c) AS readings,
       stddev_pop(CAST(temperature_c AS DOUBLE)) AS stddev_pop
FROM temperature WHERE {_PERIOD} GROUP BY 1, 2
"""


def daily_temperature_stddev_samp(tables: WeatherTables, start=DEFAULT_START,
                                  end=DEFAULT_END) -> DataFrame:
    """Sample deviation per city and UTC day; NULL below two readings."""
    return agg.daily_stddev(in_period(tables.temperature, start, end), population=False)


DAILY_TEMPERATURE_STDDEV_SAMP_SQL = f"""
SELECT city_id, CAST(date AS DATE) AS day, COUNT(temperature_c) AS readings,
       stddev_samp(CAST(temperature_c AS DOUBLE)) AS stddev_samp
FROM temperature WHERE {_PERIOD} GROUP BY 1, 2
"""


def top_daily_variation(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END,
                        order_as: str = "text") -> DataFrame:
    """The known city and day with the largest population deviation.

    With ``order_as="text"`` (the original behaviour) the deviations are
    compared as their formatted text, so '9.80' beats '10.00'; with
    ``order_as="number"`` they are compared as numbers rounded to 9 decimals.
    Ties go to the lowest city_id, then the earliest day.
    """
    daily = agg.daily_stddev(in_period(tables.temperature, start, end), population=True,
                             day_col="date")
    daily = with_city(daily, tables.city, name_as="city_name")
    daily = daily.withColumn("daily_temp_variation", format_2dp("stddev_pop"))
    metric = (F.col("daily_temp_variation") if order_as == "text"
              else F.round(F.col("stddev_pop"), 9))
    best = top_row(daily, metric, [F.col("city_id"), F.col("date")])
    return best.select("city_id", "city_name", "date", "daily_temp_variation")


def top_daily_variation_numeric(tables: WeatherTables, start=DEFAULT_START,
                                end=DEFAULT_END) -> DataFrame:
    """:func:`top_daily_variation` choosing by numeric value."""
    return top_daily_variation(tables, start, end, order_as="number")


_DAILY_POP = f"""
SELECT t.city_id, c.name AS city_name, CAST(t.date AS DATE) AS date,
       round(stddev_pop(CAST(t.temperature_c AS DOUBLE)), 9) AS sd
FROM temperature t JOIN city c ON c.city_id = t.city_id
WHERE {_PERIOD.replace('date', 't.date')}
GROUP BY 1, 2, 3
"""
_FMT = ("CASE WHEN sd IS NULL THEN NULL ELSE "
        "format('{:,.2f}', round(CAST(sd AS DECIMAL(38,9)), 2)) END")

TOP_DAILY_VARIATION_SQL = f"""
SELECT city_id, city_name, date, {_FMT} AS daily_temp_variation
FROM ({_DAILY_POP}) ORDER BY daily_temp_variation DESC NULLS LAST, city_id, date LIMIT 1
"""

TOP_DAILY_VARIATION_NUMERIC_SQL = f"""
SELECT city_id, city_name, date, {_FMT} AS daily_temp_variation
FROM ({_DAILY_POP}) ORDER BY sd DESC NULLS LAST, city_id, date LIMIT 1
"""


def top_daily_variation_city(tables: WeatherTables, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Name of the log city whose day had the largest sample deviation."""
    log = clean_observations(in_period(tables.observations, start, end))
    log = log.where(F.col("city_id").isNotNull() & F.col("city_name").isNotNull())
    daily = agg.daily_stddev(log, population=False, keys=("city_id", "city_name"))
    return (first_argmax(daily, F.col("stddev_samp"),
                         [F.col("city_id"), F.col("city_name"), F.col("day")])
            .select("city_name"))


TOP_DAILY_VARIATION_CITY_SQL = f"""
SELECT city_name FROM (
  SELECT city_id, city_name, CAST(date AS DATE) AS day, stddev_samp(temperature_c) AS sd
  FROM ({_CLEAN_LOG}) WHERE city_id IS NOT NULL AND city_name IS NOT NULL GROUP BY 1, 2, 3)
WHERE sd IS NOT NULL ORDER BY sd DESC, city_id, city_name, day LIMIT 1
"""


# ---------------------------------------------------------------- question 6
def city_max_wind(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Highest wind speed per city id in the period."""
    return agg.city_max_wind(in_period(tables.climate_condition, start, end))


CITY_MAX_WIND_SQL = f"""
SELECT city_id, MAX(wind_speed) AS max_wind_speed FROM climate_condition WHERE {_PERIOD}
GROUP BY city_id
"""


def top_wind(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The known city with the strongest wind; ties to the lowest id."""
    per_city = agg.city_max_wind(in_period(tables.climate_condition, start, end))
    named = with_city(per_city, tables.city, name_as="city_name")
    return top_row(named, F.col("max_wind_speed"), [F.col("city_id")]).select(
        "city_name", "max_wind_speed")


TOP_WIND_SQL = f"""
SELECT c.name AS city_name, MAX(w.wind_speed) AS max_wind_speed
FROM climate_condition w JOIN city c ON c.city_id = w.city_id
WHERE {_PERIOD.replace('date', 'w.date')}
GROUP BY w.city_id, c.name ORDER BY max_wind_speed DESC NULLS LAST, w.city_id LIMIT 1
"""


def top_wind_city(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Name of the first logged reading with the strongest wind."""
    log = clean_observations(in_period(tables.observations, start, end))
    return first_argmax(log, F.col("wind_speed"), [F.col("obs_seq")]).select("city_name")


TOP_WIND_CITY_SQL = f"""
SELECT city_name FROM ({_CLEAN_LOG}) WHERE wind_speed IS NOT NULL
ORDER BY wind_speed DESC, obs_seq LIMIT 1
"""


# ------------------------------------------------------------- log ordering
def cities_by_first_appearance(tables: WeatherTables, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    """Cities of the log in the period, in the order of their first logged reading."""
    firsts = agg.first_appearance(in_period(tables.observations, start, end))
    return number_rows(firsts, [F.col("first_obs_seq"), F.col("city_id")], 0, "position").select(
        "city_id", "first_obs_seq", "position")


CITIES_BY_FIRST_APPEARANCE_SQL = f"""
SELECT city_id, MIN(obs_seq) AS first_obs_seq,
       ROW_NUMBER() OVER (ORDER BY MIN(obs_seq), city_id) AS position
FROM observations WHERE {_PERIOD} AND city_id IS NOT NULL GROUP BY city_id
"""


# ----------------------------------------------------------------- reports
def _as_answers(question: int, df: DataFrame) -> DataFrame:
    return df.select(F.lit(question).alias("question"), F.to_json(F.struct(*df.columns)).alias("answer"))


def period_report_sql(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END,
                      order_as: str = "text") -> DataFrame:
    """All six normalised-table answers for one period as (question, answer JSON) rows.

    The period slice of each fact table is read once per question that needs
    it; every answer is an aggregate, so the union is small.
    """
    parts = [
        _as_answers(1, distinct_conditions(tables, start, end)),
        _as_answers(2, condition_rank_alphabetical(tables, start, end)),
        _as_answers(3, avg_temperature_ranked(tables, start, end)),
        _as_answers(4, top_abs_temperature(tables, start, end)),
        _as_answers(5, top_daily_variation(tables, start, end, order_as)),
        _as_answers(6, top_wind(tables, start, end)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def period_report_log(tables: WeatherTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """All six wide-log answers for one period as (question, answer JSON) rows."""
    parts = [
        _as_answers(1, distinct_conditions_with_null(tables, start, end)),
        _as_answers(2, condition_rank_by_frequency(tables, start, end)),
        _as_answers(3, avg_temperature_by_city(tables, start, end)),
        _as_answers(4, top_abs_temperature_city(tables, start, end)),
        _as_answers(5, top_daily_variation_city(tables, start, end)),
        _as_answers(6, top_wind_city(tables, start, end)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
