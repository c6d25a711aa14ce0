"""Runnable entry points: one function per query, taking (spark, folder).

``folder`` holds the tables as ``<folder>/<name>.parquet``. Period queries take the
start and end of the period, or the first and last day, after that; left out, they
use the default period. Jobs that write (ingest, streams, sinks) put
their output in a fresh folder under the session's ``spark.checkpoint.dir``
and return what they wrote, read back.

Run one from the command line with ``python -m cumulo <query> <folder> [<start> <end>]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulo.plans import (forecast, ingest, integrity, polling, questions, reports, series, spells, sql_access,
                          upkeep)
from cumulo.operators.period import DEFAULT_END, DEFAULT_START
from cumulo.session import new_work_dir
from cumulo.streaming import ingest as stream_ingest
from cumulo.streaming import running
from cumulo.streaming.sources import table_files
from cumulo.sources import WeatherTables, recordings


def _tables(spark: SparkSession, folder: str) -> WeatherTables:
    return WeatherTables.from_folder(spark, folder)


# -------------------------------------------------------- period questions
def distinct_conditions(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.distinct_conditions(_tables(spark, folder), *period)


def distinct_conditions_with_null(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.distinct_conditions_with_null(_tables(spark, folder), *period)


def city_conditions_distinct(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.city_conditions_distinct(_tables(spark, folder), *period)


def condition_counts(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.condition_counts(_tables(spark, folder), *period)


def condition_rank_alphabetical(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.condition_rank_alphabetical(_tables(spark, folder), *period)


def condition_rank_by_frequency(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.condition_rank_by_frequency(_tables(spark, folder), *period)


def avg_temperature_ranked(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.avg_temperature_ranked(_tables(spark, folder), *period)


def avg_temperature_by_city(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.avg_temperature_by_city(_tables(spark, folder), *period)


def city_max_abs_temperature(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.city_max_abs_temperature(_tables(spark, folder), *period)


def top_abs_temperature(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_abs_temperature(_tables(spark, folder), *period)


def top_abs_temperature_city(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_abs_temperature_city(_tables(spark, folder), *period)


def daily_temperature_stddev_pop(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.daily_temperature_stddev_pop(_tables(spark, folder), *period)


def daily_temperature_stddev_samp(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.daily_temperature_stddev_samp(_tables(spark, folder), *period)


def top_daily_variation(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_daily_variation(_tables(spark, folder), *period)


def top_daily_variation_numeric(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_daily_variation_numeric(_tables(spark, folder), *period)


def top_daily_variation_city(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_daily_variation_city(_tables(spark, folder), *period)


def city_max_wind(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.city_max_wind(_tables(spark, folder), *period)


def top_wind(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_wind(_tables(spark, folder), *period)


def top_wind_city(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.top_wind_city(_tables(spark, folder), *period)


def cities_by_first_appearance(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.cities_by_first_appearance(_tables(spark, folder), *period)


def scan_observation_log(spark: SparkSession, folder: str) -> DataFrame:
    return questions.scan_observation_log(_tables(spark, folder))


def period_report_sql(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.period_report_sql(_tables(spark, folder), *period)


def period_report_log(spark: SparkSession, folder: str, *period) -> DataFrame:
    return questions.period_report_log(_tables(spark, folder), *period)


# -------------------------------------------------------- dashboard series
def temperature_history(spark: SparkSession, folder: str) -> DataFrame:
    return series.temperature_history(_tables(spark, folder))


def available_period(spark: SparkSession, folder: str) -> DataFrame:
    return series.available_period(_tables(spark, folder))


def avg_temperature_for_days(spark: SparkSession, folder: str, *period) -> DataFrame:
    return series.avg_temperature_for_days(_tables(spark, folder), *period)


def wind_history(spark: SparkSession, folder: str, *period) -> DataFrame:
    return series.wind_history(_tables(spark, folder), *period)


def wind_history_clipped(spark: SparkSession, folder: str, *period) -> DataFrame:
    return series.wind_history_clipped(_tables(spark, folder), *period)


def dashboard_pages(spark: SparkSession, folder: str, *period) -> DataFrame:
    return series.dashboard_pages(_tables(spark, folder), *period)


# ------------------------------------------------------------- integrity
def invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.invalid_rows(_tables(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.orphan_rows(_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_keys(_tables(spark, folder))


def log_vs_facts_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.log_vs_facts_mismatch(_tables(spark, folder))


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.repeated_readings(_tables(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.late_readings(_tables(spark, folder))


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.namesake_cities(_tables(spark, folder))


def cities_with_moved_locations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.cities_with_moved_locations(_tables(spark, folder))


# --------------------------------------------------------------- reports
def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_city_summary(_tables(spark, folder))


def monthly_country_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_country_temperature(_tables(spark, folder))


def condition_share_by_country(spark: SparkSession, folder: str, *period) -> DataFrame:
    return reports.condition_share_by_country(_tables(spark, folder), *period)


def feels_like_gap_by_city(spark: SparkSession, folder: str, *period) -> DataFrame:
    return reports.feels_like_gap_by_city(_tables(spark, folder), *period)


def city_poll_coverage(spark: SparkSession, folder: str, *period) -> DataFrame:
    return reports.city_poll_coverage(_tables(spark, folder), *period)


def daily_top_wind(spark: SparkSession, folder: str, *period) -> DataFrame:
    return reports.daily_top_wind(_tables(spark, folder), *period)


def daily_top_abs_temperature(spark: SparkSession, folder: str, *period) -> DataFrame:
    return reports.daily_top_abs_temperature(_tables(spark, folder), *period)


def approx_reporting_cities_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_reporting_cities_per_day(_tables(spark, folder))


def approx_city_temperature_median(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_city_temperature_median(_tables(spark, folder))


def city_wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_wind_rose(_tables(spark, folder))


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    return spells.weather_spells(_tables(spark, folder))


# ---------------------------------------------------------------- ingest
def _store_tables(spark: SparkSession, folder: str, label: str) -> WeatherTables:
    """The tables of ``folder`` plus a fresh store folder for what the job writes."""
    return WeatherTables.from_folder(spark, folder, store=new_work_dir(spark, label))


def read_tracked_cities(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return ingest.read_tracked_cities(tables.read("tracked_city"), tables.read("iso_country"))


def parse_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return ingest.parse_landed_responses(tables.read("landed_response"), tables.read("iso_country"))


def landed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.store_rejects(_store_tables(spark, folder, "rejects"), "rejects")


def new_countries(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.new_countries(_tables(spark, folder))


def new_cities(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.new_cities(_tables(spark, folder))


def new_locations(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.new_locations(_tables(spark, folder))


def resolve_city_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resolve_city_ids(_tables(spark, folder))


def assign_reading_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.assign_reading_ids(_tables(spark, folder))


def append_observation_log(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.append_observation_log(_store_tables(spark, folder, "log"))


def hourly_weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    tables = _store_tables(spark, folder, "ingest")
    return ingest.run_hourly_ingest(spark, f"{folder.rstrip('/')}/landed_response.parquet", tables,
                                    "hourly-1", keep_wide=True)


def ordered_backfill_ingest(spark: SparkSession, folder: str) -> DataFrame:
    tables = _store_tables(spark, folder, "backfill")
    return ingest.ordered_backfill(tables.read("landed_response"), tables, tables.read("iso_country"),
                                   "backfill")


def backfill_extra_climate(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.backfill_extra_climate(_store_tables(spark, folder, "extra"))


# --------------------------------------------------------------- polling
def geocode_cities(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return recordings.geocode_cities(polling.tracked_cities(tables), tables.read("recorded_geocode"))


def fetch_current_weather(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return recordings.fetch_current_weather(tables.city_location, tables.read("recorded_weather"))


def fetch_and_land_weather(spark: SparkSession, folder: str) -> DataFrame:
    tables = _store_tables(spark, folder, "landing")
    return polling.land_poll(tables, lambda: polling.recorded_poll(tables, polling.last_recorded(tables)), "poll")


def poll_and_load_weather(spark: SparkSession, folder: str) -> DataFrame:
    tables = _store_tables(spark, folder, "poll")
    return polling.poll_and_load(tables, lambda: polling.recorded_poll(tables, polling.last_recorded(tables)), "poll")


# ---------------------------------------------------------------- upkeep
def merge_duplicate_cities(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.merge_duplicate_cities(_store_tables(spark, folder, "merge"))


def restore_facts_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.restore_facts_from_log(_store_tables(spark, folder, "restore"))


def ensure_weather_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ensure_weather_tables(_store_tables(spark, folder, "tables"))


# ------------------------------------------------------------- streaming
# Each stream reads its table's file(s) in ``folder`` as they arrive and keeps
# its checkpoint and result under a fresh folder of the shared checkpoint area.
def weather_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    tables = WeatherTables.from_folder(spark, folder, store=f"{work}/store")
    files, pattern = table_files(spark, folder, "landed_response")
    return stream_ingest.weather_stream_ingest(tables, files, f"{work}/checkpoint", "stream", pattern=pattern)


def stream_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-conditions")
    files, pattern = table_files(spark, folder, "climate_condition")
    return running.stream_condition_counts(spark, files, f"{work}/result", f"{work}/checkpoint", pattern=pattern)


def stream_city_avg_temperature(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-avg")
    files, pattern = table_files(spark, folder, "temperature")
    return running.stream_city_avg_temperature(spark, files, f"{work}/result", f"{work}/checkpoint", pattern=pattern)


def stream_daily_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-daily-max")
    files, pattern = table_files(spark, folder, "temperature")
    return running.stream_daily_max_temperature(spark, files, f"{work}/result", f"{work}/checkpoint", pattern=pattern)


def stream_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-rejects")
    iso = _tables(spark, folder).read("iso_country")
    files, pattern = table_files(spark, folder, "landed_response")
    return running.stream_rejects_by_reason(spark, files, iso, f"{work}/result", f"{work}/checkpoint", pattern=pattern)


# ------------------------------------------------------ forecasts and SQL
def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.temperature_forecast(_tables(spark, folder))


def temperature_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.temperature_forecast_backtest(_tables(spark, folder))


def condition_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.condition_forecast(_tables(spark, folder))


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    return sql_access.run_sql(_tables(spark, folder), sql_access.PERIOD_SUMMARY_SQL,
                              {"start": DEFAULT_START, "end": DEFAULT_END})
