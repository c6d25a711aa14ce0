"""Polls from recordings, weather spells, and jobs that replace stored tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.plans import forecast, ingest, polling, reports, spells, upkeep
from cumulo.sources import WeatherTables, recordings
from cumulo.sources.tables import write_batch
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_for

T0 = dt.datetime(2024, 3, 1, 6)


def test_recordings_answer_requests(spark):
    """Repeated, failed, never recorded and NULL parts of requests; bodies are made up for the test."""
    cities = spark.createDataFrame([(name, None, "V", i, 901, "XA", None) for i, name in enumerate("abcd")] + [("e", "S", "?", 9, None, None, "unknown_country")],
                                   "city string, state string, country string, city_pos long, country_code smallint, country_alpha_2 string, reason string")
    point = lambda lat: f'[{{"lat": {lat}, "lon": 2.0}}, {{"lat": 9, "lon": 9}}]'
    hour = lambda h: T0 + dt.timedelta(hours=h)
    geocodes = spark.createDataFrame([
        (1, "a", None, "XA", 901, hour(0), point(1.0), None), (2, "a", None, "XA", 901, hour(1), point(1.5), None),
        (3, "a", None, "XA", 901, hour(2), None, "timeout"), (4, "b", None, "XA", 901, hour(0), None, "first"),
        (5, "b", None, "XA", 901, hour(1), None, "second"), (6, "c", "", "XA", 901, hour(0), point(3), None),
        (7, "d", None, "XA", 901, hour(0), "[]", None)], schemas.RECORDED_GEOCODE)
    block = "minutely,daily,hourly,alerts"
    weather = spark.createDataFrame([
        (1, Decimal("1.5"), Decimal("2"), "imperial", block, hour(3), "wrong units", None),
        (2, Decimal("1.5"), Decimal("2"), "metric", block, hour(0), "{}", None),
        (3, Decimal("1.5"), Decimal("2"), "metric", "minutely", hour(3), "too much", None)], schemas.RECORDED_WEATHER)
    landed = {r.city: r for r in recordings.fetch_and_land(cities, geocodes, weather, T0).collect()}
    assert {c: (r.geo_json, r.weather_json, r.error) for c, r in landed.items()} == {
        "a": (point(1.5), "{}", None), "b": (None, None, "second"), "c": (None, None, recordings.NOT_RECORDED),
        "d": ("[]", None, None), "e": (None, None, "not fetched: unknown_country")}


def test_polls_load_what_they_land(spark, sf0001, scratch_dir):
    tables = WeatherTables.from_folder(spark, sf0001, store=scratch_dir)
    poll = lambda hours: lambda: polling.recorded_poll(tables, T0 + dt.timedelta(hours=hours))
    added = [{r.table_name: r.rows_added for r in polling.poll_and_load(tables, poll(h), f"poll-{h}").collect()} for h in (0, 1)]
    assert added[0]["temperature"] + added[0]["rejects"] == tables.read("tracked_city").distinct().count()
    assert added[0]["temperature"] == added[0]["climate_condition"] == added[0]["observations"] == added[1]["temperature"] > 0
    assert (added[1]["country"], added[1]["city"], added[1]["location"]) == (0, 0, 0)
    # The same poll again: nothing is fetched, and the same rows are written.
    before = tables.temperature.count()
    polling.poll_and_load(tables, None, "poll-1")
    assert tables.temperature.count() == before


def test_spells_and_wind_match_a_plain_window(spark, sf001, odd_dir):
    """City 1 has a tenth of the readings; the second folder has nulls and repeated rows."""
    for folder in (sf001, odd_dir):
        tables, plain = WeatherTables.from_folder(spark, folder), duckdb_for(folder)
        assert_same(spells.weather_spells(tables), plain, spells.WEATHER_SPELLS_SQL)
        assert_same(reports.city_wind_rose(tables), plain, reports.CITY_WIND_ROSE_SQL, tol=1e-6)


def test_cities_are_merged_once_and_loads_go_on(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.1")  # the smaller tables have no city twice
    assert_same(upkeep.merge_duplicate_cities(WeatherTables.from_folder(spark, folder, store=f"{scratch_dir}/given")),
                duckdb_for(folder), upkeep.MERGE_DUPLICATE_CITIES_SQL)
    tables = WeatherTables.from_folder(spark, folder, store=f"{scratch_dir}/loaded")
    landed, iso = tables.read("landed_response").limit(50).cache(), tables.read("iso_country")
    ingest.ingest_batch(landed, tables, iso, "early", keep_wide=True)
    rows, cities = tables.temperature.count(), tables.city.count()
    changes = upkeep.merge_duplicate_cities(tables)
    removed = [r.old_city_id for r in changes.filter("table_name = 'city'").collect()]
    assert removed and tables.city.count() == cities - len(removed) and tables.temperature.count() == rows
    for name in ("city", "city_location", *schemas.FACT_TABLES):
        assert tables.read(name).filter(F.col("city_id").isin(removed)).isEmpty()
    assert upkeep.merge_duplicate_cities(tables).count() == 0
    # A load that ended before the change adds nothing when it is repeated.
    ingest.ingest_batch(landed, tables, iso, "early", keep_wide=True)
    assert tables.temperature.count() == rows


def test_compacting_keeps_rows_and_saves_files(spark, sf0001, scratch_dir):
    given, store = WeatherTables.from_folder(spark, sf0001), WeatherTables(spark, store=scratch_dir)
    for name in schemas.FACT_TABLES:
        for part in range(3):
            rows = given.read(name).filter(F.pmod(F.hash("city_id", "date"), F.lit(3)) == part)
            write_batch(rows, store.store_path(name), f"load-{part}", "day")
    before = {name: store.read(name) for name in schemas.FACT_TABLES}
    found = upkeep.compact_weather_store(store)
    assert found.filter("files_after > files_before").isEmpty() and not found.filter("files_after < files_before").isEmpty()
    for name, df in before.items():  # readers that started before still find their files
        after = store.read(name)
        assert df.schema == after.schema and df.exceptAll(after).isEmpty() and after.exceptAll(df).isEmpty()


def test_lost_readings_come_back_once(spark, odd_dir, scratch_dir):
    tables = WeatherTables.from_folder(spark, odd_dir, store=scratch_dir)
    before = tables.temperature.count()
    restored = upkeep.restore_facts_from_log(tables)
    assert_same(restored, duckdb_for(odd_dir), upkeep.RESTORE_FACTS_FROM_LOG_SQL)
    assert tables.temperature.count() == before + restored.filter("table_name = 'temperature'").count()
    assert upkeep.restore_facts_from_log(tables).count() == 0


def test_the_seasonal_forecast_beats_the_last_value(spark, sf001):
    found = forecast.temperature_forecast_backtest(WeatherTables.from_folder(spark, sf001))
    mean = found.agg(*(F.sum(F.col("readings") * F.col(c)) / F.sum("readings") for c in ("model_mae", "baseline_mae"))).first()
    assert 0 < mean[0] < mean[1]
