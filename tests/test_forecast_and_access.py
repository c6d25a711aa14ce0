"""Forecasts (held-out accuracy), parameterised SQL and the provider calls."""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import parse_qs, urlparse

from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.plans import forecast, ingest, sql_access
from cumulo.sources import WeatherTables, provider
from tests.oracle import assert_same, duckdb_for

CUTOFF = "2024-10-01 00:00:00"


def test_temperature_forecast_beats_persistence(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    score = forecast.evaluate_temperature_forecast(tables, CUTOFF).first()
    assert score["scored_hours"] > 0
    assert score["model_mae"] < score["persistence_mae"]
    out = forecast.temperature_forecast(tables, horizon_hours=6)
    assert out.count() == 6 * tables.temperature.where("temperature_c IS NOT NULL").select("city_id").distinct().count()


def test_condition_forecast_beats_persistence(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    score = forecast.evaluate_condition_forecast(tables, CUTOFF).first()
    assert score["scored_hours"] > 0
    assert score["model_accuracy"] > score["persistence_accuracy"]
    out = forecast.condition_forecast(tables)
    assert out.where(F.col("next_condition").isNull()).count() == 0


def test_run_sql_binds_parameters(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    got = sql_access.run_sql(tables, sql_access.PERIOD_SUMMARY_SQL,
                             {"start": "2024-01-01 00:00:00", "end": "2025-01-01 00:00:00"})
    assert_same(got, duckdb_for(sf001), sql_access.PERIOD_SUMMARY_DUCKDB_SQL, tol=1e-9)
    quoted = sql_access.run_sql(tables, "SELECT city_id FROM city WHERE name = :name", {"name": "L'Orso"})
    assert quoted.count() == 0


def fake_provider(url):
    """A made-up provider: fixed coordinates per city, one reading per location."""
    parts = urlparse(url)
    query = parse_qs(parts.query)
    if parts.path.endswith("geo"):
        city = query["q"][0].split(",")[0]
        if city == "Nowhere":
            return "[]", None
        if city == "Down":
            return None, "HTTP 503 Service Unavailable"
        return json.dumps([{"name": city, "lat": 44.5, "lon": 11.25}]), None
    assert query["units"] == ["metric"] and query["exclude"] == ["minutely,daily,hourly,alerts"]
    return json.dumps({"current": {"dt": 1709272800, "temp": 4.0, "feels_like": 2.0, "humidity": 70,
                                   "clouds": 20, "wind_speed": 3.0, "wind_deg": 180.0,
                                   "weather": [{"main": "Clouds"}]}}), None


def test_fetch_and_land_then_load(spark, tmp_path):
    iso = spark.createDataFrame([("Veloria", "XA", "900")], schemas.ISO_COUNTRY)
    tracked = spark.createDataFrame(
        [("Alba", "North", "Veloria", 1), ("Nowhere", None, "Veloria", 2), ("Down", None, "Veloria", 3),
         ("Erto", None, "Atlantis", 4)], schemas.TRACKED_CITY)
    cities = ingest.read_tracked_cities(tracked, iso)
    poll = dt.datetime(2024, 3, 1, 6, 0, 5)
    landed = provider.fetch_and_land(cities, fake_provider, "k", poll, "https://x/geo", "https://x/weather",
                                     concurrency=2)
    rows = {r["city"]: r for r in landed.collect()}
    assert set(rows) == {"Alba", "Nowhere", "Down", "Erto"}
    assert rows["Alba"]["error"] is None and "Clouds" in rows["Alba"]["weather_json"]
    assert rows["Down"]["error"].startswith("HTTP 503")
    assert rows["Erto"]["error"] == "not fetched: unknown_country"
    assert all("k" not in (r["geo_json"] or "") for r in rows.values())
    reasons = {r["city"]: r["reason"] for r in ingest.landed_rejects(landed, iso).collect()}
    assert reasons == {"Nowhere": "bad_geocode", "Down": "fetch_error", "Erto": "fetch_error"}
    parsed = ingest.parse_landed_responses(landed, iso).collect()
    assert [(r["city"], float(r["latitude"]), r["weather_condition"]) for r in parsed] == [
        ("Alba", 44.5, "Clouds")]
