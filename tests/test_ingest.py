"""Ingest: payload parsing, reject reasons, insert-if-absent dimensions, ids, replays."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.operators.sequence import number_rows
from cumulo.plans import ingest
from cumulo.sources import WeatherTables

ISO = [("Veloria", "XA", "900"), ("Nordmark", "XB", "901")]
T0 = dt.datetime(2024, 3, 1, 6, 0, 12)

# Provider bodies below are made up for the tests.
SAMPLE_WEATHER = json.dumps({"current": {
    "dt": 1709272800, "temp": 2.675, "feels_like": -0.125, "humidity": 81, "clouds": 40,
    "wind_speed": 3.456, "wind_deg": 359.9, "pressure": 1009,
    "weather": [{"main": "Rain"}, {"main": "Mist"}]}})


def geo(lat, lon):
    return json.dumps([{"name": "x", "lat": lat, "lon": lon}])


def weather(dt_epoch=1709272800, temp=5.0, main="Clear"):
    return json.dumps({"current": {"dt": dt_epoch, "temp": temp, "feels_like": temp - 1,
                                   "humidity": 50, "clouds": 10, "wind_speed": 2.0, "wind_deg": 90.0,
                                   "weather": [{"main": main}]}})


def landed_row(city, state, country, pos, at, geo_json, weather_json, error=None):
    return (city, state, country, pos, at, geo_json, weather_json, error)


def make_tables(spark, folder, landed, cities=(), locations=(), countries=()):
    frames = {
        "iso_country": spark.createDataFrame(ISO, schemas.ISO_COUNTRY),
        "country": spark.createDataFrame(list(countries), schemas.COUNTRY),
        "city": spark.createDataFrame(list(cities), schemas.CITY),
        "city_location": spark.createDataFrame(list(locations), schemas.CITY_LOCATION),
        "temperature": spark.createDataFrame([], schemas.TEMPERATURE),
        "climate_condition": spark.createDataFrame([], schemas.CLIMATE_CONDITION),
        "observations": spark.createDataFrame([], schemas.OBSERVATIONS),
        "landed_response": spark.createDataFrame(landed, schemas.LANDED_RESPONSE),
    }
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return WeatherTables.from_folder(spark, folder, store=os.path.join(folder, "store"))


def added(df):
    return {r["table_name"]: r["rows_added"] for r in df.collect()}


def test_sample_payload_parses_with_binary_rounding(spark, tmp_path):
    tables = make_tables(spark, str(tmp_path), [
        landed_row("Alba", "North", "Veloria", 1, T0, geo(44.1, 11.2), SAMPLE_WEATHER)])
    row = ingest.parse_landed_responses(tables.read("landed_response"), tables.read("iso_country")).first()
    assert row["date"] == dt.datetime(2024, 3, 1, 6, 0, 0)
    assert row["weather_condition"] == "Rain"
    assert row["temperature_c"] == decimal.Decimal("2.67")
    assert row["feels_temp_c"] == decimal.Decimal("-0.12")
    assert row["wind_speed"] == decimal.Decimal("3.46")
    assert row["wind_deg"] == 359
    assert row["humidity"] == decimal.Decimal("81.00") and row["clouds"] == decimal.Decimal("40.00")
    assert row["country_code"] == 900


def test_each_reject_reason(spark, tmp_path):
    ok = weather()
    rows = [
        landed_row("A", "S", "Veloria", 1, T0, None, None, "HTTP 429"),
        landed_row("B", "S", "Veloria", 2, T0, "[]", ok),
        landed_row("C", "S", "Veloria", 3, T0, '{"lat": 1, "lon": 2}', ok),
        landed_row("D", "S", "Atlantis", 4, T0, geo(1, 2), ok),
        landed_row("E", "S", "Veloria", 5, T0, geo(1, 2), '{"lat": 1}'),
        landed_row("F", "S", "Veloria", 6, T0, geo(1, 2), ok[:-7]),
        landed_row("G", "S", "Veloria", 7, T0, geo(1, 2), json.dumps({"current": {"dt": 1, "weather": []}})),
        landed_row("H", "S", "Veloria", 8, T0, geo(1, 2), weather(temp=1000.0)),
        landed_row("I", "S", "veloria", 9, T0, geo(1, 2), ok),
        landed_row("J", "S", "Veloria ", 10, T0, geo(1, 2), ok),
    ]
    tables = make_tables(spark, str(tmp_path), rows + [rows[1]])
    rejects = ingest.landed_rejects(tables.read("landed_response"), tables.read("iso_country"))
    got = {r["city"]: r["reason"] for r in rejects.collect()}
    assert got == {"A": "fetch_error", "B": "bad_geocode", "C": "bad_geocode", "D": "unknown_country",
                   "E": "bad_payload", "F": "bad_payload", "G": "no_condition", "H": "out_of_range",
                   "J": "unknown_country"}
    assert rejects.count() == 9  # the repeated row counts once


def test_load_replay_and_retry(spark, tmp_path):
    polls = [T0, T0 + dt.timedelta(hours=1)]
    rows = [landed_row(c, "North", "Veloria", i, at, geo(44.0 + i, 11.0), weather(int(at.timestamp())))
            for at in polls for i, c in enumerate(["Alba", "Dune", "Erto"], start=1)]
    tables = make_tables(spark, str(tmp_path), rows)
    landed, iso = tables.read("landed_response"), tables.read("iso_country")
    first = added(ingest.ingest_batch(landed, tables, iso, "b1", keep_wide=True))
    assert first == {"country": 1, "city": 3, "location": 3, "temperature": 6, "climate_condition": 6,
                     "observations": 6, "rejects": 0}
    assert sorted(r[0] for r in tables.city.select("city_id").collect()) == [1, 2, 3]
    # A replay of the same landed rows adds nothing.
    assert set(added(ingest.ingest_batch(landed, tables, iso, "b2", keep_wide=True)).values()) == {0}
    # A retry of the first batch rewrites the same rows with the same ids.
    assert added(ingest.ingest_batch(landed, tables, iso, "b1", keep_wide=True)) == first
    assert tables.temperature.count() == 6
    assert sorted(r[0] for r in tables.temperature.select("temperature_id").collect()) == list(range(1, 7))


def test_keys_with_null_state_apostrophe_and_accents(spark, tmp_path):
    rows = [
        landed_row("L'Orso", None, "Veloria", 1, T0, geo(1.0, 2.0), weather()),
        landed_row("L'Orso", None, "Veloria", 1, T0 + dt.timedelta(hours=1), geo(1.0, 2.0), weather(temp=3.0)),
        landed_row("FORLI", "Bassa", "Veloria", 2, T0, geo(3.0, 4.0), weather()),
    ]
    tables = make_tables(spark, str(tmp_path), rows, cities=[(7, 900, "Forlì", "bassa")])
    result = added(ingest.ingest_batch(tables.read("landed_response"), tables, tables.read("iso_country"),
                                       "b1"))
    assert result["city"] == 1
    assert [tuple(r) for r in tables.read("city").where("city_id > 7").collect()] == [(8, 900, "L'Orso", None)]
    ids = {(r["city"], r["city_id"]) for r in ingest.resolve_city_ids(
        WeatherTables.from_folder(spark, str(tmp_path))).collect()}
    assert ids == {("L'Orso", None), ("FORLI", 7)}


def test_locations_round_to_eight_decimals_and_track_moves(spark, tmp_path):
    rows = [
        landed_row("Alba", "N", "Veloria", 1, T0, geo(44.123456781, 11.0), weather()),
        landed_row("Alba", "N", "Veloria", 1, T0 + dt.timedelta(hours=1), geo(44.123456782, 11.0), weather()),
        landed_row("Alba", "N", "Veloria", 1, T0 + dt.timedelta(hours=2), geo(45.5, 11.0), weather()),
    ]
    tables = make_tables(spark, str(tmp_path), rows, cities=[(1, 900, "Alba", "N")],
                         locations=[(5, 1, decimal.Decimal("45.50000000"), decimal.Decimal("11.00000000"))])
    new = ingest.new_locations(WeatherTables.from_folder(spark, str(tmp_path))).collect()
    assert [tuple(r) for r in new] == [(6, 1, decimal.Decimal("44.12345678"), decimal.Decimal("11.00000000"))]
    assert ingest.new_cities(WeatherTables.from_folder(spark, str(tmp_path))).count() == 0


def test_reading_ids_continue_and_ignore_partitioning(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    first = ingest.assign_reading_ids(tables)
    stored_max = tables.temperature.agg(F.max("temperature_id")).first()[0]
    assert first.agg(F.min("temperature_id")).first()[0] == stored_max + 1
    landed = tables.read("landed_response").repartition(13)
    columns = ["temperature_id", "date", "temperature_c", "feels_temp_c"]
    first = first.select(columns)
    again = ingest.plan_batch(landed, tables, tables.read("iso_country")).temperature.select(columns)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_numbering_follows_the_order(spark):
    df = spark.range(5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(7)
    numbered = number_rows(df, [F.col("k"), F.col("id")], 10, "n")
    expected = {(r.k, r.id): n for n, r in enumerate(df.orderBy("k", "id").collect(), 11)}
    assert {(r.k, r.id): r.n for r in numbered.collect()} == expected
    assert dict(numbered.dtypes)["n"] == "bigint"


def test_tracked_city_validation(spark, tmp_path):
    folder = str(tmp_path)
    tracked = spark.createDataFrame([("Alba", None, "veloria", 1), ("Alba", None, "veloria", 1),
                                     ("  ", "S", "Nordmark", 2), ("X", "S", "Nowhere", 3)],
                                    schemas.TRACKED_CITY)
    iso = spark.createDataFrame(ISO, schemas.ISO_COUNTRY)
    got = {r["city_pos"]: (r["country_code"], r["reason"]) for r in
           ingest.read_tracked_cities(tracked, iso).collect()}
    assert got == {1: (900, None), 2: (901, "missing_city"), 3: (None, "unknown_country")}
    assert ingest.read_tracked_cities(tracked, iso).count() == 3
    assert folder


def _python_reason(row, iso_names):
    """Brute-force classification of one landed row in plain Python."""
    if row["error"] is not None:
        return "fetch_error", None
    try:
        hits = json.loads(row["geo_json"]) if row["geo_json"] is not None else None
    except ValueError:
        hits = None
    if not isinstance(hits, list) or not hits or not isinstance(hits[0], dict) or not all(
            isinstance(hits[0].get(k), (int, float)) for k in ("lat", "lon")):
        return "bad_geocode", None
    if row["country"] is None or row["country"].lower() not in iso_names:
        return "unknown_country", None
    try:
        body = json.loads(row["weather_json"]) if row["weather_json"] is not None else None
    except ValueError:
        body = None
    current = body.get("current") if isinstance(body, dict) else None
    if not isinstance(current, dict) or not isinstance(current.get("dt"), int):
        return "bad_payload", None
    if not current.get("weather"):
        return "no_condition", None
    limits = {"temp": 999.99, "feels_like": 999.99, "humidity": 999.99, "clouds": 999999.99,
              "wind_speed": 999999.99}
    for key, limit in limits.items():
        if current.get(key) is not None and abs(round(float(current[key]), 2)) > limit:
            return "out_of_range", None
    return None, round(float(current["temp"]), 2) if current.get("temp") is not None else None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, sf001, odd_dir, which):
    folder = sf001 if which == "sf0.01" else odd_dir
    tables = WeatherTables.from_folder(spark, folder)
    landed, iso = tables.read("landed_response"), tables.read("iso_country")
    iso_names = {r["name"].lower() for r in iso.collect()}
    expected_rejects, expected_temps = {}, {}
    for row in landed.dropDuplicates().collect():
        reason, temp = _python_reason(row, iso_names)
        key = tuple(row)
        if reason:
            expected_rejects[key] = reason
        else:
            expected_temps[key] = temp
    got_rejects = {tuple(r)[:8]: r["reason"] for r in ingest.landed_rejects(landed, iso).collect()}
    assert got_rejects == expected_rejects
    parsed = ingest.parse_landed_responses(landed, iso)
    got_temps = {}
    for r in parsed.collect():
        key = next(k for k in [(r["city"], r["state"], r["country"], r["city_pos"], r["fetched_at"])])
        got_temps.setdefault(key, []).append(None if r["temperature_c"] is None else float(r["temperature_c"]))
    want = {}
    for k, v in expected_temps.items():
        want.setdefault(k[:5], []).append(v)
    assert {k: sorted(v, key=str) for k, v in got_temps.items()} == {k: sorted(v, key=str) for k, v in want.items()}


def test_import_pandas_written_log(spark, tmp_path):
    import pandas as pd

    from cumulo.plans.questions import clean_observations
    from cumulo.sources.legacy import import_wide_log

    # A small made-up log in the layout a pandas writer produces.
    pdf = pd.DataFrame({
        "city_id": [1, 3], "city_name": ["Alba", "L'Orso"], "city_state": ["North", None],
        "city_country": ["Veloria", "Veloria"],
        "date": [dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 1, 7, 30, 5)],
        "weather_condition": ["Rain", None], "wind_speed": [3.46, float("nan")], "wind_deg": [359, 10],
        "humidity": [81.0, 50.0], "clouds": [40.0, 1.0], "temperature_c": [2.67, -1.0],
        "feels_temp_c": [-0.12, -3.0]})
    path = str(tmp_path / "response.parquet.gz")
    pdf.to_parquet(path, compression="gzip")
    tables = WeatherTables(spark, {}, str(tmp_path / "store"))
    rows = clean_observations(import_wide_log(tables, path, "import-1")).orderBy("obs_seq").collect()
    assert [(r["obs_seq"], r["city_name"], r["date"]) for r in rows] == [
        (1, "Alba", dt.datetime(2024, 3, 1, 6)), (2, "L'Orso", dt.datetime(2024, 3, 1, 7, 30, 5))]
    assert rows[1]["wind_speed"] is None and rows[1]["city_state"] is None
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def _order_key(row):
    def part(v):
        return (0, "") if v is None else (1, v)
    return tuple(part(row[c]) for c in ("fetched_at", "city_pos", "weather_json", "geo_json", "city",
                                        "state", "country", "error"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_new_dimensions_match_brute_force(spark, sf001, odd_dir, which):
    from cumulo.functions import fold_python

    tables = WeatherTables.from_folder(spark, sf001 if which == "sf0.01" else odd_dir)
    landed = tables.read("landed_response")
    iso_rows = tables.read("iso_country").collect()
    iso = {r["name"].lower(): int(r["numeric"]) for r in iso_rows}
    accepted = sorted((r for r in landed.dropDuplicates().collect()
                       if _python_reason(r, set(iso))[0] is None), key=_order_key)
    cities = tables.city.collect()
    known = {}
    for c in cities:
        key = (c["country_code"], fold_python(c["name"]), fold_python(c["state"]))
        known[key] = min(known.get(key, c["city_id"]), c["city_id"])
    next_id = max(c["city_id"] for c in cities)
    new_cities, city_of_row = [], []
    for row in accepted:
        key = (iso[row["country"].lower()], fold_python(row["city"]), fold_python(row["state"]))
        if key not in known:
            next_id += 1
            known[key] = next_id
            new_cities.append((next_id, key[0], row["city"], row["state"]))
        city_of_row.append(known[key])
    got = sorted(tuple(r) for r in ingest.new_cities(tables).collect())
    assert got == sorted(new_cities)

    stored = {(r["city_id"], r["latitude"], r["longitude"]) for r in tables.city_location.collect()}
    next_loc = max(r["location_id"] for r in tables.city_location.collect())
    want_locations = []
    for row, city_id in zip(accepted, city_of_row):
        hit = json.loads(row["geo_json"])[0]
        lat = decimal.Decimal(repr(float(hit["lat"]))).quantize(decimal.Decimal("1e-8"), decimal.ROUND_HALF_UP)
        lon = decimal.Decimal(repr(float(hit["lon"]))).quantize(decimal.Decimal("1e-8"), decimal.ROUND_HALF_UP)
        if (city_id, lat, lon) not in stored:
            stored.add((city_id, lat, lon))
            next_loc += 1
            want_locations.append((next_loc, city_id, lat, lon))
    assert sorted(tuple(r) for r in ingest.new_locations(tables).collect()) == want_locations

    base = tables.temperature.agg(F.max("temperature_id")).first()[0]
    got_ids = sorted((r["temperature_id"], r["city_pos"], r["fetched_at"], r["date"])
                     for r in ingest.assign_reading_ids(tables).collect())
    want_ids = []
    for position, row in enumerate(accepted, start=1):
        dt_epoch = json.loads(row["weather_json"])["current"]["dt"]
        when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=dt_epoch)
        want_ids.append((base + position, row["city_pos"], row["fetched_at"], when))
    assert got_ids == want_ids
