"""Calls to the geocoding and current-weather services, made from executors.

The calls run inside ``mapInPandas`` over a city list that is repartitioned to
``concurrency`` partitions, which bounds how many calls run at once. Each
call goes through ``fetch(url) -> (body, error)``: the default uses
``urllib`` with a timeout; tests and replays pass their own. Failures are
returned in an ``error`` column instead of failing the job, and the API key
is only ever part of the request, never of a landed row.

Request parameters follow the provider's public API: the geocoder is asked
for one hit for "city,state,alpha-2,numeric code"; the weather call asks for
metric units and excludes the minutely, hourly, daily and alert blocks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import first_element, parse_payload

EXCLUDED_BLOCKS = "minutely,daily,hourly,alerts"

Fetch = Callable[[str], tuple]


def make_http_fetch(timeout_seconds: float = 30.0) -> Fetch:
    """A fetch function that performs an HTTP GET with a timeout."""
    def fetch(url: str):
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.read().decode("utf-8"), None
        except urllib.error.HTTPError as error:
            return None, f"HTTP {error.code} {error.reason}"
        except Exception as error:  # network failures become data, not job failures
            return None, f"{type(error).__name__}: {error}"
    return fetch


def geocode_query(city: str | None, state: str | None, alpha_2: str | None,
                  numeric: int | None) -> str:
    """The geocoder's free-text query: city, state, alpha-2 and numeric code."""
    return ",".join("" if v is None else str(v) for v in (city, state, alpha_2, numeric))


def _call_in_partitions(df: DataFrame, build_url, out_col: str, fetch: Fetch, concurrency: int,
                        out_schema: str) -> DataFrame:
    def call(batches):
        for pdf in batches:
            bodies, errors = [], []
            for row in pdf.itertuples(index=False):
                url = build_url(row._asdict())
                body, error = fetch(url) if url else (None, None)
                bodies.append(body)
                errors.append(error)
            yield pdf.assign(**{out_col: bodies, "error": errors})
    return df.repartition(concurrency).mapInPandas(call, out_schema)


def geocode_cities(cities: DataFrame, fetch: Fetch, api_key: str, base_url: str,
                   concurrency: int = 8) -> DataFrame:
    """One geocoder response per valid city-list entry.

    ``cities`` is the output of :func:`cumulo.plans.ingest.read_tracked_cities`;
    entries with a ``reason`` are not looked up. Returns the entry, ``geo_json``
    (raw body), ``latitude``/``longitude`` of the first hit and ``error``.
    """
    valid = cities.where(F.col("reason").isNull()).select(
        "city", "state", "country", "city_pos", "country_code", "country_alpha_2")

    def url(row):
        q = geocode_query(row["city"], row["state"], row["country_alpha_2"], row["country_code"])
        return f"{base_url}?q={quote(q)}&limit=1&appid={quote(api_key)}"

    schema = ("city string, state string, country string, city_pos bigint, country_code smallint, "
              "country_alpha_2 string, geo_json string, error string")
    out = _call_in_partitions(valid, url, "geo_json", fetch, concurrency, schema)
    hit = first_element(parse_payload("geo_json", schemas.GEOCODE_PAYLOAD))
    return out.withColumns({"latitude": hit.getField("lat"), "longitude": hit.getField("lon")})


def fetch_current_weather(coords: DataFrame, fetch: Fetch, api_key: str, base_url: str,
                          concurrency: int = 8) -> DataFrame:
    """Current metric weather for each row's ``latitude``/``longitude``.

    Rows without coordinates are passed through without a call (and without
    a body), keeping any earlier error. Adds ``weather_json`` (raw body) and
    ``error`` (the first error of the row).
    """
    def url(row):
        if pd.isna(row["latitude"]) or pd.isna(row["longitude"]):
            return None
        return (f"{base_url}?lat={row['latitude']}&lon={row['longitude']}&units=metric"
                f"&exclude={EXCLUDED_BLOCKS}&appid={quote(api_key)}")

    previous = "error" in coords.columns
    if previous:
        coords = coords.withColumnRenamed("error", "_earlier_error")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coords.schema.fields)
    out = _call_in_partitions(coords, url, "weather_json", fetch, concurrency,
                              schema + ", weather_json string, error string")
    if previous:
        out = out.withColumn("error", F.coalesce("_earlier_error", "error")).drop("_earlier_error")
    return out


def fetch_and_land(cities: DataFrame, fetch: Fetch, api_key: str, poll_time: dt.datetime,
                   geocode_url: str, weather_url: str, concurrency: int = 8) -> DataFrame:
    """One landed row per city-list entry for one poll of the live services."""
    geocoded = geocode_cities(cities, fetch, api_key, geocode_url, concurrency)
    return landed_poll(cities, fetch_current_weather(geocoded, fetch, api_key, weather_url, concurrency), poll_time)


def landed_poll(cities: DataFrame, answers: DataFrame, poll_time: dt.datetime) -> DataFrame:
    """The landed rows of one poll: the services' answers, and the entries that were not looked up.

    Entries that fail validation are landed without bodies and with the validation
    reason as their error, so the load rejects them visibly.
    """
    at = F.lit(poll_time.isoformat(sep=" ")).cast("timestamp_ntz")
    landed = answers.select("city", "state", "country", "city_pos", at.alias("fetched_at"),
                            "geo_json", "weather_json", "error")
    invalid = cities.where(F.col("reason").isNotNull()).select(
        "city", "state", "country", "city_pos", at.alias("fetched_at"),
        F.lit(None).cast("string").alias("geo_json"), F.lit(None).cast("string").alias("weather_json"),
        F.concat(F.lit("not fetched: "), F.col("reason")).alias("error"))
    return landed.unionByName(invalid)


def land(landed: DataFrame, landing_folder: str) -> None:
    """Append one poll's landed rows to the landing folder (a new file set per poll)."""
    landed.write.mode("append").parquet(landing_folder)
