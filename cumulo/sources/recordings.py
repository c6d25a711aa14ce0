"""The weather services, answered from recorded responses.

A request gets the answer of its latest successful recording. If all its recordings
failed, it gets the latest error; if there is none, an error that says so. Recordings are
reduced to one per request before any body moves, so a city that was recorded very
often is no hot spot. The results have the columns of the live calls in
:mod:`cumulo.sources.provider`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import first_element, parse_payload
from cumulo.sources.provider import EXCLUDED_BLOCKS, landed_poll

UNITS = "metric"
NOT_RECORDED = "no recorded response"


def _answered(requests: DataFrame, recorded: DataFrame, request: Sequence[str], recording_id: str, body: str) -> DataFrame:
    """Each request row with the recorded ``body`` and ``error``; requests match with NULL equal to NULL."""
    asked = requests.select(*request).distinct()
    same = lambda left, right: [left[c].eqNullSafe(right[c]) for c in request]
    order = F.struct(F.col("error").isNull() & F.col("body").isNotNull(), "recorded_at", recording_id)
    chosen = (recorded.join(asked, same(recorded, asked), "left_semi").groupBy(*request)
              .agg(F.max_by(recording_id, order).alias("_chosen")))
    answers = recorded.select(F.col(recording_id).alias("_chosen"), F.col("body").alias(body), F.col("error").alias("_error"))
    found = chosen.join(answers, "_chosen").withColumnsRenamed({c: f"_{c}" for c in request})
    joined = requests.join(found, [requests[c].eqNullSafe(found[f"_{c}"]) for c in request], "left")
    error = F.when(F.col("_chosen").isNull(), NOT_RECORDED).when(
        F.col(body).isNull(), F.coalesce("_error", F.lit("empty response"))).otherwise(F.col("_error"))
    return joined.withColumn("error", error).select(*requests.columns, body, "error")


def geocode_cities(cities: DataFrame, recorded: DataFrame) -> DataFrame:
    """The recorded geocoder response of each valid city-list entry, with its first hit."""
    valid = cities.where(F.col("reason").isNull()).select(
        "city", "state", "country", "city_pos", "country_code", "country_alpha_2")
    request = ["city", "state", "country_alpha_2", "country_code"]
    found = _answered(valid, recorded, request, "geocode_id", "geo_json")
    hit = first_element(parse_payload("geo_json", schemas.GEOCODE_PAYLOAD))
    return found.withColumns({"latitude": hit.getField("lat"), "longitude": hit.getField("lon")})


def fetch_current_weather(coords: DataFrame, recorded: DataFrame) -> DataFrame:
    """The recorded current metric weather at each row's coordinates, rounded to 8 decimals.

    Rows without coordinates get no body and keep any earlier error.
    """
    earlier = F.col("error") if "error" in coords.columns else F.lit(None).cast("string")
    rows = coords.withColumns({
        "_earlier": earlier, "_latitude": F.col("latitude").try_cast("decimal(10,8)"),
        "_longitude": F.col("longitude").try_cast("decimal(11,8)")}).drop("error")
    fitting = (F.col("units") == UNITS) & (F.col("exclude") == EXCLUDED_BLOCKS)
    recorded = recorded.where(fitting).withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"})
    located = F.col("_latitude").isNotNull() & F.col("_longitude").isNotNull()
    found = _answered(rows.where(located), recorded, ["_latitude", "_longitude"], "weather_id", "weather_json")
    rest = rows.where(~located).withColumns({"weather_json": F.lit(None).cast("string"), "error": F.lit(None).cast("string")})
    return (found.unionByName(rest).withColumn("error", F.coalesce("_earlier", "error"))
            .drop("_earlier", "_latitude", "_longitude"))


def fetch_and_land(cities: DataFrame, geocodes: DataFrame, weather: DataFrame, poll_time: dt.datetime) -> DataFrame:
    """One landed row per city-list entry for one poll, answered from recordings."""
    return landed_poll(cities, fetch_current_weather(geocode_cities(cities, geocodes), weather), poll_time)
