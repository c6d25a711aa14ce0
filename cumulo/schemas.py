"""Explicit schemas of every stored table and ingest input.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DecimalType, DoubleType, LongType, ShortType, StringType, StructField,
    StructType, TimestampNTZType,
)

_BIGINT, _SMALLINT, _STRING, _DOUBLE = LongType(), ShortType(), StringType(), DoubleType()
_TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COUNTRY = _struct(("country_code", _SMALLINT), ("country", _STRING), ("country_alpha_2", _STRING))
CITY = _struct(("city_id", _BIGINT), ("country_code", _SMALLINT), ("name", _STRING),
               ("state", _STRING))
CITY_LOCATION = _struct(("location_id", _BIGINT), ("city_id", _BIGINT),
                        ("latitude", DecimalType(10, 8)), ("longitude", DecimalType(11, 8)))
TEMPERATURE = _struct(("temperature_id", _BIGINT), ("city_id", _BIGINT), ("date", _TS),
                      ("temperature_c", DecimalType(5, 2)), ("feels_temp_c", DecimalType(5, 2)))
CLIMATE_CONDITION = _struct(
    ("climate_condition_id", _BIGINT), ("city_id", _BIGINT), ("date", _TS),
    ("weather_condition", _STRING), ("wind_speed", DecimalType(8, 2)), ("wind_deg", _SMALLINT),
    ("humidity", DecimalType(5, 2)), ("clouds", DecimalType(8, 2)))
OBSERVATIONS = _struct(
    ("obs_seq", _BIGINT), ("city_id", _BIGINT), ("city_name", _STRING), ("city_state", _STRING),
    ("city_country", _STRING), ("date", _TS), ("weather_condition", _STRING),
    ("wind_speed", _DOUBLE), ("wind_deg", _BIGINT), ("humidity", _DOUBLE), ("clouds", _DOUBLE),
    ("temperature_c", _DOUBLE), ("feels_temp_c", _DOUBLE))
TRACKED_CITY = _struct(("city", _STRING), ("state", _STRING), ("country", _STRING),
                       ("city_pos", _BIGINT))
ISO_COUNTRY = _struct(("name", _STRING), ("alpha_2", _STRING), ("numeric", _STRING))
LANDED_RESPONSE = _struct(
    ("city", _STRING), ("state", _STRING), ("country", _STRING), ("city_pos", _BIGINT),
    ("fetched_at", _TS), ("geo_json", _STRING), ("weather_json", _STRING), ("error", _STRING))
RECORDED_GEOCODE = _struct(
    ("geocode_id", _BIGINT), ("city", _STRING), ("state", _STRING), ("country_alpha_2", _STRING),
    ("country_code", _SMALLINT), ("recorded_at", _TS), ("body", _STRING), ("error", _STRING))
RECORDED_WEATHER = _struct(
    ("weather_id", _BIGINT), ("latitude", DecimalType(10, 8)), ("longitude", DecimalType(11, 8)),
    ("units", _STRING), ("exclude", _STRING), ("recorded_at", _TS), ("body", _STRING), ("error", _STRING))
REJECTS = StructType(LANDED_RESPONSE.fields + [StructField("reason", _STRING, True)])

# The parts of the provider payloads that are read. Other fields are ignored.
GEOCODE_PAYLOAD = "array<struct<lat: double, lon: double>>"
WEATHER_PAYLOAD = (
    "struct<current: struct<dt: double, temp: double, feels_like: double, humidity: double, "
    "clouds: double, wind_speed: double, wind_deg: double, weather: array<struct<main: string>>>>")
# What responses say beyond the weather tables.
EXTRA_CLIMATE = _struct(("city_id", _BIGINT), ("fetched_at", _TS), ("date", _TS), ("pressure", _DOUBLE),
                        ("dew_point", _DOUBLE), ("uvi", _DOUBLE), ("visibility", _DOUBLE), ("wind_gust", _DOUBLE))
EXTRA_PAYLOAD = ("struct<current: struct<pressure: double, dew_point: double, uvi: double, visibility: double, "
                 "wind_gust: double>>")

TABLES: dict[str, StructType] = {
    "iso_country": ISO_COUNTRY,
    "country": COUNTRY,
    "city": CITY,
    "city_location": CITY_LOCATION,
    "temperature": TEMPERATURE,
    "climate_condition": CLIMATE_CONDITION,
    "observations": OBSERVATIONS,
    "tracked_city": TRACKED_CITY,
    "landed_response": LANDED_RESPONSE,
    "recorded_geocode": RECORDED_GEOCODE,
    "recorded_weather": RECORDED_WEATHER,
    "rejects": REJECTS,
}

# Fact tables carry a derived calendar ``day`` used for partition pruning.
FACT_TABLES = ("temperature", "climate_condition", "observations")

# Column types of the five normalised tables as declared for a SQL catalog.
DDL = {
    "country": "country_code SMALLINT NOT NULL, country STRING NOT NULL, "
               "country_alpha_2 STRING NOT NULL",
    "city": "city_id BIGINT NOT NULL, country_code SMALLINT NOT NULL, name STRING NOT NULL, "
            "state STRING",
    "city_location": "location_id BIGINT NOT NULL, city_id BIGINT NOT NULL, "
                     "latitude DECIMAL(10,8) NOT NULL, longitude DECIMAL(11,8) NOT NULL",
    "temperature": "temperature_id BIGINT NOT NULL, city_id BIGINT NOT NULL, "
                   "date TIMESTAMP_NTZ NOT NULL, temperature_c DECIMAL(5,2), feels_temp_c DECIMAL(5,2)",
    "climate_condition": "climate_condition_id BIGINT NOT NULL, city_id BIGINT NOT NULL, "
                         "date TIMESTAMP_NTZ NOT NULL, weather_condition STRING, "
                         "wind_speed DECIMAL(8,2), wind_deg SMALLINT, humidity DECIMAL(5,2), "
                         "clouds DECIMAL(8,2)",
}
