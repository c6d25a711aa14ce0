"""Landed provider responses: order, classification and parsing.

A landed row is one city's poll: the copied city-list entry, the poll time,
the raw geocode and weather bodies, and an error text when the call failed.
Every row is either *accepted* (it yields one reading) or *rejected* with the
first reason that applies, in this order:

``fetch_error``     the call failed (``error`` is set);
``bad_geocode``     no geocode body, not a JSON array, empty, or its first hit
                    lacks numeric ``lat`` and ``lon``;
``unknown_country`` the country name matches no ISO name, ignoring case;
``bad_payload``     no weather body, not valid JSON, or no numeric ``current.dt``;
``no_condition``    ``current.weather`` missing or empty;
``out_of_range``    a rounded measure does not fit its stored column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import epoch_to_utc, first_element, parse_payload, round_measure, to_smallint
from cumulo.operators.joins import bounded_lookup

LANDED_COLUMNS = [f.name for f in schemas.LANDED_RESPONSE.fields]
REASONS = ("fetch_error", "bad_geocode", "unknown_country", "bad_payload", "no_condition",
           "out_of_range")

# Stored column of each rounded measure: (payload field, column, precision).
MEASURE_COLUMNS = (
    ("temp", "temperature_c", 5),
    ("feels_like", "feels_temp_c", 5),
    ("humidity", "humidity", 5),
    ("clouds", "clouds", 8),
    ("wind_speed", "wind_speed", 8),
)


def landing_order() -> list[Column]:
    """Total order of landed rows: poll time, list position, bodies (NULL first).

    The remaining columns only break ties between rows that are not copies.
    """
    return [F.col(c).asc_nulls_first() for c in
            ("fetched_at", "city_pos", "weather_json", "geo_json", "city", "state", "country", "error")]


def landing_key() -> Column:
    """The landing order as one comparable struct (for min_by and min)."""
    return F.struct(*[F.col(c) for c in
                      ("fetched_at", "city_pos", "weather_json", "geo_json", "city", "state",
                       "country", "error")])


def distinct_landed(landed: DataFrame) -> DataFrame:
    """Exact copies of a landed row (equal in all eight columns) count once."""
    return landed.select(*LANDED_COLUMNS).dropDuplicates()


def iso_lookup(iso: DataFrame) -> DataFrame:
    """ISO names keyed by lower case, with numeric code as SMALLINT and alpha-2."""
    keyed = iso.select(F.lower("name").alias("_country_key"),
                       F.col("numeric").try_cast("smallint").alias("country_code"),
                       F.col("alpha_2").alias("country_alpha_2"))
    # One row per lower-case name even if the lookup spells one name twice.
    return keyed.groupBy("_country_key").agg(
        F.min_by("country_code", F.struct("country_code", "country_alpha_2")).alias("country_code"),
        F.min_by("country_alpha_2", F.struct("country_code", "country_alpha_2")).alias("country_alpha_2"))


def classify(landed: DataFrame, iso: DataFrame) -> DataFrame:
    """Parse every landed row and give it a ``reason`` (NULL when accepted).

    Adds the parsed columns ``country_code``, ``latitude``, ``longitude``,
    ``date``, ``weather_condition``, the five rounded measures and
    ``wind_deg``. Each row is parsed once; nothing is collected.
    """
    geo = parse_payload("geo_json", schemas.GEOCODE_PAYLOAD)
    hit = first_element(geo)
    weather = parse_payload("weather_json", schemas.WEATHER_PAYLOAD)
    parsed = (landed.withColumn("_hit", hit)
                    .withColumn("_geo_len", F.json_array_length("geo_json"))
                    .withColumn("_cur", weather.getField("current")))
    parsed = parsed.join(bounded_lookup(iso_lookup(iso)),
                         F.lower(parsed["country"]) == F.col("_country_key"), "left")

    cur = F.col("_cur")
    rounded = {col: round_measure(cur.getField(field), precision) for field, col, precision in
               MEASURE_COLUMNS}
    parsed = parsed.withColumns({
        **rounded,
        "wind_deg": to_smallint(cur.getField("wind_deg")),
        "latitude": F.col("_hit.lat").try_cast("decimal(10,8)"),
        "longitude": F.col("_hit.lon").try_cast("decimal(11,8)"),
        "date": epoch_to_utc(cur.getField("dt")),
        "weather_condition": first_element(cur.getField("weather")).getField("main"),
    })
    overflow = F.lit(False)
    for field, col, _ in MEASURE_COLUMNS:
        overflow = overflow | (cur.getField(field).isNotNull() & F.col(col).isNull())
    overflow = overflow | (cur.getField("wind_deg").isNotNull() & F.col("wind_deg").isNull())

    bad_geo = (F.col("geo_json").isNull() | F.col("_geo_len").isNull() | (F.col("_geo_len") < 1)
               | F.col("_hit.lat").isNull() | F.col("_hit.lon").isNull())
    bad_payload = F.col("weather_json").isNull() | cur.isNull() | cur.getField("dt").isNull()
    no_condition = F.coalesce(F.size(cur.getField("weather")) < 1, F.lit(True))
    reason = (F.when(F.col("error").isNotNull(), "fetch_error")
               .when(bad_geo, "bad_geocode")
               .when(F.col("country_code").isNull(), "unknown_country")
               .when(bad_payload, "bad_payload")
               .when(no_condition, "no_condition")
               .when(overflow, "out_of_range"))
    return parsed.withColumn("reason", reason).drop("_hit", "_geo_len", "_cur", "_country_key")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected rows: the eight landed columns and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*LANDED_COLUMNS, "reason")
