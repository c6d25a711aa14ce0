"""Load landed provider responses into the weather tables.

One batch of landed rows becomes new rows of ``country``, ``city``,
``city_location``, ``temperature``, ``climate_condition``, the optional wide
``observations`` log and ``rejects``. The batch is planned as set operations:

1. exact copies count once, and rows already loaded by an earlier batch
   (kept in the ``landed`` archive) are skipped, so a replay adds nothing;
2. every row is parsed once and either accepted or rejected with a reason;
3. countries, cities and coordinates absent from their tables are found with
   anti-joins on their keys (city keys ignore case and accents, a NULL state
   matches NULL) and numbered above the stored ids in landing order;
4. accepted rows are numbered once in landing order and go on without their raw
   bodies; each fact table adds the last id that earlier batches took.

Writing (:func:`ingest_batch`) reserves the ids, then publishes dimensions first, then facts, then
rejects, and the ``landed`` archive last. Every written folder is partitioned
by ``batch``; a batch always plans against the tables *without* its own
partition and overwrites exactly that partition, so a retried batch gives the
same rows and ids whatever was written before it failed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import day_of, fold_text, hour_of, parse_payload
from cumulo.operators import landing
from cumulo.operators.joins import bounded_lookup
from cumulo.operators.sequence import materialize, max_id, number_rows
from cumulo.sources import WeatherTables
from cumulo.sources.id_ranges import IdRanges
from cumulo.sources.tables import BATCH_FIELD, DAY_FIELD, read_table, write_batch

ARCHIVE = "landed"
PROGRESS = "backfill_progress"
_PROGRESS_SCHEMA = schemas.StructType([
    schemas.StructField("hour", schemas.TimestampNTZType(), True),
    schemas.StructField("table_name", schemas.StringType(), True),
    schemas.StructField("rows_added", schemas.LongType(), True)])
REPORTED_TABLES = ("country", "city", "location", "temperature", "climate_condition",
                   "observations", "rejects")


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def read_tracked_cities(tracked: DataFrame, iso: DataFrame) -> DataFrame:
    """The city list with ISO codes and a validation ``reason``.

    One row per distinct entry (exact copies once; values are not trimmed).
    ``reason`` is NULL for a valid entry, 'unknown_country' when the country
    matches no ISO name ignoring case, else 'missing_city' for a NULL or
    blank city.
    """
    entries = tracked.select("city", "state", "country", "city_pos").dropDuplicates()
    lookup = bounded_lookup(landing.iso_lookup(iso))
    joined = entries.join(lookup, F.lower(entries["country"]) == F.col("_country_key"), "left")
    reason = (F.when(F.col("country_code").isNull(), "unknown_country")
               .when(F.col("city").isNull() | (F.trim("city") == ""), "missing_city"))
    return joined.select("city", "state", "country", "city_pos", "country_code", "country_alpha_2",
                         reason.alias("reason"))


@dataclass
class BatchPlan:
    """Everything one batch adds. Frames carry ``_landed_at``, the poll time of
    the landed row each output row comes from (the earliest one for dimension
    rows), used to attribute rows to poll hours."""

    classified: DataFrame
    rejects: DataFrame
    new_countries: DataFrame
    new_cities: DataFrame
    new_locations: DataFrame
    temperature: DataFrame
    climate_condition: DataFrame
    observations: DataFrame
    ids: IdRanges

    def outputs(self) -> dict[str, DataFrame]:
        return {"country": self.new_countries, "city": self.new_cities,
                "location": self.new_locations, "temperature": self.temperature,
                "climate_condition": self.climate_condition, "observations": self.observations,
                "rejects": self.rejects}


def _stored(tables: WeatherTables, name: str, exclude_batch: str | None) -> DataFrame:
    df = tables.read(name, with_batch=True)
    if exclude_batch is not None:
        df = df.where(F.col("batch").isNull() | (F.col("batch") != F.lit(exclude_batch)))
    return df.drop("batch")


def _unseen(landed: DataFrame, tables: WeatherTables, exclude_batch: str | None) -> DataFrame:
    """Drop rows an earlier batch already loaded (exact equality on all columns)."""
    if not tables.store:
        return landed
    bounds = landed.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return landed
    extra = [schemas.StructField("fetch_day", schemas.DateType(), True),
             schemas.StructField("batch", schemas.StringType(), True)]
    seen = read_table(tables.spark, schemas.LANDED_RESPONSE, [tables.store_path(ARCHIVE)], extra)
    seen = seen.where(F.col("fetch_day").between(F.lit(bounds["lo"].date().isoformat()).cast("date"),
                                                 F.lit(bounds["hi"].date().isoformat()).cast("date")))
    if exclude_batch is not None and not tables.sealed(exclude_batch):
        seen = seen.where(F.col("batch") != F.lit(exclude_batch))
    seen = seen.select(*landing.LANDED_COLUMNS)
    return landed.join(seen, _null_safe(landed, seen, landing.LANDED_COLUMNS), "left_anti")


# What is left of an accepted row once it has its place in the landing order.
_READING_COLUMNS = ["city", "state", "country", "fetched_at", "country_code", "country_alpha_2", "latitude",
                    "longitude", "date", "weather_condition", "wind_speed", "wind_deg", "humidity", "clouds",
                    "temperature_c", "feels_temp_c"]


def in_landing_order(accepted: DataFrame, *more: str) -> DataFrame:
    """Accepted rows with their place (``_pos``, from 1) in the landing order, without raw bodies."""
    return number_rows(accepted, landing.landing_order(), 0, "_pos", [*_READING_COLUMNS, "city_pos", *more])


def _accepted_rows(tables: WeatherTables) -> DataFrame:
    rows = landing.distinct_landed(tables.read("landed_response"))
    return landing.accepted(landing.classify(rows, tables.read("iso_country")))


def _absent_countries(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Resolved codes missing from the table, with the first spelling in landing order."""
    codes = readings.groupBy("country_code").agg(
        F.min_by("country", "_pos").alias("country"), F.first("country_alpha_2").alias("country_alpha_2"),
        F.min("fetched_at").alias("_landed_at"))
    return codes.join(stored.select("country_code"), "country_code", "left_anti").select(
        "country_code", "country", "country_alpha_2", "_landed_at")


_CITY_KEY = ["country_code", "_nk", "_sk"]


def _spellings(readings: DataFrame) -> DataFrame:
    """The landed spellings of city keys, with the folded key and the first place of each.

    As many rows as there are cities: only these are folded, never every reading.
    """
    return materialize(readings.groupBy("country_code", "city", "state")
                       .agg(F.min("_pos").alias("_first"), F.min("fetched_at").alias("_landed_at"))
                       .withColumns({"_nk": fold_text("city"), "_sk": fold_text("state")}))


def _stored_keys(stored: DataFrame) -> DataFrame:
    """The lowest city_id of each stored city key."""
    folded = stored.select("city_id", "country_code", fold_text("name").alias("_nk"), fold_text("state").alias("_sk"))
    return materialize(folded.groupBy(*_CITY_KEY).agg(F.min("city_id").alias("city_id")))


def _absent_cities(spellings: DataFrame, keys: DataFrame) -> DataFrame:
    """City keys without a stored row, ranked by their first place in the landing order."""
    groups = spellings.groupBy(*_CITY_KEY).agg(
        F.min_by("city", "_first").alias("name"), F.min_by("state", "_first").alias("state"),
        F.min("_first").alias("_first"), F.min("_landed_at").alias("_landed_at"))
    absent = groups.join(keys, _null_safe(groups, keys, _CITY_KEY), "left_anti")
    return number_rows(absent, [F.col("_first")], 0, "_rank")


def _with_city_ids(readings: DataFrame, spellings: DataFrame, keys: DataFrame) -> DataFrame:
    """Readings with the city_id of their key."""
    ids = spellings.join(keys, _null_safe(spellings, keys, _CITY_KEY), "inner").select(
        F.col("city").alias("_city"), F.col("state").alias("_state"), spellings["country_code"].alias("_code"), "city_id")
    same = (F.col("country_code").eqNullSafe(F.col("_code")) & F.col("city").eqNullSafe(F.col("_city"))
            & F.col("state").eqNullSafe(F.col("_state")))
    return readings.join(ids, same, "inner").drop("_code", "_city", "_state")


def _absent_locations(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """Coordinates not yet stored for their city, ranked by their first place in the landing order."""
    pairs = resolved.groupBy("city_id", "latitude", "longitude").agg(
        F.min("_pos").alias("_first"), F.min("fetched_at").alias("_landed_at"))
    absent = pairs.join(stored.select("city_id", "latitude", "longitude"), ["city_id", "latitude", "longitude"], "left_anti")
    return number_rows(absent, [F.col("_first")], 0, "_rank")


def _log_rows(resolved: DataFrame, before: int) -> DataFrame:
    """Readings as rows of the wide log."""
    as_double = {c: F.col(c).cast("double") for c in ("wind_speed", "humidity", "clouds", "temperature_c", "feels_temp_c")}
    return resolved.withColumns(as_double).select(
        (F.col("_pos") + before).alias("obs_seq"), "city_id", F.col("city").alias("city_name"),
        F.col("state").alias("city_state"), F.col("country").alias("city_country"), "date", "weather_condition",
        "wind_speed", F.col("wind_deg").cast("bigint").alias("wind_deg"), "humidity", "clouds", "temperature_c",
        "feels_temp_c", F.col("fetched_at").alias("_landed_at"))


def _resolve(readings: DataFrame, stored_city: DataFrame, ids: IdRanges) -> tuple[DataFrame, DataFrame]:
    """The new cities of some readings, and the readings with their city_id."""
    spellings, keys = _spellings(readings), _stored_keys(stored_city)
    absent = _absent_cities(spellings, keys)
    new_cities = absent.withColumn("city_id", F.col("_rank") + ids.take("city", absent.count()))
    every_key = keys.unionByName(new_cities.select(*_CITY_KEY, "city_id"))
    return (new_cities.select("city_id", "country_code", "name", "state", "_landed_at"),
            _with_city_ids(readings, spellings, every_key))


def plan_batch(landed: DataFrame, tables: WeatherTables, iso: DataFrame,
               batch_id: str | None = None) -> BatchPlan:
    """Plan what one batch of landed rows adds to ``tables`` (nothing is written)."""
    rows = _unseen(landing.distinct_landed(landed), tables, batch_id)
    classified = materialize(landing.classify(rows, iso))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        *landing.LANDED_COLUMNS, "reason", F.col("fetched_at").alias("_landed_at"))
    readings, ids = in_landing_order(landing.accepted(classified)), IdRanges(tables, batch_id)
    count = readings.count()

    new_cities, resolved = _resolve(readings, _stored(tables, "city", batch_id), ids)
    absent = _absent_locations(resolved, _stored(tables, "city_location", batch_id))
    new_locations = absent.withColumn("location_id", F.col("_rank") + ids.take("city_location", absent.count())).select(
        "location_id", "city_id", "latitude", "longitude", "_landed_at")
    landed_at = F.col("fetched_at").alias("_landed_at")
    temperature = resolved.select(
        (F.col("_pos") + ids.take("temperature", count)).alias("temperature_id"), "city_id", "date",
        "temperature_c", "feels_temp_c", landed_at)
    climate = resolved.select(
        (F.col("_pos") + ids.take("climate_condition", count)).alias("climate_condition_id"), "city_id", "date",
        "weather_condition", "wind_speed", "wind_deg", "humidity", "clouds", landed_at)
    return BatchPlan(classified, rejects, _absent_countries(readings, _stored(tables, "country", batch_id)),
                     new_cities, new_locations, temperature, climate,
                     _log_rows(resolved, ids.take("observations", count)), ids)


# ---------------------------------------------------------------- writing
_TARGETS = {  # reported name -> (stored table, schema)
    "country": ("country", schemas.COUNTRY),
    "city": ("city", schemas.CITY),
    "location": ("city_location", schemas.CITY_LOCATION),
    "temperature": ("temperature", schemas.TEMPERATURE),
    "climate_condition": ("climate_condition", schemas.CLIMATE_CONDITION),
    "observations": ("observations", schemas.OBSERVATIONS),
    "rejects": ("rejects", schemas.REJECTS),
}
PUBLISH_ORDER = ("country", "city", "location", "temperature", "climate_condition", "observations",
                 "rejects")


def publish(plan: BatchPlan, tables: WeatherTables, batch_id: str, keep_wide: bool = False) -> dict:
    """Write a planned batch under ``batch=batch_id``; return rows added per table."""
    plan.ids.save()
    added = {}
    for name in PUBLISH_ORDER:
        table, schema = _TARGETS[name]
        if name == "observations" and not keep_wide:
            added[name] = 0
            continue
        out = plan.outputs()[name].select(*schema.names)
        if table in schemas.FACT_TABLES:
            out = out.withColumn("day", day_of("date"))
            write_batch(out, tables.store_path(table), batch_id, "day")
            first, last = plan.ids.taken[table]
            added[name] = last - first
        else:
            # Counted while writing: no second pass over the rows.
            seen = Observation(f"rows_{name}")
            write_batch(out.observe(seen, F.count(F.lit(1)).alias("rows")), tables.store_path(table), batch_id)
            added[name] = _observed_rows(seen, out)
    archive = plan.classified.select(*landing.LANDED_COLUMNS).withColumn("fetch_day", day_of("fetched_at"))
    write_batch(archive, tables.store_path(ARCHIVE), batch_id)
    return added


def _observed_rows(seen: Observation, written: DataFrame) -> int:
    try:
        return int(seen.get.get("rows", 0))
    except Exception:  # an input Spark proved empty reports no metrics at all
        return written.count()


def ingest_batch(landed: DataFrame, tables: WeatherTables, iso: DataFrame, batch_id: str,
                 keep_wide: bool = False) -> DataFrame:
    """Load one batch of landed rows into the store of ``tables``.

    Returns ``table_name, rows_added`` for country, city, location,
    temperature, climate_condition, observations and rejects. Running it again
    with the same ``batch_id`` rewrites the same rows; a later batch holding the
    same landed rows adds nothing.
    """
    plan = plan_batch(landed, tables, iso, batch_id)
    added = publish(plan, tables, batch_id, keep_wide)
    return rows_added_frame(tables.spark, added)


def rows_added_frame(spark, added: dict) -> DataFrame:
    return spark.createDataFrame([(name, int(added.get(name, 0))) for name in REPORTED_TABLES],
                                 "table_name string, rows_added bigint")


def hourly_counts(plan: BatchPlan, keep_wide: bool = True) -> DataFrame:
    """Rows added per poll hour and table (only hours with rows)."""
    parts = []
    for name, df in plan.outputs().items():
        if name == "observations" and not keep_wide:
            continue
        parts.append(df.groupBy(hour_of("_landed_at").alias("hour"))
                       .agg(F.count(F.lit(1)).alias("rows_added"))
                       .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("hour", "table_name", "rows_added")


# Marks among the row counts of a backfill step: the hours it covers, and that it ended.
_COVERS, _ENDED = "covers", "ended"


def ordered_backfill(landed: DataFrame, tables: WeatherTables, iso: DataFrame, run_id: str,
                     hours_per_step: int = 24 * 366, keep_wide: bool = True) -> DataFrame:
    """Load the landed history in poll-time order, a block of hours at a time.

    Each step loads up to ``hours_per_step`` poll hours and writes all its rows before
    the next step starts, so later hours see the dimension rows of earlier ones. Within
    a step, ids follow landing order, which begins with the poll time, so the rows and ids
    equal loading the hours one by one (``hours_per_step=1``).

    A run loads whatever the store lacks, so rows that land later are loaded by the next
    run, in a step of their own. A step notes its hours before it writes anything; if it
    was stopped, the next run repeats it first. Returns rows added per poll hour and table by
    all runs of ``run_id``, with 0 for tables an hour did not change.
    """
    hour = hour_of("fetched_at")
    steps = _steps(tables, run_id)
    for step in [s for s in steps.values() if not s["ended"]]:
        _load_hours(landed, tables, iso, step, keep_wide)
    missing = _unseen(landing.distinct_landed(landed), tables, None)
    hours = sorted(row[0] for row in missing.select(hour.alias("hour")).distinct().collect())  # one value per poll hour
    while hours:
        end = hours[0] + dt.timedelta(hours=hours_per_step)
        block, hours = [h for h in hours if h < end], [h for h in hours if h >= end]
        step = {"batch": f"{run_id}-{len(steps):06d}", "first": block[0], "last": block[-1]}
        steps[step["batch"]] = step
        _load_hours(landed, tables, iso, step, keep_wide)
    found = (_progress(tables, run_id).filter(~F.col("table_name").isin(_COVERS, _ENDED))
             .groupBy("hour", "table_name").agg(F.sum("rows_added").alias("rows_added")))
    grid = landed.select(hour.alias("hour")).distinct().select(
        "hour", F.explode(F.array(*[F.lit(t) for t in REPORTED_TABLES])).alias("table_name"))
    return (grid.join(found, ["hour", "table_name"], "left")
                .select("hour", "table_name", F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))


def _load_hours(landed: DataFrame, tables: WeatherTables, iso: DataFrame, step: dict, keep_wide: bool) -> None:
    """Load the hours of one step, with a note of them before and the rows added after."""
    path, batch_id = tables.store_path(PROGRESS), step["batch"]
    covers = [(step["first"], _COVERS, 0), (step["last"], _COVERS, 0)]
    write_batch(tables.spark.createDataFrame(covers, _PROGRESS_SCHEMA), path, batch_id)
    first, last = (F.lit(h.isoformat(sep=" ")).cast("timestamp_ntz") for h in (step["first"], step["last"] + dt.timedelta(hours=1)))
    plan = plan_batch(landed.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < last)), tables, iso, batch_id)
    publish(plan, tables, batch_id, keep_wide)
    marks = tables.spark.createDataFrame(covers + [(step["first"], _ENDED, 0)], _PROGRESS_SCHEMA)
    write_batch(hourly_counts(plan, keep_wide).unionByName(marks), path, batch_id)


def _progress(tables: WeatherTables, run_id: str) -> DataFrame:
    return read_table(tables.spark, _PROGRESS_SCHEMA, [tables.store_path(PROGRESS)], [BATCH_FIELD]).where(
        F.col("batch").startswith(f"{run_id}-"))


def _steps(tables: WeatherTables, run_id: str) -> dict[str, dict]:
    """The steps of earlier runs by batch: their hours and whether they ended."""
    covers = F.when(F.col("table_name") == _COVERS, F.col("hour"))
    rows = _progress(tables, run_id).groupBy("batch").agg(
        F.min(covers).alias("first"), F.max(covers).alias("last"),
        F.max(F.col("table_name") == _ENDED).alias("ended")).orderBy("batch")
    return {row["batch"]: row.asDict() for row in rows.collect()}


# ------------------------------------------------- single-step views of a batch
PARSED_COLUMNS = ["city", "state", "country", "city_pos", "fetched_at", "country_code", "latitude",
                  "longitude", "date", "weather_condition", "wind_speed", "wind_deg", "humidity",
                  "clouds", "temperature_c", "feels_temp_c"]


def parse_landed_responses(landed: DataFrame, iso: DataFrame) -> DataFrame:
    """Typed readings of the distinct accepted landed rows (nothing is written)."""
    classified = landing.classify(landing.distinct_landed(landed), iso)
    return landing.accepted(classified).select(*PARSED_COLUMNS)


def landed_rejects(landed: DataFrame, iso: DataFrame) -> DataFrame:
    """Distinct rejected landed rows with the first reason that applies."""
    return landing.rejected(landing.classify(landing.distinct_landed(landed), iso))


def store_rejects(tables: WeatherTables, batch_id: str) -> DataFrame:
    """Write the rejected landed rows to the ``rejects`` table; return the batch read back."""
    rows = landed_rejects(tables.read("landed_response"), tables.read("iso_country"))
    table, schema = _TARGETS["rejects"]
    write_batch(rows.select(*schema.names), tables.store_path(table), batch_id)
    return read_table(tables.spark, schema, [f"{tables.store_path(table)}/batch={batch_id}"])


def new_countries(tables: WeatherTables) -> DataFrame:
    """Countries of accepted landed rows missing from ``country``, first spelling kept."""
    accepted = _accepted_rows(tables).withColumn("_pos", landing.landing_key())
    return _absent_countries(accepted, tables.country).drop("_landed_at")


def new_cities(tables: WeatherTables) -> DataFrame:
    """City keys of accepted landed rows missing from ``city``, with ids above the stored ones."""
    accepted = _accepted_rows(tables).withColumn("_pos", landing.landing_key())
    absent = _absent_cities(_spellings(accepted), _stored_keys(tables.city))
    return absent.select((F.col("_rank") + max_id(tables.city, "city_id")).alias("city_id"), "country_code", "name", "state")


def new_locations(tables: WeatherTables) -> DataFrame:
    """Coordinate pairs of accepted landed rows not yet stored for their city."""
    readings = _accepted_rows(tables).withColumn("_pos", landing.landing_key())
    _, resolved = _resolve(readings, tables.city, IdRanges(tables, None))
    absent = _absent_locations(resolved, tables.city_location)
    return absent.select((F.col("_rank") + max_id(tables.city_location, "location_id")).alias("location_id"),
                         "city_id", "latitude", "longitude")


def resolve_city_ids(tables: WeatherTables) -> DataFrame:
    """Each distinct accepted landed row with the lowest stored city_id of its key (or NULL).

    Keys compare ignoring case and accents, a NULL state matching only NULL;
    names are data, so apostrophes need no escaping.
    """
    accepted = landing.accepted(landing.classify(landing.distinct_landed(tables.read("landed_response")),
                                                 tables.read("iso_country")))
    triples = accepted.select("country_code", "city", "state").distinct()
    folded = triples.withColumns({"_nk": fold_text("city"), "_sk": fold_text("state")})
    city_keys = (tables.city.select("city_id", "country_code", fold_text("name").alias("_nk"),
                                    fold_text("state").alias("_sk"))
                 .groupBy("country_code", "_nk", "_sk").agg(F.min("city_id").alias("city_id")))
    key_cols = ["country_code", "_nk", "_sk"]
    ids = folded.join(city_keys, _null_safe(folded, city_keys, key_cols), "left").select(
        folded["country_code"].alias("_code"), folded["city"].alias("_city"),
        folded["state"].alias("_state"), city_keys["city_id"])
    cond = ((F.col("country_code").eqNullSafe(F.col("_code"))) & F.col("city").eqNullSafe(F.col("_city"))
            & F.col("state").eqNullSafe(F.col("_state")))
    joined = accepted.join(ids, cond, "inner")
    return joined.select("city", "state", "country", "city_pos", "fetched_at", "country_code",
                         "city_id")


def assign_reading_ids(tables: WeatherTables) -> DataFrame:
    """New temperature ids for the accepted landed rows, continuing above the stored ones.

    The ids follow landing order and do not depend on partitioning, so a rerun
    on the same inputs gives the same ids.
    """
    numbered = in_landing_order(_accepted_rows(tables))
    return numbered.select((F.col("_pos") + max_id(tables.temperature, "temperature_id")).alias("temperature_id"),
                           "city_pos", "fetched_at", "date", "temperature_c", "feels_temp_c")


def append_observation_log(tables: WeatherTables, batch_id: str | None = None) -> DataFrame:
    """Append the accepted readings to the wide log; return the rows added.

    Only the batch's own partition of the log folder is written: earlier rows
    and files stay as they are. Every append gets an id of its own, so all are
    kept; name the ``batch_id`` of an interrupted append to retry it instead.
    """
    batch_id = batch_id or f"append-{uuid.uuid4().hex[:12]}"
    readings, ids = in_landing_order(_accepted_rows(tables)), IdRanges(tables, batch_id)
    _, resolved = _resolve(readings, _stored(tables, "city", batch_id), ids)
    rows = _log_rows(resolved, ids.take("observations", readings.count()))
    del ids.taken["city"]  # the new cities are not stored here
    ids.save()
    table, schema = _TARGETS["observations"]
    path = tables.store_path(table)
    write_batch(rows.select(*schema.names, day_of("date").alias("day")), path, batch_id, "day")
    return read_table(tables.spark, schema, [f"{path}/batch={batch_id}"])


def backfill_extra_climate(tables: WeatherTables, batch_id: str = "backfill") -> DataFrame:
    """Store what accepted responses say beyond the weather tables; return the rows stored.

    Pressure, dew point, UV index, visibility and gusts as they were sent, NULL where
    missing or no number, with the city and the times of the reading. Replaces what an
    earlier run with the same ``batch_id`` stored.
    """
    current = parse_payload("weather_json", schemas.EXTRA_PAYLOAD).getField("current")
    measures = [f.name for f in schemas.EXTRA_CLIMATE.fields if f.name not in ("city_id", "fetched_at", "date")]
    accepted = _accepted_rows(tables).withColumn("_more", current).withColumns({m: F.col("_more").getField(m) for m in measures})
    _, resolved = _resolve(in_landing_order(accepted, *measures), tables.city, IdRanges(tables, None))
    path = tables.store_path("extra_climate")
    write_batch(resolved.select(*schemas.EXTRA_CLIMATE.names, day_of("date").alias("day")), path, batch_id, "day")
    return read_table(tables.spark, schemas.EXTRA_CLIMATE, [f"{path}/batch={batch_id}"])


def run_hourly_ingest(spark, landing_path: str, tables: WeatherTables, batch_id: str,
                      keep_wide: bool = False) -> DataFrame:
    """Read landed responses at ``landing_path`` (explicit schema) and load them."""
    landed = read_table(spark, schemas.LANDED_RESPONSE, [landing_path])
    return ingest_batch(landed, tables, tables.read("iso_country"), batch_id, keep_wide)


def _is_stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return False
        raise
    return True


def ensure_weather_tables(tables: WeatherTables) -> DataFrame:
    """Create the missing normalised tables in the store, empty, with their declared columns and types.

    Returns ``table_name``, ``created`` and ``stored_rows``, the rows that were there. A
    table counts as missing if neither the store nor any other of its locations has
    it. Existing tables are never touched.
    """
    spark, report = tables.spark, []
    for name in ("country", "city", "city_location", "temperature", "climate_condition"):
        path = tables.store_path(name)
        exists = any(_is_stored(spark, place) for place in [*tables.locations.get(name, ()), path])
        if not exists:
            extra = [DAY_FIELD] if name in schemas.FACT_TABLES else []
            empty = spark.createDataFrame([], schemas.StructType(schemas.TABLES[name].fields + extra))
            # Loads add folders of their own; this one holds the columns and types.
            empty.write.mode("append").parquet(f"{path}/batch=created")
        report.append((name, not exists, tables.read(name).count()))
    return spark.createDataFrame(report, "table_name string, created boolean, stored_rows long")
