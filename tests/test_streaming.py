"""Streams: equal to batch over many micro-batches, and safe to restart."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.plans import ingest
from cumulo.sources import WeatherTables
from cumulo.sources.tables import write_batch
from cumulo.streaming import ingest as stream_ingest
from cumulo.streaming import running


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files (in ``order``) so a stream sees several micro-batches."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}")))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_running_counts_survive_restart(spark, sf001, tmp_path):
    climate = WeatherTables.from_folder(spark, sf001).climate_condition.drop("day")
    landing = tmp_path / "landing"
    parts = split_into_files(climate, str(tmp_path / "staged"), 4, ["climate_condition_id"])
    os.makedirs(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for part in parts[:2]:
        os.rename(part, landing / os.path.basename(part))
    first = running.stream_condition_counts(spark, str(landing) + "/*", out, ck)
    assert first.count() > 0
    for part in parts[2:]:
        os.rename(part, landing / os.path.basename(part))
    final = running.stream_condition_counts(spark, str(landing) + "/*", out, ck)
    batch = (climate.where("weather_condition IS NOT NULL").groupBy("city_id", "weather_condition")
             .agg(F.count(F.lit(1)).alias("readings")))
    assert as_set(final) == as_set(batch)


def test_daily_max_takes_late_rows(spark, sf001, tmp_path):
    temperature = WeatherTables.from_folder(spark, sf001).temperature.drop("day")
    # Arrival order is temperature_id, so late rows land in later files.
    split_into_files(temperature, str(tmp_path / "landing"), 5, ["temperature_id"])
    got = running.stream_daily_max_temperature(spark, str(tmp_path / "landing") + "/*",
                                               str(tmp_path / "out"), str(tmp_path / "ck"))
    want = temperature.groupBy("city_id", F.to_date("date").alias("day")).agg(
        F.max("temperature_c").alias("max_temperature_c"))
    assert as_set(got) == as_set(want)


def test_stream_ingest_equals_batch_ingest(spark, sf0001, tmp_path):
    source = WeatherTables.from_folder(spark, sf0001)
    landed = source.read("landed_response")
    # Copies of some rows go into a later file, so duplicates span micro-batches.
    with_copies = landed.unionByName(landed.orderBy("fetched_at").limit(25))
    folder = str(tmp_path / "landing")
    split_into_files(with_copies, folder, 3, ["fetched_at", "city_pos"])
    streamed_tables = WeatherTables.from_folder(spark, sf0001, store=str(tmp_path / "stream_store"))
    streamed = stream_ingest.weather_stream_ingest(streamed_tables, folder + "/*", str(tmp_path / "ck"), "s",
                                                   max_files_per_trigger=1)
    batch_tables = WeatherTables.from_folder(spark, sf0001, store=str(tmp_path / "batch_store"))
    batch = ingest.ingest_batch(landed, batch_tables, source.read("iso_country"), "b", keep_wide=True)
    assert as_set(streamed) == as_set(batch)
    cols = ["city_id", "country_code", "name", "state"]
    assert as_set(streamed_tables.city.select(cols)) == as_set(batch_tables.city.select(cols))


def test_retry_after_partial_publish(spark, sf0001, tmp_path):
    tables = WeatherTables.from_folder(spark, sf0001, store=str(tmp_path / "store"))
    landed, iso = tables.read("landed_response"), tables.read("iso_country")
    plan = ingest.plan_batch(landed, tables, iso, "b1")
    # Stop after the city rows were written, before anything else.
    city = plan.new_cities.select(*[f.name for f in schemas.CITY.fields]).withColumn("batch", F.lit("b1"))
    write_batch(city, tables.store_path("city"), "b1")
    retried = {r[0]: r[1] for r in ingest.ingest_batch(landed, tables, iso, "b1", True).collect()}
    clean_tables = WeatherTables.from_folder(spark, sf0001, store=str(tmp_path / "clean"))
    clean = {r[0]: r[1] for r in ingest.ingest_batch(landed, clean_tables, iso, "b1", True).collect()}
    assert retried == clean
    assert tables.city.count() == clean_tables.city.count()
    assert as_set(tables.temperature) == as_set(clean_tables.temperature)


def test_running_result_grows_by_changed_keys_only(spark, tmp_path):
    schema = "city_id long, temperature_c decimal(5,2)"
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "out", "ck"))

    def run(*rows):
        spark.createDataFrame([(city, Decimal(value)) for city, value in rows], schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        return as_set(running.run_to_end(spark, running.city_avg_temperature(stream), out, ck, ["city_id"]))

    assert run((1, 10), (2, 20), (None, 5)) == {(1, 1, 10.0), (2, 1, 20.0), (None, 1, 5.0)}
    assert run((2, 30)) == {(1, 1, 10.0), (2, 2, 25.0), (None, 1, 5.0)}
    assert spark.read.parquet(out).count() == 4
    # A micro-batch that ran again wrote the same rows once more.
    stored = spark.read.parquet(out)
    spark.createDataFrame(stored.where("city_id = 2").collect(), stored.schema).write.mode("append").parquet(out)
    result = running.current_result(spark, out, ["city_id"], stored.drop("epoch").schema)
    assert as_set(result) == {(1, 1, 10.0), (2, 2, 25.0), (None, 1, 5.0)}
