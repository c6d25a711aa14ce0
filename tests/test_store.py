"""Writing, resuming and streaming: nothing is lost, doubled or left over."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cumulo import jobs, schemas
from cumulo.functions import parse_payload
from cumulo.plans import ingest
from cumulo.sources import WeatherTables, provider
from cumulo.sources.id_ranges import IdRanges
from cumulo.sources.tables import write_batch


def test_streams_read_tables_that_are_folders(spark, sf0001, scratch_dir):
    for name in ("temperature", "climate_condition"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_condition_counts, jobs.stream_city_avg_temperature, jobs.stream_daily_max_temperature):
        from_file, from_folder = job(spark, sf0001), job(spark, scratch_dir)
        assert from_file.count() > 0
        assert from_file.exceptAll(from_folder).count() == 0 and from_folder.exceptAll(from_file).count() == 0


def test_backfill_resumes_with_another_step_and_late_hours(spark, sf0001, scratch_dir):
    landed = spark.read.parquet(f"{sf0001}/landed_response.parquet")
    hour = F.date_trunc("hour", "fetched_at")
    first = [r[0] for r in landed.select(hour.alias("h")).distinct().orderBy("h").limit(4).collect()]
    landed = landed.filter(hour.isin(first)).cache()

    def load(store, parts):
        tables = WeatherTables.from_folder(spark, sf0001, store=f"{scratch_dir}/{store}")
        for rows, hours in parts:
            ingest.ordered_backfill(rows, tables, tables.read("iso_country"), "run", hours_per_step=hours).count()
        return tables.read("temperature").drop("day"), tables.read("city")

    whole = load("whole", [(landed, 24 * 366)])
    resumed = load("resumed", [(landed.filter(hour == first[0]), 1), (landed.filter(hour.isin(first[:3])), 24 * 366),
                               (landed, 2)])
    for a, b in zip(whole, resumed):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_loads_rows_that_land_late_and_repeats_a_stopped_step(spark, sf0001, scratch_dir, monkeypatch):
    landed = spark.read.parquet(f"{sf0001}/landed_response.parquet").dropDuplicates()
    hour = F.date_trunc("hour", "fetched_at")
    first = [r[0] for r in landed.groupBy(hour.alias("h")).count().filter("count > 2").orderBy("h").limit(2).collect()]
    landed = landed.filter(hour.isin(first)).cache()
    early = landed.filter((hour == first[1]) | (F.pmod(F.hash("city", "fetched_at"), F.lit(2)) == 0)).cache()
    assert 0 < early.count() < landed.count()
    counts, write = {}, ingest.write_batch

    def stop_at_rejects(df, path, batch_id, cluster_by=None):
        if path.endswith("/rejects"):
            raise RuntimeError("stopped")
        write(df, path, batch_id, cluster_by)

    for store, parts in {"whole": [landed], "late": [early, landed, landed], "stopped": [None, landed]}.items():
        tables = WeatherTables.from_folder(spark, sf0001, store=f"{scratch_dir}/{store}")
        for rows in parts:
            if rows is None:
                monkeypatch.setattr(ingest, "write_batch", stop_at_rejects)
                with pytest.raises(RuntimeError):
                    ingest.ordered_backfill(early, tables, tables.read("iso_country"), "run")
                monkeypatch.setattr(ingest, "write_batch", write)
            else:
                found = ingest.ordered_backfill(rows, tables, tables.read("iso_country"), "run")
        facts = tables.read("temperature", with_batch=True).filter("batch is not null")
        assert facts.count() == facts.select("temperature_id").distinct().count()
        # A new city or place belongs to the hour that was loaded first.
        totals = found.groupBy("table_name").agg(F.sum("rows_added")).orderBy("table_name")
        counts[store] = list(map(tuple, totals.collect())), sorted(
            map(tuple, facts.select("date", "temperature_c", "feels_temp_c").collect()), key=str), tables.city.count()
    assert counts["whole"] == counts["late"] == counts["stopped"]


def test_ids_are_taken_before_rows_are_written(spark, sf0001, scratch_dir):
    tables = WeatherTables.from_folder(spark, sf0001, store=scratch_dir)
    largest = tables.temperature.agg(F.max("temperature_id")).first()[0]
    stopped = IdRanges(tables, "a")
    assert stopped.take("temperature", 5) == largest
    stopped.save()
    assert IdRanges(tables, "b").take("temperature", 5) == largest + 5
    assert IdRanges(tables, "a").take("temperature", 3) == largest


def test_a_retry_with_fewer_days_leaves_no_stale_rows(spark, scratch_dir):
    rows = spark.range(10).withColumn("day", F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 2).cast("int")))
    write_batch(rows, f"{scratch_dir}/t", "b", "day")
    write_batch(rows.filter("id % 2 = 0"), f"{scratch_dir}/t", "b", "day")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 5


def test_every_append_to_the_log_is_kept(spark, sf0001, scratch_dir):
    tables = WeatherTables.from_folder(spark, sf0001, store=scratch_dir)
    added = [ingest.append_observation_log(tables) for _ in range(2)]
    counts = [a.count() for a in added]
    assert counts[0] == counts[1] > 0
    assert added[1].agg(F.min("obs_seq")).first()[0] > added[0].agg(F.max("obs_seq")).first()[0]


@pytest.mark.parametrize("body, moment", [
    ('{"current": {"dt": 1709272800.0}}', dt.datetime(2024, 3, 1, 6)), ('{"current": {"dt": 1709272800}} xyz', None),
    ('{"current": {"dt": 1}}, {}', None), ("", None), (None, None)])
def test_a_payload_is_one_json_value(spark, body, moment):
    row = spark.createDataFrame([(body,)], "body string").select(
        parse_payload("body", schemas.WEATHER_PAYLOAD).getField("current").getField("dt").alias("dt")).first()
    assert row.dt == (moment and moment.replace(tzinfo=dt.timezone.utc).timestamp())


def test_each_city_is_looked_up_once(spark, scratch_dir):
    """The substitute for the services notes every call in a file of its own."""
    def fetch(url):
        kind = "geo" if "limit=1" in url else "weather"
        with open(f"{scratch_dir}/{kind}-{os.urandom(6).hex()}", "w"):
            return ('[{"lat": 1.5, "lon": 2.5}]' if "City0" not in url else "[]") if kind == "geo" else "{}", None

    cities = spark.createDataFrame([(f"City{i}", None, "V", i, 901, "XA", None) for i in range(20)],
                                   "city string, state string, country string, city_pos long, country_code smallint, "
                                   "country_alpha_2 string, reason string")
    landed = provider.fetch_and_land(cities, fetch, "key", dt.datetime(2024, 3, 1), "geo", "weather", concurrency=4)
    provider.land(landed, f"{scratch_dir}/landing")
    calls = [name.split("-")[0] for name in os.listdir(scratch_dir) if "-" in name]
    assert (calls.count("geo"), calls.count("weather")) == (20, 19)
    assert spark.read.parquet(f"{scratch_dir}/landing").count() == 20


def test_missing_tables_are_created_with_their_columns(spark, sf0001, tmp_path):
    given = ingest.ensure_weather_tables(WeatherTables.from_folder(spark, sf0001, store=str(tmp_path / "unused")))
    assert all(not row["created"] and row["stored_rows"] > 0 for row in given.collect())
    tables = WeatherTables.from_folder(spark, str(tmp_path / "nothing"), store=str(tmp_path / "store"))
    assert [row["created"] for row in ingest.ensure_weather_tables(tables).collect()] == [True] * 5
    assert [row["created"] for row in ingest.ensure_weather_tables(tables).collect()] == [False] * 5
    stored = spark.read.parquet(tables.store_path("temperature")).schema
    assert stored["temperature_c"].dataType.simpleString() == "decimal(5,2)"
    landed = WeatherTables.from_folder(spark, sf0001)
    ingest.ingest_batch(landed.read("landed_response"), tables, landed.read("iso_country"), "first")
    assert tables.temperature.count() > 0
