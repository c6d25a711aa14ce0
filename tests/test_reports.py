"""Dashboard series, integrity reports and analytics against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulo.plans import integrity, reports, series
from cumulo.sources import WeatherTables
from tests.fixtures import write_edge_tables
from tests.oracle import assert_same, duckdb_for

CASES = [(m, n[:-4].lower()) for m in (series, integrity, reports)
         for n in dir(m) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, module, name):
    tables = WeatherTables.from_folder(spark, sf001)
    assert_same(getattr(module, name)(tables), duckdb_for(sf001), getattr(module, name.upper() + "_SQL"),
                tol=1e-6)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb_odd_rows(spark, odd_dir, module, name):
    tables = WeatherTables.from_folder(spark, odd_dir)
    assert_same(getattr(module, name)(tables), duckdb_for(odd_dir), getattr(module, name.upper() + "_SQL"),
                tol=1e-6)


def test_approx_distinct_within_five_percent(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    approx = reports.approx_reporting_cities_per_day(tables)
    exact = tables.temperature.groupBy(F.to_date("date").alias("day")).agg(
        F.count_distinct("city_id").alias("exact"))
    joined = approx.join(exact, "day", "full_outer")
    bad = joined.where(F.col("exact").isNull() | F.col("reporting_cities").isNull()
                       | (F.abs(F.col("reporting_cities") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0
    assert joined.count() == exact.count()


def test_approx_median_rank_window(spark, odd_dir):
    tables = WeatherTables.from_folder(spark, odd_dir)
    medians = reports.approx_city_temperature_median(tables)
    values = tables.temperature.where("temperature_c IS NOT NULL").select("city_id", "temperature_c")
    w = Window.partitionBy("city_id").orderBy("temperature_c")
    ranked = (values.withColumn("lo", F.rank().over(w))
              .withColumn("hi", F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("city_id"))))
    hits = (ranked.join(medians, "city_id")
            .where(F.col("temperature_c") == F.col("median_temperature_c"))
            .where((F.col("hi") >= F.ceil(0.49 * F.col("n"))) & (F.col("lo") <= F.ceil(0.51 * F.col("n"))))
            .select("city_id").distinct().count())
    assert hits == medians.count() == values.select("city_id").distinct().count()


def test_late_readings_block_scan_equals_plain_window(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    small_blocks = integrity.late_readings(tables, block_size=97)
    one_block = integrity.late_readings(tables, block_size=1 << 40)
    assert small_blocks.count() > 0
    assert small_blocks.exceptAll(one_block).count() == 0
    assert one_block.exceptAll(small_blocks).count() == 0


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge_series"))
    return WeatherTables.from_folder(spark, write_edge_tables(spark, folder))


def test_dashboard_series_on_fixture(edge):
    assert series.temperature_history(edge).count() == 15
    assert series.temperature_history(edge).select("city_id").distinct().count() == 4
    assert [tuple(r) for r in series.available_period(edge).collect()] == [
        (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5, 6))]
    days = ("2024-03-01", "2024-03-02")
    means = sorted((r[0], round(r[1], 2)) for r in series.avg_temperature_for_days(edge, *days).collect())
    assert means == [("Alba", 10.0), ("Alba", 13.56), ("L'Orso", -20.5)]
    assert series.wind_history(edge, *days).count() == 14
    assert series.wind_history_clipped(edge, *days).count() == 12


def test_readings_for_city_by_folded_key(edge):
    # Lookups ignore case and accents and treat an apostrophe as plain text.
    got = series.readings_for_city(edge, "l'orso", None, 900).select("temperature_id").collect()
    assert sorted(r[0] for r in got) == [6, 7, 13]
    assert series.readings_for_city(edge, "L'Orso", "North", 900).count() == 0
    assert series.readings_for_city(edge, "ALBA", "north", 900).count() == 6


def test_dashboard_pages_has_every_series(edge):
    got = {r[0] for r in series.dashboard_pages(edge).select("series").distinct().collect()}
    assert got == {"temperature_history", "available_period", "avg_temperature", "wind_history"}
