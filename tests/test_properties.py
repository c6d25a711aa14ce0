"""Properties: rank sums, partition independence, and pruning of stored fact tables."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.operators.ranking import rank_by_count
from cumulo.operators.period import in_period
from cumulo.plans import questions
from cumulo.sources import WeatherTables
from cumulo.sources.tables import write_batch


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6)), min_size=1, max_size=30))
def test_fractional_ranks_sum_to_triangle(spark, counts):
    rows = [(city, f"c{i}", n) for i, (city, n) in enumerate(counts)]
    df = spark.createDataFrame(rows, "city_id int, weather_condition string, count long")
    ranked = rank_by_count(df, "city_id", "count", "rank")
    sums = ranked.groupBy("city_id").agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    for r in sums:
        assert abs(r["s"] - r["n"] * (r["n"] + 1) / 2) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    base = {tuple(r) for r in questions.condition_rank_by_frequency(tables).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in questions.condition_rank_by_frequency(tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_stored_facts_are_pruned_by_period(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    rows = [(i, 1, dt.datetime(2024, 1, 1 + i % 20, 12), None, None) for i in range(1, 41)]
    df = spark.createDataFrame(rows, schemas.TEMPERATURE).withColumn("day", F.to_date("date"))
    write_batch(df, os.path.join(store, "temperature"), "b1", "day")
    tables = WeatherTables(spark, {}, store)
    picked = in_period(tables.temperature, "2024-01-03 00:00:00", "2024-01-05 00:00:00")
    assert picked.count() == 4
    picked.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(day,2024-01-03)" in plan.split("PushedFilters")[1].split("\n")[0]
