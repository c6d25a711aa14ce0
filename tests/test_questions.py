"""Period questions: DuckDB statements on the test tables, and hand-derived answers."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cumulo.plans import questions as q
from cumulo.sources import WeatherTables
from tests.fixtures import PERIOD, write_edge_tables
from tests.oracle import assert_same, duckdb_for

ORACLE_QUERIES = sorted(n[:-4].lower() for n in dir(q) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_duckdb_sf001(spark, sf001, name):
    tables = WeatherTables.from_folder(spark, sf001)
    assert_same(getattr(q, name)(tables), duckdb_for(sf001), getattr(q, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_duckdb_odd_rows(spark, odd_dir, name):
    tables = WeatherTables.from_folder(spark, odd_dir)
    assert_same(getattr(q, name)(tables), duckdb_for(odd_dir), getattr(q, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return WeatherTables.from_folder(spark, write_edge_tables(spark, folder))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_distinct_conditions_null_handling(edge):
    assert rows(q.distinct_conditions(edge, *PERIOD)) == [(4,)]
    assert rows(q.distinct_conditions_with_null(edge, *PERIOD)) == [(5,)]


def test_alphabetical_rank_shares_namesakes(edge):
    got = sorted(rows(q.condition_rank_alphabetical(edge, *PERIOD)), key=str)
    want = [("Alba", "Clear", 1), ("Alba", "Clear", 1), ("Alba", "Clouds", 3),
            ("Alba", "Rain", 4), ("Alba", "Rain", 4), ("L'Orso", None, 1), ("L'Orso", "Snow", 2)]
    assert got == sorted(want, key=str)


def test_frequency_rank_is_fractional(edge):
    got = {(r[0], r[2]): (r[3], r[4]) for r in rows(q.condition_rank_by_frequency(edge, *PERIOD))}
    assert got == {(1, "Rain"): (3, 1.0), (1, "Clear"): (1, 2.0), (2, "Clear"): (2, 1.5),
                   (2, "Clouds"): (2, 1.5), (2, "Rain"): (1, 3.0), (3, "Snow"): (2, 1.0)}


def test_average_temperatures(edge):
    ranked = rows(q.avg_temperature_ranked(edge, *PERIOD))
    assert ranked == [("Alba", decimal.Decimal("13.560000")), ("Alba", decimal.Decimal("10.000000")),
                      ("L'Orso", decimal.Decimal("-20.500000"))]
    by_city = {r[0]: r[2] for r in rows(q.avg_temperature_by_city(edge, *PERIOD))}
    assert by_city == pytest.approx({1: 10.0, 2: 13.56, 3: -20.5})


def test_magnitude_beats_warmest(edge):
    assert rows(q.top_abs_temperature(edge, *PERIOD)) == [("L'Orso", decimal.Decimal("30.00"))]
    assert rows(q.top_abs_temperature_city(edge, *PERIOD)) == [("L'Orso",)]


def test_daily_variation_text_and_number(edge):
    assert rows(q.top_daily_variation(edge, *PERIOD)) == [(2, "Alba", dt.date(2024, 3, 1), "9.80")]
    assert rows(q.top_daily_variation_numeric(edge, *PERIOD)) == [
        (1, "Alba", dt.date(2024, 3, 1), "10.00")]
    assert rows(q.top_daily_variation_city(edge, *PERIOD)) == [("L'Orso",)]


def test_wind_ties(edge):
    assert rows(q.top_wind(edge, *PERIOD)) == [("Alba", decimal.Decimal("12.50"))]
    assert rows(q.top_wind_city(edge, *PERIOD)) == [("L'Orso",)]


def test_first_appearance_order(edge):
    got = rows(q.cities_by_first_appearance(edge, *PERIOD).orderBy("position"))
    assert got == [(1, 2, 1), (3, 6, 2), (2, 8, 3)]


def test_empty_period_gives_no_top_rows(edge):
    empty = ("2030-01-01 00:00:00", "2030-01-02 00:00:00")
    assert rows(q.distinct_conditions(edge, *empty)) == [(0,)]
    for fn in (q.top_abs_temperature, q.top_abs_temperature_city, q.top_daily_variation,
               q.top_daily_variation_city, q.top_wind, q.top_wind_city):
        assert rows(fn(edge, *empty)) == []


def test_period_filter_reaches_parquet_scan(spark, sf001, capsys):
    q.condition_counts(WeatherTables.from_folder(spark, sf001)).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "GreaterThan(date" in plan
    assert "ReadSchema: struct<city_id:bigint,date:timestamp_ntz,weather_condition:string>" in plan


def test_period_reports_answer_all_six(spark, sf001):
    tables = WeatherTables.from_folder(spark, sf001)
    for report, parts in ((q.period_report_sql, (q.distinct_conditions, q.condition_rank_alphabetical,
                                                 q.avg_temperature_ranked, q.top_abs_temperature,
                                                 q.top_daily_variation, q.top_wind)),
                          (q.period_report_log, (q.distinct_conditions_with_null,
                                                 q.condition_rank_by_frequency, q.avg_temperature_by_city,
                                                 q.top_abs_temperature_city, q.top_daily_variation_city,
                                                 q.top_wind_city))):
        answers = report(tables)
        counts = {r["question"]: r["n"] for r in answers.groupBy("question").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        assert counts == {i: parts[i - 1](tables).count() for i in range(1, 7)}
