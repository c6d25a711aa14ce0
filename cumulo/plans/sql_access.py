"""Caller-supplied SQL over the weather tables, with bound parameters.

Parameters are bound by Spark (``:name`` markers), never spliced into the
text, so values such as "L'Orso" or a NULL state need no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cumulo.sources import WeatherTables

VIEWS = ("country", "city", "city_location", "temperature", "climate_condition", "observations")


def register_views(tables: WeatherTables, prefix: str = "") -> list[str]:
    """Register each table as a temporary view named ``<prefix><table>``."""
    names = []
    for name in VIEWS:
        df = tables.read(name)
        if "day" in df.columns:
            df = df.drop("day")
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def run_sql(tables: WeatherTables, text: str, args: dict | None = None) -> DataFrame:
    """Run ``text`` (Spark SQL) over the registered tables with ``args`` bound."""
    register_views(tables)
    return tables.spark.sql(text, args=args or {})


# A parameterised example: readings and mean temperature per city name in a period.
PERIOD_SUMMARY_SQL = """
SELECT c.city_id, c.name, COUNT(*) AS readings,
       CAST(SUM(t.temperature_c) AS DOUBLE) / COUNT(t.temperature_c) AS avg_temperature_c
FROM temperature t JOIN city c ON c.city_id = t.city_id
WHERE t.date > CAST(:start AS TIMESTAMP_NTZ) AND t.date < CAST(:end AS TIMESTAMP_NTZ)
GROUP BY c.city_id, c.name
"""

# The same statement for DuckDB with the default period filled in.
PERIOD_SUMMARY_DUCKDB_SQL = """
SELECT c.city_id, c.name, COUNT(*) AS readings,
       CAST(SUM(t.temperature_c) AS DOUBLE) / COUNT(t.temperature_c) AS avg_temperature_c
FROM temperature t JOIN city c ON c.city_id = t.city_id
WHERE t.date > TIMESTAMP '2024-01-01 00:00:00' AND t.date < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY c.city_id, c.name
"""
