"""Small hand-made weather tables with answers derived by hand.

Cities 1 and 2 are namesakes ('Alba'), city 3 has a NULL state and an
apostrophe, city 5 has no readings. Rows 1 and 14 sit exactly on the period
bounds, row 7 has no condition, row 11 no wind and row 13 no temperature.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

from cumulo import schemas

PERIOD = ("2024-03-01 00:00:00", "2024-03-03 00:00:00")

CITIES = [(1, 900, "Alba", "North"), (2, 900, "Alba", "South"), (3, 900, "L'Orso", None),
          (4, 900, "Dune", "East"), (5, 900, "Erto", "West")]

# obs_seq, city_id, date, weather_condition, wind_speed, temperature_c
READINGS = [
    (1, 1, "2024-03-01 00:00:00", "Snow", "99.00", "60.00"),
    (2, 1, "2024-03-01 06:00:00", "Rain", "3.00", "0.00"),
    (3, 1, "2024-03-01 12:00:00", "Rain", "4.00", "0.00"),
    (4, 1, "2024-03-01 15:00:00", "Rain", "5.00", "20.00"),
    (5, 1, "2024-03-01 18:00:00", "Clear", "6.00", "20.00"),
    (6, 3, "2024-03-01 06:00:00", "Snow", "12.50", "-30.00"),
    (7, 3, "2024-03-01 12:00:00", None, "1.00", "-11.00"),
    (8, 2, "2024-03-01 06:00:00", "Clouds", "12.50", "5.40"),
    (9, 2, "2024-03-01 09:00:00", "Clouds", "2.00", "5.40"),
    (10, 2, "2024-03-01 12:00:00", "Clear", "2.00", "25.00"),
    (11, 2, "2024-03-01 15:00:00", "Clear", None, "25.00"),
    (12, 2, "2024-03-02 06:00:00", "Rain", "2.00", "7.00"),
    (13, 3, "2024-03-02 06:00:00", "Snow", "2.00", None),
    (14, 4, "2024-03-03 00:00:00", "Mist", "80.00", "50.00"),
    (15, 1, "2024-03-05 06:00:00", "Clear", "7.00", "5.00"),
]


def _dec(text):
    return None if text is None else decimal.Decimal(text)


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    """Write the fixture as ``<folder>/<table>.parquet`` and return ``folder``."""
    names = {c[0]: c for c in CITIES}
    temperature, climate, log = [], [], []
    for seq, city, date, cond, wind, temp in READINGS:
        when = dt.datetime.fromisoformat(date)
        temperature.append((seq, city, when, _dec(temp), _dec(temp)))
        climate.append((seq, city, when, cond, _dec(wind), 10, decimal.Decimal("50.00"),
                        decimal.Decimal("20.00")))
        c = names[city]
        log.append((seq, city, c[2], c[3], "Veloria", when, cond,
                    None if wind is None else float(wind), 10, 50.0, 20.0,
                    None if temp is None else float(temp), None if temp is None else float(temp)))
    frames = {
        "country": spark.createDataFrame([(900, "Veloria", "XA")], schemas.COUNTRY),
        "city": spark.createDataFrame(CITIES, schemas.CITY),
        "temperature": spark.createDataFrame(temperature, schemas.TEMPERATURE),
        "climate_condition": spark.createDataFrame(climate, schemas.CLIMATE_CONDITION),
        "observations": spark.createDataFrame(log, schemas.OBSERVATIONS),
    }
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
