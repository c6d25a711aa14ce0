"""One poll of all tracked cities: look up, fetch, land and load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.plans.ingest import ingest_batch, read_tracked_cities
from cumulo.sources import WeatherTables, recordings
from cumulo.sources.tables import read_table, write_batch

LANDING = "landing"


def tracked_cities(tables: WeatherTables) -> DataFrame:
    return read_tracked_cities(tables.read("tracked_city"), tables.read("iso_country"))


def last_recorded(tables: WeatherTables) -> dt.datetime:
    """When the last recorded response was made: the poll time of a replay."""
    at = [tables.read(name).agg(F.max("recorded_at")).first()[0] for name in ("recorded_geocode", "recorded_weather")]
    return max((t for t in at if t), default=dt.datetime(1970, 1, 1))


def recorded_poll(tables: WeatherTables, poll_time: dt.datetime) -> DataFrame:
    """The landed rows of one poll, answered from the recorded responses."""
    return recordings.fetch_and_land(tracked_cities(tables), tables.read("recorded_geocode"),
                                     tables.read("recorded_weather"), poll_time)


def land_poll(tables: WeatherTables, poll: Callable[[], DataFrame], poll_id: str) -> DataFrame:
    """Store the responses of a poll under its id, and return them read back.

    A poll that was landed before is not fetched again.
    """
    read = lambda: read_table(tables.spark, schemas.LANDED_RESPONSE, [f"{tables.store_path(LANDING)}/batch={poll_id}"])
    if read().isEmpty():
        write_batch(poll(), tables.store_path(LANDING), poll_id)
    return read()


def poll_and_load(tables: WeatherTables, poll: Callable[[], DataFrame], poll_id: str, keep_wide: bool = True) -> DataFrame:
    """Run one poll and load exactly its responses; return ``table_name, rows_added``.

    ``poll`` fetches the landed rows, live or recorded. A stopped run is repeated with
    the same ``poll_id``: it loads what was landed, and replaces what it had written.
    """
    return ingest_batch(land_poll(tables, poll, poll_id), tables, tables.read("iso_country"), poll_id, keep_wide)
