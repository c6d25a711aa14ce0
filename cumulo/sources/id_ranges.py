"""Which ids every batch took, so that new ids need no look at the history.

``<store>/id_ranges`` has one row for each batch and table: the id before the first one
that the batch took, and the last. A batch takes its ids before it writes any row, so a
batch that stopped half-way shares no id with later ones, and its retry takes the same ids.
Rows that were there before the first batch are covered by one range of their own.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cumulo.operators.sequence import max_id
from cumulo.sources.tables import BATCH_FIELD, WeatherTables, read_table, write_batch

ID_COLUMNS = {"city": "city_id", "city_location": "location_id", "temperature": "temperature_id",
              "climate_condition": "climate_condition_id", "observations": "obs_seq"}
_RANGE = StructType([StructField("table_name", StringType(), True), StructField("before", LongType(), True),
                     StructField("last", LongType(), True)])
_FOLDER = "id_ranges"
_EXISTING = "existing"


class IdRanges:
    """The ids that one batch may take. Without a store, ids follow the largest one of each table."""

    def __init__(self, tables: WeatherTables, batch_id: str | None):
        self.tables, self.batch_id, self.taken = tables, batch_id, {}
        self.own: dict[str, tuple[int, int]] = {}
        self.last: dict[str, int] = {}
        if not tables.store or batch_id is None:
            return
        ranges = read_table(tables.spark, _RANGE, [f"{tables.store}/{_FOLDER}"], [BATCH_FIELD])
        own = F.col("batch") == batch_id
        for row in (ranges.groupBy("table_name").agg(
                F.max(F.when(~own, F.col("last"))).alias("last"), F.max(F.when(own, F.col("before"))).alias("before"),
                F.max(F.when(own, F.col("last"))).alias("own_last")).collect()):
            if row["last"] is not None:
                self.last[row["table_name"]] = row["last"]
            if row["before"] is not None:
                self.own[row["table_name"]] = (row["before"], row["own_last"])
        if not self.last:
            self.last = {name: self._largest(name) for name in ID_COLUMNS}
            self._write({name: (0, last) for name, last in self.last.items()}, _EXISTING)

    def _largest(self, name: str) -> int:
        return max_id(self.tables.read(name), ID_COLUMNS[name])

    def take(self, name: str, count: int) -> int:
        """The id before the first of ``count`` new ones."""
        before, last = self.own.get(name, (0, -1))
        if last - before < count:
            before = self.last[name] if name in self.last else self._largest(name)
        self.taken[name] = (before, before + count)
        return before

    def save(self) -> None:
        """Record what was taken; to be called before any of the rows is written."""
        self._write(self.taken, self.batch_id)

    def _write(self, ranges: dict[str, tuple[int, int]], batch_id: str) -> None:
        rows = self.tables.spark.createDataFrame([(name, *ids) for name, ids in sorted(ranges.items())], _RANGE)
        write_batch(rows.coalesce(1), f"{self.tables.store}/{_FOLDER}", batch_id)
