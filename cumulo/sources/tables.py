"""Table locations and explicit-schema readers.

A table is a set of Parquet locations: zero or more existing locations (a file
or folder written by another system) plus, when a store folder is given, the
folder ``<store>/<table>`` that the ingest appends to. It has a folder for each
``batch``, so a retried batch overwrites exactly its own files. Fact tables are
stored in order of ``day``, so a period filter skips most files and pages.

Jobs that correct or compact stored rows write new folders and then switch to them
in one step (:meth:`WeatherTables.replace`). A reader sees all tables as they were
before, or all as they are after it; files it is still reading stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cumulo import schemas

# Columns of the store beyond those of the tables.
BATCH_FIELD = StructField("batch", StringType(), True)
DAY_FIELD = StructField("day", DateType(), True)


def _missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


FILE_FIELD = StructField("file", StringType(), True)
# Which folder holds a table since it was last replaced, and the batches loaded until then.
_VERSIONS = StructType([StructField("table_name", StringType(), True), StructField("version", LongType(), True),
                        StructField("folder", StringType(), True)])
_SEALED = StructType([StructField("loaded", StringType(), True)])


def read_table(spark: SparkSession, schema: StructType, paths: Sequence[str],
               extra: Sequence[StructField] = (), with_file: bool = False) -> DataFrame:
    """Read Parquet ``paths`` with ``schema`` (plus partition fields ``extra``).

    Missing locations are skipped; with none present the result is empty.
    ``with_file`` adds ``file``, the data file that holds the row.
    """
    full = StructType(list(schema.fields) + list(extra))
    frames = []
    for path in paths:
        try:
            frame = spark.read.schema(full).parquet(path)
            frames.append(frame.select("*", F.col("_metadata.file_path").alias("file")) if with_file else frame)
        except AnalysisException as error:
            if not _missing_path(error):
                raise
    if not frames:
        return spark.createDataFrame([], StructType(full.fields + [FILE_FIELD]) if with_file else full)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


class WeatherTables:
    """The weather tables of one deployment.

    ``locations`` maps a table name to existing Parquet locations. ``store``
    is the folder new rows are appended to (one sub-folder per table).
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, Sequence[str]] | None = None,
                 store: str | None = None):
        self.spark = spark
        self.locations = {name: list(paths) for name, paths in (locations or {}).items()}
        self.store = store.rstrip("/") if store else None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, store: str | None = None) -> "WeatherTables":
        """Tables stored as ``<folder>/<name>.parquet`` (a file or a folder each)."""
        folder = folder.rstrip("/")
        return cls(spark, {name: [f"{folder}/{name}.parquet"] for name in schemas.TABLES}, store)

    def with_store(self, store: str) -> "WeatherTables":
        return WeatherTables(self.spark, self.locations, store)

    def _folder(self, name: str) -> str | None:
        """The store folder that replaced a table, if any did."""
        if not self.store or name not in schemas.TABLES:
            return None
        rows = read_table(self.spark, _VERSIONS, [f"{self.store}/versions"]).where(F.col("table_name") == name)
        last = rows.orderBy(F.desc("version")).first()
        return last["folder"] if last else None

    def store_path(self, name: str) -> str:
        """The folder that new rows of a table are appended to."""
        if not self.store:
            raise ValueError("these tables have no store folder to write to")
        return f"{self.store}/{self._folder(name) or name}"

    def replace(self, contents: Mapping[str, DataFrame], change_id: str) -> None:
        """Replace whole tables, all in one step.

        ``contents`` has the new rows of each table, fact tables with ``day``; they are written
        in the order that they come in. The tables of other locations are only read from
        the store after that. A stopped change can be repeated, and has no effect until
        its last step. Loads must not run at the same time, and stopped loads must be
        repeated before: a batch that was loaded before the change adds nothing when it is
        run again.
        """
        versions, rows = f"{self.store}/versions", []
        last = read_table(self.spark, _VERSIONS, [versions]).agg(F.max("version")).first()[0] or 0
        for name, df in contents.items():
            folder = f"{name}.{change_id}"
            write_batch(df, f"{self.store}/{folder}", change_id)
            rows.append((name, last + 1, folder))
        loaded = read_table(self.spark, StructType([]), [f"{self.store}/landed"], [BATCH_FIELD])
        write_batch(loaded.select(F.col("batch").alias("loaded")).distinct(), f"{self.store}/sealed", change_id)
        write_batch(self.spark.createDataFrame(rows, _VERSIONS).coalesce(1), versions, change_id)

    def sealed(self, batch_id: str) -> bool:
        """Whether a batch was loaded before tables were replaced, so that its rows have no folder of their own."""
        rows = read_table(self.spark, _SEALED, [f"{self.store}/sealed"])
        return not rows.where(F.col("loaded") == batch_id).isEmpty()

    def read(self, name: str, with_batch: bool = False, with_file: bool = False) -> DataFrame:
        """Read one table with its explicit schema.

        Fact tables also carry ``day``, the calendar day of ``date``:
        stored with each row in the store, derived for other locations. ``with_batch`` keeps
        the ``batch`` column (NULL for rows not written by the ingest), ``with_file``
        adds the data file of each row.
        """
        schema = schemas.TABLES[name]
        is_fact = name in schemas.FACT_TABLES
        parts = []
        folder = self._folder(name)
        if not folder:
            base = read_table(self.spark, schema, self.locations.get(name, []), with_file=with_file)
            if is_fact:
                base = base.withColumn("day", F.to_date("date"))
            parts.append(base.withColumn("batch", F.lit(None).cast("string")))
        if self.store:
            extra = [DAY_FIELD, BATCH_FIELD] if is_fact else [BATCH_FIELD]
            stored = read_table(self.spark, schema, [f"{self.store}/{folder or name}"], extra, with_file)
            parts.append(stored.select(*parts[0].columns) if parts else stored)
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out if with_batch else out.drop("batch")

    # Shorthands for the tables most queries read.
    @property
    def temperature(self) -> DataFrame:
        return self.read("temperature")

    @property
    def climate_condition(self) -> DataFrame:
        return self.read("climate_condition")

    @property
    def observations(self) -> DataFrame:
        return self.read("observations")

    @property
    def city(self) -> DataFrame:
        return self.read("city")

    @property
    def country(self) -> DataFrame:
        return self.read("country")

    @property
    def city_location(self) -> DataFrame:
        return self.read("city_location")


def write_batch(df: DataFrame, path: str, batch_id: str, cluster_by: str | None = None) -> None:
    """Replace the folder ``<path>/batch=<batch_id>`` with ``df``.

    A batch only ever writes its own folder, so a retry replaces exactly what an
    interrupted attempt left, and no other batch is touched. With ``cluster_by``, a day
    column, rows are ordered by it over all files. A filter on it then skips files and
    pages by their statistics, and a long backfill needs no folder for each day.
    """
    out = df.drop("batch")
    if cluster_by:
        # The first column, an id or a name, splits days that are too large for one task.
        out = out.repartitionByRange(cluster_by, out.columns[0]).sortWithinPartitions(cluster_by)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch_id}")
