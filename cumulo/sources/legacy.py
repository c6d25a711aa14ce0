"""Import a wide log written by pandas into the store.

Such a file has no ``obs_seq`` and stores ``date`` as nanosecond timestamps,
which Spark refuses by default. The import reads the nanoseconds as a long
(only while this job runs), converts them to naive UTC, numbers the rows in
file and row order above all ids that the log has used, and writes them as one
batch of the ``observations`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo import schemas
from cumulo.functions import day_of
from cumulo.operators.sequence import materialize, number_rows
from cumulo.sources.id_ranges import IdRanges
from cumulo.sources.tables import WeatherTables, read_table, write_batch

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
_EPOCH = "1970-01-01 00:00:00"


def import_wide_log(tables: WeatherTables, path: str, batch_id: str) -> DataFrame:
    """Copy the pandas-written log at ``path`` into the store; return the rows written."""
    spark = tables.spark
    previous = spark.conf.get(NANOS_AS_LONG, "false")
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        raw = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                              F.col("_metadata.row_index").alias("_row"))
        date = F.timestamp_add("MICROSECOND", F.floor(F.col("date") / F.lit(1000)),
                               F.lit(_EPOCH).cast("timestamp_ntz"))
        cols = {f.name: F.col(f.name).cast(f.dataType) for f in schemas.OBSERVATIONS.fields
                if f.name not in ("obs_seq", "date")}
        converted = raw.select("_file", "_row", date.alias("date"), *[c.alias(n) for n, c in cols.items()])
        converted = materialize(converted)
    finally:
        spark.conf.set(NANOS_AS_LONG, previous)
    ids = IdRanges(tables, batch_id)
    numbered = number_rows(converted, [F.col("_file"), F.col("_row")], ids.take("observations", converted.count()), "obs_seq")
    ids.save()
    out = numbered.select(*[f.name for f in schemas.OBSERVATIONS.fields]).withColumn("day", day_of("date"))
    write_batch(out, tables.store_path("observations"), batch_id, "day")
    stored = read_table(spark, schemas.OBSERVATIONS, [tables.store_path("observations")],
                        [schemas.StructField("batch", schemas.StringType(), True),
                         schemas.StructField("day", schemas.DateType(), True)])
    return stored.where(F.col("batch") == batch_id).drop("batch", "day")
