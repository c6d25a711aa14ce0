"""Streaming readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """The folder to watch for a table's files, and the pattern of their names.

    A table is a folder of files, or one file among others, which a stream can only
    pick by its name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return path.toString(), None
    return folder, f"{name}.parquet"
