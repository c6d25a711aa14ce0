"""The hourly ingest as a stream over the landing folder.

Each micro-batch is loaded by :func:`cumulo.plans.ingest.plan_batch` and
:func:`cumulo.plans.ingest.publish` under the batch id ``<run_id>-<epoch>``.
Dimension rows of earlier micro-batches are visible to later ones; copies of
a landed row in different micro-batches load once (the ``landed`` archive);
a micro-batch re-run after a failure, even between two of its writes,
overwrites exactly its own partitions. Late rows are loaded like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulo import schemas
from cumulo.plans import ingest
from cumulo.sources import WeatherTables
from cumulo.sources.tables import BATCH_FIELD, read_table
from cumulo.streaming.sources import stream_files


def start_stream_ingest(landed_stream: DataFrame, tables: WeatherTables, checkpoint: str, run_id: str,
                        keep_wide: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Start loading ``landed_stream`` into the store of ``tables``.

    ``trigger`` is passed to ``writeStream.trigger`` (for example
    ``{"processingTime": "1 hour"}`` for the hourly cadence, or
    ``{"availableNow": True}`` for a backfill or a test).
    """
    def load(batch: DataFrame, epoch: int) -> None:
        batch_id = f"{run_id}-{epoch}"
        plan = ingest.plan_batch(batch, tables, tables.read("iso_country"), batch_id)
        ingest.publish(plan, tables, batch_id, keep_wide)

    writer = landed_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_rows_added(tables: WeatherTables, run_id: str, keep_wide: bool = True) -> DataFrame:
    """Rows written by all micro-batches of one run, per reported table."""
    spark = tables.spark
    parts = []
    for name in ingest.REPORTED_TABLES:
        table, schema = ingest._TARGETS[name]
        rows = read_table(spark, schema, [tables.store_path(table)], [BATCH_FIELD]).where(
            F.col("batch").startswith(f"{run_id}-"))
        if name == "observations" and not keep_wide:
            rows = rows.limit(0)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows_added"))
                     .select(F.lit(name).alias("table_name"), "rows_added"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def weather_stream_ingest(tables: WeatherTables, landing_folder: str, checkpoint: str, run_id: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None,
                          keep_wide: bool = True) -> DataFrame:
    """Load everything in the landing folder as a stream, then report rows added per table."""
    stream = stream_files(tables.spark, landing_folder, schemas.LANDED_RESPONSE, pattern,
                          max_files_per_trigger)
    query = start_stream_ingest(stream, tables, checkpoint, run_id, keep_wide)
    query.awaitTermination()
    return run_rows_added(tables, run_id, keep_wide)
