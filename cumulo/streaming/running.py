"""Running aggregates over streamed fact rows.

Each stream keeps one state row per key in its checkpoint. A micro-batch adds only
the keys that it changed to the result folder, with its number; ``current_result``
takes the latest row of each key. So a reader always finds a whole result, and a
micro-batch that is run again adds equal rows, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cumulo import schemas
from cumulo.functions import day_of
from cumulo.operators import landing
from cumulo.sources.tables import read_table
from cumulo.streaming.sources import stream_files


def start_running(result: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping a running aggregate in ``out``; by default, stop when all input is read."""
    def add_changes(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(out)

    return (result.writeStream.outputMode("update").foreachBatch(add_changes)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_result(spark: SparkSession, out: str, keys: list[str], schema: StructType) -> DataFrame:
    """The latest row of each key; empty if no micro-batch ran yet."""
    changes = read_table(spark, schema, [out], [StructField("epoch", LongType())])
    latest = F.max_by(F.struct(*schema.names), "epoch").alias("row")
    return changes.groupBy(*(F.col(key).alias(f"_{key}") for key in keys)).agg(latest).select("row.*")


def condition_counts(stream: DataFrame) -> DataFrame:
    """Running readings per (city, non-NULL condition)."""
    return (stream.where(F.col("weather_condition").isNotNull())
            .groupBy("city_id", "weather_condition").agg(F.count(F.lit(1)).alias("readings")))


def city_avg_temperature(stream: DataFrame) -> DataFrame:
    """Running mean temperature per city (state: count and exact decimal sum)."""
    return (stream.groupBy("city_id")
            .agg(F.count("temperature_c").alias("readings"), F.sum("temperature_c").alias("_sum"))
            .select("city_id", "readings",
                    F.try_divide(F.col("_sum").cast("double"), F.col("readings")).alias("avg_temperature_c")))


def daily_max_temperature(stream: DataFrame) -> DataFrame:
    """Running maximum per city and UTC day; a late row updates its own day."""
    return (stream.withColumn("day", day_of("date")).groupBy("city_id", "day")
            .agg(F.max("temperature_c").alias("max_temperature_c")))


def rejects_by_reason(stream: DataFrame, iso: DataFrame) -> DataFrame:
    """Running count of distinct rejected landed rows per reason.

    Only rejected rows enter the de-duplication state (accepted rows, the
    vast majority, keep none), keyed by the full landed row so copies in
    different micro-batches count once.
    """
    rejected = landing.rejected(landing.classify(stream, iso))
    distinct = rejected.dropDuplicates(landing.LANDED_COLUMNS)
    return distinct.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def run_to_end(spark: SparkSession, result: DataFrame, out: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Run a running aggregate over everything available, then read its result."""
    start_running(result, out, checkpoint).awaitTermination()
    return current_result(spark, out, keys, result.schema)


def stream_condition_counts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                            pattern: str | None = None) -> DataFrame:
    stream = stream_files(spark, folder, schemas.CLIMATE_CONDITION, pattern)
    return run_to_end(spark, condition_counts(stream), out, checkpoint, ["city_id", "weather_condition"])


def stream_city_avg_temperature(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                pattern: str | None = None) -> DataFrame:
    stream = stream_files(spark, folder, schemas.TEMPERATURE, pattern)
    return run_to_end(spark, city_avg_temperature(stream), out, checkpoint, ["city_id"])


def stream_daily_max_temperature(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                 pattern: str | None = None) -> DataFrame:
    stream = stream_files(spark, folder, schemas.TEMPERATURE, pattern)
    return run_to_end(spark, daily_max_temperature(stream), out, checkpoint, ["city_id", "day"])


def stream_rejects_by_reason(spark: SparkSession, folder: str, iso: DataFrame, out: str,
                             checkpoint: str, pattern: str | None = None) -> DataFrame:
    stream = stream_files(spark, folder, schemas.LANDED_RESPONSE, pattern)
    return run_to_end(spark, rejects_by_reason(stream, iso), out, checkpoint, ["reason"])


# The same results over the whole tables, for comparison with a batch engine.
STREAM_CONDITION_COUNTS_SQL = """
SELECT city_id, weather_condition, COUNT(*) AS readings FROM climate_condition
WHERE weather_condition IS NOT NULL GROUP BY 1, 2
"""
STREAM_CITY_AVG_TEMPERATURE_SQL = """
SELECT city_id, COUNT(temperature_c) AS readings,
       CAST(SUM(temperature_c) AS DOUBLE) / NULLIF(COUNT(temperature_c), 0) AS avg_temperature_c
FROM temperature GROUP BY city_id
"""
STREAM_DAILY_MAX_TEMPERATURE_SQL = """
SELECT city_id, CAST(date AS DATE) AS day, MAX(temperature_c) AS max_temperature_c
FROM temperature GROUP BY 1, 2
"""
