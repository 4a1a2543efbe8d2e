"""Structured Streaming jobs: event-time counts that tolerate late and repeated records.

Each job reads a table as a file stream, drops repeated keys within the
watermark, aggregates per key and event-time bucket in update mode, and writes
every micro-batch's updated rows with ``foreachBatch`` into a results folder
partitioned by batch id. Writing a batch overwrites only its own partition, so
a batch replayed after a failure (same id, same data, from the checkpoint)
replaces itself instead of adding copies. The final table keeps, per key, the
row of the latest batch.

The watermark delay equals the promised lateness bound, so no row within the
bound is dropped; state for older buckets is released as the watermark moves.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from sparkfolio.session import checkpoint_dir, output_root
from sparkfolio.sources import schemas


def _job_dir(spark: SparkSession, name: str, source: str, out_dir: str | None) -> tuple[str, str]:
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    results = os.path.join(output_root(spark, out_dir), "streams", f"{name}-{tag}")
    ckpt = os.path.join(checkpoint_dir(spark), "streams", f"{name}-{tag}")
    return results, ckpt


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """A table as a file stream: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # A single-file table: watch its folder, admitting only that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_drained(
    spark: SparkSession, stream: DataFrame, keys: list[str], name: str, source: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run an update-mode aggregation until the available input is processed; return the final table."""
    results, ckpt = _job_dir(spark, name, source, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch overwrites its own output.
        batch.write.mode("overwrite").parquet(os.path.join(results, f"batch_id={batch_id}"))

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .queryName(f"{name}_{os.path.basename(ckpt)}".replace("-", "_"))
        .start()
    )
    query.awaitTermination()
    try:
        allb = spark.read.parquet(results)
    except AnalysisException:
        # No batch produced rows (empty input): an empty table of the stream's columns.
        return spark.createDataFrame([], stream.schema)
    value_cols = [c for c in allb.columns if c not in keys and c != "batch_id"]
    latest = allb.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


def accident_hourly_stream_counts(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None, late: str = "30 days 1 minute"
) -> DataFrame:
    """Accidents and severe accidents per state and event hour, from the reports read as a stream."""
    source = os.path.join(base, "accidents.parquet")
    events = read_table_stream(spark, source, schemas.ACCIDENTS, files_per_batch)
    # Reports are up to 30 days late. Spark drops times equal to the watermark, so it waits a little longer.
    # Watermarks need an instant; the local wall-clock hour stays in the key, so
    # results are in the table's own (zone-free) time whatever the session zone.
    timed = events.withColumn("_ts", F.col("Start_Time").cast("timestamp"))
    dedup = timed.withWatermark("_ts", late).dropDuplicatesWithinWatermark(["ID"])
    counts = dedup.groupBy(
        "State", F.window("_ts", "1 hour").alias("w"), F.date_trunc("hour", "Start_Time").alias("hour_start")
    ).agg(
        F.count("*").alias("accidents"), F.count_if(F.col("Severity").isin(3, 4)).alias("severe")
    ).select("State", "hour_start", "accidents", "severe")
    out = run_until_drained(spark, counts, ["State", "hour_start"], "accident_hourly_counts", source, out_dir)
    return out.select("State", "hour_start", "accidents", "severe")


def forecast_city_error_stream(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None, late: str = "20 days 1 minute"
) -> DataFrame:
    """Mean absolute forecast error per city, state and date, from the records read as a stream."""
    source = os.path.join(base, "forecasts.parquet")
    rows = read_table_stream(spark, source, schemas.FORECASTS, files_per_batch)
    timed = rows.withColumn("_ts", F.col("date").cast("timestamp"))
    dedup = timed.withWatermark("_ts", late).dropDuplicatesWithinWatermark(["row_num"]).where(
        F.col("observed_temp").isNotNull() & F.col("forecast_temp").isNotNull()
    )
    agg = dedup.groupBy("city", "state", "_ts", "date").agg(
        F.count("*").alias("n"), F.sum(F.abs(F.col("forecast_temp") - F.col("observed_temp"))).alias("_abs")
    ).select("city", "state", "date", "n", (F.col("_abs") / F.col("n")).alias("mae"))
    out = run_until_drained(spark, agg, ["city", "state", "date"], "forecast_city_error", source, out_dir)
    return out.select("city", "state", "date", "n", "mae")


HOURLY_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents)
SELECT State, date_trunc('hour', Start_Time) AS hour_start, count(*) AS accidents,
       count(*) FILTER (WHERE Severity IN (3, 4)) AS severe
FROM a GROUP BY 1, 2
"""

CITY_ERROR_SQL = """
WITH f AS (SELECT DISTINCT ON (row_num) * FROM forecasts)
SELECT city, state, date, count(*) AS n, avg(abs(forecast_temp - observed_temp)) AS mae
FROM f WHERE observed_temp IS NOT NULL AND forecast_temp IS NOT NULL GROUP BY 1, 2, 3
"""
