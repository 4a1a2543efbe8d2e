"""Writing result tables: idempotent overwrites, partitioned layouts and quarantine."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import load, output_root


#: How delivered CSV files are written: headed, inner quotes doubled, NA for missing, texts with line breaks.
CSV_DELIVERY = {
    "header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "NA", "emptyValue": "NA", "recursiveFileLookup": True,
}


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> None:
    """Write ``df`` to ``path``, replacing what a previous run wrote there.

    Overwrite makes a rerun idempotent: the table never gains appended copies.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(
    spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a job's table under the output root and return it read back from storage."""
    path = os.path.join(output_root(spark, out_dir), name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def run_folder(spark: SparkSession, base: str, table: str, name: str, out_dir: str | None = None) -> str:
    """Folder for what a model job saves, named by the files of its input table: changed input, new folder."""
    files = load(spark, base, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = files.agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0]
    return os.path.join(output_root(spark, out_dir), "models", f"{name}-{version}")


def new_run(folder: str) -> str:
    """A folder of its own for one run of a model job, so that runs at the same time don't touch each other's files."""
    return os.path.join(folder, f"run-{uuid.uuid4().hex}")


def publish_run(spark: SparkSession, run: str) -> None:
    """List a run as finished, once all that it saves is written."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(os.path.join(os.path.dirname(run), "finished"))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table in any store that Spark reads, or None if its folder doesn't exist."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finished_run(spark: SparkSession, folder: str) -> str | None:
    """One of the finished runs in a folder (always the same one, unless more are added), or None."""
    runs = read_if_there(spark, os.path.join(folder, "finished"), "run string")
    return runs.agg(F.min("run")).first()[0] if runs else None
