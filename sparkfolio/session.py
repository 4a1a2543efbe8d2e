"""Session helpers: table loading, output locations and lineage cuts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the declared schema is enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``, which all executors must share.

    It is registered with the SparkContext, so that ``DataFrame.checkpoint()`` can cut lineage in
    iterative jobs. Where the setting is missing, a local session keeps checkpoints beside its
    warehouse tables; on a cluster that folder may not be shared, so the job stops.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably into the checkpoint folder and return the cut DataFrame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where ingest jobs write their tables: an explicit folder, else the SQL warehouse."""
    if out_dir:
        return out_dir
    return spark.conf.get("spark.sql.warehouse.dir")
