"""Join patterns: dimension grids and existence flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Every combination of the observed values of ``dims`` (null counts as a value).

    Each dimension is first reduced to its distinct values; the grid is the
    product of those small sets (levels x months, never rows x rows), joined
    on a constant key with the smaller sets broadcast.
    """
    grid = None
    for d in dims:
        values = df.select(d).distinct().withColumn("_one", F.lit(1))
        grid = values if grid is None else grid.join(F.broadcast(values), on="_one")
    return grid.drop("_one")


def exists_flag(df: DataFrame, right: DataFrame, key: str, name: str = "exists") -> DataFrame:
    """``df`` with the columns of ``right`` (one row per ``key``), and whether a row was found there."""
    return df.join(right.withColumn(name, F.lit(True)), key, "left").withColumn(name, F.coalesce(name, F.lit(False)))
