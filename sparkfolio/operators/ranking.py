"""Top-k with ties, per group or overall, and ordering helpers.

``rank() <= k`` keeps exactly the rows whose value is at least the k-th best
(ties at the cut kept). Spark plans the filter as a window group limit, so
each task keeps only its own top rows before the shuffle and a large group
never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    order: str | Column,
    k: int,
    by: Sequence[str] | None = None,
    descending: bool = True,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose ``order`` value is among the k best of their group, ties kept.

    ``rank`` = 1 + rows of the group with a strictly better value.
    """
    o = F.col(order) if isinstance(order, str) else order
    o = o.desc() if descending else o.asc()
    w = Window.partitionBy(*by).orderBy(o) if by else Window.orderBy(o)
    return df.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_rows(df: DataFrame, order: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``order`` value is among the k largest of the whole table, for tables in which very many rows may tie.

    Values are counted first; the rows of the largest are then picked where they are, so that no
    task gathers the ties. Rank as in ``top_k_with_ties``; rows without a value are left out.
    """
    values = df.where(F.col(order).isNotNull()).groupBy(order).agg(F.count("*").alias("_rows"))
    better = Window.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    best = top_k_with_ties(values, order, k, rank_name="_place").withColumn(rank_name, (F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1).cast("int"))
    return df.join(F.broadcast(best.where(F.col(rank_name) <= k).select(order, rank_name)), order)  # k rows at most
