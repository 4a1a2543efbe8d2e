"""Exact quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails when one group holds a third of a 100 TB
table. Here the exact, linearly interpolated quantile (the ``(n - 1)p`` rule)
is found in two distributed passes instead:

1. One aggregate per group gives the row count ``n`` and a bounded-memory
   sketch (``percentile_approx``) evaluated just below and just above each
   wanted probability. The sketch's rank error is at most ``n / accuracy``,
   so the two sketch values bracket the exact order statistics, but for at
   most one row on either side in small groups.
2. One aggregate counts the rows below and above the bracket, and those at
   each value inside it (a few ten-thousandths of the group, ties counted
   once). Running sums over these counts give the exact order statistics.

Groups of every size take this path. No step holds a whole large group, or
all rows of a common value, in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(by) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by=None,
    accuracy: int = 20000,
    out: str = "value",
) -> DataFrame:
    """Exact interpolated quantiles per group.

    Returns one row per group and probability: the ``by`` columns, ``p``,
    ``n`` (non-null values in the group) and ``value``. Nulls and NaN are
    ignored, as quantile functions in SQL engines do.
    """
    keys = _keys(by)
    vcol = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(k) for k in keys], vcol.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    if not keys:
        base = base.withColumn("_g", F.lit(0))
        keys_int = ["_g"]
    else:
        keys_int = keys
    probs = [float(p) for p in probs]
    eps = 3.0 / accuracy
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    sketch = base.groupBy(*keys_int).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias("_q"),
    )
    m = len(probs)
    targets = sketch.select(
        *keys_int,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("p"),
                        F.col("_q")[i].alias("_lo"),
                        F.col("_q")[i + m].alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    targets = targets.withColumn("_h", (F.col("_n") - 1) * F.col("p"))
    # The targets table has one row per group and probability; it is joined by
    # key (adaptive execution broadcasts it when it is small at run time).
    # Group keys may be null; nulls form one group, so the joins are null-safe.
    t = targets.select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys_int)],
                       *[c for c in targets.columns if c not in keys_int])
    cond = None
    for i, k in enumerate(keys_int):
        c = base[k].eqNullSafe(t[f"_t{i}"])
        cond = c if cond is None else cond & c
    joined = base.join(t, cond).drop(*[f"_t{i}" for i in range(len(keys_int))])
    # Zones: below the bracket (-1), inside (0, one row per value) and above (1).
    zone = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
    counts = (
        joined.withColumn("_zone", zone)
        .groupBy(*keys_int, "p", "_n", "_h", "_zone", F.when(F.col("_zone") == 0, F.col("_v")).alias("_at"))
        .agg(F.count("*").alias("_w"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    )
    w = Window.partitionBy(*keys_int, "p").orderBy("_zone", "_at").rowsBetween(Window.unboundedPreceding, 0)
    # Of the rows below the bracket only the last may be wanted, of those above only the first.
    ranked = counts.withColumns({"_end": F.sum("_w").over(w), "_x": F.when(F.col("_zone") == -1, F.col("_max")).otherwise(F.col("_min"))})

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_w")), F.col("_x")))

    picked = ranked.groupBy(*keys_int, "p", "_n", "_h").agg(
        at_rank(F.floor("_h")).alias("_vlo"), at_rank(F.ceil("_h")).alias("_vhi")
    )
    between = F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo"))
    result = picked.select(
        *keys_int, "p", F.col("_n").alias("n"),
        F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(between).alias(out),
    )
    if not keys:
        result = result.drop("_g")
    return result


def quantile_columns(
    df: DataFrame,
    value: str | Column,
    named: dict[str, float],
    by=None,
    **kw,
) -> DataFrame:
    """Exact quantiles as columns: one row per group with ``n`` and one column per name."""
    keys = _keys(by)
    q = exact_quantiles(df, value, list(named.values()), by=keys, out="_qv", **kw)
    aggs = [F.max("n").alias("n")] + [
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("_qv"))).alias(name)
        for name, p in named.items()
    ]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None, accuracy: int = 10000):
    """Sketch quantiles per group (rank error at most n / accuracy), one row per group and p."""
    keys = _keys(by)
    probs = [float(p) for p in probs]
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
        ),
        "n",
    )
