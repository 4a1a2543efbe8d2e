"""Grouped summaries: shares, distribution statistics, densities and profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.operators.quantiles import _keys, quantile_columns


def drop_repeats(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows. With ``keys``, rows equal in the keys are copies and one is kept.

    The shuffle is on the key (or the whole row), which spreads evenly since a
    key repeats only a few times.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def share_within(
    counts: DataFrame, within: Sequence[str], count_col: str, share_name: str = "share", scale: float = 1.0
) -> DataFrame:
    """Add ``count / sum(count) over within`` to an already aggregated table.

    The window runs on the aggregated rows (one per category), never on raw rows.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return counts.withColumn(
        share_name, F.col(count_col) / F.sum(count_col).over(w) * F.lit(scale)
    )


def six_number_summary(df: DataFrame, value: str, by: str | Sequence[str]) -> DataFrame:
    """n, min, q1, median, mean, q3, max per group, with ``order`` by median then name."""
    keys = _keys(by)
    x = F.col(value).cast("double")
    base = df.where(F.col(value).isNotNull())
    moments = base.groupBy(*keys).agg(
        F.min(x).alias("min"), F.avg(x).alias("mean"), F.max(x).alias("max")
    )
    qs = quantile_columns(base, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    # Null group keys must match each other here, so join null-safely.
    cond = [moments[k].eqNullSafe(qs[k]) for k in keys]
    joined = moments.join(qs, on=cond).select(
        *[moments[k] for k in keys], "n", "min", "q1", "median", "mean", "q3", "max"
    )
    order_w = Window.orderBy(F.col("median").asc(), *[F.col(k).asc_nulls_last() for k in keys])
    return joined.withColumn("order", F.row_number().over(order_w).cast("int"))


def boxplot_stats(df: DataFrame, value: str, by: str | Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last value inside 1.5 IQR, outlier count and mean per group."""
    keys = _keys(by)
    base = df.select(*keys, F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    qs = quantile_columns(base, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    joined = base.join(qs, on=keys)
    # One pass over the rows: whiskers, the count beyond them (equivalently
    # beyond the fences) and the mean.
    whisk = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_x") >= lo_f, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi_f, F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < lo_f) | (F.col("_x") > hi_f)).alias("outliers"),
        F.avg("_x").alias("mean"),
    )
    return qs.join(whisk, on=keys).select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers", "mean"
    )


def iqr_fences(df: DataFrame, value: str, k: float = 1.5, by=None) -> DataFrame:
    """Q1, Q3, IQR and the Tukey fences per group (one row per group)."""
    keys = _keys(by)
    qs = quantile_columns(df, value, {"q1": 0.25, "q3": 0.75}, by=keys)
    return qs.select(
        *keys,
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the columns of a one-row table (a global statistic) to every row.

    The one-row side is broadcast; the join is on a constant key, so it never
    multiplies rows.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), on="_one", how=how)
        .drop("_one")
    )


def flag_outliers(df: DataFrame, value: str, k: float = 1.5, flag: str = "is_outlier") -> DataFrame:
    """Attach the global Tukey fences and an outlier flag to every row.

    The fences are two numbers; they are computed once and inlined as
    literals, so later stages do not recompute the quantiles.
    """
    row = iqr_fences(df, value, k).select("lower_fence", "upper_fence").first()
    lo, hi = (row["lower_fence"], row["upper_fence"]) if row is not None else (None, None)
    x = F.col(value)
    return df.withColumns(
        {
            "lower_fence": F.lit(lo).cast("double"),
            "upper_fence": F.lit(hi).cast("double"),
            flag: (x < F.lit(lo)) | (x > F.lit(hi)),
        }
    )


def histogram_right_closed(df: DataFrame, value: str, width: float, low: float, high: float) -> DataFrame:
    """Counts per right-closed bin (b - width, b] for bins inside (low, high]."""
    x = F.col(value)
    inside = df.where(x.isNotNull() & (x > low) & (x <= high))
    counts = inside.groupBy(
        (F.ceil((x - F.lit(low)) / F.lit(width)) * F.lit(width) + F.lit(low)).alias("bin_upper")
    ).agg(F.count("*").alias("n"))
    return counts.withColumn("density", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0))))


def kernel_density(
    df: DataFrame, value: str, by: str | Sequence[str], grid_points: int = 512, cut: float = 3.0
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth 0.9·min(sd, IQR/1.34)·n^(-1/5) (0.9·sd·n^(-1/5) when that is 0). A group whose
    values are all equal has no density (null).
    The data are first reduced to (group, distinct value, count), so the grid
    product grows with distinct values, not rows; the sum is exact.
    """
    keys = _keys(by)
    x = F.col(value).cast("double")
    base = df.select(*keys, x.alias("_v")).where(F.col("_v").isNotNull())
    stats = base.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    qs = quantile_columns(base, "_v", {"_q1": 0.25, "_q3": 0.75}, by=keys).drop("n")
    bw = stats.join(qs, on=keys).withColumn(
        "_h0", 0.9 * F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / 1.34) * F.pow(F.col("_n"), -0.2)
    ).withColumn(
        "_h", F.when(F.col("_h0") > 0, F.col("_h0")).otherwise(0.9 * F.coalesce("_sd", F.lit(0.0)) * F.pow(F.col("_n"), -0.2))
    )
    grid = bw.select(
        *keys, "_n", "_h",
        F.posexplode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index", "_i"),
        "_min", "_max",
    ).withColumn(
        "x",
        (F.col("_min") - cut * F.col("_h"))
        + F.col("_i") * ((F.col("_max") + cut * F.col("_h")) - (F.col("_min") - cut * F.col("_h")))
        / F.lit(grid_points - 1),
    )
    distinct_vals = base.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    z = F.try_divide(F.col("x") - F.col("_v"), F.col("_h"))
    dens = grid.join(distinct_vals, on=keys).groupBy(*keys, "grid_index", "x").agg(
        F.try_divide(F.sum(F.col("_c") * F.exp(-0.5 * z * z)) * F.lit(inv_sqrt_2pi), F.first("_h") * F.first("_n")).alias("density")
    )
    return dens.select(*keys, F.col("grid_index").cast("int"), "x", "density")


def null_profile(df: DataFrame) -> DataFrame:
    """Null (and NaN) count per column in one pass, as rows (column_name, nulls, rows, share)."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(F.count("*").alias("__rows"), *exprs)
    names = [f.name for f in df.schema.fields]
    longer = wide.select(
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("nulls")) for n in names])),
    )
    return longer.select(
        "column_name", "nulls", F.col("__rows").alias("rows"),
        (F.col("nulls") / F.col("__rows")).alias("share"),
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r as an aggregate; null when fewer than two pairs or either side is constant."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sxx, syy, sxy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc), F.regr_sxy(yc, xc)
    return F.when(
        (F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
    )


def linear_fit(y: str | Column, x: str | Column) -> list[Column]:
    """Least-squares slope, intercept and r² aggregates (null slope if x is constant)."""
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    return [
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.when(F.regr_sxx(yc, xc) > 0, F.regr_r2(yc, xc)).alias("r2"),
    ]
