"""Statistical tests from sufficient statistics.

Every test first reduces the data with one Spark aggregate (counts, means,
variances, cross products per group), then finishes on those few rows. The
p-values come from ``functions.distributions`` applied to the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions import distributions as dist
from sparkfolio.operators.running import in_ranges, running_totals
from sparkfolio.operators.summary import attach_row


def welch_columns(n1, m1, s1, n2, m2, s2, level: float = 0.95) -> dict[str, Column]:
    """Welch two-sample statistics from per-group n, mean and sample sd columns.

    Returns t, df (Welch-Satterthwaite), p_value and the interval of the
    difference m1 - m2; null when either group has fewer than two values.
    """
    v1 = F.col(s1) ** 2 / F.col(n1)
    v2 = F.col(s2) ** 2 / F.col(n2)
    se = F.sqrt(v1 + v2)
    ok = (F.col(n1) >= 2) & (F.col(n2) >= 2) & (se > 0)
    t = F.when(ok, (F.col(m1) - F.col(m2)) / se)
    df = F.when(ok, (v1 + v2) ** 2 / (v1 ** 2 / (F.col(n1) - 1) + v2 ** 2 / (F.col(n2) - 1)))
    return {"t": t, "df": df, "se": F.when(ok, se)}


def finish_welch(df: DataFrame, m1: str, m2: str, level: float = 0.95, ci: bool = True) -> DataFrame:
    """Add p_value (and ci_low, ci_high) to a table holding t, df and se columns."""
    out = df.withColumn("p_value", dist.t_p_value(F.col("t"), F.col("df")))
    if ci:
        crit = dist.t_critical(F.lit(0.5 + level / 2.0), F.col("df"))
        out = out.withColumn("_crit", crit).withColumns(
            {
                "ci_low": (F.col(m1) - F.col(m2)) - F.col("_crit") * F.col("se"),
                "ci_high": (F.col(m1) - F.col(m2)) + F.col("_crit") * F.col("se"),
            }
        ).drop("_crit")
    return out


def two_proportion_z(x1, n1, x2, n2) -> Column:
    """Pooled two-proportion z statistic."""
    p1 = F.col(x1) / F.col(n1)
    p2 = F.col(x2) / F.col(n2)
    p0 = (F.col(x1) + F.col(x2)) / (F.col(n1) + F.col(n2))
    den = F.sqrt(p0 * (1 - p0) * (1 / F.col(n1) + 1 / F.col(n2)))
    return F.when(den > 0, (p1 - p2) / den)


def one_sample_t(df: DataFrame, value: str, mu: float, level: float = 0.95) -> DataFrame:
    """n, mean, sd, se, t interval and a two-sided test of mean = mu (one row)."""
    x = F.col(value).cast("double")
    agg = df.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")
    ).withColumn("se", F.col("sd") / F.sqrt("n"))
    crit = dist.t_critical(F.lit(0.5 + level / 2.0), (F.col("n") - 1).cast("double"))
    return agg.withColumn("_crit", crit).select(
        "n", "mean", "sd", "se",
        (F.col("mean") - F.col("_crit") * F.col("se")).alias("ci_low"),
        (F.col("mean") + F.col("_crit") * F.col("se")).alias("ci_high"),
        F.when(F.col("se") > 0, (F.col("mean") - F.lit(mu)) / F.col("se")).alias("t"),
    ).withColumn("p_value", dist.t_p_value(F.col("t"), (F.col("n") - 1).cast("double")))


def correlation_test(df: DataFrame, x: str, y: str, z_crit: float = 1.959964) -> DataFrame:
    """Pearson r, its t test on n - 2 df and the Fisher interval (one row)."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxy(yc, xc).alias("_sxy"), F.regr_sxx(yc, xc).alias("_sxx"), F.regr_syy(yc, xc).alias("_syy"),
    )
    r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    out = agg.withColumn("r", r).withColumn("df", F.col("n") - 2)
    out = out.withColumn(
        "t", F.when(F.abs("r") < 1, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") ** 2)))
    )
    half = F.lit(z_crit) / F.sqrt(F.col("n") - 3)
    return out.select(
        "n", "r", "t", F.col("df").cast("long").alias("df"),
        dist.t_p_value(F.col("t"), F.col("df").cast("double")).alias("p_value"),
        F.when(F.col("n") > 3, F.tanh(F.atanh("r") - half)).alias("ci_low"),
        F.when(F.col("n") > 3, F.tanh(F.atanh("r") + half)).alias("ci_high"),
    )


def anova_by(df: DataFrame, factor: str, level: str, value: str) -> DataFrame:
    """Rows and mean per factor and level, with the factor's one-way analysis of variance (f_value, p_value; null if undefined).

    The rows are reduced to one per level first.
    """
    per = df.groupBy(factor, level).agg(F.count("*").alias("rows"), F.count(value).alias("_n"), F.avg(value).alias("mean"), F.var_samp(value).alias("_var"))
    whole = Window.partitionBy(factor)
    per = per.withColumns({
        "_total": F.sum("_n").over(whole), "_levels": F.count_if(F.col("_n") > 0).over(whole),
        "_grand": F.try_divide(F.sum(F.col("_n") * F.col("mean")).over(whole), F.sum("_n").over(whole)),
    })
    between = F.sum(F.col("_n") * (F.col("mean") - F.col("_grand")) ** 2).over(whole)
    within = F.sum(F.coalesce((F.col("_n") - 1) * F.col("_var"), F.lit(0.0))).over(whole)
    above, below = F.col("_levels") - 1, F.col("_total") - F.col("_levels")
    per = per.withColumns({"f_value": F.try_divide(F.try_divide(between, above), F.try_divide(within, below)), "_above": above.cast("double"), "_below": below.cast("double")})
    return per.select(factor, level, "rows", "mean", "f_value", dist.f_p_value(F.col("f_value"), F.col("_above"), F.col("_below")).alias("p_value"))


def anova_tukey(df: DataFrame, group: str, value: str, level: float = 0.95) -> DataFrame:
    """One-way ANOVA and Tukey HSD pairs from per-group n, mean and variance.

    The raw rows are reduced once to one row per group; the pairwise step is a
    self-join of that small table on ``a < b``.
    """
    y = F.col(value).cast("double")
    g = df.where(y.isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(y).alias("n"), F.avg(y).alias("mean"), F.var_samp(y).alias("var")
    ).cache()
    tot = g.agg(
        F.sum("n").alias("_N"), F.count("*").alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
    )
    gg = attach_row(g, tot)
    sums = gg.groupBy("_N", "k").agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ss_within"),
    ).withColumns(
        {"df_between": (F.col("k") - 1).cast("long"), "df_within": (F.col("_N") - F.col("k")).cast("long")}
    ).withColumn(
        "f", F.try_divide(F.try_divide("ss_between", "df_between"), F.try_divide("ss_within", "df_within"))
    ).withColumn(
        "p_value", dist.f_p_value(F.col("f"), F.col("df_between").cast("double"), F.col("df_within").cast("double"))
    ).withColumn("mse", F.try_divide("ss_within", "df_within"))
    sums = sums.cache()
    anova_row = sums.select(
        F.lit("anova").alias("row_type"), F.lit(None).cast("int").alias("year_a"),
        F.lit(None).cast("int").alias("year_b"), "df_between", "df_within", "ss_between", "ss_within", "f",
        F.lit(None).cast("double").alias("diff"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), "p_value",
    )
    a = g.select(F.col(group).alias("a"), F.col("n").alias("na"), F.col("mean").alias("ma"))
    b = g.select(F.col(group).alias("b"), F.col("n").alias("nb"), F.col("mean").alias("mb"))
    # One row per pair of groups: the group table is small (one row per level).
    pairs = attach_row(a.join(b, F.col("a") < F.col("b")), sums.select("k", "df_within", "mse"))
    se = F.sqrt(F.col("mse") / 2 * (1 / F.col("na") + 1 / F.col("nb")))
    pairs = pairs.withColumn("diff", F.col("mb") - F.col("ma")).withColumn("_se", se).withColumn(
        "_q", dist.tukey_critical(F.lit(level), F.col("k").cast("double"), F.col("df_within").cast("double"))
    )
    pair_rows = pairs.select(
        F.lit("pair").alias("row_type"), F.col("a").cast("int").alias("year_a"), F.col("b").cast("int").alias("year_b"),
        F.lit(None).cast("long").alias("df_between"), F.lit(None).cast("long").alias("df_within"),
        F.lit(None).cast("double").alias("ss_between"), F.lit(None).cast("double").alias("ss_within"),
        F.lit(None).cast("double").alias("f"), "diff",
        (F.col("diff") - F.col("_q") * F.col("_se")).alias("lower"),
        (F.col("diff") + F.col("_q") * F.col("_se")).alias("upper"),
        dist.tukey_p_value(F.try_divide(F.abs("diff"), F.col("_se")), F.col("k").cast("double"),
                           F.col("df_within").cast("double")).alias("p_value"),
    )
    return anova_row.unionByName(pair_rows)


def kaplan_meier(df: DataFrame, time: str, event: str, group: str, z: float = 1.959964) -> DataFrame:
    """Kaplan-Meier survival with a log-scale Greenwood band per group.

    Rows are aggregated to (group, distinct time) first; running totals over
    those give the numbers at risk and the survival, whatever a group's size.
    """
    per_t = df.groupBy(group, F.col(time).alias("time")).agg(
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("long").alias("n_event"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(1)).cast("long").alias("n_censor"),
    )
    leaving = F.col("n_event") + F.col("n_censor")
    whole = per_t.groupBy(F.col(group).alias("_g")).agg(F.sum(leaving).alias("_all"))
    per_t = in_ranges(per_t.join(whole, F.col(group).eqNullSafe(F.col("_g"))).drop("_g"), ["time"], group)
    t = running_totals(per_t, {"_left": leaving}, ["time"], group)
    t = t.withColumn("n_risk", (F.col("_all") - F.col("_left") + leaving).cast("long"))
    staying = F.col("n_risk") - F.col("n_event")
    t = running_totals(t, {
        "_ended": F.when(staying <= 0, 1).otherwise(0),
        "_lnsum": F.when(staying > 0, F.ln(1 - F.col("n_event") / F.col("n_risk"))).otherwise(0.0),
        "_gw": F.when(staying > 0, F.col("n_event") / (F.col("n_risk") * staying)).otherwise(0.0),
    }, ["time"], group)
    surv = F.when(F.col("_ended") > 0, F.lit(0.0)).otherwise(F.exp("_lnsum"))
    t = t.withColumn("survival", surv)
    band = F.lit(z) * F.sqrt("_gw")
    pos = F.col("survival") > 0
    return t.select(
        F.col(group).alias("group"), "time", "n_risk", "n_event", "n_censor", "survival",
        F.when(pos, F.exp(F.ln("survival") - band)).alias("lower"),
        F.when(pos, F.least(F.lit(1.0), F.exp(F.ln("survival") + band))).alias("upper"),
    )


def loess_points(points: DataFrame, x: str, y: str, span: float = 0.75) -> DataFrame:
    """Local quadratic fit with tricube weights at each x of a small point table.

    ``points`` has one row per distinct x (e.g. per height), as many as the
    measurement has values, so all of them fit in one array that every point
    searches for its neighbours. Each fitted value solves its 3x3 weighted
    normal equations in columns (Cramer's rule).
    """
    curve = points.agg(F.collect_list(F.struct(F.col(x).cast("double").alias("x1"), F.col(y).alias("y1"))).alias("_curve"))
    away = lambda p: F.abs(p["x1"] - F.col("x0"))
    near = attach_row(points.select(F.col(x).alias("x0"), F.col(y).alias("y0")), curve)
    # The distance of the furthest neighbour; ties with it count too.
    near = near.withColumn("_dmax", F.get(F.array_sort(F.transform("_curve", away)), F.floor(F.lit(span) * F.size("_curve")).cast("int") - 1))
    near = near.select("x0", "y0", "_dmax", F.inline(F.filter("_curve", lambda p: away(p) <= F.col("_dmax")))).withColumn("d", F.abs(F.col("x1") - F.col("x0")))
    wgt = F.when(F.col("_dmax") > 0, F.pow(1 - F.pow(F.col("d") / F.col("_dmax"), 3), 3)).otherwise(1.0)
    u = F.col("x1") - F.col("x0")
    sums = near.withColumn("w", wgt).withColumn("u", u).groupBy("x0", "y0").agg(
        F.sum("w").alias("s0"), F.sum(F.col("w") * F.col("u")).alias("s1"),
        F.sum(F.col("w") * F.col("u") ** 2).alias("s2"), F.sum(F.col("w") * F.col("u") ** 3).alias("s3"),
        F.sum(F.col("w") * F.col("u") ** 4).alias("s4"),
        F.sum(F.col("w") * F.col("y1")).alias("t0"), F.sum(F.col("w") * F.col("u") * F.col("y1")).alias("t1"),
        F.sum(F.col("w") * F.col("u") ** 2 * F.col("y1")).alias("t2"),
    )
    # Centred at x0, the fitted value is the intercept b0 of [s0 s1 s2; s1 s2 s3; s2 s3 s4] b = t.
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return sums.select(F.col("x0").alias(x), F.col("y0").alias(y), F.try_divide(det0, det).alias("fitted"))
