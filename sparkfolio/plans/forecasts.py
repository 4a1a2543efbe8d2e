"""Temperature forecast accuracy: error summaries, outliers, trends and feature screens.

All jobs start from the same cleaned rows: one copy per ``row_num``, rows
with a null in any column dropped (as the study does), and
``error = forecast_temp - observed_temp``. Outliers are judged against global
Tukey fences on the error, found with the exact distributed quantiles and
attached to every row as a one-row broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.columns import map_categories, month_abbrev, safe_div, season
from sparkfolio.operators.quantiles import approx_quantiles, exact_quantiles
from sparkfolio.operators.ranking import top_rows
from sparkfolio.operators.summary import (
    attach_row, drop_repeats, flag_outliers, histogram_right_closed, iqr_fences, linear_fit, six_number_summary,
)
from sparkfolio.session import load, output_root
from sparkfolio.sources import schemas
from sparkfolio.sources.tables import write_table
from sparkfolio.functions import distributions as dist

# US census regions by state code, as the study groups them; every other state is South.
REGIONS = {
    "Northeast": ["ME", "MA", "NY", "NJ", "PA", "CT", "NH", "VT", "RI"],
    "Midwest": ["IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD"],
    "West": ["AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA"],
}

QUINTILE_MEASURES = ["elevation_change_four", "elevation_change_eight", "elevation", "distance_to_coast", "wind"]

NUMERIC_CANDIDATES = ["lon", "lat", "elevation", "distance_to_coast", "wind", "elevation_change_four"]
GROUP_CANDIDATES = ["city", "state", "region", "high_or_low", "forecast_hours_before", "forecast_outlook",
                    "month", "season"]


def region_of(state: str | Column = "state") -> Column:
    return map_categories(state, REGIONS, default="South")


def clean_forecasts(df: DataFrame) -> DataFrame:
    """One copy per row_num, complete rows only, plus error."""
    return (
        drop_repeats(df, ["row_num"])
        .dropna(how="any")
        .withColumn("error", F.col("forecast_temp") - F.col("observed_temp"))
    )


def forecasts(spark: SparkSession, base: str) -> DataFrame:
    return clean_forecasts(load(spark, base, "forecasts"))


def with_outliers(df: DataFrame) -> DataFrame:
    """Rows with the global fences and ``is_outlier`` attached."""
    return flag_outliers(df, "error", 1.5, "is_outlier")


FORECAST_COLUMNS = [
    "date", "city", "state", "region", "high_or_low", "forecast_hours_before", "observed_temp", "forecast_temp",
    "error", "observed_precip", "forecast_outlook", "koppen", "avg_annual_precip", "lon", "lat", "elevation",
    "distance_to_coast", "wind", "elevation_change_four", "elevation_change_eight", "row_num",
]


def forecast_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean forecasts, quarantine invalid codes, write the table partitioned by month of date.

    Both tables are replaced on every run. Returns the clean table read back.
    """
    raw = load(spark, base, "forecasts", schema=schemas.FORECASTS)
    kept = clean_forecasts(raw)
    reason = F.when(~F.col("high_or_low").isin("high", "low"), F.lit("high_or_low not high or low")).when(
        ~F.col("forecast_hours_before").isin(12, 24, 36, 48), F.lit("lead time not 12, 24, 36 or 48")
    )
    tagged = kept.withColumn("_reason", reason)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("row_num", F.col("_reason").alias("reason"))
    clean = tagged.where(F.col("_reason").isNull()).withColumn("region", region_of()).select(*FORECAST_COLUMNS)
    root = output_root(spark, out_dir)
    path = os.path.join(root, "forecasts_clean")
    by_month = clean.withColumn("date_month", F.date_format("date", "yyyy-MM"))
    write_table(by_month.hint("rebalance", "date_month"), path, partition_by=["date_month"])
    write_table(quarantine, os.path.join(root, "forecasts_quarantine"))
    return spark.read.parquet(path).select(*FORECAST_COLUMNS)


def forecast_error_by_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """n, mean error, MAE and RMSE per lead time and forecast type."""
    e = F.col("error")
    return forecasts(spark, base).groupBy("forecast_hours_before", "high_or_low").agg(
        F.count("*").alias("n"), F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def forecast_error_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Counts and densities of error in right-closed one-degree bins over (-15, 15]."""
    h = histogram_right_closed(forecasts(spark, base), "error", 1.0, -15.0, 15.0)
    return h.select(F.col("bin_upper").cast("int").alias("bin_upper"), "n", "density")


def forecast_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Tukey fences on error, outliers over and under, share and mean error of the rest."""
    fc = forecasts(spark, base)
    f = iqr_fences(fc, "error").first()
    lo, hi = F.lit(f["lower_fence"]), F.lit(f["upper_fence"])
    out = (F.col("error") < lo) | (F.col("error") > hi)
    counts = fc.agg(
        F.count("*").alias("n"),
        F.count_if(out & (F.col("error") >= 0)).alias("over"),
        F.count_if(out & (F.col("error") < 0)).alias("under"),
        F.avg(F.when(~out, F.col("error"))).alias("inlier_mean_error"),
        F.count_if(~out).alias("_inliers"),
    )
    return counts.select(
        *[F.lit(f[c]).cast("double").alias(c) for c in ("q1", "q3", "iqr", "lower_fence", "upper_fence")],
        "n", "over", "under", (F.col("_inliers") / F.col("n")).alias("inlier_share"), "inlier_mean_error",
    )


def forecast_error_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per dimension value: outliers, their over-forecast share, inliers and inlier MAE."""
    fc = with_outliers(forecasts(spark, base))
    dims = {
        "region": region_of(),
        "season": season("date"),
        "month": month_abbrev("date"),
        "high_or_low": F.col("high_or_low"),
        "forecast_hours_before": F.col("forecast_hours_before").cast("string"),
        "koppen": F.col("koppen"),
    }
    out = F.col("is_outlier")
    # Aggregate once over all dimensions together (a small cube), then unpivot and re-sum.
    cube = fc.groupBy(*[v.alias(k) for k, v in dims.items()]).agg(
        F.count_if(out).alias("o"), F.count_if(out & (F.col("error") >= 0)).alias("ov"),
        F.count_if(~out).alias("i"), F.sum(F.when(~out, F.abs("error"))).alias("ia"),
    )
    longer = cube.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).alias("value")) for k in dims])),
        "o", "ov", "i", "ia",
    )
    agg = longer.groupBy("dimension", "value").agg(
        F.sum("o").cast("long").alias("outliers"), F.sum("ov").alias("_ov"),
        F.sum("i").cast("long").alias("inliers"), F.sum("ia").alias("_ia"),
    )
    return agg.select(
        "dimension", "value", "outliers", safe_div("_ov", "outliers").alias("over_share"),
        "inliers", safe_div("_ia", "inliers").alias("inlier_mae"),
    )


def forecast_vs_observed_welch(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of mean forecast against mean observed temperature, and R² of forecasts."""
    fc = forecasts(spark, base)
    m = fc.agg(
        F.count("*").alias("n"), F.avg("forecast_temp").alias("mean_forecast"),
        F.avg("observed_temp").alias("mean_observed"), F.var_samp("forecast_temp").alias("vf"),
        F.var_samp("observed_temp").alias("vo"), F.sum(F.col("error") ** 2).alias("sse"),
        (F.var_pop("observed_temp") * F.count("*")).alias("sst"),
    )
    a, b = F.try_divide("vf", "n"), F.try_divide("vo", "n")
    t = F.try_divide(F.col("mean_forecast") - F.col("mean_observed"), F.sqrt(a + b))
    df_ = F.try_divide((a + b) ** 2, F.try_divide(a ** 2 + b ** 2, F.col("n") - 1))
    out = m.withColumn("t", t).withColumn("df", df_)
    return out.select(
        "n", "mean_forecast", "mean_observed", "t", "df",
        dist.t_p_value(F.col("t"), F.col("df")).alias("p_value"),
        (1 - F.try_divide("sse", "sst")).alias("r2"),
    )


def forecast_outlier_quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Outlier counts by direction per quintile bin (left-closed) of terrain and coast measures."""
    outl = with_outliers(forecasts(spark, base)).where(F.col("is_outlier"))
    longer = outl.select(
        F.when(F.col("error") >= 0, "over").otherwise("under").alias("direction"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
                           for m in QUINTILE_MEASURES])),
    )
    edges = exact_quantiles(longer, "x", [0.2, 0.4, 0.6, 0.8], by="measure").groupBy("measure").agg(
        F.array_sort(F.collect_list(F.struct("p", "value"))).alias("_e"), F.max("n").alias("_n")
    ).select("measure", F.transform("_e", lambda s: s["value"]).alias("edges"))
    mins = longer.groupBy("measure").agg(F.min("x").alias("_min"))
    # edges has one row per measure (five rows): broadcast it.
    tagged = longer.join(F.broadcast(edges), "measure").withColumn(
        "bin", (F.size(F.filter("edges", lambda e: e <= F.col("x"))) + 1).cast("int")
    )
    counts = tagged.groupBy("measure", "bin", "direction").agg(F.count("*").alias("n"), F.first("edges").alias("edges"))
    return counts.join(F.broadcast(mins), "measure").select(
        "measure", "bin", "direction",
        F.when(F.col("bin") == 1, F.col("_min")).otherwise(F.element_at("edges", F.col("bin") - 1)).alias("bin_low"),
        "n",
    )


def forecast_largest_errors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Rows whose |error| is at least the k-th largest (ties kept), with their rank."""
    fc = forecasts(spark, base).withColumn("_abs", F.abs("error"))
    top = top_rows(fc, "_abs", k)
    return top.select(
        "row_num", "date", "city", "state", "high_or_low", "forecast_hours_before", "observed_temp",
        "forecast_temp", "error", "rank",
    )


def forecast_feature_ranking(spark: SparkSession, base: str, keep: int = 7) -> DataFrame:
    """Score each candidate alone against |error| among inliers; keep the best seven.

    Numeric candidates: r² of a least-squares line. Grouping candidates: the
    between-group share of the total sum of squares. All candidates are scored
    from one pass of per-candidate sufficient statistics.
    """
    inl = with_outliers(forecasts(spark, base)).where(~F.col("is_outlier")).withColumns(
        {"y": F.abs("error"), "region": region_of(), "month": month_abbrev("date"), "season": season("date")}
    ).cache()
    numeric = inl.agg(*[F.when(F.regr_sxx("y", c) > 0, F.regr_r2("y", c)).alias(c) for c in NUMERIC_CANDIDATES])
    num_long = numeric.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in NUMERIC_CANDIDATES]))
    )
    tot = inl.agg(F.avg("y").alias("mu"), (F.var_pop("y") * F.count("*")).alias("sst"))
    groups = inl.select(
        "y", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"))
                                for c in GROUP_CANDIDATES]))
    ).groupBy("feature", "level").agg(F.count("*").alias("n"), F.avg("y").alias("m"))
    grp_long = attach_row(groups, tot).groupBy("feature").agg(
        F.try_divide(F.sum(F.col("n") * (F.col("m") - F.col("mu")) ** 2), F.first("sst")).alias("score")
    )
    scores = num_long.unionByName(grp_long)
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "selected", F.col("rank") <= keep
    )


def forecast_error_by_month(spark: SparkSession, base: str) -> DataFrame:
    """MAE of inlier forecasts per calendar month and per season."""
    inl = with_outliers(forecasts(spark, base)).where(~F.col("is_outlier"))
    per = inl.groupBy(month_abbrev("date").alias("m"), season("date").alias("s")).agg(
        F.count("*").alias("n"), F.sum(F.abs("error")).alias("a")
    )
    longer = per.select(
        F.inline(F.array(F.struct(F.lit("month").alias("grain"), F.col("m").alias("value")),
                         F.struct(F.lit("season").alias("grain"), F.col("s").alias("value")))),
        "n", "a",
    )
    return longer.groupBy("grain", "value").agg(F.sum("n").cast("long").alias("n"), F.sum("a").alias("_a")).select(
        "grain", "value", "n", (F.col("_a") / F.col("n")).alias("mae")
    )


def forecast_error_six_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Six-number summary of error per region, ordered by median."""
    fc = forecasts(spark, base).withColumn("region", region_of())
    return six_number_summary(fc, "error", "region")


def forecast_error_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketch percentiles of error per city (rank error within 1% of n); exact n."""
    fc = forecasts(spark, base)
    q = approx_quantiles(fc, "error", [0.05, 0.25, 0.5, 0.75, 0.95], by=["city", "state"], accuracy=accuracy)
    return q.select("city", "state", "p", "value", "n")


def forecast_daily_change(spark: SparkSession, base: str) -> DataFrame:
    """Change and ratio of observed temperature against the previous date of the same series."""
    fc = forecasts(spark, base)
    w = Window.partitionBy("city", "state", "high_or_low", "forecast_hours_before").orderBy("date")
    prev_t = F.lag("observed_temp").over(w)
    return fc.select(
        "city", "state", "high_or_low", "forecast_hours_before", "date", "observed_temp",
        F.lag("date").over(w).alias("prev_date"), prev_t.alias("_prev"),
    ).select(
        "city", "state", "high_or_low", "forecast_hours_before", "date", "observed_temp", "prev_date",
        (F.col("observed_temp") - F.col("_prev")).alias("change"),
        safe_div("observed_temp", "_prev").alias("ratio"),
    )


def forecast_lead_time_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of |error| on lead time per region and forecast type."""
    fc = forecasts(spark, base).withColumn("region", region_of()).withColumn("y", F.abs("error"))
    x = F.col("forecast_hours_before").cast("double")
    return fc.groupBy("region", "high_or_low").agg(F.count("*").alias("n"), *linear_fit("y", x)).select(
        "region", "high_or_low", "n", "slope",
        F.when(F.col("slope").isNotNull(), F.col("intercept")).alias("intercept"), "r2",
    )


_BASE_SQL = """
WITH d AS (SELECT DISTINCT ON (row_num) * FROM forecasts),
f AS (SELECT *, forecast_temp - observed_temp AS error FROM d
      WHERE COLUMNS(*) IS NOT NULL),
"""

_REGION_SQL = """CASE WHEN state IN ('ME','MA','NY','NJ','PA','CT','NH','VT','RI') THEN 'Northeast'
  WHEN state IN ('IL','IN','MI','OH','WI','IA','KS','MN','MO','NE','ND','SD') THEN 'Midwest'
  WHEN state IN ('AZ','CO','ID','MT','NV','NM','UT','WY','AK','CA','HI','OR','WA') THEN 'West' ELSE 'South' END"""

_FENCES_SQL = """
q AS (SELECT quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.75) AS q3 FROM f),
o AS (SELECT f.*, (error < q1 - 1.5 * (q3 - q1) OR error > q3 + 1.5 * (q3 - q1)) AS is_outlier FROM f, q),
"""

ERROR_BY_LEAD_TIME_SQL = _BASE_SQL + """
x AS (SELECT 1)
SELECT forecast_hours_before, high_or_low, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM f GROUP BY 1, 2
"""

ERROR_HISTOGRAM_SQL = _BASE_SQL + """
b AS (SELECT CAST(ceil(error) AS INTEGER) AS bin_upper FROM f WHERE error > -15 AND error <= 15)
SELECT bin_upper, count(*) AS n, count(*) / sum(count(*)) OVER () AS density FROM b GROUP BY 1
"""

IQR_OUTLIERS_SQL = _BASE_SQL + _FENCES_SQL + """
x AS (SELECT 1)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM o) AS n,
       (SELECT count(*) FROM o WHERE is_outlier AND error >= 0) AS over,
       (SELECT count(*) FROM o WHERE is_outlier AND error < 0) AS under,
       (SELECT count(*) FROM o WHERE NOT is_outlier) / (SELECT count(*) FROM o) AS inlier_share,
       (SELECT avg(error) FROM o WHERE NOT is_outlier) AS inlier_mean_error
FROM q
"""

ERROR_SIX_NUMBERS_SQL = _BASE_SQL + f"""
r AS (SELECT {_REGION_SQL} AS region, error FROM f),
s AS (SELECT region, count(*) AS n, min(error) AS min, quantile_cont(error, 0.25) AS q1,
             quantile_cont(error, 0.5) AS median, avg(error) AS mean, quantile_cont(error, 0.75) AS q3,
             max(error) AS max FROM r GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY median, region) AS INTEGER) AS "order" FROM s
"""

LARGEST_ERRORS_SQL = _BASE_SQL + """
r AS (SELECT row_num, date, city, state, high_or_low, forecast_hours_before, observed_temp, forecast_temp, error,
             CAST(rank() OVER (ORDER BY abs(error) DESC) AS INTEGER) AS rank FROM f)
SELECT * FROM r WHERE rank <= 10
"""

ERROR_BY_MONTH_SQL = _BASE_SQL + _FENCES_SQL + """
i AS (SELECT * FROM o WHERE NOT is_outlier),
l AS (SELECT 'month' AS grain, strftime(date, '%b') AS value, error FROM i
      UNION ALL
      SELECT 'season', CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
                            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END, error FROM i)
SELECT grain, value, count(*) AS n, avg(abs(error)) AS mae FROM l GROUP BY 1, 2
"""

LEAD_TIME_TREND_SQL = _BASE_SQL + f"""
r AS (SELECT {_REGION_SQL} AS region, high_or_low, CAST(forecast_hours_before AS DOUBLE) AS x, abs(error) AS y FROM f)
SELECT region, high_or_low, count(*) AS n,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_r2(y, x) END AS r2
FROM r GROUP BY 1, 2
"""

DAILY_CHANGE_SQL = _BASE_SQL + """
x AS (SELECT 1)
SELECT city, state, high_or_low, forecast_hours_before, date, observed_temp,
  lag(date) OVER w AS prev_date,
  observed_temp - lag(observed_temp) OVER w AS change,
  CASE WHEN lag(observed_temp) OVER w <> 0 THEN observed_temp / lag(observed_temp) OVER w END AS ratio
FROM f WINDOW w AS (PARTITION BY city, state, high_or_low, forecast_hours_before ORDER BY date)
"""

ERROR_PROFILE_SQL = _BASE_SQL + _FENCES_SQL + f"""
t AS (SELECT {_REGION_SQL} AS region,
        CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
        strftime(date, '%b') AS month, high_or_low, CAST(forecast_hours_before AS VARCHAR) AS fhb, koppen,
        is_outlier, error FROM o),
l AS (SELECT 'region' AS dimension, region AS value, is_outlier, error FROM t
      UNION ALL SELECT 'season', season, is_outlier, error FROM t
      UNION ALL SELECT 'month', month, is_outlier, error FROM t
      UNION ALL SELECT 'high_or_low', high_or_low, is_outlier, error FROM t
      UNION ALL SELECT 'forecast_hours_before', fhb, is_outlier, error FROM t
      UNION ALL SELECT 'koppen', koppen, is_outlier, error FROM t)
SELECT dimension, value, count(*) FILTER (WHERE is_outlier) AS outliers,
  CASE WHEN count(*) FILTER (WHERE is_outlier) > 0 THEN
    (count(*) FILTER (WHERE is_outlier AND error >= 0)) / (count(*) FILTER (WHERE is_outlier)) END AS over_share,
  count(*) FILTER (WHERE NOT is_outlier) AS inliers,
  avg(abs(error)) FILTER (WHERE NOT is_outlier) AS inlier_mae
FROM l GROUP BY 1, 2
"""
