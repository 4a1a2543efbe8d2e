"""EV adoption and electricity production: the country-year panel and its analyses.

The panel pivots two long tables (EV indicators; monthly electricity by
product) to one row per country and year. Aggregate rows (World, Europe,
EU27, Rest of the world) are dropped. Country names of the electricity table
are matched after trimming, dropping a trailing ``(the)`` and ignoring case.
Series repairs (interpolation, trend fill, backcast) run per series with
windows, so each task holds one country's handful of years.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import distributions as dist
from sparkfolio.functions.columns import round_half_even
from sparkfolio.operators.quantiles import quantile_columns
from sparkfolio.operators.summary import attach_row, pearson
from sparkfolio.session import load, output_root
from sparkfolio.sources.tables import new_run, publish_run, run_folder, write_table

AGGREGATES = ["World", "Europe", "EU27", "Rest of the world"]

# Panel columns from (parameter, powertrain) of the EV indicators.
EV_COLUMNS = {
    "Total_Sales": ("EV sales share", "EV"),
    "Total_Stocks": ("EV stock share", "EV"),
    "BEV_Sales": ("EV sales", "BEV"),
    "PHEV_Sales": ("EV sales", "PHEV"),
    "BEV_Stock": ("EV stock", "BEV"),
    "PHEV_Stock": ("EV stock", "PHEV"),
    "charging_fast": ("EV charging points", "Publicly available fast"),
    "charging_slow": ("EV charging points", "Publicly available slow"),
}

# Panel columns from the electricity products (balance Net Electricity Production).
ENERGY_COLUMNS = {
    "electricity": "Electricity",
    "renewables": "Renewables",
    "non_renewables": "Non-renewables",
    "hydro": "Hydro",
    "wind": "Wind",
    "solar": "Solar",
    "natural_gas": "Natural gas",
}

PANEL_COLUMNS = ["country", "year", *EV_COLUMNS, *ENERGY_COLUMNS, "ratio_renew_nonrenew"]

FILL_YEARS = (2015, 2023)


def country_key(c: str | Column = "country") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(col), r"\s*\(the\)$", ""))


def indicators(spark: SparkSession, base: str) -> DataFrame:
    """EV indicator rows without aggregate regions."""
    return load(spark, base, "ev_indicators").where(~F.col("country").isin(AGGREGATES))


def build_panel(ev: DataFrame, energy: DataFrame) -> DataFrame:
    """Pivot both long tables to (country, year) and inner-join them on the harmonised name."""
    ev = ev.where(~F.col("country").isin(AGGREGATES))
    ev_wide = ev.groupBy("country", "year").agg(
        *[F.max(F.when((F.col("parameter") == p) & (F.col("powertrain") == t), F.col("value"))).alias(name)
          for name, (p, t) in EV_COLUMNS.items()]
    ).withColumn("_key", country_key())
    en = energy.where(F.col("balance") == "Net Electricity Production").where(~F.col("country").isin(AGGREGATES))
    en_wide = en.groupBy(country_key().alias("_key"), F.col("year").alias("_year")).agg(
        *[F.sum(F.when(F.col("product") == prod, F.col("value"))).alias(name) for name, prod in ENERGY_COLUMNS.items()]
    )
    joined = ev_wide.join(en_wide, (ev_wide["_key"] == en_wide["_key"]) & (ev_wide["year"] == en_wide["_year"]))
    ratio = F.try_divide(F.col("renewables"), F.when(F.col("non_renewables") != 0, F.col("non_renewables")))
    return joined.withColumn("ratio_renew_nonrenew", ratio).select(*PANEL_COLUMNS)


def panel(spark: SparkSession, base: str) -> DataFrame:
    return build_panel(load(spark, base, "ev_indicators"), load(spark, base, "energy_balance"))


def ev_panel_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the country-year panel (replaced on every run); return it read back."""
    path = os.path.join(output_root(spark, out_dir), "ev_panel")
    write_table(panel(spark, base), path)
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def ev_aggregate_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """World's reported value beside the floor of its member countries' sum, per year and indicator."""
    ev = load(spark, base, "ev_indicators").where(F.col("unit") != "percent")
    keys = ["year", "parameter", "powertrain", "unit"]
    member = ~F.col("country").isin(AGGREGATES)
    agg = ev.groupBy(*keys).agg(
        F.max(F.when(F.col("country") == "World", F.col("value"))).alias("reported"),
        F.count(F.when(F.col("country") == "World", 1)).alias("_world"),
        F.sum(F.when(member, F.col("value"))).alias("_sum"),
        F.count_distinct(F.when(member, F.col("country"))).alias("countries"),
    ).where(F.col("_world") > 0)
    members = F.coalesce(F.floor("_sum").cast("double"), F.lit(0.0))
    return agg.select(*keys, "reported", members.alias("members"), "countries",
                      (F.col("reported") - members).alias("difference"))


def _charging_series(spark: SparkSession, base: str) -> DataFrame:
    """(country, powertrain, year, value) of charging points, one value per series-year."""
    ch = indicators(spark, base).where(F.col("parameter") == "EV charging points")
    return ch.groupBy("country", "powertrain", "year").agg(F.max("value").alias("observed"))


def _year_grid(series: DataFrame) -> DataFrame:
    lo, hi = FILL_YEARS
    return series.select("country", "powertrain", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))


def ev_charging_interpolate(spark: SparkSession, base: str) -> DataFrame:
    """Log-linear interpolation of charging-point gaps, holding the nearest value past either end."""
    obs = _charging_series(spark, base)
    keep = obs.where(F.col("observed") > 0).select("country", "powertrain").distinct()
    # Years outside the range are no result, but values there still count as neighbours.
    grid = _year_grid(keep).join(obs.where(F.col("observed") > 0), ["country", "powertrain", "year"], "full").drop("observed").join(
        obs, ["country", "powertrain", "year"], "left")
    anchor = F.when(F.col("observed") > 0, F.struct(F.col("year").alias("x"), F.ln("observed").alias("ly"),
                                                     F.col("observed").alias("y")))
    by = ["country", "powertrain"]
    back = Window.partitionBy(*by).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(*by).orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = grid.withColumn("_a", anchor).withColumns(
        {"_prev": F.last("_a", ignorenulls=True).over(back), "_next": F.last("_a", ignorenulls=True).over(fwd)}
    )
    p, n = F.col("_prev"), F.col("_next")
    interp = round_half_even(F.exp(p["ly"] + (F.col("year") - p["x"]) * (n["ly"] - p["ly"]) / (n["x"] - p["x"])))
    filled = (
        F.when(p.isNull(), n["y"])
        .when(n.isNull(), p["y"])
        .when(n["x"] == p["x"], p["y"])
        .otherwise(interp)
    )
    return g.select(
        "country", "powertrain", "year", "observed",
        F.coalesce(F.col("observed"), filled).alias("value"), F.col("observed").isNull().alias("filled"),
    ).where(F.col("year").between(*FILL_YEARS))


def ev_charging_extrapolate(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing charging-point years from a per-series least-squares trend of ln(value) on year."""
    obs = _charging_series(spark, base)
    pos = obs.where(F.col("observed") > 0)
    fit = pos.groupBy("country", "powertrain").agg(
        F.regr_slope(F.ln("observed"), F.col("year").cast("double")).alias("slope"),
        F.regr_intercept(F.ln("observed"), F.col("year").cast("double")).alias("_a"),
        F.count_distinct("year").alias("_years"),
    ).where(F.col("_years") >= 2)
    grid = _year_grid(fit).join(obs, ["country", "powertrain", "year"], "left").join(
        fit, ["country", "powertrain"]
    )
    trend = round_half_even(F.exp(F.col("_a") + F.col("slope") * F.col("year")))
    return grid.select(
        "country", "powertrain", "year", "observed", F.coalesce(F.col("observed"), trend).alias("value"),
        F.col("observed").isNull().alias("filled"), "slope",
    )


def ev_stock_backcast(spark: SparkSession, base: str) -> DataFrame:
    """Fill leading gaps of BEV stock backwards at the growth rate of BEV sales."""
    ev = indicators(spark, base).where(F.col("powertrain") == "BEV")
    per = ev.groupBy("country", "year").agg(
        F.max(F.when(F.col("parameter") == "EV stock", F.col("value"))).alias("y_observed"),
        F.max(F.when(F.col("parameter") == "EV sales", F.col("value"))).alias("guide"),
    ).where(F.col("y_observed").isNotNull() | F.col("guide").isNotNull())
    w = Window.partitionBy("country")
    first_y = F.min_by(F.struct("y_observed", "guide"), F.when(F.col("y_observed").isNotNull(), F.col("year"))).over(w)
    k = F.min(F.when(F.col("y_observed").isNotNull(), F.col("year"))).over(w)
    t = per.withColumns({"_k": k, "_first": first_y})
    back = F.when(
        (F.col("year") < F.col("_k")) & F.col("guide").isNotNull() & F.col("_first.guide").isNotNull()
        & (F.col("_first.guide") != 0),
        F.col("_first.y_observed") * F.col("guide") / F.col("_first.guide"),
    )
    value = F.coalesce(F.col("y_observed"), back)
    return t.select(
        "country", "year", "y_observed", value.alias("value"),
        (F.col("y_observed").isNull() & value.isNotNull()).alias("filled"),
    )


def ev_yearly_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r per year of the renewable ratio with total, BEV and PHEV sales."""
    p = panel(spark, base)
    r = "ratio_renew_nonrenew"
    return p.groupBy("year").agg(
        pearson("Total_Sales", r).alias("corr_all_ratio"), pearson("BEV_Sales", r).alias("corr_bev_ratio"),
        pearson("PHEV_Sales", r).alias("corr_phev_ratio"), F.regr_count("Total_Sales", r).alias("n_all"),
    )


def ev_sales_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change and growth factor of the EV sales share per country."""
    s = indicators(spark, base).where(
        (F.col("parameter") == "EV sales share") & (F.col("powertrain") == "EV")
    ).groupBy("country", "year").agg(F.max("value").alias("share"))
    w = Window.partitionBy("country").orderBy("year")
    prev = F.lag("share").over(w)
    return s.select(
        "country", "year", "share", F.lag("year").over(w).alias("prev_year"),
        (F.col("share") - prev).alias("change"), F.try_divide(F.col("share"), F.when(prev != 0, prev)).alias("growth"),
    )


def ev_adoption_split_welch(spark: SparkSession, base: str) -> DataFrame:
    """Split at the 75th percentile of EV sales share; Welch test of the renewable ratio between halves."""
    p = panel(spark, base).cache()
    thr = quantile_columns(p, "Total_Sales", {"threshold": 0.75}).select("threshold")
    t = attach_row(p.where(F.col("Total_Sales").isNotNull()), thr)
    hi = F.col("Total_Sales") > F.col("threshold")
    r = F.col("ratio_renew_nonrenew")
    m = t.groupBy().agg(
        F.first("threshold").alias("threshold"),
        F.count(F.when(hi, r)).alias("n_high"), F.count(F.when(~hi, r)).alias("n_low"),
        F.avg(F.when(hi, r)).alias("mean_high"), F.avg(F.when(~hi, r)).alias("mean_low"),
        F.var_samp(F.when(hi, r)).alias("_vh"), F.var_samp(F.when(~hi, r)).alias("_vl"),
    )
    a, b = F.try_divide("_vh", "n_high"), F.try_divide("_vl", "n_low")
    out = m.withColumns(
        {"t": F.try_divide(F.col("mean_high") - F.col("mean_low"), F.sqrt(a + b)),
         "df": F.try_divide((a + b) ** 2, F.try_divide(a ** 2, F.col("n_high") - 1) + F.try_divide(b ** 2, F.col("n_low") - 1))}
    )
    return out.select(
        "threshold", "n_high", "n_low", "mean_high", "mean_low", "t", "df",
        dist.t_p_value(F.col("t"), F.col("df")).alias("p_value"),
    )


def adoption_design(p: DataFrame) -> DataFrame:
    """Rows and columns of the adoption regression: ln share on mix, ln output, charging and year."""
    rows = p.where(
        (F.col("Total_Sales") > 0) & F.col("ratio_renew_nonrenew").isNotNull() & (F.col("electricity") > 0)
        & F.col("charging_slow").isNotNull()
    )
    return rows.select(
        "country", "year",
        F.ln("Total_Sales").alias("y"),
        F.col("ratio_renew_nonrenew").alias("ratio_renew_nonrenew"),
        F.ln("electricity").alias("ln_electricity"),
        F.log1p("charging_slow").alias("ln1p_charging_slow"),
        F.col("year").cast("double").alias("year_num"),
    )


ADOPTION_TERMS = ["ratio_renew_nonrenew", "ln_electricity", "ln1p_charging_slow", "year_num"]


def ev_adoption_ols(spark: SparkSession, base: str) -> DataFrame:
    """OLS of ln(EV sales share) with a coefficient table (estimate, se, t, p), r² and n."""
    from sparkfolio.operators.models import ols_table

    d = adoption_design(panel(spark, base))
    table = ols_table(d, "y", ADOPTION_TERMS)
    names = {"ratio_renew_nonrenew": "ratio_renew_nonrenew", "ln_electricity": "ln(electricity)",
             "ln1p_charging_slow": "ln(1 + charging_slow)", "year_num": "year", "(Intercept)": "(Intercept)"}
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return table.withColumn("term", F.coalesce(mapping[F.col("term")], F.col("term")))


def ev_country_clusters(spark: SparkSession, base: str, k: int = 3, restarts: int = 5, seed: int = 11, out_dir: str | None = None) -> DataFrame:
    """Three-cluster k-means of standardised country-years; best of several restarts by cost.

    A long table of the centroids, and each country's first year in each of its clusters, are written beside.
    """
    from sparkfolio.operators.models import best_kmeans, standardize

    p = panel(spark, base).where(
        F.col("Total_Sales").isNotNull() & F.col("ratio_renew_nonrenew").isNotNull()
        & F.col("electricity").isNotNull() & F.col("charging_slow").isNotNull()
    )
    feats = {"z_total_sales": "Total_Sales", "z_ratio": "ratio_renew_nonrenew", "z_electricity": "electricity",
             "z_charging": "charging_slow"}
    z = standardize(p, feats)
    assigned = best_kmeans(z, list(feats), k=k, restarts=restarts, seed=seed)
    run = new_run(run_folder(spark, base, "ev_indicators", "ev_clusters", out_dir))
    write_table(assigned.select("country", "year", F.col("prediction").cast("int").alias("cluster"), *feats), f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    centroids = rows.groupBy("cluster").agg(*(F.avg(f).alias(f) for f in feats))
    write_table(centroids.unpivot("cluster", list(feats), "feature", "value"), f"{run}/centroids")
    write_table(rows.groupBy("country", "cluster").agg(F.min("year").alias("first_year")), f"{run}/first_years")
    publish_run(spark, run)
    return rows


def energy_fill_by_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly production per product; gaps are filled with the product's usual share of the country's total."""
    made = load(spark, base, "energy_balance").where("balance = 'Net Electricity Production' and value is not null")
    months = ["country", "year", "month"]
    cells = made.groupBy(*months, "product").agg(F.max("value").alias("reported"))
    totals = cells.where("product = 'Electricity'").select(*months, F.col("reported").alias("total"))
    parts = cells.where("product <> 'Electricity'")
    rates = parts.join(totals, months).groupBy("country", "product").agg(F.try_divide(F.sum("reported"), F.sum("total")).alias("rate"))
    usual = rates.where("rate is not null").join(totals, "country")  # a country's few products times its months
    return parts.join(usual, [*months, "product"], "full").select(
        "country", "product", "year", "month", F.coalesce("reported", F.col("rate") * F.col("total")).alias("value"),
        F.col("reported").isNull().alias("filled"),
    )


COMPLETE_COLUMNS = ["country", "region", "year", "Total_Sales", "Total_Stocks", "electricity", "renewables", "percent_renewable_electricity",
                    "ratio_renew_nonrenew", "nuclear", "charging", "annual_tavg"]


def fill_by_trend(p: DataFrame, column: str) -> DataFrame:
    """Fill gaps of a country's series from the least-squares line of its logarithm on the year."""
    positive = F.when(F.col(column) > 0, F.ln(column))
    line = p.groupBy("country").agg(
        F.regr_slope(positive, F.col("year").cast("double")).alias("_b"), F.regr_intercept(positive, F.col("year").cast("double")).alias("_a"),
        F.count_distinct(F.when(positive.isNotNull(), F.col("year"))).alias("_years"),
    ).where("_years >= 2")
    trend = round_half_even(F.exp(F.col("_a") + F.col("_b") * F.col("year")), 3)
    return p.join(line, "country", "left").withColumn(column, F.coalesce(column, trend)).drop("_a", "_b", "_years")


def complete_panel(spark: SparkSession, base: str) -> DataFrame:
    """The country-year panel without gaps in EV shares, plus charging, nuclear output, temperature and region."""
    p = fill_by_trend(fill_by_trend(panel(spark, base), "Total_Sales"), "Total_Stocks").withColumn("_key", country_key())
    charging = ev_charging_interpolate(spark, base).groupBy("country", "year").agg(
        *(F.max(F.when(F.col("powertrain") == f"Publicly available {s}", F.col("value"))).alias(s) for s in ("fast", "slow"))
    ).select("country", "year", (F.col("fast") + F.col("slow")).alias("charging"))
    nuclear = load(spark, base, "nuclear_production").where("product = 'Nuclear'").groupBy(country_key().alias("_key"), "year").agg(F.sum("value").alias("nuclear"))
    warmth = load(spark, base, "country_temperatures").groupBy(country_key("Country").alias("_key"), F.col("Year").alias("year")).agg(F.max("Annual_Mean").alias("annual_tavg"))
    regions = load(spark, base, "country_regions").groupBy("country").agg(F.max("region").alias("region"))
    return (
        p.join(charging, ["country", "year"], "left").join(nuclear, ["_key", "year"], "left").join(warmth, ["_key", "year"], "left").join(regions, "country", "left")
        .withColumn("nuclear", F.coalesce("nuclear", F.lit(0.0)))
        .withColumn("percent_renewable_electricity", F.try_divide("renewables", "electricity"))
        .select(*COMPLETE_COLUMNS)
    )


def ev_complete_panel(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the gap-filled panel behind the EV models (replaced on every run); return it read back."""
    path = os.path.join(output_root(spark, out_dir), "ev_complete_panel")
    write_table(complete_panel(spark, base), path)
    return spark.read.parquet(path)


PANEL_SQL = """
WITH e AS (SELECT * FROM ev_indicators WHERE country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world')),
w AS (SELECT country, year,
  max(value) FILTER (WHERE parameter = 'EV sales share' AND powertrain = 'EV') AS Total_Sales,
  max(value) FILTER (WHERE parameter = 'EV stock share' AND powertrain = 'EV') AS Total_Stocks,
  max(value) FILTER (WHERE parameter = 'EV sales' AND powertrain = 'BEV') AS BEV_Sales,
  max(value) FILTER (WHERE parameter = 'EV sales' AND powertrain = 'PHEV') AS PHEV_Sales,
  max(value) FILTER (WHERE parameter = 'EV stock' AND powertrain = 'BEV') AS BEV_Stock,
  max(value) FILTER (WHERE parameter = 'EV stock' AND powertrain = 'PHEV') AS PHEV_Stock,
  max(value) FILTER (WHERE parameter = 'EV charging points' AND powertrain = 'Publicly available fast') AS charging_fast,
  max(value) FILTER (WHERE parameter = 'EV charging points' AND powertrain = 'Publicly available slow') AS charging_slow,
  lower(regexp_replace(trim(country), '\\s*\\(the\\)$', '')) AS k
  FROM e GROUP BY country, year),
g AS (SELECT lower(regexp_replace(trim(country), '\\s*\\(the\\)$', '')) AS k, year,
  sum(value) FILTER (WHERE product = 'Electricity') AS electricity,
  sum(value) FILTER (WHERE product = 'Renewables') AS renewables,
  sum(value) FILTER (WHERE product = 'Non-renewables') AS non_renewables,
  sum(value) FILTER (WHERE product = 'Hydro') AS hydro,
  sum(value) FILTER (WHERE product = 'Wind') AS wind,
  sum(value) FILTER (WHERE product = 'Solar') AS solar,
  sum(value) FILTER (WHERE product = 'Natural gas') AS natural_gas
  FROM energy_balance WHERE balance = 'Net Electricity Production'
    AND country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world') GROUP BY 1, 2),
p AS (SELECT w.country, w.year, Total_Sales, Total_Stocks, BEV_Sales, PHEV_Sales, BEV_Stock, PHEV_Stock,
  charging_fast, charging_slow, electricity, renewables, non_renewables, hydro, wind, solar, natural_gas,
  CASE WHEN non_renewables <> 0 THEN renewables / non_renewables END AS ratio_renew_nonrenew
  FROM w JOIN g ON w.k = g.k AND w.year = g.year)
"""

PANEL_BUILD_SQL = PANEL_SQL + "SELECT * FROM p"

YEARLY_CORRELATION_SQL = PANEL_SQL + """
SELECT year,
  CASE WHEN regr_count(Total_Sales, ratio_renew_nonrenew) >= 2 AND regr_sxx(Total_Sales, ratio_renew_nonrenew) > 0
       AND regr_syy(Total_Sales, ratio_renew_nonrenew) > 0 THEN corr(Total_Sales, ratio_renew_nonrenew) END AS corr_all_ratio,
  CASE WHEN regr_count(BEV_Sales, ratio_renew_nonrenew) >= 2 AND regr_sxx(BEV_Sales, ratio_renew_nonrenew) > 0
       AND regr_syy(BEV_Sales, ratio_renew_nonrenew) > 0 THEN corr(BEV_Sales, ratio_renew_nonrenew) END AS corr_bev_ratio,
  CASE WHEN regr_count(PHEV_Sales, ratio_renew_nonrenew) >= 2 AND regr_sxx(PHEV_Sales, ratio_renew_nonrenew) > 0
       AND regr_syy(PHEV_Sales, ratio_renew_nonrenew) > 0 THEN corr(PHEV_Sales, ratio_renew_nonrenew) END AS corr_phev_ratio,
  regr_count(Total_Sales, ratio_renew_nonrenew) AS n_all
FROM p GROUP BY year
"""

AGGREGATE_RECONCILE_SQL = """
WITH e AS (SELECT * FROM ev_indicators WHERE unit <> 'percent')
SELECT year, parameter, powertrain, unit,
  max(value) FILTER (WHERE country = 'World') AS reported,
  coalesce(floor(sum(value) FILTER (WHERE country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world'))), 0.0)::DOUBLE AS members,
  count(DISTINCT country) FILTER (WHERE country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world')) AS countries,
  max(value) FILTER (WHERE country = 'World')
    - coalesce(floor(sum(value) FILTER (WHERE country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world'))), 0.0) AS difference
FROM e GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE country = 'World') > 0
"""

SALES_GROWTH_SQL = """
WITH s AS (SELECT country, year, max(value) AS share FROM ev_indicators
           WHERE parameter = 'EV sales share' AND powertrain = 'EV'
             AND country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world') GROUP BY 1, 2)
SELECT country, year, share, lag(year) OVER w AS prev_year, share - lag(share) OVER w AS change,
       CASE WHEN lag(share) OVER w <> 0 THEN share / lag(share) OVER w END AS growth
FROM s WINDOW w AS (PARTITION BY country ORDER BY year)
"""

STOCK_BACKCAST_SQL = """
WITH e AS (SELECT * FROM ev_indicators WHERE country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world')
           AND powertrain = 'BEV'),
p AS (SELECT country, year, max(value) FILTER (WHERE parameter = 'EV stock') AS y_observed,
             max(value) FILTER (WHERE parameter = 'EV sales') AS guide FROM e GROUP BY 1, 2),
q AS (SELECT * FROM p WHERE y_observed IS NOT NULL OR guide IS NOT NULL),
k AS (SELECT country, min(year) AS k FROM q WHERE y_observed IS NOT NULL GROUP BY 1),
f AS (SELECT q.country, k.k, q.y_observed AS yk, q.guide AS gk FROM q JOIN k ON q.country = k.country AND q.year = k.k),
r AS (SELECT q.country, q.year, q.y_observed,
        coalesce(q.y_observed, CASE WHEN q.year < f.k AND q.guide IS NOT NULL AND f.gk IS NOT NULL AND f.gk <> 0
                                    THEN f.yk * q.guide / f.gk END) AS value
      FROM q LEFT JOIN f ON q.country = f.country)
SELECT country, year, y_observed, value, (y_observed IS NULL AND value IS NOT NULL) AS filled FROM r
"""

CHARGING_INTERPOLATE_SQL = """
WITH c AS (SELECT country, powertrain, year, max(value) AS observed FROM ev_indicators
           WHERE parameter = 'EV charging points' AND country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world')
           GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT country, powertrain FROM c WHERE observed > 0),
g AS (SELECT s.country, s.powertrain, y.year FROM s, range(2015, 2024) y(year)),
j AS (SELECT g.*, c.observed FROM g LEFT JOIN c USING (country, powertrain, year)),
a AS (SELECT j.*,
   (SELECT max(year) FROM c c2 WHERE c2.country = j.country AND c2.powertrain = j.powertrain AND c2.observed > 0 AND c2.year <= j.year) AS x0,
   (SELECT min(year) FROM c c2 WHERE c2.country = j.country AND c2.powertrain = j.powertrain AND c2.observed > 0 AND c2.year >= j.year) AS x1
   FROM j),
b AS (SELECT a.*, c0.observed AS y0, c1.observed AS y1 FROM a
      LEFT JOIN c c0 ON c0.country = a.country AND c0.powertrain = a.powertrain AND c0.year = a.x0
      LEFT JOIN c c1 ON c1.country = a.country AND c1.powertrain = a.powertrain AND c1.year = a.x1)
SELECT country, powertrain, year, observed,
  coalesce(observed, CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL THEN y0 WHEN x0 = x1 THEN y0
    ELSE round_even(exp(ln(y0) + (year - x0) * (ln(y1) - ln(y0)) / (x1 - x0)), 0) END) AS value,
  observed IS NULL AS filled
FROM b
"""

CHARGING_EXTRAPOLATE_SQL = """
WITH c AS (SELECT country, powertrain, year, max(value) AS observed FROM ev_indicators
           WHERE parameter = 'EV charging points' AND country NOT IN ('World', 'Europe', 'EU27', 'Rest of the world')
           GROUP BY 1, 2, 3),
f AS (SELECT country, powertrain, regr_slope(ln(observed), year) AS slope, regr_intercept(ln(observed), year) AS a
      FROM c WHERE observed > 0 GROUP BY 1, 2 HAVING count(DISTINCT year) >= 2),
g AS (SELECT f.*, y.year FROM f, range(2015, 2024) y(year))
SELECT g.country, g.powertrain, g.year, c.observed,
       coalesce(c.observed, round_even(exp(g.a + g.slope * g.year), 0)) AS value, c.observed IS NULL AS filled, g.slope
FROM g LEFT JOIN c USING (country, powertrain, year)
"""


PATCH_KEYS = ["country", "year", "parameter", "powertrain"]


def apply_patches(ev: DataFrame, patch: DataFrame) -> DataFrame:
    """Overwrite or fill indicator cells from a keyed patch table.

    ``patch`` has (country, year, parameter, powertrain, value, mode) with mode
    'fill' (only where the original is null or absent) or 'overwrite'. Keys
    absent from the indicators become new rows with a null unit. A key patched
    twice fails the job. Matching is exact on the four keys; the join is an
    equi-join on them (no broadcast assumed: patches may be large).
    """
    cnt = F.count("*").over(Window.partitionBy(*PATCH_KEYS))
    p = patch.select(*PATCH_KEYS, F.col("value").alias("_pv"), F.col("mode").alias("_mode")).withColumn(
        "_mode", F.when(cnt > 1, F.raise_error(F.lit("a key is patched more than once"))).otherwise(F.col("_mode"))
    )
    j = ev.join(p, PATCH_KEYS, "full")
    take = (F.col("_mode") == "overwrite") | ((F.col("_mode") == "fill") & F.col("value").isNull())
    return j.select(
        *PATCH_KEYS, "unit",
        F.when(take, F.col("_pv")).otherwise(F.col("value")).alias("value"),
        F.coalesce(take, F.lit(False)).alias("patched"),
    )


def ev_patch_values(spark: SparkSession, base: str) -> DataFrame:
    """EV indicators with the values that the patch table corrects or adds."""
    return apply_patches(load(spark, base, "ev_indicators"), load(spark, base, "ev_patches"))


PATCH_VALUES_SQL = """
SELECT country, year, parameter, powertrain, e.unit,
       CASE WHEN p.mode = 'overwrite' OR (p.mode = 'fill' AND e.value IS NULL) THEN p.value ELSE e.value END AS value,
       coalesce(p.mode = 'overwrite' OR (p.mode = 'fill' AND e.value IS NULL), false) AS patched
FROM ev_indicators e FULL JOIN ev_patches p USING (country, year, parameter, powertrain)
"""

ENERGY_FILL_SQL = """
WITH e AS (SELECT * FROM energy_balance WHERE balance = 'Net Electricity Production' AND value IS NOT NULL),
t AS (SELECT country, year, month, value AS total FROM e WHERE product = 'Electricity'),
r AS (SELECT country, product, sum(value) / nullif(sum(total), 0) AS rate
      FROM e JOIN t USING (country, year, month) WHERE product <> 'Electricity' GROUP BY 1, 2),
g AS (SELECT country, product, year, month, rate * total AS estimate FROM r JOIN t USING (country) WHERE rate IS NOT NULL)
SELECT country, product, year, month, coalesce(e.value, estimate) AS value, e.value IS NULL AS filled
FROM (SELECT * FROM e WHERE product <> 'Electricity') e FULL JOIN g USING (country, product, year, month)
"""

COMPLETE_PANEL_SQL = PANEL_SQL + """,
l AS (SELECT country,
        regr_slope(ln(Total_Sales), year) FILTER (WHERE Total_Sales > 0) AS b1, regr_intercept(ln(Total_Sales), year) FILTER (WHERE Total_Sales > 0) AS a1,
        regr_slope(ln(Total_Stocks), year) FILTER (WHERE Total_Stocks > 0) AS b2, regr_intercept(ln(Total_Stocks), year) FILTER (WHERE Total_Stocks > 0) AS a2
      FROM p GROUP BY 1),
c AS (SELECT country, year, max(value) FILTER (WHERE powertrain LIKE '%fast') + max(value) FILTER (WHERE powertrain LIKE '%slow') AS charging
      FROM (""" + CHARGING_INTERPOLATE_SQL + """) charging GROUP BY 1, 2),
n AS (SELECT lower(regexp_replace(trim(country), '\\s*\\(the\\)$', '')) AS k, year, sum(value) AS nuclear FROM nuclear_production GROUP BY 1, 2),
t AS (SELECT lower(regexp_replace(trim(Country), '\\s*\\(the\\)$', '')) AS k, Year AS year, max(Annual_Mean) AS annual_tavg FROM country_temperatures GROUP BY 1, 2)
SELECT p.country, g.region, p.year, coalesce(Total_Sales, round(exp(a1 + b1 * p.year), 3)) AS Total_Sales,
       coalesce(Total_Stocks, round(exp(a2 + b2 * p.year), 3)) AS Total_Stocks, electricity, renewables,
       renewables / nullif(electricity, 0) AS percent_renewable_electricity, ratio_renew_nonrenew, coalesce(nuclear, 0) AS nuclear, charging, annual_tavg
FROM p JOIN l USING (country) LEFT JOIN c ON c.country = p.country AND c.year = p.year
LEFT JOIN n ON n.k = lower(p.country) AND n.year = p.year LEFT JOIN t ON t.k = lower(p.country) AND t.year = p.year
LEFT JOIN country_regions g ON g.country = p.country
"""
