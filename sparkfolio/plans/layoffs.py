"""Tech layoff dashboard: monthly totals, city shares, top companies, price reactions.

Announcements repeat only as identical copies of the same ``source`` link, so
one copy per source is kept. Dates arrive as ``M/d/yyyy`` text; anything else
(other formats, ``NA``, null) parses to null.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.columns import month_label
from sparkfolio.operators.joins import complete_grid
from sparkfolio.operators.ranking import top_k_with_ties
from sparkfolio.operators.summary import drop_repeats, six_number_summary
from sparkfolio.session import load, output_root
from sparkfolio.sources import schemas
from sparkfolio.sources.tables import write_table


def parse_announcement(df: DataFrame) -> DataFrame:
    """Add ``announcement`` (date), ``month`` (first day) and ``month_label``."""
    d = F.try_to_date(F.col("announcement_date"), "M/d/yyyy")
    return df.withColumn("announcement", d).withColumns(
        {"month": F.trunc("announcement", "month"), "month_label": month_label("announcement")}
    )


def city_of(headquarters: str = "headquarters"):
    """Headquarters text up to its first comma (all of it if there is none)."""
    return F.split(F.col(headquarters), ",", 2).getItem(0)


def layoffs(spark: SparkSession, base: str) -> DataFrame:
    return parse_announcement(drop_repeats(load(spark, base, "layoffs"), ["source"]))


def in_month_range(df: DataFrame, month_from=None, month_to=None) -> DataFrame:
    """Inclusive month filter; an unset bound filters nothing, a null month fails a set bound."""
    if month_from is not None:
        df = df.where(F.col("month") >= F.to_date(F.lit(str(month_from))))
    if month_to is not None:
        df = df.where(F.col("month") <= F.to_date(F.lit(str(month_to))))
    return df


LAYOFF_COLUMNS = ["source", "company", "ticker", "layoff_number", "layoff_percent", "announcement", "month",
                  "month_label", "industry", "headquarters", "city", "financing_stage"]


def layoff_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Parse and clean announcements; unparseable dates go to a quarantine table with the raw text."""
    raw = parse_announcement(drop_repeats(load(spark, base, "layoffs", schema=schemas.LAYOFFS), ["source"]))
    quarantine = raw.where(F.col("announcement").isNull()).select("source", "announcement_date")
    clean = raw.where(F.col("announcement").isNotNull()).withColumns(
        {"company": F.trim("company"), "city": city_of()}
    ).select(*LAYOFF_COLUMNS)
    root = output_root(spark, out_dir)
    path = os.path.join(root, "layoffs_clean")
    write_table(clean, path)
    write_table(quarantine, os.path.join(root, "layoffs_quarantine"))
    return spark.read.parquet(path).select(*LAYOFF_COLUMNS)


def layoff_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Employees laid off and distinct (trimmed) companies cutting, per month."""
    lay = layoffs(spark, base).where(F.col("layoff_number").isNotNull() & F.col("month").isNotNull())
    return lay.groupBy("month", "month_label").agg(
        F.sum("layoff_number").cast("long").alias("layoffs"),
        F.count_distinct(F.trim("company")).alias("companies"),
    ).orderBy("month")


def layoff_city_shares(
    spark: SparkSession, base: str, month_from=None, month_to=None, threshold: float = 2.0
) -> DataFrame:
    """Share of laid-off employees per headquarters city; cities under 2% fold into Other."""
    lay = in_month_range(layoffs(spark, base).where(F.col("layoff_number").isNotNull()), month_from, month_to)
    per_city = lay.groupBy(city_of().alias("city")).agg(F.sum("layoff_number").cast("long").alias("layoffs"))
    total = F.sum("layoffs").over(Window.partitionBy(F.lit(0)))
    shares = per_city.withColumn("_pct", F.col("layoffs") * 100.0 / total)
    folded = shares.withColumn("city", F.when(F.col("_pct") < threshold, F.lit("Other")).otherwise(F.col("city")))
    out = folded.groupBy("city").agg(F.sum("layoffs").cast("long").alias("layoffs"))
    return out.withColumn("percent", F.col("layoffs") * 100.0 / F.sum("layoffs").over(Window.partitionBy(F.lit(0))))


def layoff_top_companies(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Companies with the most employees laid off (ties kept), with attributes of their first cut."""
    lay = layoffs(spark, base).where(F.col("layoff_number").isNotNull())
    first_key = F.struct(F.col("announcement").isNull(), F.col("announcement"), F.col("source"))
    per = lay.groupBy(F.trim("company").alias("company")).agg(
        F.sum("layoff_number").cast("long").alias("total"),
        F.min_by(F.struct("industry", "headquarters", "financing_stage"), first_key).alias("_first"),
    )
    top_rows = top_k_with_ties(per, "total", top)
    return top_rows.select(
        "company", "_first.industry", "_first.headquarters", "_first.financing_stage", "total", "rank"
    )


def layoff_industry_month_grid(spark: SparkSession, base: str) -> DataFrame:
    """Mean layoff size for every industry and month; 0 where an industry had none."""
    lay = layoffs(spark, base).where(F.col("layoff_number").isNotNull() & F.col("month").isNotNull())
    cells = lay.groupBy("industry", "month").agg(F.avg("layoff_number").alias("layoff_mean"))
    grid = complete_grid(lay, ["industry", "month"])
    cond = grid["industry"].eqNullSafe(cells["industry"]) & (grid["month"] == cells["month"])
    return grid.join(cells, cond, "left").select(
        grid["industry"], grid["month"], F.coalesce(cells["layoff_mean"], F.lit(0.0)).alias("layoff_mean")
    )


def layoff_filtered_view(
    spark: SparkSession,
    base: str,
    month_from=None,
    month_to=None,
    industries: Sequence[str] | None = None,
    stages: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard view per industry over the chosen months, industries and stages (unset = all)."""
    lay = in_month_range(layoffs(spark, base), month_from, month_to)
    if industries is not None:
        lay = lay.where(F.col("industry").isin(list(industries)))
    if stages is not None:
        lay = lay.where(F.col("financing_stage").isin(list(stages)))
    lay = lay.where(F.col("layoff_number").isNotNull())
    return lay.groupBy("industry").agg(
        F.count("*").alias("events"), F.sum("layoff_number").cast("long").alias("layoffs"),
        F.count_distinct(F.trim("company")).alias("companies"), F.avg("layoff_percent").alias("mean_percent"),
    )


def layoff_percent_six_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Six-number summary of the share of staff laid off per industry, ordered by median."""
    lay = layoffs(spark, base).where(F.col("layoff_percent").isNotNull())
    return six_number_summary(lay, "layoff_percent", "industry")


def prices(spark: SparkSession, base: str) -> DataFrame:
    return drop_repeats(load(spark, base, "stock_prices"), ["Ticker", "Date"])


def stock_rebased_prices(spark: SparkSession, base: str, base_date: str = "2021-07-01") -> DataFrame:
    """Close divided by the ticker's close on the base date (null without a usable base close)."""
    px = prices(spark, base)
    w = Window.partitionBy("Ticker")
    base_close = F.max(F.when(F.col("Date") == F.to_date(F.lit(base_date)), F.col("Close"))).over(w)
    return px.select(
        "Ticker", "Date", F.col("Close").alias("close"), base_close.alias("base_close")
    ).withColumn("rebased", F.try_divide(F.col("close"), F.when(F.col("base_close") != 0, F.col("base_close"))))


def layoff_price_reaction(spark: SparkSession, base: str, days_after: int = 30) -> DataFrame:
    """Close before, on and 30 days after each listed announcement, and the 30-day return.

    An as-of lookup without a range join: price rows and probe rows (one per
    announcement and horizon) are unioned per ticker, ordered by date with
    prices first on equal dates, and each probe takes the last price row seen.
    Each ticker's partition holds its own trading days only.
    """
    lay = layoffs(spark, base).where(F.col("ticker").isNotNull() & F.col("announcement").isNotNull())
    probes = lay.select(
        "source", F.col("ticker").alias("Ticker"), "announcement",
        F.inline(F.array(
            F.struct(F.lit("before").alias("probe"), F.date_sub("announcement", 1).alias("t")),
            F.struct(F.lit("on").alias("probe"), F.col("announcement").alias("t")),
            F.struct(F.lit("after").alias("probe"), F.date_add("announcement", days_after).alias("t")),
        )),
    ).withColumns({"_kind": F.lit(1), "_px": F.lit(None).cast("struct<Date:date,Close:double>")})
    px = prices(spark, base).select(
        F.lit(None).cast("string").alias("source"), "Ticker", F.lit(None).cast("date").alias("announcement"),
        F.lit(None).cast("string").alias("probe"), F.col("Date").alias("t"), F.lit(0).alias("_kind"),
        F.struct("Date", "Close").alias("_px"),
    )
    w = Window.partitionBy("Ticker").orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = probes.unionByName(px).withColumn("_last", F.last("_px", ignorenulls=True).over(w)).where(
        F.col("_kind") == 1
    )
    wide = seen.groupBy("source", "Ticker", "announcement").agg(
        *[F.max(F.when(F.col("probe") == p, F.col("_last.Close"))).alias(f"close_{p}") for p in ("before", "on", "after")]
    )
    return wide.select(
        "source", F.col("Ticker").alias("ticker"), "announcement", "close_before", "close_on", "close_after",
        (F.try_divide(F.col("close_after"), F.when(F.col("close_before") != 0, F.col("close_before"))) - 1)
        .alias("return_30d"),
    )


def layoff_ticker_names(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker with prices: its distinct company names (code-point order, ', ') and layoff rows."""
    lay = drop_repeats(load(spark, base, "layoffs"), ["source"]).where(F.col("ticker").isNotNull())
    listed = prices(spark, base).select("Ticker").distinct()
    kept = lay.join(listed, lay.ticker == listed.Ticker, "left_semi")
    return kept.groupBy("ticker").agg(
        F.array_join(F.array_sort(F.collect_set("company")), ", ").alias("names"), F.count("*").alias("events")
    )


_BASE_SQL = """
WITH d AS (SELECT DISTINCT ON (source) * FROM layoffs),
l AS (SELECT *, try_strptime(announcement_date, '%m/%d/%Y')::DATE AS announcement FROM d),
m AS (SELECT *, date_trunc('month', announcement)::DATE AS month,
             strftime(announcement, '%b %Y') AS month_label FROM l),
"""

MONTHLY_TOTALS_SQL = _BASE_SQL + """
x AS (SELECT 1)
SELECT month, month_label, sum(layoff_number)::BIGINT AS layoffs, count(DISTINCT trim(company)) AS companies
FROM m WHERE layoff_number IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

CITY_SHARES_SQL = _BASE_SQL + """
c AS (SELECT split_part(headquarters, ',', 1) AS city, sum(layoff_number) AS layoffs FROM m
      WHERE layoff_number IS NOT NULL GROUP BY 1),
f AS (SELECT CASE WHEN layoffs * 100.0 / sum(layoffs) OVER () < 2 THEN 'Other' ELSE city END AS city, layoffs FROM c),
g AS (SELECT city, sum(layoffs)::BIGINT AS layoffs FROM f GROUP BY 1)
SELECT city, layoffs, layoffs * 100.0 / sum(layoffs) OVER () AS percent FROM g
"""

TOP_COMPANIES_SQL = _BASE_SQL + """
c AS (SELECT trim(company) AS company, sum(layoff_number)::BIGINT AS total,
             arg_min(struct_pack(industry, headquarters, financing_stage),
                     struct_pack(nd := announcement IS NULL, announcement, source)) AS f
      FROM m WHERE layoff_number IS NOT NULL GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY total DESC)::INTEGER AS rank FROM c)
SELECT company, f.industry AS industry, f.headquarters AS headquarters, f.financing_stage AS financing_stage,
       total, rank FROM r WHERE rank <= 10
"""

INDUSTRY_MONTH_GRID_SQL = _BASE_SQL + """
k AS (SELECT * FROM m WHERE layoff_number IS NOT NULL AND month IS NOT NULL),
g AS (SELECT i.industry, mo.month FROM (SELECT DISTINCT industry FROM k) i, (SELECT DISTINCT month FROM k) mo),
c AS (SELECT industry, month, avg(layoff_number) AS layoff_mean FROM k GROUP BY 1, 2)
SELECT g.industry, g.month, coalesce(c.layoff_mean, 0.0) AS layoff_mean
FROM g LEFT JOIN c ON g.industry IS NOT DISTINCT FROM c.industry AND g.month = c.month
"""

FILTERED_VIEW_SQL = _BASE_SQL + """
x AS (SELECT 1)
SELECT industry, count(*) AS events, sum(layoff_number)::BIGINT AS layoffs, count(DISTINCT trim(company)) AS companies,
       avg(layoff_percent) AS mean_percent
FROM m WHERE layoff_number IS NOT NULL GROUP BY 1
"""

PERCENT_SIX_NUMBERS_SQL = _BASE_SQL + """
s AS (SELECT industry, count(*) AS n, min(layoff_percent) AS min, quantile_cont(layoff_percent, 0.25) AS q1,
             quantile_cont(layoff_percent, 0.5) AS median, avg(layoff_percent) AS mean,
             quantile_cont(layoff_percent, 0.75) AS q3, max(layoff_percent) AS max
      FROM m WHERE layoff_percent IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY median, industry NULLS LAST)::INTEGER AS "order" FROM s
"""

REBASED_PRICES_SQL = """
WITH p AS (SELECT DISTINCT ON (Ticker, Date) * FROM stock_prices),
b AS (SELECT Ticker, max(Close) FILTER (WHERE Date = DATE '2021-07-01') OVER (PARTITION BY Ticker) AS base_close,
             Date, Close FROM p)
SELECT Ticker, Date, Close AS close, base_close,
       CASE WHEN base_close <> 0 THEN Close / base_close END AS rebased FROM b
"""

PRICE_REACTION_SQL = _BASE_SQL + """
p AS (SELECT DISTINCT ON (Ticker, Date) * FROM stock_prices),
e AS (SELECT source, ticker, announcement FROM m WHERE ticker IS NOT NULL AND announcement IS NOT NULL),
x AS (SELECT e.*,
  (SELECT arg_max(Close, Date) FROM (SELECT Close, Date FROM p WHERE p.Ticker = e.ticker AND p.Date < e.announcement
     ORDER BY Date DESC LIMIT 1)) AS close_before,
  (SELECT arg_max(Close, Date) FROM (SELECT Close, Date FROM p WHERE p.Ticker = e.ticker AND p.Date <= e.announcement
     ORDER BY Date DESC LIMIT 1)) AS close_on,
  (SELECT arg_max(Close, Date) FROM (SELECT Close, Date FROM p WHERE p.Ticker = e.ticker
     AND p.Date <= e.announcement + INTERVAL 30 DAY ORDER BY Date DESC LIMIT 1)) AS close_after
  FROM e)
SELECT source, ticker, announcement, close_before, close_on, close_after,
       CASE WHEN close_before <> 0 THEN close_after / close_before - 1 END AS return_30d FROM x
"""

TICKER_NAMES_SQL = """
WITH d AS (SELECT DISTINCT ON (source) * FROM layoffs WHERE ticker IS NOT NULL),
k AS (SELECT * FROM d WHERE ticker IN (SELECT DISTINCT Ticker FROM stock_prices))
SELECT ticker, array_to_string(list_sort(list_distinct(list(company))), ', ') AS names, count(*) AS events
FROM k GROUP BY 1
"""
