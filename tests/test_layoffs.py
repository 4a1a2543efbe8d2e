import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import layoffs as lay

ORACLES = [
    (lay.layoff_monthly_totals, lay.MONTHLY_TOTALS_SQL, ["month"]),
    (lay.layoff_city_shares, lay.CITY_SHARES_SQL, ["city"]),
    (lay.layoff_top_companies, lay.TOP_COMPANIES_SQL, ["company"]),
    (lay.layoff_industry_month_grid, lay.INDUSTRY_MONTH_GRID_SQL, ["industry", "month"]),
    (lay.layoff_filtered_view, lay.FILTERED_VIEW_SQL, ["industry"]),
    (lay.layoff_percent_six_numbers, lay.PERCENT_SIX_NUMBERS_SQL, ["industry"]),
    (lay.stock_rebased_prices, lay.REBASED_PRICES_SQL, ["Ticker", "Date"]),
    (lay.layoff_price_reaction, lay.PRICE_REACTION_SQL, ["source"]),
    (lay.layoff_ticker_names, lay.TICKER_NAMES_SQL, ["ticker"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_layoff_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys)


def test_layoff_ingest_quarantines_and_overwrites(spark, sf01, scratch_dir):
    first = lay.layoff_ingest(spark, sf01, out_dir=scratch_dir).count()
    again = lay.layoff_ingest(spark, sf01, out_dir=scratch_dir).count()
    assert first == again > 0
    q = spark.read.parquet(scratch_dir + "/layoffs_quarantine").toPandas()
    want = duck(lay._BASE_SQL + "x AS (SELECT 1) SELECT count(*) AS c FROM m WHERE announcement IS NULL", sf01)
    assert len(q) == want.c[0]
