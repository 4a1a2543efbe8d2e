import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import forecasts as fc

ORACLES = [
    (fc.forecast_error_by_lead_time, fc.ERROR_BY_LEAD_TIME_SQL, ["forecast_hours_before", "high_or_low"]),
    (fc.forecast_error_histogram, fc.ERROR_HISTOGRAM_SQL, ["bin_upper"]),
    (fc.forecast_iqr_outliers, fc.IQR_OUTLIERS_SQL, None),
    (fc.forecast_error_six_numbers, fc.ERROR_SIX_NUMBERS_SQL, ["region"]),
    (fc.forecast_largest_errors, fc.LARGEST_ERRORS_SQL, ["row_num"]),
    (fc.forecast_error_by_month, fc.ERROR_BY_MONTH_SQL, ["grain", "value"]),
    (fc.forecast_lead_time_trend, fc.LEAD_TIME_TREND_SQL, ["region", "high_or_low"]),
    (fc.forecast_daily_change, fc.DAILY_CHANGE_SQL, ["city", "state", "high_or_low", "forecast_hours_before", "date"]),
    (fc.forecast_error_profile, fc.ERROR_PROFILE_SQL, ["dimension", "value"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys)


def test_welch_and_feature_ranking_shapes(spark, sf01):
    w = fc.forecast_vs_observed_welch(spark, sf01).toPandas()
    assert len(w) == 1 and 0 <= w.p_value[0] <= 1
    r = fc.forecast_feature_ranking(spark, sf01).toPandas()
    assert len(r) == 14 and r.selected.sum() == 7 and sorted(r["rank"]) == list(range(1, 15))


def test_approx_quantiles_within_rank_error(spark, sf01):
    import numpy as np

    got = fc.forecast_error_quantiles_approx(spark, sf01).toPandas()
    want = duck(fc._BASE_SQL + "x AS (SELECT 1) SELECT city, state, error FROM f", sf01)
    for (city, state), g in got.groupby(["city", "state"]):
        errs = np.sort(want[(want.city == city) & (want.state == state)].error.to_numpy())
        n = len(errs)
        assert (g.n == n).all()
        for p, v in zip(g.p, g.value):
            assert v in errs
            lo, hi = np.searchsorted(errs, v, "left"), np.searchsorted(errs, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
