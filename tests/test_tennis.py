import numpy as np
import pytest

from conftest import assert_frames_match, duck
from sparkfolio.operators.inference import loess_points
from sparkfolio.plans import tennis as tn

ORACLES = [
    (tn.tennis_player_season_stats, tn.PLAYER_SEASON_STATS_SQL, ["player_id", "year"]),
    (tn.tennis_win_rate_by_height, tn.WIN_RATE_BY_HEIGHT_SQL, ["tourney_level", "height"]),
    (tn.tennis_win_rate_by_age_band, tn.WIN_RATE_BY_AGE_BAND_SQL, ["tourney_level", "age_band"]),
    (tn.tennis_hand_win_share, tn.HAND_WIN_SHARE_SQL, ["year", "surface", "hand"]),
    (tn.tennis_edge_outcomes, tn.EDGE_OUTCOMES_SQL, ["tourney_level", "attribute"]),
    (tn.tennis_ace_rate_by_height, tn.ACE_RATE_BY_HEIGHT_SQL, ["height"]),
    (tn.tennis_serve_outcomes, tn.SERVE_OUTCOMES_SQL, ["statistic", "outcome"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tennis_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys, rel=1e-7, abs_=1e-9)


def _loess_brute(x, y, span):
    n = len(x)
    q = int(np.floor(span * n))
    out = []
    for x0 in x:
        d = np.abs(x - x0)
        kth = np.sort(d)[q - 1]
        sel = d <= kth
        dmax = d[sel].max()
        w = (1 - (d[sel] / dmax) ** 3) ** 3 if dmax > 0 else np.ones(sel.sum())
        X = np.vstack([np.ones(sel.sum()), x[sel] - x0, (x[sel] - x0) ** 2]).T
        beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], y[sel] * np.sqrt(w), rcond=None)[0]
        out.append(beta[0])
    return np.array(out)


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.arange(160, 210, 2, dtype=float)
    y = 40 + 0.3 * (x - 160) + rng.normal(0, 3, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "h double, y double")
    got = loess_points(df, "h", "y", 0.75).toPandas().sort_values("h")
    np.testing.assert_allclose(got.fitted.to_numpy(), _loess_brute(x, y, 0.75), rtol=1e-8)


def test_winner_height_and_curve_run(spark, sf01):
    t = tn.tennis_winner_height_test(spark, sf01).toPandas()
    assert len(t) == 1 and t.ci_low[0] < t["mean"][0] < t.ci_high[0]
    z = tn.tennis_hand_ztest(spark, sf01).toPandas()
    assert (z.n_right == z.n_left).all()
    c = tn.tennis_height_win_curve(spark, sf01).toPandas()
    assert len(c) > 0
