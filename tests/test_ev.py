import glob

import numpy as np
import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import ev

ORACLES = [
    (ev.ev_yearly_correlation, ev.YEARLY_CORRELATION_SQL, ["year"]),
    (ev.ev_aggregate_reconcile, ev.AGGREGATE_RECONCILE_SQL, ["year", "parameter", "powertrain", "unit"]),
    (ev.ev_sales_growth, ev.SALES_GROWTH_SQL, ["country", "year"]),
    (ev.ev_stock_backcast, ev.STOCK_BACKCAST_SQL, ["country", "year"]),
    (ev.ev_charging_interpolate, ev.CHARGING_INTERPOLATE_SQL, ["country", "powertrain", "year"]),
    (ev.ev_charging_extrapolate, ev.CHARGING_EXTRAPOLATE_SQL, ["country", "powertrain", "year"]),
    (ev.ev_patch_values, ev.PATCH_VALUES_SQL, ["country", "year", "parameter", "powertrain", "unit"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ev_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys, rel=1e-7)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_panel_matches_sql(spark, which, sf01, odd_dir, scratch_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = ev.ev_panel_build(spark, base, out_dir=scratch_dir).toPandas()
    want = duck(ev.PANEL_BUILD_SQL, base)
    assert_frames_match(got, want, ["country", "year"])


def test_interpolation_check_values(spark):
    # 2018 -> 61 and 2021 -> 320 must give 106 in 2019 and 184 in 2020.
    import math

    def interp(year):
        return round(math.exp(math.log(61) + (year - 2018) * (math.log(320) - math.log(61)) / 3))

    assert interp(2019) == 106 and interp(2020) == 184


def test_ols_matches_numpy(spark, sf01):
    got = ev.ev_adoption_ols(spark, sf01).toPandas().set_index("term")
    d = ev.adoption_design(ev.panel(spark, sf01)).toPandas()
    X = np.column_stack([np.ones(len(d))] + [d[c] for c in ev.ADOPTION_TERMS])
    beta, *_ = np.linalg.lstsq(X, d.y.to_numpy(), rcond=None)
    np.testing.assert_allclose(got.loc["(Intercept)", "estimate"], beta[0], rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(got.loc["year", "estimate"], beta[4], rtol=1e-6, atol=1e-8)
    assert (got.n == len(d)).all()


def test_clusters_laws(spark, sf01):
    got = ev.ev_country_clusters(spark, sf01).toPandas()
    feats = ["z_total_sales", "z_ratio", "z_electricity", "z_charging"]
    X = got[feats].to_numpy()
    labels = got.cluster.to_numpy()
    assert set(labels) == {0, 1, 2}
    cents = np.array([X[labels == c].mean(axis=0) for c in range(3)])
    d = ((X[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == labels).all()
    sse = d.min(1).sum()
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(20):
        c = X[rng.choice(len(X), 3, replace=False)]
        for _ in range(100):
            lab = ((X[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.array([X[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(3)])
        best = min(best, ((X[:, None] - c[None]) ** 2).sum(-1).min(1).sum())
    assert sse <= 1.05 * best


def test_cluster_tables(spark, sf01, scratch_dir):
    rows = ev.ev_country_clusters(spark, sf01, out_dir=scratch_dir).toPandas()
    run = glob.glob(f"{scratch_dir}/models/ev_clusters-*/run-*")[0]
    centroids, first = (spark.read.parquet(f"{run}/{t}").toPandas() for t in ("centroids", "first_years"))
    means = rows.groupby("cluster")[["z_total_sales", "z_ratio", "z_electricity", "z_charging"]].mean()
    assert len(centroids) == 12 and all(abs(means.loc[c, f] - v) < 1e-9 for c, f, v in centroids.itertuples(index=False))
    assert first.set_index(["country", "cluster"]).first_year.to_dict() == rows.groupby(["country", "cluster"]).year.min().to_dict()


def test_patch_rules(spark):
    # Small made-up indicator rows and patches for the test.
    cells = spark.createDataFrame(
        [("A", 2020, "p", "t", "u", 1.0), ("A", 2021, "p", "t", "u", None), ("B", 2020, "p", "t", "u", 3.0)],
        "country string, year int, parameter string, powertrain string, unit string, value double")
    patch = spark.createDataFrame(
        [("A", 2020, "p", "t", 9.0, "fill"), ("A", 2021, "p", "t", 5.0, "fill"), ("B", 2020, "p", "t", 7.0, "overwrite"),
         ("C", 2020, "p", "t", 4.0, "fill")],
        "country string, year int, parameter string, powertrain string, value double, mode string")
    got = {(r.country, r.year): (r.value, r.patched, r.unit) for r in ev.apply_patches(cells, patch).collect()}
    assert got == {("A", 2020): (1.0, False, "u"), ("A", 2021): (5.0, True, "u"), ("B", 2020): (7.0, True, "u"),
                   ("C", 2020): (4.0, True, None)}


def test_key_patched_twice_fails(spark):
    cells = spark.createDataFrame([("A", 2020, "p", "t", "u", 1.0)],
                               "country string, year int, parameter string, powertrain string, unit string, value double")
    patch = spark.createDataFrame([("A", 2020, "p", "t", 2.0, "fill"), ("A", 2020, "p", "t", 3.0, "overwrite")],
                                  "country string, year int, parameter string, powertrain string, value double, mode string")
    with pytest.raises(Exception):
        ev.apply_patches(cells, patch).collect()
