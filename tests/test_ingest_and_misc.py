import math

import numpy as np

from conftest import duck
from sparkfolio.plans import accidents, forecasts, mentors, tennis


def test_accident_ingest_quarantine_and_rerun(spark, sf01, scratch_dir):
    clean = accidents.accident_ingest(spark, sf01, out_dir=scratch_dir).toPandas()
    again = accidents.accident_ingest(spark, sf01, out_dir=scratch_dir).count()
    quarantine = spark.read.parquet(scratch_dir + "/accidents_quarantine").toPandas()
    d = duck("SELECT DISTINCT ON (ID) * FROM accidents", sf01)
    assert clean.ID.is_unique and again == len(clean)
    assert len(clean) + len(quarantine) == len(d)
    assert clean.State.str.fullmatch(r"[A-Z]{2}").all()
    assert (clean.End_Time >= clean.Start_Time).all()
    assert not clean.Street.dropna().str.contains(r"\s\s|^\s|\s$").any()


def test_forecast_ingest_rows(spark, sf01, scratch_dir):
    clean = forecasts.forecast_ingest(spark, sf01, out_dir=scratch_dir).toPandas()
    d = duck("SELECT DISTINCT ON (row_num) * FROM forecasts WHERE COLUMNS(*) IS NOT NULL", sf01)
    ok = d[d.high_or_low.isin(["high", "low"]) & d.forecast_hours_before.isin([12, 24, 36, 48])]
    assert len(clean) == len(ok) and clean.row_num.is_unique
    assert np.allclose(clean.error, clean.forecast_temp - clean.observed_temp)


def test_tennis_ingest_rows(spark, sf01, scratch_dir):
    got = tennis.tennis_match_ingest(spark, sf01, out_dir=scratch_dir).count()
    want = duck("SELECT count(*) AS c FROM (SELECT DISTINCT * FROM tennis_matches) WHERE score NOT IN ('Walkover', 'W/O') "
                "AND score NOT LIKE '%RET%'", sf01).c[0]
    assert got == want


def test_mentor_ingest_counts(spark, sf01, scratch_dir):
    m = mentors.mentor_ingest(spark, sf01, out_dir=scratch_dir).toPandas()
    want = duck("SELECT Match_ID_18Char, count(*) AS calls FROM (SELECT DISTINCT * FROM mentor_calls) "
                "WHERE NOT coalesce(Completion_Date < Match_Activation_Date, false) GROUP BY 1", sf01)
    got = dict(zip(m.Match_ID_18Char, m.calls))
    assert got == dict(zip(want.Match_ID_18Char, want.calls))


def test_feature_table_round_trip(spark, sf01, scratch_dir):
    back = mentors.mentor_feature_table(spark, sf01, out_dir=scratch_dir).toPandas()
    direct = mentors.feature_table(spark, sf01).toPandas()
    assert back.Match_ID_18Char.is_unique and len(back) == len(direct)
    b = back.set_index("Match_ID_18Char").sort_index()
    d = direct.set_index("Match_ID_18Char").sort_index()[b.columns]
    for c in b.columns:
        for x, y in zip(b[c], d[c]):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None or (isinstance(x, float) and math.isnan(x))) == (
                    y is None or (isinstance(y, float) and math.isnan(y))) or math.isclose(x, y, rel_tol=1e-12)
            else:
                assert x == y or (x is None and y is None)


def test_density_matches_numpy(spark, sf01):
    got = accidents.accident_visibility_density(spark, sf01).toPandas()
    d = duck("SELECT DISTINCT ON (ID) Severity, Visibility_mi FROM accidents", sf01)
    d = d[(d.Visibility_mi > 5) & (d.Visibility_mi < 20)]
    for cls, sev in (("Minor", [1, 2]), ("Severe", [3, 4])):
        v = d[d.Severity.isin(sev)].Visibility_mi.to_numpy()
        n = len(v)
        sd = v.std(ddof=1)
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        h = 0.9 * min(sd, iqr / 1.34) * n ** -0.2
        if h <= 0:
            h = 0.9 * sd * n ** -0.2
        g = got[got["class"] == cls].sort_values("grid_index")
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 512)
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).mean(1) / (h * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(g.x.to_numpy(), x, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(g.density.to_numpy(), dens, rtol=1e-9, atol=1e-12)
