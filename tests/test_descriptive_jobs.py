"""Jobs that summarise accidents, forecasts and matches, against pandas on the same tables."""

import numpy as np
import pytest

from conftest import duck
from sparkfolio.plans import accidents, forecasts, mentors

ONE_PER_ID = "(SELECT * FROM accidents QUALIFY row_number() OVER (PARTITION BY ID) = 1)"


@pytest.fixture(params=["sf01", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_road_features(spark, base):
    rows = duck(f"SELECT * FROM {ONE_PER_ID}", base)
    got = {(r.feature, r["class"]): (r.accidents, r.share) for r in accidents.accident_road_feature_shares(spark, base).collect()}
    want = {}
    for feature in accidents.ROAD_FEATURES:
        near = rows[rows[feature].fillna(False).astype(bool) & rows.Severity.notna()]
        for name, n in near.Severity.map(lambda s: "Severe" if s > 2 else "Minor").value_counts().items():
            want[feature, name] = (n, pytest.approx(n / len(near)))
    assert got == want and want


def test_weather_classes(spark, base):
    names = {condition: name for name, conditions in accidents.WEATHER_CLASSES.items() for condition in conditions}
    rows = duck(f"SELECT Weather_Condition AS w, Severity > 2 AS severe FROM {ONE_PER_ID} WHERE Severity IS NOT NULL", base)
    counts = rows.groupby([rows.w.map(names).fillna("Other"), rows.severe.map({True: "Severe", False: "Minor"})]).size()
    got = {(r.weather_class, r["class"]): (r.accidents, r.share) for r in accidents.accident_weather_class_shares(spark, base).collect()}
    assert got == {key: (n, pytest.approx(n / counts[key[0]].sum())) for key, n in counts.items()}


def test_nulls(spark, base):
    rows = duck("SELECT * FROM accidents", base)
    got = {r.column_name: (r.nulls, r.rows) for r in accidents.accident_null_profile(spark, base).collect()}
    assert got == {c: (rows[c].isna().sum(), len(rows)) for c in rows.columns}


def test_balanced_sample(spark, base):
    """All complete accidents while a level has no more than asked for; else exactly that many."""
    complete = duck(f"SELECT * FROM {ONE_PER_ID}", base).dropna()
    got = accidents.accident_balanced_sample(spark, base).toPandas()
    assert got.ID.is_unique and set(got.ID) == set(complete.ID)
    assert (got["class"] == np.where(got.Severity > 2, "Severe", "Minor")).all()


def test_outlier_bins(spark, sf01):
    rows = duck("SELECT DISTINCT ON (row_num) * FROM forecasts", sf01).dropna()
    error = rows.forecast_temp - rows.observed_temp
    low, high = error.quantile([0.25, 0.75])
    out = rows[(error < low - 1.5 * (high - low)) | (error > high + 1.5 * (high - low))]
    over = (out.forecast_temp >= out.observed_temp).map({True: "over", False: "under"})
    want = {}
    for measure in ("elevation_change_four", "elevation_change_eight", "elevation", "distance_to_coast", "wind"):
        edges = out[measure].quantile([0.2, 0.4, 0.6, 0.8]).to_numpy()
        bins = 1 + (out[measure].to_numpy()[:, None] >= edges).sum(1)
        for (b, direction), n in over.groupby([bins, over]).size().items():
            want[measure, b, direction] = (n, pytest.approx(out[measure].min() if b == 1 else edges[b - 2]))
    assert {(r.measure, r.bin, r.direction): (r.n, r.bin_low) for r in forecasts.forecast_outlier_quantile_bins(spark, sf01).collect()} == want


def test_age_and_length(spark, sf01):
    rows = duck("SELECT Match_ID_18Char, max(Big_Age) AS a, max(Match_Length) AS l FROM mentor_calls GROUP BY 1", sf01).dropna()
    r, n = np.corrcoef(rows.a, rows.l)[0, 1], len(rows)
    got = mentors.mentor_age_length_correlation(spark, sf01).first()
    assert (got.n, got.df) == (n, n - 2) and got.r == pytest.approx(r) and got.t == pytest.approx(r * np.sqrt((n - 2) / (1 - r * r)))
    assert (got.ci_low, got.ci_high) == pytest.approx(tuple(np.tanh(np.arctanh(r) + s * 1.959964 / np.sqrt(n - 3)) for s in (-1, 1)))
