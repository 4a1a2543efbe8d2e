"""Design columns of categories, imputation of match attributes, and late rows of streams."""

import datetime
import os
import random

import pytest

from sparkfolio.operators.models import TermDesign, fit_logistic_glm, glm_coefficients, variance_inflation
from sparkfolio.sources import schemas
from sparkfolio.streaming import event_counts


def test_category_signal_comes_back_under_its_own_name(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        kind, size = rng.choice("abcd"), rng.gauss(0, 1)
        rows.append((kind, rng.choice("xyz"), size, float(rng.random() < (0.85 if kind == "b" else 0.3))))
    df = spark.createDataFrame(rows, "kind string, other string, size double, label double")
    design = TermDesign(["size"], ["kind", "other"]).fit(df)
    data = design.transform(df)
    model = fit_logistic_glm(data, design, design.terms)
    assert len(design.names(design.terms)) == len(model.coefficients) == 6
    table = {r.term: r for r in glm_coefficients(spark, model, design, design.terms).collect()}
    assert table["kind[b]"].estimate == pytest.approx(2.58, abs=0.4) and table["kind[b]"].p_value < 1e-6
    assert all(abs(table[t].estimate) < 0.4 for t in ("kind[a]", "kind[c]", "other[x]", "size"))
    assert all(1 - 1e-9 <= r.gvif < 1.2 for r in variance_inflation(data, design, design.terms).collect())


def test_stream_keeps_rows_exactly_at_the_lateness_bound(spark, scratch_dir):
    newest = datetime.date(2021, 6, 30)
    table = os.path.join(scratch_dir, "forecasts.parquet")
    blank = {f.name: None for f in schemas.FORECASTS}
    for i, back in enumerate((0, 1, 2, 20)):
        row = blank | {"row_num": i, "date": newest - datetime.timedelta(days=back), "city": "A", "state": "B", "observed_temp": 50.0, "forecast_temp": 52.0}
        spark.createDataFrame([tuple(row.values())], schemas.FORECASTS).coalesce(1).write.mode("append").parquet(table)
    got = event_counts.forecast_city_error_stream(spark, scratch_dir, scratch_dir, files_per_batch=1)
    assert sorted((newest - r.date).days for r in got.collect()) == [0, 1, 2, 20]
