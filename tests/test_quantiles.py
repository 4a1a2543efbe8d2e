import numpy as np
import pandas as pd
import pytest

from sparkfolio.operators.quantiles import exact_quantiles, quantile_columns


@pytest.mark.parametrize("accuracy", [2000, 20000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    # skewed groups: one holds most rows, values with many ties and a few nulls
    g = np.where(rng.random(30000) < 0.8, "big", rng.choice(["a", "b", "c"], 30000))
    v = np.round(rng.normal(0, 3, 30000), 1)
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[::997, "v"] = None
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, "v", probs, by="g", accuracy=accuracy).toPandas()
    for (grp, p), row in got.set_index(["g", "p"]).iterrows():
        vals = pdf.loc[(pdf.g == grp) & pdf.v.notna(), "v"].to_numpy()
        assert row["n"] == len(vals)
        assert np.isclose(row["value"], np.quantile(vals, p), atol=1e-12), (grp, p)


def test_quantile_columns_global(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [5, 1, 3, 2, 4, None]], "x double")
    row = quantile_columns(df, "x", {"q1": 0.25, "med": 0.5}).collect()[0]
    assert row["n"] == 5 and row["q1"] == 2.0 and row["med"] == 3.0


def test_exact_quantiles_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 10.0), (None, 20.0), (None, 30.0)], "g string, v double")
    got = {r["g"]: r["value"] for r in exact_quantiles(df, "v", [0.5], by="g").collect()}
    assert got == {"a": 2.0, None: 20.0}


def test_exact_quantiles_of_small_groups_and_common_values(spark):
    """Groups of 1 to 40 rows, and one where half of all rows share a value."""
    rng = np.random.default_rng(3)
    groups = {n: rng.normal(size=n).round(1) for n in range(1, 41)}
    groups[0] = np.where(rng.random(20000) < 0.5, 0.25, rng.normal(size=20000))
    df = spark.createDataFrame(pd.DataFrame([(g, x) for g, xs in groups.items() for x in xs], columns=["g", "v"]))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, by="g").collect()
    assert len(got) == len(groups) * len(probs)
    for r in got:
        assert np.isclose(r["value"], np.quantile(groups[r["g"]], r["p"]), atol=1e-12), (r["g"], r["p"])
