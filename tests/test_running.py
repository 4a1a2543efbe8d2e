"""Running totals, survival and ROC curves when the rows are spread over many tasks."""

import numpy as np
import pandas as pd
import pytest
from sparkfolio.operators.inference import kaplan_meier


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep small partitions apart, so that groups are really cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_survival_by_definition(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"time": rng.integers(0, 60, 400) / 2, "event": rng.integers(0, 2, 400), "group": rng.choice(["x", "y"], 400, p=[0.9, 0.1])})
    got = kaplan_meier(spark.createDataFrame(rows), "time", "event", "group").toPandas().set_index(["group", "time"]).sort_index()
    for group, own in rows.groupby("group"):
        survival, spread = 1.0, 0.0
        for time in sorted(own.time.unique()):
            risk, events = (own.time >= time).sum(), ((own.time == time) & (own.event == 1)).sum()
            survival *= 1 - events / risk
            row = got.loc[(group, time)]
            assert row.n_risk == risk and row.survival == pytest.approx(survival, abs=1e-12)
            if survival > 0:
                spread += events / (risk * (risk - events))
                assert row.lower == pytest.approx(survival * np.exp(-1.959964 * spread ** 0.5))
