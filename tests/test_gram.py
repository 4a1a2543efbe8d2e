"""Linear models from cross products against the same models fitted on the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkfolio.operators.sampling import stratified_flag

NAMES = ["a", "b", "c", "d", "same"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x[:, 1] += 0.9 * x[:, 0]
    y = 3 * x[:, 0] - 2 * x[:, 2] + rng.normal(size=300)
    rows = np.column_stack([x, np.full(300, 7.1), y])
    df = spark.createDataFrame([(i, i % 10, *map(float, r)) for i, r in enumerate(rows)], ["id", "fold", *NAMES, "y"]).repartition(5)
    return df, rows


def test_strata_have_their_quota(spark):
    sizes = {"x": 1000, "y": 10, "z": 1, None: 7}
    rows = spark.createDataFrame([(s, i) for s, n in sizes.items() for i in range(n)], "s string, id long")
    for bins in (2, 4096):
        flagged = stratified_flag(rows, "s", "id", 0.7, seed=1, bins=bins)
        got = {r.s: (r.n, r.k) for r in flagged.groupBy("s").agg(F.count("*").alias("n"), F.count_if("selected").alias("k")).collect()}
        assert got == {"x": (1000, 700), "y": (10, 7), "z": (1, 1), None: (7, 5)}
    again = stratified_flag(rows.repartition(7, "id"), "s", "id", 0.7, seed=1)
    assert set(map(tuple, again.where("selected").collect())) == set(map(tuple, flagged.where("selected").collect()))
