"""Largest values of a table with their ties."""

import random

from sparkfolio.operators.ranking import top_k_with_ties, top_rows


def test_top_rows_keep_every_tie(spark):
    rng = random.Random(4)
    values = [rng.choice([None, *range(12)]) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, size int")
    known = [v for v in values if v is not None]
    for k in (1, 40, 100):
        least = sorted(known, reverse=True)[k - 1]
        want = {(i, v, 1 + sum(o > v for o in known)) for i, v in enumerate(values) if v is not None and v >= least}
        for top in (top_rows(df, "size", k), top_k_with_ties(df, "size", k)):
            assert {(r.id, r["size"], r["rank"]) for r in top.select("id", "size", "rank").collect()} == want


def test_top_rows_of_short_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 5), (2, None)], "id long, size int")
    assert [(r.id, r["rank"]) for r in top_rows(df, "size", 10).collect()] == [(1, 1)]
    assert top_rows(df.where("false"), "size", 10).count() == 0
