"""Statistics that are undefined on very small or constant tables come back as null."""

import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.summary import kernel_density
from sparkfolio.plans import ev, forecasts, mentors


@pytest.fixture()
def keep(spark, sf01, tmp_path):
    """Writes part of a table, after a change, into a folder of its own."""
    def write(name, change):
        change(spark.read.parquet(f"{sf01}/{name}.parquet")).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_one_forecast(spark, keep):
    usable = lambda df: df.where("observed_temp is not null and forecast_temp is not null").limit(1)
    row = forecasts.forecast_vs_observed_welch(spark, keep("forecasts", usable)).first()
    assert row.n == 1 and row.t is None and row.p_value is None and row.r2 is None


def test_matches_of_one_year(spark, keep):
    rows = mentors.mentor_start_year_anova(spark, keep("mentor_calls", lambda df: df.where("year(Match_Activation_Date) = 2019"))).collect()
    assert len(rows) == 1 and rows[0].f is None and rows[0].p_value is None


def test_constant_visibility(spark):
    rows = spark.createDataFrame([("a", 10.0)] * 5 + [("b", 1.0), ("c", 1.0), ("c", 2.0)], "g string, v double")
    got = kernel_density(rows, "v", "g", grid_points=4).groupBy("g").agg(F.count("*").alias("n"), F.count("density").alias("known")).collect()
    assert {r.g: (r.n, r.known) for r in got} == {"a": (4, 0), "b": (4, 0), "c": (4, 4)}


def test_constant_electricity_mix(spark, keep):
    keep("ev_indicators", lambda df: df)
    same = lambda df: df.withColumn("value", F.when(F.col("product").isin("Renewables", "Non-renewables"), 8.0).otherwise(F.col("value"))).where("month = 1")
    row = ev.ev_adoption_split_welch(spark, keep("energy_balance", same)).first()
    assert row.n_high > 1 and row.mean_high == row.mean_low == 1 and row.t is None and row.df is None and row.p_value is None
