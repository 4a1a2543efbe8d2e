"""Quarter trend, closure reasons, home map, filled electricity and the complete panel against SQL; map coordinates and length forecasts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from sparkfolio.plans import accidents, ev, mentors
from sparkfolio.sources.tables import finished_run, new_run, publish_run, run_folder

JOBS = [
    (accidents.accident_quarter_trend, accidents.QUARTER_TREND_SQL, ["quarter"]),
    (mentors.mentor_closure_reasons, mentors.CLOSURE_REASONS_SQL, ["reason_group", "issue"]),
    (mentors.mentor_home_map, mentors.HOME_MAP_SQL, ["GEOID20", "piece", "seq"]),
    (ev.energy_fill_by_rate, ev.ENERGY_FILL_SQL, ["country", "product", "year", "month"]),
    (ev.ev_complete_panel, ev.COMPLETE_PANEL_SQL, ["country", "year"]),
]


@pytest.mark.parametrize("job,sql,keys", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got, want = job(spark, base).toPandas(), duck(sql, base)
    assert len(got) and set(got.columns) == set(want.columns)
    assert_frames_match(got, want[list(got.columns)], keys, rel=1e-8)


def test_quarter_of_a_repeated_report_counts_once(spark, tmp_path):
    rows = [("A-1", "2018-12-31 23:59:59"), ("A-1", "2018-12-31 23:59:59"), ("A-2", "2019-01-01 00:00:00")]
    spark.createDataFrame(rows, "ID string, t string").select("ID", F.to_timestamp_ntz("t").alias("Start_Time")).write.parquet(f"{tmp_path}/accidents.parquet")
    got = {tuple(r) for r in accidents.accident_quarter_trend(spark, str(tmp_path)).collect()}
    assert got == {("Q4 2018", 1, True, "1"), ("Q1 2019", 1, False, "1")}


def test_gaps_get_the_usual_share(spark, tmp_path):
    made = "Net Electricity Production"
    rows = [("X", made, "Electricity", 2020, m, 100.0 * m) for m in (1, 2, 3)] + [
        ("X", made, "Wind", 2020, 1, 10.0), ("X", made, "Wind", 2020, 2, 50.0), ("X", made, "Wind", 2020, 3, None), ("X", made, "Solar", 2020, 9, 4.0)]
    spark.createDataFrame(rows, "country string, balance string, product string, year int, month int, value double").write.parquet(f"{tmp_path}/energy_balance.parquet")
    got = {(r.product, r.month): (r.value, r.filled) for r in ev.energy_fill_by_rate(spark, str(tmp_path)).collect()}
    assert got == {("Wind", 1): (10.0, False), ("Wind", 2): (50.0, False), ("Wind", 3): (60.0, True), ("Solar", 9): (4.0, False)}


def test_saved_runs_follow_their_input(spark, tmp_path):
    table, out = f"{tmp_path}/accidents.parquet", str(tmp_path / "out")
    spark.range(3).write.parquet(table)
    folder = run_folder(spark, str(tmp_path), "accidents", "model", out)
    assert folder == run_folder(spark, str(tmp_path), "accidents", "model", out)
    spark.range(4).write.mode("overwrite").parquet(table)
    assert run_folder(spark, str(tmp_path), "accidents", "model", out) != folder


def test_runs_at_the_same_time_stay_apart(spark, tmp_path):
    """A run counts once it is published, and a later one leaves its files alone."""
    folder = str(tmp_path / "model")
    first, second = new_run(folder), new_run(folder)
    spark.range(3).write.parquet(f"{first}/scored")
    spark.range(5).write.parquet(f"{second}/scored")
    assert finished_run(spark, folder) is None
    publish_run(spark, first)
    assert finished_run(spark, folder) == first
    read = spark.read.parquet(f"{first}/scored")
    publish_run(spark, second)
    assert finished_run(spark, folder) in (first, second) and read.count() == 3
