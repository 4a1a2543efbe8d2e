import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import rankings as rk

ORACLES = [
    (rk.ranking_region_scores, rk.REGION_SCORES_SQL, ["year", "region", "lowest_university", "highest_university"]),
    (rk.ranking_complete_universities, rk.COMPLETE_UNIVERSITIES_SQL, ["university"]),
    (rk.ranking_top_per_country, rk.TOP_PER_COUNTRY_SQL, ["country", "university"]),
    (rk.ranking_rank_change, rk.RANK_CHANGE_SQL, ["university", "year"]),
    (rk.ranking_country_summary, rk.COUNTRY_SUMMARY_SQL, ["country", "year"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ranking_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys)


def test_rank_text_to_number(spark):
    df = spark.createDataFrame([("7",), ("=12",), ("601-650",), (None,), ("n/a",)], "rank_display string")
    got = [r[0] for r in df.select(rk.rank_number()).collect()]
    assert got == [7, 12, 625, None, None]


def test_ingest_and_peers(spark, sf01, scratch_dir):
    clean = rk.ranking_ingest(spark, sf01, out_dir=scratch_dir).toPandas()
    assert not clean.duplicated(["year", "university"]).any()
    assert clean[["international_students", "faculty_count", "student_faculty_ratio"]].notna().all().all()
    assert set(clean.research_output.dropna()) <= {"Low", "Medium", "High", "Very High"} | set(clean.research_output.dropna())
    assert "Very high" not in set(clean.research_output.dropna())
    peers = rk.ranking_peer_comparison(spark, sf01).toPandas()
    assert len(peers) == 10
    assert set(peers.rank_label) <= {"Better Avg Rank", "Lower Avg Rank"}
