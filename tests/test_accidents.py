import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import accidents as acc

ORACLES = [
    (acc.accident_severity_shares, acc.SEVERITY_SHARES_SQL, ["year_date", "Severity"]),
    (acc.accident_rate_by_state_year, acc.RATE_BY_STATE_YEAR_SQL, ["State", "year_date"]),
    (acc.accident_time_pattern_shares, acc.TIME_PATTERN_SHARES_SQL, ["dimension", "value", "class"]),
    (acc.accident_wind_rose, acc.WIND_ROSE_SQL, ["class", "sector", "speed_band"]),
    (acc.accident_severe_county_share, acc.SEVERE_COUNTY_SHARE_SQL, ["state", "county"]),
    (acc.accident_top_streets, acc.TOP_STREETS_SQL, ["kind", "name"]),
    (acc.accident_distance_boxplot_stats, acc.BOXPLOT_SQL, ["class"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accident_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys)
