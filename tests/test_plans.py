"""Plan checks: pruned scans, partial top-k before shuffles, no Python in descriptive jobs."""

import pytest

from sparkfolio.plans import accidents, forecasts, layoffs, mentors, tennis


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf01):
    p = plan(accidents.accident_wind_rose(spark, sf01))
    assert "ReadSchema: struct<ID:string,Severity:int,Wind_Direction:string,Wind_Speed_mph:double>" in p


@pytest.mark.parametrize("fn", [forecasts.forecast_largest_errors, accidents.accident_top_streets,
                                mentors.mentor_top_note_bigrams])
def test_top_k_limits_before_shuffle(spark, sf01, fn):
    p = plan(fn(spark, sf01))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("fn", [accidents.accident_time_pattern_shares, forecasts.forecast_error_profile,
                                layoffs.layoff_price_reaction, mentors.mentor_call_cadence,
                                mentors.mentor_note_sentiment, tennis.tennis_player_season_stats])
def test_descriptive_jobs_stay_in_the_jvm(spark, sf01, fn):
    p = plan(fn(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
