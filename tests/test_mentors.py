import math

import numpy as np
import pytest

from conftest import assert_frames_match, duck
from sparkfolio.plans import mentors as mt

ORACLES = [
    (mt.mentor_alignment_length, mt.ALIGNMENT_LENGTH_SQL, ["dimension", "value"]),
    (mt.mentor_activation_year_summary, mt.ACTIVATION_YEAR_SUMMARY_SQL, ["year"]),
    (mt.mentor_call_cadence, mt.CALL_CADENCE_SQL, ["Match_ID_18Char"]),
    (mt.mentor_interest_vocabulary, mt.INTEREST_VOCABULARY_SQL, ["side", "item"]),
    (mt.mentor_rationale_bigrams, mt.RATIONALE_BIGRAMS_SQL, ["Match_ID_18Char", "bigram"]),
    (mt.mentor_top_note_bigrams, mt.TOP_NOTE_BIGRAMS_SQL, ["Program_Type", "bigram"]),
    (mt.mentor_bigram_outcome, mt.BIGRAM_OUTCOME_SQL, ["bigram"]),
    (mt.mentor_note_log_odds, mt.NOTE_LOG_ODDS_SQL, ["bigram"]),
    (mt.mentor_note_term_matrix, mt.NOTE_TERM_MATRIX_SQL, ["Match_ID_18Char", "Completion_Date", "bigram"]),
]


@pytest.mark.parametrize("fn,sql,keys", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_mentor_queries_match_sql(spark, fn, sql, keys, which, sf01, odd_dir):
    base = sf01 if which == "sf0.01" else odd_dir
    got = fn(spark, base).toPandas()
    want = duck(sql, base)
    assert_frames_match(got, want, keys, rel=1e-9, abs_=1e-9)


def test_survival_matches_brute_force(spark, sf01):
    got = mt.mentor_match_survival(spark, sf01).toPandas()
    m = duck(mt._MATCHES_SQL + "x AS (SELECT 1) SELECT Program_Type, Match_Length, Stage FROM m", sf01)
    for group, sub in [("All", m)] + [(g, m[m.Program_Type == g]) for g in m.Program_Type.unique()]:
        t = sub.Match_Length.to_numpy()
        e = (sub.Stage == "Closed").to_numpy()
        s, var = 1.0, 0.0
        g = got[got.group == group].sort_values("time")
        for _, row in g.iterrows():
            n = (t >= row.time).sum()
            d = ((t == row.time) & e).sum()
            assert row.n_risk == n and row.n_event == d
            s *= 1 - d / n
            if n > d:
                var += d / (n * (n - d))
            assert math.isclose(row.survival, s, rel_tol=1e-9, abs_tol=1e-12)
        assert (np.diff(g.survival.to_numpy()) <= 1e-12).all()


def test_anova_matches_numpy(spark, sf01):
    got = mt.mentor_start_year_anova(spark, sf01).toPandas()
    m = duck(mt._MATCHES_SQL + "x AS (SELECT 1) SELECT year(Match_Activation_Date) AS y, Match_Length FROM m", sf01)
    m = m[~m.y.isin([2023, 2024])]
    groups = [g.Match_Length.to_numpy() for _, g in m.groupby("y")]
    grand = m.Match_Length.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    row = got[got.row_type == "anova"].iloc[0]
    assert math.isclose(row.ss_between, ssb, rel_tol=1e-9) and math.isclose(row.ss_within, ssw, rel_tol=1e-9)
    assert 0 <= row.p_value <= 1
    pairs = got[got.row_type == "pair"]
    assert len(pairs) == len(groups) * (len(groups) - 1) // 2
    assert (pairs.lower <= pairs["diff"]).all() and (pairs["diff"] <= pairs.upper).all()


def _haversine(lon1, lat1, lon2, lat2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(a))


def test_distance_matches_brute_force(spark, sf01):
    got = mt.mentor_match_distance(spark, sf01).toPandas().set_index("Match_ID_18Char")
    shapes = duck("SELECT DISTINCT * FROM block_groups", sf01)
    cent = {}
    for gid, g in shapes.groupby("GEOID20"):
        tot, sx, sy = 0.0, 0.0, 0.0
        for _, ring in g.groupby("piece"):
            ring = ring.sort_values("seq")
            x, y = ring.lon.to_numpy(), ring.lat.to_numpy()
            cr = x[:-1] * y[1:] - x[1:] * y[:-1]
            a = cr.sum() / 2
            if a == 0:
                continue
            cx = ((x[:-1] + x[1:]) * cr).sum() / (6 * a)
            cy = ((y[:-1] + y[1:]) * cr).sum() / (6 * a)
            tot += abs(a); sx += abs(a) * cx; sy += abs(a) * cy
        cent[gid] = (sx / tot, sy / tot)
    checked = 0
    for mid, row in got.iterrows():
        if row.big_bg in cent and row.little_bg in cent:
            want = _haversine(*cent[row.big_bg], *cent[row.little_bg])
            assert math.isclose(row.distance_km, want, rel_tol=1e-9, abs_tol=1e-9)
            checked += 1
        else:
            assert row.distance_km is None or math.isnan(row.distance_km)
    assert checked > 0


def _py_tokens(text):
    import regex

    return [w for w in regex.split(r"\s+", regex.sub(r"[^\p{L}\p{N}']", " ", text.lower())) if w]


def test_sentiment_matches_python(spark, sf01):
    import regex

    got = mt.mentor_note_sentiment(spark, sf01).toPandas().set_index("Match_ID_18Char")
    notes = duck("SELECT DISTINCT * FROM mentor_calls", sf01)
    notes = notes[notes.Match_Support_Contact_Notes.notna()]
    from sparkfolio.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS

    lex = {**{w: 1.0 for w in POSITIVE_WORDS}, **{w: -1.0 for w in NEGATIVE_WORDS}}
    for mid, g in notes.groupby("Match_ID_18Char"):
        scores = []
        for text in g.Match_Support_Contact_Notes:
            sent = [_py_tokens(s) for s in regex.split(r"[.!?\r\n]+", text)]
            sent = [s for s in sent if s]
            if sent:
                scores.append(np.mean([sum(lex.get(w, 0.0) for w in s) / math.sqrt(len(s)) for s in sent]))
        want = np.mean(scores) if scores else None
        row = got.loc[mid]
        assert row.notes == len(g)
        if want is None:
            assert row.mean_sentiment is None or math.isnan(row.mean_sentiment)
        else:
            assert math.isclose(row.mean_sentiment, want, rel_tol=1e-9, abs_tol=1e-12)


def test_tobit_is_a_likelihood_maximum(spark):
    from sparkfolio.operators.models import tobit_right_censored

    # Made-up censored data for the test: y = 5 + 0.3 x + noise, censored above 18.
    rng = np.random.default_rng(1)
    x = rng.normal(40, 10, 300)
    y = 5 + 0.3 * x + rng.normal(0, 4, 300)
    c = y > 18
    yo = np.where(c, 18.0, y)
    df = spark.createDataFrame([(float(a), float(b), bool(cc)) for a, b, cc in zip(x, yo, c)],
                               "x double, y double, cens boolean")
    est = tobit_right_censored(df, "y", "cens", ["x"]).toPandas().set_index("term")

    def loglik(b0, b1, ls):
        s = math.exp(ls)
        r = (yo - b0 - b1 * x) / s
        up = np.array([math.log(0.5 * math.erfc(v / math.sqrt(2))) for v in r])
        return float(np.where(c, up, -ls - 0.5 * math.log(2 * math.pi) - 0.5 * r * r).sum())

    theta = [est.loc["(Intercept)", "estimate"], est.loc["x", "estimate"], est.loc["log_sigma", "estimate"]]
    best = loglik(*theta)
    assert math.isclose(best, est.loglik.iloc[0], rel_tol=1e-6)
    for i in range(3):
        for h in (1e-3, -1e-3):
            t2 = list(theta)
            t2[i] += h
            assert loglik(*t2) <= best + 1e-9
