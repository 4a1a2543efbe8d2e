"""Traits, mood, phrases and drivers of match length against plain Python on the same tables."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from sparkfolio.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, STOP_WORDS
from sparkfolio.plans import mentor_traits, mentors


@pytest.fixture(params=["sf01", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def words(text):
    return [w for w in re.split(r"\s+", re.sub(r"[^\w']|_", " ", text.lower())) if w]


def mood(text):
    known, other, total = 0, 0, 0.0
    for sentence in re.split(r"[.!?\r\n]+", text):
        ws, scores = words(sentence), []
        for i, w in enumerate(ws):
            if w in POSITIVE_WORDS + NEGATIVE_WORDS:
                before = ws[max(i - 5, 0) : i]
                negated = sum(b in ("not", "no", "never", "none", "without", "cannot") or b.endswith("n't") for b in before)
                strong = sum(b in ("very", "really", "extremely") for b in before)
                scores.append((1 if w in POSITIVE_WORDS else -1) * (1 + 0.8 * strong) * (-1) ** negated)
        if ws:
            total += sum(scores) / math.sqrt(len(ws))
            known, other = known + bool(scores), other + (not scores)
    return total / (known + math.sqrt(math.log(1 + other))) if known + other else None


def dated_notes(base):
    return duck("""WITH c AS (SELECT DISTINCT * FROM mentor_calls)
        SELECT Match_ID_18Char AS id, Match_Length AS length, Match_Support_Contact_Notes AS note,
               Completion_Date - Match_Activation_Date <= 365 AS early FROM c
        WHERE Match_ID_18Char NOT IN (SELECT Match_ID_18Char FROM c WHERE Completion_Date IS NULL) AND note IS NOT NULL""", base)


def test_mood_of_sentences(spark):
    # Call notes made up for the test.
    texts = {"It was not good.": -1, "Not a very good day": -1, "They aren't worried": 1, "never not happy": 1, "Fun. Rain fell!": 1, "": None, "...": None, "Rain fell": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mentor_traits.shifted_sentiment("text").alias("score")).collect()
    for r in rows:
        assert r.score == pytest.approx(mood(r.text)) if texts[r.text] is not None else r.score is None
        assert texts[r.text] is None or np.sign(r.score) == texts[r.text]


def test_sentiment_shift(spark, base):
    scores = defaultdict(list)
    for r in dated_notes(base).itertuples():
        if (score := mood(r.note)) is not None:
            scores[r.id, "Early" if r.early is True else "Late"].append(score)
    got = {(r.Match_ID_18Char, r.period): (r.notes, r.mean_sentiment, r.sd_sentiment) for r in mentor_traits.mentor_sentiment_shift(spark, base).collect()}
    assert set(got) == set(scores)
    for key, own in scores.items():
        n, mean, sd = got[key]
        assert n == len(own) and mean == pytest.approx(np.mean(own), abs=1e-9)
        assert sd is None if n == 1 else sd == pytest.approx(np.std(own, ddof=1), abs=1e-9)


def test_length_phrases(spark, base):
    notes = dated_notes(base)
    median, kinds, counts = notes.length.median(), Counter(), Counter()
    for r in notes.itertuples():
        kind = "short" if r.length < median else "long"
        kinds[kind] += 1
        text = re.sub(r"\s+", " ", r.note.lower(), flags=re.A)
        for phrase, new in (("mss", "match support specialist"), ("match support specialist spoke with", ""), ("next contact in 30 days", "")):
            text = re.sub(rf"(?<![^\W_])(?<!')" + phrase + r"(?![^\W_]|')", new, text)
        ws = words(text)
        for a, b in zip(ws, ws[1:]):
            if not {a, b} & set(STOP_WORDS) and not re.search("[0-9]", a + b) and f"{a} {b}" not in ("support specialist", "phone email", "parent guardian"):
                counts[f"{a} {b}", kind] += 1
    kept = {b for b, _ in counts if counts[b, "long"] + counts[b, "short"] >= 5}
    sums = {k: sum(counts[b, k] + 1 for b in kept) for k in ("long", "short")}
    got = {r.bigram: tuple(r)[1:] for r in mentor_traits.mentor_length_phrases(spark, base).collect()}
    assert set(got) == kept and kept
    for b in kept:
        x, y = counts[b, "long"], counts[b, "short"]
        assert got[b][:2] == (x, y)
        assert got[b][2:] == pytest.approx((x / kinds["long"], y / kinds["short"], math.log((x + 1) / sums["long"] / ((y + 1) / sums["short"]))))


def test_trait_tests(spark, base):
    got = mentor_traits.mentor_trait_tests(spark, base).toPandas()
    assert set(got.trait) == {"gender", "race", "language", "age_gap", "interest", "cadence", "program", "education", "marital", "employment", "experience"}
    education = duck("""SELECT DISTINCT Match_ID_18Char, Match_Length, CASE
            WHEN lower(Big_Level_of_Education) IN ('some high school', 'high school graduate') THEN 'High School or Less'
            WHEN lower(Big_Level_of_Education) IN ('some college', 'associate degree', 'bachelors degree') THEN 'Undergraduate'
            WHEN lower(Big_Level_of_Education) IN ('masters degree', 'doctorate', 'phd', 'doctor of medicine (md)', 'juris doctorate (jd)') THEN 'Graduate' END AS level
        FROM mentor_calls WHERE level IS NOT NULL""", base)
    cadence = mentors.mentor_call_cadence(spark, base).toPandas().rename(columns={"bin": "level"}).dropna(subset=["level"])
    for trait, units in (("education", education), ("cadence", cadence)):
        own = got[got.trait == trait].set_index("level")
        groups = {level: g.Match_Length for level, g in units.groupby("level")}
        assert own.matches.to_dict() == {level: len(g) for level, g in groups.items()}
        between = sum(len(g) * (g.mean() - units.Match_Length.mean()) ** 2 for g in groups.values()) / (len(groups) - 1)
        within = sum(((g - g.mean()) ** 2).sum() for g in groups.values()) / (len(units) - len(groups))
        assert own.mean_length.to_dict() == pytest.approx({level: g.mean() for level, g in groups.items()})
        assert own.f_value.to_numpy() == pytest.approx(between / within) and own.p_value.between(0, 1).all()


def test_length_drivers(spark, base):
    """The table equals least squares on the same units, and no removal or return of a term lowers the criterion."""
    got = mentor_traits.mentor_length_drivers(spark, base).toPandas()
    units = mentor_traits.closed_matches(spark, base).toPandas()
    y = units.Match_Length.to_numpy(float)
    design = {t: units[[t]].to_numpy(float) for t in mentor_traits.DRIVER_NUMBERS}
    design |= {t: pd.get_dummies(units[t]).sort_index(axis=1).iloc[:, 1:].to_numpy(float) for t in mentor_traits.DRIVER_CATEGORIES}

    def fit(terms):
        x = np.column_stack([np.ones(len(y)), *(design[t] for t in design if t in terms)])
        b, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        return b, len(y) * np.log(((y - x @ b) ** 2).sum() / len(y)) + 2 * rank

    chosen = set(got.term) - {"intercept"}
    b, aic = fit(chosen)
    assert (got.n == len(y)).all() and got.estimate.to_numpy() == pytest.approx(b, rel=1e-5, abs=1e-5)
    assert all(fit(chosen ^ {t})[1] >= aic - 1e-6 for t in design)
    assert got.gvif.isna().sum() == 1 and (got.gvif.dropna() >= 1 - 1e-9).all()
