"""Interest keywords in rationale bigrams against a direct search."""

from collections import Counter

import pytest

from sparkfolio.plans import mentors


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_keyword_hits_match_a_direct_search(spark, which, request):
    base = request.getfixturevalue(which)
    keywords = {r.keyword for r in mentors.interest_keywords(spark, base).collect()}
    assert set(mentors.EXTRA_KEYWORDS) < keywords and "" not in keywords
    m = mentors.matches(spark, base)
    want = Counter()
    for r in mentors.rationale_bigrams(m).collect():
        want[r[mentors.MATCH_ID]] += any(k in r.bigram.lower() for k in keywords)
    got = mentors.mentor_interest_keyword_hits(spark, base).collect()
    assert len(got) == m.where("Rationale_for_Match is not null").count() and sum(want.values()) > 0
    for r in got:
        assert r.hits == want[r[mentors.MATCH_ID]]
        assert r.level == ("Few" if r.hits <= 2 else "Many")
