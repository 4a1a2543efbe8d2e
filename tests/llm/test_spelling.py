"""Near words, forms and roots against all pairs of a small vocabulary."""

import random

from sparkfolio.llm import spelling


def near(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def grouped(words):
    out = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        out[w] = [best if best and words[best] >= 2 * n else None, len(others)]
    for w in words:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w].append(root)
    return {w: (form, root, words[w], near_words, form and words[form]) for w, (form, near_words, root) in out.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé", k=rng.randrange(5, 8))): rng.choice([3, 4, 7, 20, 100]) for _ in range(900)}
    words |= {"aaaaa": 3, "aaaaaa": 9, "aaaaaaa": 40, "x" * 3000: 5, "x" * 2999 + "ÿ": 50, "×÷×÷×": 8, "zzzzz": 3}
    for size in (100, 20_000):
        monkeypatch.setattr(spelling, "WORDS_PER_SHARD", size)
        table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, form string")
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
        assert got == grouped(words)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words(spark):
    docs = spark.createDataFrame([(1, "Émile's HÀUS, naïve2x ABC"), (2, None), (3, ""), (None, "Abc")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.word) for r in spelling.word_runs(docs).collect()) == sorted(
        [("1", "Émile"), ("1", "s"), ("1", "hÀus"), ("1", "naïve"), ("1", "x"), ("1", "abc"), ("None", "abc")])
    assert {(r.word, r.n) for r in spelling.vocabulary(spelling.word_runs(docs), 3, 2).collect()} == {("abc", 2)}
