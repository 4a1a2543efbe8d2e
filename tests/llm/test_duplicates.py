"""Exact and near-duplicates, and repeated passages, against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkfolio.llm import byte_repeats, embeddings, exact, near_duplicates, word_repeats
from sparkfolio.llm.common import components

WORDS = [f"word{i}é" for i in range(300)]


def made_up_texts() -> list[tuple]:
    """Documents with copies, near copies, shared passages, odd white space, null and empty texts."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base = text(60), text(200)
    rows = [(i, text(rng.randint(1, 150))) for i in range(30)]
    rows += [(30 + i, f"{text(20)} {passage}\n{text(25)}") for i in range(6)]
    rows += [(40 + i, base.replace("word7", f"other{i}", 2)) for i in range(5)]
    rows += [(50, base), (51, base), (52, text(90) * 2), (53, None), (54, ""), (55, " \n\t "), (56, "one two"), (57, "one two"), (58, passage), (58, passage)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in made_up_texts()], "doc_id long, text string, kept string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, nothing):
    rows = made_up_texts()
    got = exact.duplicate_groups(docs).collect()
    sizes, keep = Counter(t or "" for _, t in rows), {}
    for i, t in rows:
        keep[t or ""] = max(i, keep.get(t or "", i))
    want = sorted((i, keep[t or ""], sizes[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(sizes)
    assert exact.duplicate_groups(nothing).count() == 0


def test_golomb_code_round_trip():
    rng = np.random.default_rng(2)
    for n, bits in ((0, 60), (1, 60), (2, 8), (1000, 60), (200, 8)):
        values = np.unique(rng.integers(0, 1 << bits, n, dtype=np.uint64))
        assert (exact.golomb_decode(exact.golomb_encode(values, bits)) == values).all()


@pytest.mark.parametrize("width", [8, 35])
def test_repeated_passages_of_words(docs, nothing, width):
    rows = made_up_texts()
    seen = Counter(tuple(w[i : i + width]) for _, t in rows for w in [words(t)] for i in range(len(w) - width + 1))
    want = []
    for doc, text in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(width)}
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sorted(map(tuple, word_repeats.strip_repeated_passages(docs, width).collect())) == sorted(want)
    assert word_repeats.strip_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("width", [64, 400])
def test_repeated_strings_of_bytes(docs, nothing, width):
    rows = [(i, (t or "").encode()) for i, t in made_up_texts()]
    seen = Counter(t[i : i + width] for _, t in rows for i in range(len(t) - width + 1))
    want = []
    for doc, data in rows:
        gone = {i + k for i in range(len(data) - width + 1) if seen[data[i : i + width]] > 1 for k in range(width)}
        spans = sum(i - 1 not in gone for i in gone)
        want.append((doc, len(data), len(gone), spans, bytes(x for i, x in enumerate(data) if i not in gone)))
    got = byte_repeats.strip_repeated_strings(docs, width).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)
    assert byte_repeats.strip_repeated_strings(nothing).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 300):
        data = np.tile(rng.integers(97, 99, max(1, n // 3), dtype=np.uint8), 3)
        text = data.tobytes()
        order = byte_repeats.suffix_array(data).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        classes = byte_repeats.shard_classes(data, 16)
        for i in range(len(text) - 15):
            for j in range(len(text) - 15):
                assert (classes[i] == classes[j]) == (text[i : i + 16] == text[j : j + 16])


def groups(nodes, links):
    """Smallest node reachable from each node."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicate_documents(docs, nothing):
    rows = made_up_texts()
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    least, counts = groups(range(len(rows)), links), Counter(i for i, _ in links)
    want = sorted((rows[i][0], counts[i], rows[least[i]][0]) for i in range(len(rows)))
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_links, r.component_id) for r in got) == want
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Sixty versions of one text, with buckets and blocks made so small that all are split."""
    rng = random.Random(8)
    base = [rng.choice(WORDS) for _ in range(150)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_pairs_are_pruned_only_when_unlikely():
    assert near_duplicates.least_matches(12) == 2 or near_duplicates.least_matches(12) < 12 * 0.8
    kept = [near_duplicates.least_matches(n) / n for n in (12, 60, 120)]
    assert kept == sorted(kept) and kept[-1] < 0.8


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(1000 + i, 1001 + i) for i in range(40)]
    least = groups({x for p in links for x in p}, links)
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(n, m) for n, m in least.items() if any(n in p and p[0] != p[1] for p in links)}


def test_near_duplicate_embeddings(spark):
    """Clusters of near, equal and scaled vectors, other labels, and vectors that can't be compared."""
    rng = np.random.default_rng(4)
    vectors = []
    for _ in range(40):
        centre = rng.normal(size=16)
        vectors += [(centre + rng.normal(size=16) * s, int(rng.integers(2))) for s in (0.0, 0.05, 0.1, 0.15, 0.2)]
    vectors += [(vectors[0][0], vectors[0][1]), (vectors[0][0] * 3, vectors[0][1]), (vectors[0][0], 1 - vectors[0][1]), (vectors[0][0], None)]
    rows = [(i, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    usable = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if i < 900 and label is not None}
    links = [(i, j) for i, (u, a) in usable.items() for j, (v, b) in usable.items() if i != j and a == b and u @ v >= 0.98]
    least, counts = groups([r[0] for r in rows], links), Counter(i for i, _ in links)
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert len(links) > 50
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got.collect()) == sorted((i, counts[i], least[i], least[i] == i) for i, _, _ in rows)
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
