"""Toxicity scores from maximum-scoring passages.

Every word has a log-odds weight, toxic against other documents, shrunk by a Dirichlet prior.
Ordinary words count slightly below zero, so the runs of words with the largest sums are the
toxic passages. A passage's sum is compared with what chance gives in a text of that length
(an extreme-value law), and the passages of a document are added up to its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, fold_of, sample_rows, slices, text_bytes, with_fields, word_hashes
from sparkfolio.llm.near_duplicates import FACTORS, ngram_sets
from sparkfolio.session import cut_lineage, load

#: Labelled documents that the model is fitted on, at most (about).
TRAINING_ROWS = 30_000
#: Held-out documents: crc32 of doc_id modulo FOLDS is 1.
FOLDS = 3
THRESHOLD = 0.7
#: Strength of the prior, in documents.
PRIOR = 50.0
#: Standard errors by which a word must prefer toxic documents. With millions of words to test, few pass by chance.
CLEARLY = 5.5
#: What an ordinary word costs a passage.
COST = 0.1
#: Bytes scored at a time, which bounds the memory of a task.
SLICE = 1 << 21

#: Lower case for A to Z; white space for ASCII punctuation and control characters.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[c for c in range(128) if not chr(c).isalnum()]] = 32


def passages(at: list[int], weights: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first word, last word, sum), in one pass (Ruzzo and Tompa).

    ``at`` and ``weights`` give the words of positive weight; every other word costs ``cost``.
    """
    found: list[tuple[int, int, float, float]] = []  # first word, last word, running sum before and after
    total, last = 0.0, -1
    for place, weight in zip(at, weights):
        before = total - cost * (place - last - 1)
        total, last = before + weight, place
        segment = (place, place, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= segment[2]:
                j -= 1
            if j < 0 or found[j][3] >= segment[3]:
                break
            segment = (found[j][0], segment[1], found[j][2], segment[3])
            del found[j:]
        found.append(segment)
    return [(first, end, after - before) for first, end, before, after in found]


class Model:
    """Weights of toxic words and what is needed to judge a passage's sum.

    ``decay`` and ``scale`` describe chance: the expected number of passages of sum S in n
    ordinary words is scale * n * exp(-decay * S). ``line`` turns a document's evidence into
    a probability.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, rates: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.weights = words[order], weights[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[words & np.uint64((1 << 20) - 1)] = True
        self.decay, self.scale, self.line = self._decay(weights, rates), 1.0, (0.0, 0.0)

    @staticmethod
    def _decay(weights: np.ndarray, rates: np.ndarray) -> float:
        """The positive root of E[exp(root * weight)] = 1 over ordinary text, by bisection."""
        low, high = 0.0, 20.0
        for _ in range(60):
            mid = (low + high) / 2
            mean = (rates * np.exp(mid * weights)).sum() + (1 - rates.sum()) * np.exp(-mid * COST)
            low, high = (mid, high) if mean < 1 else (low, mid)
        return max(low, 0.05)

    def find(self, column: pa.Array) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words and toxic passages of every text."""
        flat, offsets = text_bytes(column)
        out = []
        for a, b in slices(offsets, SLICE):
            words, first = word_hashes(FOLDED[flat[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
            hits = np.flatnonzero(self.filter[words & np.uint64((1 << 20) - 1)])
            where = np.minimum(np.searchsorted(self.words, words[hits]), max(len(self.words) - 1, 0))
            right = self.words[where] == words[hits] if len(hits) else np.zeros(0, bool)
            hits, weights = hits[right], self.weights[where[right]] if len(hits) else np.zeros(0)
            cuts = np.searchsorted(hits, first)
            for i in range(b - a):
                x, y = cuts[i], cuts[i + 1]
                out.append((int(first[i + 1] - first[i]), passages((hits[x:y] - first[i]).tolist(), weights[x:y].tolist()) if x < y else []))
        return out

    def evidence(self, n: int, found: list[tuple[int, int, float]]) -> float:
        """Sum over passages of log(1 + 1 / expected number by chance), on a log scale: a few extreme texts shouldn't set the line."""
        return float(np.log1p(sum(np.logaddexp(0, self.decay * s - np.log(self.scale * n)) for _, _, s in found)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.line[0] + self.line[1] * evidence, -30, 30)))


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of a batch, in how many toxic and other documents it stands."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        flat, offsets = text_bytes(batch.column(1))
        for a, b in slices(offsets, SLICE):
            words, first = word_hashes(FOLDED[flat[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
            ends = [np.unique(words[x:y]) for x, y in zip(first[:-1], first[1:])]
            distinct, where = np.unique(np.concatenate(ends), return_inverse=True)
            label = np.repeat(toxic[a:b], [len(e) for e in ends])
            yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(np.bincount(where[label], minlength=len(distinct))),
                                   pa.array(np.bincount(where[~label], minlength=len(distinct)))], names=["word", "toxic", "other"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three MinHash values of every text's word n-grams."""
    for batch in batches:
        flat, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets, SLICE):
            sets = ngram_sets(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            values = [pa.array([int((s * f).min()) >> 1 if len(s) else 0 for s in sets], pa.int64()) for f in FACTORS[:3]]
            yield pa.record_batch([batch["text_key"].slice(a, b - a), *values], names=["text_key", "m0", "m1", "m2"])


def without_near_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (toxic, text) less exact copies and nearly all near copies: of texts with a MinHash value in common, one stays."""
    rows = cut_lineage(rows.groupBy("text").agg(F.max("toxic").alias("toxic")).withColumn("text_key", F.xxhash64("text")))
    left = rows.select("text_key", "text").mapInArrow(_sketches, "text_key long, m0 long, m1 long, m2 long")
    for value in ("m0", "m1", "m2"):
        left = left.groupBy(value).agg(F.min(F.struct("text_key", "m0", "m1", "m2")).alias("r")).select("r.*")
    return rows.join(left.select("text_key"), "text_key", "left_semi").select("toxic", "text")


def fit_toxicity(labelled: DataFrame, bound: int = TRAINING_ROWS) -> Model:
    """Fit on rows (toxic, text): word weights, the law of chance, and the final line.

    Uses a hashed sample of about ``bound`` rows; what reaches the driver is the list of
    clearly toxic words and two numbers per sampled document.
    """
    sample = sample_rows(labelled.where("toxic is not null").select(F.col("toxic").cast("int").alias("toxic"), "text"), bound, "text")
    sample = cut_lineage(without_near_copies(sample))  # copies would lend weight to chance words
    docs = {r["toxic"]: (r["n"], r["words"]) for r in sample.groupBy("toxic").agg(F.count("*").alias("n"), F.sum(F.length("text") / 6).alias("words")).collect()}
    bad, good = (docs.get(k, (0, 0))[0] for k in (1, 0))
    words = sample.mapInArrow(_word_documents, "word long, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    share = bad / max(bad + good, 1)
    seen_in = F.col("a") + F.col("b")
    surplus = F.col("a") * F.log(F.col("a") / (seen_in * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (seen_in * (1 - share)))).otherwise(0.0)
    prior = PRIOR * seen_in / max(bad + good, 1)
    a, b = F.col("a") + prior, F.col("b") + prior
    weight = F.log(a / F.greatest(bad + PRIOR - a, F.lit(0.5))) - F.log(b / F.greatest(good + PRIOR - b, F.lit(0.5)))
    clear = words.where("a > 0").where((F.col("a") > seen_in * share) & (2 * surplus > CLEARLY**2)).select("word", weight.alias("weight"), b.alias("b")).toPandas()
    model = Model(clear["word"].to_numpy(np.int64).view(np.uint64), clear["weight"].to_numpy(float), clear["b"].to_numpy(float) / max(float(docs.get(0, (0, 1))[1] or 1), 1))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = model.find(batch.column(1))
            best = [max((s for _, _, s in f), default=0.0) for _, f in got]
            yield pa.record_batch([batch.column(0), pa.array([n for n, _ in got], pa.int64()), pa.array(best, pa.float64()), pa.array([[s for _, _, s in f] for _, f in got], pa.list_(pa.float64()))],
                                  names=["toxic", "n", "best", "sums"])

    seen = sample.mapInArrow(found, "toxic int, n long, best double, sums array<double>").toPandas()
    calm = seen[(seen["toxic"] == 0) & (seen["n"] > 0)]
    if len(calm):
        model.scale = len(calm) / float((calm["n"] * np.exp(-model.decay * calm["best"])).sum())
    evidence = np.array([model.evidence(max(n, 1), [(0, 0, s) for s in sums]) for n, sums in zip(seen["n"], seen["sums"])])
    model.line = _fit_line(evidence, seen["toxic"].to_numpy(float))
    return model


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression, by Newton steps."""
    design, at = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        at += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * at), -2, 2)
    return float(at[0]), float(at[1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text: ``docs`` (id columns..., text) with score, predicted and passages.

    ``passages`` lists the toxic passages as (first word, last word, sum), words counted from
    0. Null and empty texts have none and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("sum", pa.float64())])
        for batch in batches:
            found = model.find(batch.column(batch.schema.get_field_index("text")))
            score = model.probability(np.array([model.evidence(max(n, 1), f) for n, f in found]))
            yield pa.record_batch([*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)),
                                   pa.array([[{"first": a, "last": b, "sum": s} for a, b, s in f] for _, f in found], pa.list_(span))], names=[*kept, "score", "predicted", "passages"])

    return docs.select(*kept, "text").mapInArrow(run, with_fields(docs, kept, "score double, predicted int, passages array<struct<first: long, last: long, sum: double>>"))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (toxic, text) of the labelled documents outside the held-out third."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.where(fold_of(FOLDS) != 1).select("doc_id", "text").join(marks, "doc_id").select("toxic", "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = documents(spark, data_dir)
    model = fit_toxicity(training_rows(docs, load(spark, data_dir, "labels")))
    return score_toxicity(docs.select("doc_id", (fold_of(FOLDS) == 1).alias("held_out"), "text"), model).drop("passages")
