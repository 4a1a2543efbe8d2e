"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, fold_of, sample_rows, with_fields

ORDERS = (1, 2, 3)
BINS = 1 << 16
#: Labelled documents that the model is fitted on, at most (about).
TRAINING_ROWS = 20_000
SMOOTHING = 0.1
#: Held-out documents: crc32 of doc_id modulo FOLDS is 0.
FOLDS = 5
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Characters scored at a time, which bounds the memory of a task.
SLICE = 1 << 20


def ngram_bins(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all n-grams, one row per order, and where each text's n-grams start.

    Texts are lower-cased; everything but letters counts as one separator sign.
    """
    lowered = ["\0\0" + t.lower() for t in texts]
    starts = np.cumsum([0, *map(len, lowered)])[:-1]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    codes = np.where(((codes >= 97) & (codes <= 122)) | ((codes >= 0xAA) & ((codes < 0x2000) | (codes > 0x206F))), codes, np.uint32(0))
    padded = np.append(codes, np.zeros(max(ORDERS), np.uint32))
    bins, h = np.empty((len(ORDERS), len(codes)), np.int32), np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        h = h * np.uint32(0x01000193) + padded[n - 1 : n - 1 + len(codes)] * np.uint32(0x9E3779B1) + np.uint32(n)
        if n in ORDERS:
            bins[ORDERS.index(n)] = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)
    return bins, starts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every bin in a batch, by language."""
    for batch in batches:
        table = pa.table({"lang": batch.column(0), "text": batch.column(1)})
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], lang))["text"].to_pylist()
            total = np.zeros(BINS, np.int64)
            for part in _parts(texts):
                total += np.bincount(ngram_bins([texts[i] for i in part])[0].ravel(), minlength=BINS)
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "bin", "n"])


def _parts(texts: list[str]) -> Iterator[range]:
    """Runs of texts of about SLICE characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE:
            yield range(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield range(first, len(texts))


def fit_languages(labelled: DataFrame, bound: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (a row per bin) from rows (lang, text).

    Fits on a hashed sample of about ``bound`` rows. All languages weigh the same beforehand.
    The counts that reach the driver are at most one per language and bin.
    """
    counts = sample_rows(labelled.where("lang is not null and text is not null"), bound, "text").select("lang", "text").mapInArrow(_counts, "lang string, bin long, n long")
    table = counts.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    matrix = np.full((BINS, len(languages)), SMOOTHING)
    matrix[table["bin"], np.searchsorted(languages, table["lang"])] += table["n"]
    return languages, np.log(matrix / matrix.sum(0)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """Most likely language of every text: ``docs`` (id columns..., text last) with lang_pred and score.

    ``score`` is the language's posterior probability. A null text, or one without a letter,
    is ``und`` with score 0, as is every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t and languages and LETTER.search(t)]
            for part in _parts([texts[i] for i in known]):
                at = [known[i] for i in part]
                bins, starts = ngram_bins([texts[i] for i in at])
                total = sum(np.add.reduceat(weights[b], starts, dtype=np.float64) for b in bins)
                odds = np.exp(total - total.max(1, keepdims=True))
                names[at], scores[at] = np.array(languages, object)[odds.argmax(1)], 1 / odds.sum(1)
            yield pa.record_batch([*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(names, pa.string()), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    return docs.select(*kept, "text").mapInArrow(run, with_fields(docs, kept, "lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (fold_of(FOLDS) == 0).alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), *model)
