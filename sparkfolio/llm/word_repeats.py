"""Removing passages of words that repeat anywhere in a corpus.

Every document is cut into blocks of half a passage, which form the index. A repeated passage
covers at least one whole block of its other copy, so probing the index with every rolling
window of block length finds all of them. Around the hits, whole passages are compared and
joined to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, row_key, slices, text_bytes, window_hashes, word_hashes, word_spans
from sparkfolio.llm.exchange import PACKED, Packer, owner_bits, repeated_windows, unpacked

PASSAGE_WORDS = 35
#: Bytes of text hashed at a time, which bounds the memory of a task.
SLICE = 1 << 22
#: Bytes of a probe's hash. Chance hits only add passages to compare, so few will do.
PROBE_BYTES = 3


def _covered(starts: np.ndarray, reach_back: int, reach: int, n: int) -> np.ndarray:
    """Which of n places lie in [start - reach_back, start + reach) of any start."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, np.maximum(starts - reach_back, 0), 1)
    np.add.at(change, np.minimum(starts + reach, n), -1)
    return np.cumsum(change[:-1]) > 0


def _probes(width: int, bits: int):
    """Hashes of all rolling windows of block length; those of the blocks themselves are marked."""
    block = (width + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(bits, PROBE_BYTES)
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            flat, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets, SLICE):
                words, first = word_hashes(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                hashes, counts = window_hashes(words, block), np.diff(first)
                place = np.arange(len(words)) - np.repeat(first[:-1], counts)
                fits = (place + block <= np.repeat(counts, counts)) & np.repeat(counts >= width, counts)
                at = np.flatnonzero(fits)
                yield from packer.pack(hashes[at], at, place[at] % block == 0, keys[a:b], first[:-1])

    return run


def _passages(width: int, bits: int):
    """Hashes of all whole passages that hold a hit, for documents with hits."""
    block = (width + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(bits)
        for batch in batches:
            keys, hits = batch["row_key"].to_numpy(), batch["starts"].to_pylist()
            flat, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets, SLICE):
                words, first = word_hashes(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                hashes, wanted = window_hashes(words, width), np.zeros(len(words), bool)
                for i in range(a, b):
                    n = int(first[i - a + 1] - first[i - a]) - width + 1
                    if n > 0:
                        # The passage from p on holds the block at h if p lies in [h + block - width, h].
                        wanted[first[i - a] : first[i - a] + n] = _covered(unpacked(hits[i]), width - block, 1, n + width)[:n]
                at = np.flatnonzero(wanted)
                yield from packer.pack(hashes[at], at, np.ones(len(at), bool), keys[a:b], first[:-1])

    return run


def repeated_passages(rows: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Starts of all repeated passages of ``rows`` (doc_id, text, row_key): rows (row_key, starts).

    Both joins to the texts take the same columns, so that Spark moves the texts only once.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = owner_bits(size // 6)
    hits = repeated_windows(rows.select("row_key", "text").mapInArrow(_probes(width, bits), PACKED), PROBE_BYTES)
    passages = rows.join(hits, "row_key").select("doc_id", "text", "row_key", "starts").mapInArrow(_passages(width, bits), PACKED)
    return repeated_windows(passages)


def _strip(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = text_bytes(batch.column(1))
            starts, texts, counts = batch.column(2).to_pylist(), [], []
            for a, b in slices(offsets, SLICE):
                data = flat[offsets[a] : offsets[b]]
                begin, end, first = word_spans(data, offsets[a : b + 1] - offsets[a])
                data = data.tobytes()
                for i in range(a, b):
                    x, y = int(first[i - a]), int(first[i - a + 1])
                    gone = _covered(unpacked(starts[i]), 0, width, y - x) if starts[i] else np.zeros(y - x, bool)
                    stay = np.flatnonzero(~gone) + x
                    texts.append(b" ".join([data[p:q] for p, q in zip(begin[stay].tolist(), end[stay].tolist())]))
                    counts.append((y - x, int(gone.sum())))
            yield pa.record_batch([batch.column(0), pa.array([n for n, _ in counts], pa.int64()), pa.array([m for _, m in counts], pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "text"])

    return run


def strip_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Documents (doc_id, text) without words of passages that stand elsewhere too.

    A passage is ``width`` consecutive words of one document; it counts as repeated if the same
    words also start at any other place, in the same document or another. All its copies go.
    Returns doc_id, n_words, n_removed and the text left, its words joined by one space. Null
    and empty texts have no words; repeated rows lose all passages; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", row_key())
    found = repeated_passages(rows, width)
    return rows.join(found, "row_key", "left").select("doc_id", "text", "starts").mapInArrow(_strip(width), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words."""
    left = strip_repeated_passages(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
