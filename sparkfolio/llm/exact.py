"""Exact de-duplication of documents by a compressed exchange of fingerprints.

Each partition sorts the 64-bit fingerprints of its texts and sends them, Golomb-coded, to
the owners of their hash ranges. An owner answers each sender with a bitmap of the
fingerprints that it has seen more than once. Only the texts so marked are then shuffled and
grouped on their bytes, which settles what is really equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, row_key
from sparkfolio.session import cut_lineage

#: Fingerprints that one owner checks, and that one sender codes at a time.
PER_OWNER = 500_000
PER_SENDER = 1_000_000


def golomb_encode(values: np.ndarray, span_bits: int) -> bytes:
    """Code sorted distinct values below 2^span_bits: their gaps, split at a power of two.

    Quotients are stored in unary and remainders in binary, each in a stream of its own, so
    that both can be read back without a loop.
    """
    n = len(values)
    if not n:
        return b""
    low = max(0, span_bits - max(1, math.ceil(math.log2(n + 1))))
    gaps = np.diff(values, prepend=np.uint64(0))
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    stops = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1, np.uint8)
    unary[stops] = 1
    rest = ((gaps[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.packbits(unary)
    return np.array([n, low, len(head)], "<u4").tobytes() + head.tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The sorted values that ``golomb_encode`` was given."""
    if not code:
        return np.empty(0, np.uint64)
    n, low, size = (int(x) for x in np.frombuffer(code, "<u4", 3))
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, size, 12)))[:n]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    if low:
        rest = np.unpackbits(np.frombuffer(code, np.uint8, offset=12 + size), count=n * low).reshape(n, low)
        for bit in range(low):
            gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _send(owner_bits: int):
    """Per partition: one row for each owner, with the coded fingerprints and, kept at home, their row keys."""

    def coded(chunk: int, keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(prints, kind="stable")
        keys, prints = keys[order], prints[order]
        span = 64 - owner_bits
        owners = np.arange(1 << owner_bits, dtype=np.uint64)
        cuts = np.append(np.searchsorted(prints, owners << np.uint64(span)), len(prints))
        rows = []
        for owner, a, b in zip(owners.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            if a < b:
                distinct, counts = np.unique(prints[a:b], return_counts=True)
                code = golomb_encode(distinct - np.uint64(owner << span), span)
                rows.append((chunk, owner, code, np.packbits(counts > 1).tobytes(), counts.astype("<u4").tobytes(), keys[a:b].tobytes()))
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["chunk", "owner", "code", "repeated", "counts", "row_keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= PER_SENDER:
                yield coded(chunk, *(np.concatenate(c) for c in zip(*held)))
                chunk, held, size = chunk + 1, [], 0
        if size:
            yield coded(chunk, *(np.concatenate(c) for c in zip(*held)))

    def unsigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(pa.record_batch([b.column(0), b.column(1).view(pa.uint64())], names=["k", "p"]) for b in batches)

    return unsigned


def _answer(table: pa.Table) -> pa.Table:
    """An owner's answer to every sender: a bit for each fingerprint sent, set if it is not the only one."""
    sent = [golomb_decode(code) for code in table["code"].to_pylist()]
    own = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(s)).astype(bool) for r, s in zip(table["repeated"].to_pylist(), sent)]
    distinct, where, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    twice = counts > 1
    twice[where[np.concatenate(own)]] = True
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    maps = [np.packbits(m).tobytes() for m in np.split(twice[where], cuts)]
    return pa.table({"chunk": table["chunk"], "owner": table["owner"], "bitmap": pa.array(maps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Senders read the bitmaps and list the rows whose fingerprint is shared."""
    for batch in batches:
        found = []
        for counts, keys, bitmap in zip(*(c.to_pylist() for c in batch.columns)):
            counts = np.frombuffer(counts, "<u4")
            shared = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(counts)).astype(bool)
            found.append(np.frombuffer(keys, np.int64)[np.repeat(shared, counts)])
        if found:
            yield pa.record_batch([pa.array(np.concatenate(found))], names=["row_key"])


def shared_fingerprints(rows: DataFrame) -> DataFrame:
    """Keys of the ``rows`` (row_key long, fingerprint long) whose fingerprint stands in two or more rows."""
    owner_bits = max(4, math.ceil(math.log2(max(1, rows.count()) / PER_OWNER)))
    sent = cut_lineage(rows.select("row_key", "fingerprint").mapInArrow(
        _send(owner_bits), "chunk long, owner long, code binary, repeated binary, counts binary, row_keys binary"))
    answers = sent.select("chunk", "owner", "code", "repeated").groupBy("owner").applyInArrow(_answer, "chunk long, owner long, bitmap binary")
    return sent.join(answers, ["chunk", "owner"]).select("counts", "row_keys", "bitmap").mapInArrow(_suspects, "row_key long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) have equal texts, and which one of each group stays.

    Returns one row per document row: doc_id, keep_id (the largest doc_id of the group; that
    row stays), group_size, kept, text_sha256 and row_key. A null text counts as empty. If the row that
    stays is itself repeated, one copy is kept. Null ids rank below all others. Other columns
    are ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", row_key())
    suspects = shared_fingerprints(rows.select("row_key", F.xxhash64("text").alias("fingerprint"))).distinct()
    groups = (
        rows.join(suspects, "row_key", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    light = rows.groupBy("row_key", "doc_id", F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("copies"))
    return (
        light.join(groups, "text_sha256", "left")
        .withColumn("group_size", F.coalesce("group_size", "copies"))
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256", "row_key")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id of each stays."""
    return duplicate_groups(documents(spark, data_dir)).drop("row_key")
