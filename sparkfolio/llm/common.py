"""Shared pieces: table access, row keys, numpy views of Arrow text, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfolio.session import cut_lineage, load

#: Odd multiplier of the polynomial hashes (arithmetic modulo 2^64) and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return load(spark, data_dir, "documents")


def row_key() -> F.Column:
    """A 64-bit key of a document row: equal only for rows with the same id and text."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Rows (row_key, row): every document row once, whole. Only texts of repeated rows are shuffled for it."""
    rows = docs.select(row_key().alias("row_key"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    repeated = cut_lineage(rows.groupBy("row_key").count().where("count > 1").select("row_key"))
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row"))
    return rows.join(repeated, "row_key", "left_anti").union(once)


def with_fields(df: DataFrame, kept: list[str], more: str) -> StructType:
    """Schema of the ``kept`` columns of ``df`` followed by new fields."""
    return StructType([df.schema[c] for c in kept] + StructType.fromDDL(more).fields)


def fold_of(folds: int) -> F.Column:
    """Fold of a row: crc32 of doc_id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def sample_rows(df: DataFrame, bound: int, *keys: str) -> DataFrame:
    """About ``bound`` rows at most, picked by a hash of ``keys`` so that reruns agree."""
    share = min(1.0, bound / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1_000_000)) < int(share * 1_000_000))


#: Rows of a table that may be broadcast.
SMALL_ROWS = 50_000


def join_small(df: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Left join of ``df`` to a table with one row per ``key`` (null equals null), broadcast if it is small."""
    small = cut_lineage(small.withColumnRenamed(key, f"_{key}"))
    if small.count() <= SMALL_ROWS:
        small = F.broadcast(small)
    return df.join(small, F.col(key).eqNullSafe(F.col(f"_{key}")), "left").drop(f"_{key}")


# --- text as numpy arrays -------------------------------------------------------------------


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, end to end, and their n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut documents (given by offsets) into runs of whole documents of about ``size`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any bits of the result serve as a hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Powers:
    """Powers of the hash base and its inverse, kept and extended as longer inputs come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, factor in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[i] * BASE^-i``; ``span_hash`` turns two of them into a hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * POWERS(len(values) + 1)[1][:-1], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal content gives equal hashes wherever it stands."""
    return mix((sums[end] - sums[start]) * POWERS(len(sums))[0][start])


def word_spans(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words ([^\\x20\\x09-\\x0D]+), and each document's first word index."""
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = (flat != 32) & ((flat < 9) | (flat > 13))
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(flat))]  # a word ends with its document
    start[cuts] = inside[1:-1][cuts]
    end[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each document's first word index (n + 1 values)."""
    starts, ends, first = word_spans(flat, offsets)
    return span_hash(prefix_sums(flat), starts, ends), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` consecutive words, document bounds ignored."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    at = np.arange(n)
    return span_hash(prefix_sums(words), at, at + width)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of [start, start + length) for all pairs, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


# --- graphs ---------------------------------------------------------------------------------


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b long): rows (node, component).

    ``component`` is the smallest node that can be reached. Alternates two steps, each a
    grouped minimum: every node passes the smallest neighbour to its larger neighbours, then
    to its smaller ones, until only stars around the smallest nodes are left. Steps write to
    the checkpoint folder. No node's neighbours are gathered in a list, and sums combine
    before the shuffle, so that a hub with very many links stays cheap.
    """
    star = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = (0, None)
    while not star.isEmpty():
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        star = cut_lineage(
            large.join(small, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct()
        )
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
