"""Removing long byte strings that repeat anywhere in a corpus, by suffix arrays.

Sorting every suffix of a corpus would be wasteful where most text is unique, so documents are
first cut at anchors: in every string of the wanted length, the place with the smallest hash.
Equal strings have equal anchors. Segments around an anchor whose whole content stands
elsewhere are repeated throughout. Where contents differ around a shared anchor, one copy of
each is compared exactly: every shard of them gets a suffix array (Larsson and Sadakane) and
common prefixes (Kasai), and what a shard can't settle alone is looked up in the merged order
of all shards by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, prefix_sums, ranges, row_key, slices, span_hash, text_bytes, window_hashes
from sparkfolio.llm.exchange import PACKED, Packer, owner_bits, repeated_windows, unpacked
from sparkfolio.session import cut_lineage

STRING_BYTES = 400
#: Bytes of text hashed at a time, which bounds the memory of a task.
SLICE = 1 << 20


def segments(flat: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``width`` bytes that share an anchor, over documents given by offsets.

    Returns each run's first start, its number of starts, the hash at its anchor and the hash
    of all its bytes. Every start in every document belongs to exactly one run.
    """
    seed = width // 4
    span = width - seed + 1  # seeds in a string
    if len(flat) < width:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashes = window_hashes(flat, seed)
    places = np.uint64((1 << max(24, len(hashes).bit_length())) - 1)  # a tie of the upper bits goes to the first place
    ranked = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    # Sliding minimum from running minima in blocks, forwards and backwards.
    blocks = np.append(ranked, np.full(-len(ranked) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    starts = len(flat) - width + 1
    anchor = (np.minimum(back[:starts], ahead[span - 1 : span - 1 + starts]) & places).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - width + 1, 0)
    valid = ranges(offsets[:-1], sizes)
    anchor = anchor[valid]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    begin, count = valid[first], np.diff(first, append=len(valid))
    return begin, count, hashes[anchor[first]], span_hash(prefix_sums(flat), begin, begin + count + width - 1)


def _segment_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            flat, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets, SLICE):
                own = offsets[a : b + 1] - offsets[a]
                begin, count, anchor, content = segments(flat[offsets[a] : offsets[b]], own, width)
                doc = np.searchsorted(own, begin, "right") - 1
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(keys[a:b][doc]), pa.array((begin - own[doc]).astype(np.int32)), pa.array(count.astype(np.int32))],
                                      names=["anchor", "content", "row_key", "start", "count"])

    return run


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order (Larsson and Sadakane).

    Suffixes are sorted by eight bytes first. Then, with twice as many bytes settled each time,
    only groups that are still equal are sorted again, by the rank of what follows.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + n]
    order = np.argsort(first)
    new = np.diff(first[order], prepend=~first[order[:1]]) != 0
    group = np.flatnonzero(new)[np.cumsum(new) - 1]  # where each suffix's group begins in the order
    rank = np.zeros(n + 1, np.int64)  # the last one is for what lies beyond the end
    rank[order] = group + 1
    settled, tied = 8, np.arange(n)
    while True:
        differs = np.diff(group[tied]) != 0
        tied = tied[~(np.append(differs, True) & np.insert(differs, 0, True))]
        if not len(tied):
            return order
        follows = rank[np.minimum(order[tied] + settled, n)]
        by = np.argsort(group[tied] << 32 | follows)
        order[tied], follows = order[tied][by], follows[by]
        split = np.insert((np.diff(group[tied]) != 0) | (np.diff(follows) != 0), 0, True)
        group[tied] = tied[np.flatnonzero(split)[np.cumsum(split) - 1]]
        rank[order[tied]] = group[tied] + 1
        settled *= 2


def common_prefixes(data: bytes, here: list[int], there: list[int], width: int) -> list[int]:
    """Length, up to ``width``, of what the suffixes at ``here`` share with those at ``there`` (Kasai).

    ``here`` increases and ``there`` holds each one's predecessor in the suffix array: the next
    suffix shares at least one byte less than the last, so no byte is compared again.
    """
    lengths, last, shared = [], -2, 0
    for i, j in zip(here, there):
        shared = shared - 1 if i == last + 1 and shared else 0
        while shared < width and data[i + shared : i + shared + 64] == data[j + shared : j + shared + 64]:
            shared += 64
        while shared < width and data[i + shared] == data[j + shared]:
            shared += 1
        shared = min(shared, width)
        lengths.append(shared)
        last = i
    return lengths


def shard_classes(data: np.ndarray, width: int) -> np.ndarray:
    """For every place, a number that it shares with the places where the same ``width`` bytes start."""
    order = suffix_array(data)
    padded = np.append(data, np.zeros(width + 64, np.uint8))
    same = np.ones(len(order) - 1, bool)
    for at in (0, (width - 8) // 2, width - 8):  # most neighbours differ here already
        a, b = (np.lib.stride_tricks.sliding_window_view(padded, 8)[x + at] for x in (order[1:], order[:-1]))
        same &= (a == b).all(1)
    pairs = np.flatnonzero(same)
    pairs = pairs[np.argsort(order[pairs + 1])]
    lengths = common_prefixes(padded.tobytes(), order[pairs + 1].tolist(), order[pairs].tolist(), width)
    joined = np.zeros(len(order), bool)
    joined[pairs[np.array(lengths, int) >= width] + 1] = True
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(~joined)
    return classes


def _compared(width: int, bits: int):
    """Shards of segments: strings that repeat in the shard, and one of each for the other shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(bits)
        for batch in batches:
            keys, runs = batch["row_key"].to_numpy(), batch["runs"].to_pylist()
            flat, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets, SLICE):
                data, own = flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                begin, count = np.array(sorted((r["start"] + own[i - a], r["count"]) for i in range(a, b) for r in runs[i]), np.int64).reshape(-1, 2).T
                shard = data[ranges(begin, count + width - 1)]
                starts = ranges(np.cumsum(count + width - 1) - (count + width - 1), count)  # in the shard
                places = ranges(begin, count)  # in the documents
                distinct, first, where, times = np.unique(shard_classes(shard, width)[starts], return_index=True, return_inverse=True, return_counts=True)
                first = np.sort(first)
                hashes = span_hash(prefix_sums(shard), starts[first], starts[first] + width)
                yield from packer.pack(hashes, places[first], np.ones(len(first), bool), keys[a:b], own[:-1], places[times[where] > 1])

    return run


def _strip(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs, starts in zip(*(batch[c].to_pylist() for c in ("text", "runs", "starts"))):
                data = text.encode()
                begin = np.append([r["start"] for r in runs or []], unpacked(starts)).astype(np.int64)
                end = np.append([r["start"] + r["count"] - 1 for r in runs or []], unpacked(starts)).astype(np.int64) + width
                change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(change[: len(data)]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(begin) else data
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def strip_repeated_strings(docs: DataFrame, width: int = STRING_BYTES) -> DataFrame:
    """Documents (doc_id, text) without the bytes of strings that stand elsewhere too.

    Texts are UTF-8 bytes. A string of ``width`` bytes within one document is repeated if it
    also starts at any other place, overlapping ones and the same document included; all its
    copies go. Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes
    left, which may split a character. Null texts count as empty; repeated rows lose all
    strings; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", row_key())
    parts = rows.select("row_key", "text").mapInArrow(_segment_rows(width), "anchor long, content long, row_key long, start int, count int")
    # Small tables are written out before they are joined, so that Spark can split the rows of a frequent anchor.
    anchors = parts.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
    shared = cut_lineage(parts.join(cut_lineage(anchors.where("n > 1").select("anchor", "mixed")), "anchor"))
    contents = cut_lineage(
        shared.groupBy("anchor", "content", "mixed").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "count")).alias("one")).where("mixed or copies > 1"))
    per_document = lambda df: df.groupBy("row_key").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    whole = per_document(shared.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]))
    compared = per_document(contents.where("mixed").select("one.*"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = rows.join(compared, "row_key").select("doc_id", "text", "row_key", "runs").mapInArrow(_compared(width, owner_bits(size // 10)), PACKED)
    return (
        rows.join(whole, "row_key", "left").join(repeated_windows(shards), "row_key", "left")
        .select("doc_id", "text", "runs", "starts").mapInArrow(_strip(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    left = strip_repeated_strings(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
