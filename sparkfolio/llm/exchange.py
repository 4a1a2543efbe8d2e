"""Finding window hashes that stand in several places, without a row per window.

Every task packs the hashes of its windows, with their places, into one row for each owner of
a hash range. Owners see all windows of their range and answer with those that count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Windows that one owner compares, and owners at least.
PER_OWNER = 2_000_000
LEAST_BITS = 6

PACKED = "owner int, chunk long, hashes binary, steps binary, marks binary, row_keys binary, firsts binary"
ANSWERS = "chunk long, places binary, row_keys binary, firsts binary"


def owner_bits(windows: int) -> int:
    """Bits of a hash that name its owner, for a number of windows in all."""
    return max(LEAST_BITS, math.ceil(math.log2(max(windows, 1) / PER_OWNER)))


def planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of all values, byte by byte: planes of small values compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


class Packer:
    """Packs the windows of one task. ``width`` bytes of each hash are sent beside its owner."""

    def __init__(self, bits: int, width: int = 8) -> None:
        from pyspark import TaskContext

        self.bits, self.width, self.chunk = bits, width, TaskContext.get().partitionId() << 32

    def pack(self, hashes: np.ndarray, places: np.ndarray, marks: np.ndarray, row_keys: np.ndarray, firsts: np.ndarray, found: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """One chunk of documents: a row for each owner, and one that tells places from documents.

        ``places`` (increasing) count through all documents of the chunk; document i has key
        ``row_keys[i]`` and the places from ``firsts[i]``. ``marks`` says which windows others
        may match. ``found`` are places already known to count, which are only passed on.
        """
        if not len(hashes):
            return
        owners = (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange((1 << self.bits) + 1))
        rest, places, marks = hashes[order], places[order], marks[order]
        if self.width < 8:
            rest = rest << np.uint64(self.bits) >> np.uint64(64 - 8 * self.width)
        self.chunk += 1
        rows = [(-1 - self.chunk % 4096, self.chunk, None, None if found is None else found.astype("<i4").tobytes(), None, row_keys.tobytes(), firsts.astype("<i8").tobytes())]
        for owner in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[owner], cuts[owner + 1]
            rows.append((owner, self.chunk, planes(rest[a:b], self.width), planes(np.diff(places[a:b], prepend=0), 4), np.packbits(marks[a:b]).tobytes(), None, None))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 5))], names=[x.split()[0] for x in PACKED.split(", ")])


def repeated_windows(packed: DataFrame, width: int = 8) -> DataFrame:
    """Documents with windows whose hash stands in two or more places, one of them marked.

    Returns one row per document key: row_key and starts, to be read by ``unpacked``.
    """

    def answer(table: pa.Table) -> pa.Table:
        if table["owner"][0].as_py() < 0:
            return pa.table({"chunk": table["chunk"], "places": table["steps"], "row_keys": table["row_keys"], "firsts": table["firsts"]})
        sent = [from_planes(h, width) for h in table["hashes"].to_pylist()]
        marks = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=len(h)) for m, h in zip(table["marks"].to_pylist(), sent)]).astype(bool)
        hashes = np.concatenate(sent)
        merged, marked = np.sort(hashes), np.sort(hashes[marks])
        chunks, places = [], []
        for chunk, steps, h in zip(table["chunk"].to_pylist(), table["steps"].to_pylist(), sent):
            # Each sender's windows are looked up in the merged order by binary search.
            own = np.flatnonzero(np.searchsorted(merged, h, "right") - np.searchsorted(merged, h) > 1)
            if len(marked):
                own = own[marked[np.minimum(np.searchsorted(marked, h[own]), len(marked) - 1)] == h[own]]
            if len(own) and len(marked):
                chunks.append(chunk)
                places.append(np.cumsum(from_planes(steps, 4).astype(np.int64))[own].astype("<i4").tobytes())
        return pa.table({"chunk": pa.array(chunks, pa.int64()), "places": pa.array(places, pa.binary()), "row_keys": pa.nulls(len(chunks), pa.binary()), "firsts": pa.nulls(len(chunks), pa.binary())})

    def resolve(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(next(k for k in table["row_keys"].to_pylist() if k is not None), np.int64)
        firsts = np.frombuffer(next(f for f in table["firsts"].to_pylist() if f is not None), "<i8")
        places = np.unique(np.frombuffer(b"".join(p for p in table["places"].to_pylist() if p), "<i4"))
        which = np.searchsorted(firsts, places, "right") - 1
        begins = np.flatnonzero(np.diff(which, prepend=-1))
        starts = np.split((places - firsts[which]).astype("<i4"), begins[1:]) if len(begins) else []
        return pa.table({"row_key": pa.array(keys[which[begins]], pa.int64()), "starts": pa.array([x.tobytes() for x in starts], pa.binary())})

    answers = packed.groupBy("owner").applyInArrow(answer, ANSWERS)
    found = answers.groupBy("chunk").applyInArrow(resolve, "row_key long, starts binary")
    return found.groupBy("row_key").agg(F.first("starts").alias("starts"))  # rows repeated as a whole have the same starts


def unpacked(starts: bytes | None) -> np.ndarray:
    """The sorted starts of one document."""
    return np.frombuffer(starts or b"", "<i4")
