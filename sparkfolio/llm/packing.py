"""Packing tokenised documents into training sequences of a fixed length.

Every document becomes its token ids plus an end id; longer ones are cut into pieces of one
full sequence, with the shorter piece first. Pieces are placed by bounded-space online
best-fit: a fixed number of sequences is open, a bitset keyed by free space finds the
tightest one that still holds the next piece, and when a new one is needed while all are
open, the fullest closes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents
from sparkfolio.session import cut_lineage

END_ID = 0
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 65_536
#: Pieces placed by one task; each task leaves at most a few sequences partly filled.
PIECES_PER_TASK = 60_000

#: How this family of byte-level tokenizers splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """Ids of texts as little-endian 32-bit bytes.

    Latin texts go through a faster implementation of the same vocabulary and merges; texts
    with any other character or an added token go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
        hidden = [c for c in range(256) if c not in set(shown)]
        byte = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.latin = tiktoken.Encoding("latin", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.other = re.compile("|".join([NOT_LATIN, *map(re.escape, added)]))

    def of(self, text: str) -> bytes:
        """All ids of ``text``."""
        if self.other.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.latin.encode_to_numpy(text).astype("<u4", copy=False).tobytes()


#: Anything but Latin letters, their accents and common punctuation.
NOT_LATIN = "[^\x00-\u024f\u2010-\u2027]"

_ids: dict[str, TokenIds] = {}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces_of(path: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _ids:
            _ids[path] = TokenIds(path)
        ids, end = _ids[path], np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = ids.of(text.as_py() or "") + end
                n = len(data) // 4
                cuts = [0, *range(n % size or size, n + 1, size)]
                rows += [(doc, i, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: list[int], size: int, open_limit: int) -> tuple[list[int], list[int]]:
    """Place pieces one by one; returns each one's sequence (numbered from 0) and offset there."""
    by_free: list[list[int]] = [[] for _ in range(size + 1)]
    bits, n_open, made = 0, 0, 0
    places, offsets = [], []
    for length in lengths:
        fitting = bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            which = by_free[free].pop()
            if not by_free[free]:
                bits ^= 1 << free
        else:
            free, which, made = size, made, made + 1
            if length < size:
                if n_open == open_limit:
                    fullest = (bits & -bits).bit_length() - 1
                    by_free[fullest].pop()
                    if not by_free[fullest]:
                        bits ^= 1 << fullest
                else:
                    n_open += 1
        places.append(which)
        offsets.append(size - free)
        left = free - length
        if left:
            by_free[left].append(which)
            bits |= 1 << left
        elif length < size:
            n_open -= 1
    return places, offsets


def _placed(size: int, open_limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table)
        places, offsets = best_fit(table["length"].to_pylist(), size, open_limit)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(np.array(places, np.int64) + first))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their places in sequences of ``size`` tokens.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids), sequence_id and
    offset. A null or empty text is the end id alone; repeated rows are packed as often as
    they stand; an empty table gives no rows; other columns are ignored. Texts are tokenised
    where they are read. Only the small piece table moves: it is written once and dealt in
    runs of about 60,000 pieces, longest first, so tasks stay small and waste little.
    """
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces_of(tokenizer_file, size), PIECES))
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .mapInArrow(_placed(size, open_limit), PIECES + ", sequence_id long, offset long")
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
