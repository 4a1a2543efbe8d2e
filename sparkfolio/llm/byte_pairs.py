"""Byte-level BPE: texts to token ids by a vocabulary of ranked byte strings, and back.

Long texts are cut into overlapping chunks that many tasks work on. Each chunk is split into
pre-tokens on its own. A chunk that starts inside a word or a run of blanks begins with wrong
ones, but soon falls in step: from the first boundary that it shares with the chunk before,
both agree. The text is stitched there, and the pieces between stitches are encoded apart,
since merges never cross a pre-token. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, ranges, row_key, with_fields
from sparkfolio.session import cut_lineage

#: How texts are split into pre-tokens before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from the start of one chunk to the start of the next, and how far chunks overlap.
CHUNK = 32_768
OVERLAP = 2_048
#: The pattern looks at most this far past the end of a pre-token.
LOOKAHEAD = 3
#: The encoder's pattern matching overflows its stack on runs of blanks about ten times as long.
LONGEST_BLANK = 100_000
#: Token ids in one Arrow batch, so that long texts don't fill the memory.
BATCH_IDS = 4_000_000


class Vocabulary:
    """The ranked byte strings of a ``.tiktoken`` file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.blank = regex.compile(rf"\s{{{LONGEST_BLANK},}}")
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.flat = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Very long runs of blanks are cut out, as the one pre-token that they are."""
        parts, done = [], 0
        for run in self.blank.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1  # the last blank belongs to what follows
            parts += [self.split.encode_to_numpy(text[done : run.start()]), self.whole.encode_to_numpy(text[run.start() : end])]
            done = end
        parts.append(self.split.encode_to_numpy(text[done:]))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of all ids, end to end."""
        return self.flat[ranges(self.starts[ids], self.lengths[ids])]


_vocabularies: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each Python worker."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def stitches(text: str, first: int, last: int) -> list[int]:
    """Where pre-tokens of a chunk start between ``first`` and ``last``, other than by its cut end.

    Only starts at a blank after something else count: these don't depend on which letters
    and digits the Unicode version at hand knows.
    """
    last = min(last, len(text) - LOOKAHEAD)
    starts = (m.start() for m in regex.finditer(SPLIT_PATTERN, text))
    return [s for s in starts if max(first, 1) <= s <= last and text[s].isspace() and not text[s - 1].isspace()]


def _chunks(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                starts = range(0, len(text), chunk)
                yield pa.record_batch([pa.array([key] * len(starts)), pa.array(range(len(starts)), pa.int32()), pa.array([text[s : s + chunk + overlap] for s in starts])],
                                      names=["row_key", "chunk", "text"])

    return run


def _edges(chunk: int, overlap: int):
    """Boundaries in the overlap with the chunk before and with the one after, counted from where that overlap starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            heads = [stitches(t, 0, overlap) for t in texts]
            tails = [[s - chunk for s in stitches(t, chunk, chunk + overlap)] for t in texts]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                                  names=["row_key", "chunk", "head", "tail"])

    return run


def _encoded(path: str):
    """Ids for the texts of a column (row, text, ids); ids that are there already stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            start, held, size = 0, [], 0
            for i, (text, ids) in enumerate(zip(batch.column(1), batch.column(2)), 1):
                held.append(ids.values.to_numpy() if ids.is_valid else words.encode(text.as_py()))
                size += len(held[-1])
                if size >= BATCH_IDS or i == batch.num_rows:
                    offsets = np.cumsum([0, *map(len, held)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(held).astype(np.int32)))
                    yield pa.record_batch([batch.column(0).slice(start, i - start), lists], names=["row", "ids"])
                    start, held, size = i, [], 0

    return run


def encode_pieces(rows: DataFrame, rank_file: str) -> DataFrame:
    """Rows (row, ids) of rows (row, text, ids): texts are encoded where ids are null."""
    return rows.select("row", "text", "ids").mapInArrow(_encoded(rank_file), f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def encode_long(rows: DataFrame, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    """Token ids of long texts: (row_key, ids) for ``rows`` (row_key, text), whose chunks go to many tasks.

    A text with chunks that share no boundary (it holds a run without blanks, or of nothing
    else, longer than the overlap) is left out.
    """
    chunks = cut_lineage(rows.mapInArrow(_chunks(chunk, overlap), "row_key long, chunk int, text string").dropDuplicates(["row_key", "chunk"]))
    order, text = Window.partitionBy("row_key").orderBy("chunk"), Window.partitionBy("row_key")
    edges = chunks.mapInArrow(_edges(chunk, overlap), "row_key long, chunk int, head array<int>, tail array<int>")
    cuts = (
        edges.select("row_key", "chunk", F.lead("chunk").over(order).isNull().alias("last"), F.array_min(F.array_intersect("tail", F.lead("head").over(order))).alias("cut"))
        .select("row_key", "chunk", F.coalesce(F.lag("cut").over(order), F.lit(0)).alias("begin"), F.when(~F.col("last"), F.col("cut") + chunk).alias("end"),
                F.max(F.col("cut").isNull() & ~F.col("last")).over(text).alias("apart"))
        .where("not apart")
    )
    pieces = chunks.join(cuts, ["row_key", "chunk"]).select(
        F.struct("row_key", "chunk").alias("row"), F.expr("substring(text, begin + 1, coalesce(end, length(text)) - begin)").alias("text"), F.lit(None).cast("array<int>").alias("ids"))
    parts = encode_pieces(pieces, rank_file).groupBy(F.col("row.row_key").alias("row_key")).agg(F.array_sort(F.collect_list(F.struct("row.chunk", "ids"))).alias("parts"))
    return parts.select("row_key", F.flatten("parts.ids").alias("ids"))


def encode_texts(docs: DataFrame, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of all documents (doc_id, text): one row (doc_id, ids) each, in any order.

    Null and empty texts have no ids. Repeated rows and ids stay as they are; other columns
    are ignored. ``rank_file`` must be readable on every executor.
    """
    rows = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    short, long = rows.where(F.char_length("text") <= chunk), rows.where(F.char_length("text") > chunk)
    stitched = long.join(encode_long(long.select("row_key", "text"), rank_file, chunk, overlap), "row_key", "left")
    todo = short.withColumn("ids", F.lit(None).cast("array<int>")).unionByName(stitched)
    return encode_pieces(todo.select(F.col("doc_id").alias("row"), F.when(F.col("ids").isNull(), F.col("text")).alias("text"), "ids"), rank_file).withColumnRenamed("row", "doc_id")


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Adds the column ``bytes``, what the token ids in the column ``ids`` stand for.

    The bytes needn't be valid UTF-8, since a token may end inside a character. Null ids give
    no bytes; an id that the vocabulary lacks is an error. A column ``bytes`` is replaced.
    """
    kept = tokens.drop("bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            lists = batch.column("ids").to_pandas()
            found = pa.array([b"" if ids is None else words.decode(ids).tobytes() for ids in lists], pa.binary())
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, "bytes"])

    return kept.mapInArrow(run, with_fields(kept, kept.columns, "bytes binary"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes these decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(documents(spark, data_dir), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
