"""Token ids against the tokenizer itself, and exact round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from sparkfolio.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["we're", "they'll go", " ", "  ", "\n\n", "\t", "émile", "漢字かな", "12345", "½", "!?...", "'", "x" * 90, "😀", "don", "'t", "   ", " "]


def expected(text):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary(text)


@pytest.mark.parametrize("chunk, overlap", [(40, 40), (100, 30), (32_768, 2_048)])
def test_ids_do_not_depend_on_chunks(spark, chunk, overlap):
    rng = random.Random(chunk)
    texts = ["", None, " ", "a", "word " * 9000, "x" * 500 + " end", " " * 500 + "end", "'" * 41 + "re it's"]
    texts += ["".join(rng.choices(PARTS, k=rng.randrange(200))) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (None, "no id " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, PATH, chunk, overlap), PATH).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.bytes)) for r in got) == sorted((str(i), expected(t or ""), (t or "").encode()) for i, t, _ in rows)


def test_chunks_are_stitched(spark):
    """Texts with blanks are stitched; one without is left to be encoded whole."""
    rows = spark.createDataFrame([(1, "some words, and more. " * 50), (2, "x" * 1000)], "row_key long, text string")
    found = {r.row_key: r.ids for r in byte_pairs.encode_long(rows, PATH, 100, 30).collect()}
    assert found == {1: expected("some words, and more. " * 50)}


def test_very_long_blanks():
    """The tokenizer itself fails on a million blanks in a row."""
    words = byte_pairs.vocabulary(PATH)
    for text in ("a" + " " * 1_500_000 + "b", " " * 1_500_000, "a" + "\n" * 1_500_000 + "b c"):
        ids = words.encode(text)
        assert words.decode(ids).tobytes() == text.encode()
    run = "a" + " " * (byte_pairs.LONGEST_BLANK + 5) + "b" + "\n" * (byte_pairs.LONGEST_BLANK + 5)
    assert words.encode(run).tolist() == expected(run)


def test_digests_of_all_documents(spark, sf01):
    got = {r.doc_id: r for r in byte_pairs.encoded_documents(spark, sf01).collect()}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc in docs[::25]:
        ids, row = expected(doc.text or ""), got[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert all(got[d.doc_id].decoded_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest() for d in docs)
