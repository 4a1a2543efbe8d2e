"""Grouping spelling variants: words of a vocabulary that differ by one letter.

Of two words one edit apart, either the first or the second half of one stands unchanged at
the same end of the other. So words meet in shards by their halves. Each shard indexes its
words by the ranks of their suffixes (an FM-index of the words with delimiters between them),
once as they are and once reversed: a half is matched exactly from its end of the word, then
the search goes on across the other half and allows one error.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.byte_repeats import suffix_array
from sparkfolio.session import cut_lineage

#: Letters of one byte in Latin-1; the index relies on that.
RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form stands for a word if it is at least so many times as frequent.
FORM_RATIO = 2
WORDS_PER_SHARD = 20_000


class WordIndex:
    """Suffix ranks of distinct words in sorted order, each between delimiters."""

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        order = suffix_array(text)
        self.size, self.words, self.letters = len(text), len(words), np.unique(text)[1:].tolist()
        # Which letter precedes the suffix of each rank; sorted by letter, this gives the rank of the longer suffix.
        self.preceding = np.sort(text[order - 1].astype(np.int64) * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals [low, high) of suffixes, once ``letter`` is put before them."""
        letter = np.asarray(letter, np.int64) * self.size
        return np.searchsorted(self.preceding, letter + low), np.searchsorted(self.preceding, letter + high)

    def one_edit_away(self, queries: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one edit apart, where the last ``exact`` letters of the query are unchanged."""
        flat = np.frombuffer(b"".join(queries), np.uint8)
        lengths = np.array([len(q) for q in queries])
        starts = np.cumsum(lengths) - lengths
        n = len(queries)
        # One row per search: query, letters still to match, rank interval, whether the error is spent.
        search = (np.arange(n), lengths, np.zeros(n, np.int64), np.full(n, self.words + 1), np.zeros(n, bool))
        found = []
        while len(search[0]):
            query, left, low, high, spent = search
            ends = spent & (left == 0)
            word, end = self.extend(0, low[ends], high[ends])
            found.append((query[ends][word < end], word[word < end] - 1))
            following = []

            def go_on(rows: np.ndarray, used: int, letter: np.ndarray | int | None, error: bool) -> None:
                a, b = (low[rows], high[rows]) if letter is None else self.extend(letter, low[rows], high[rows])
                some = a < b
                following.append((query[rows][some], left[rows][some] - used, a[some], b[some], (spent[rows] | error)[some]))

            inside = np.flatnonzero(left > 0)
            go_on(inside, 1, flat[starts[query[inside]] + left[inside] - 1], False)
            free = np.flatnonzero(~spent & (left <= (lengths - exact)[query]))
            go_on(free[left[free] > 0], 1, None, True)  # the word lacks this letter
            after = np.where(left[free] > 0, flat[starts[query[free]] + np.maximum(left[free], 1) - 1], 0)
            for letter in self.letters:
                go_on(free, 0, letter, True)  # the word has one more letter
                go_on(free[(left[free] > 0) & (after != letter)], 1, letter, True)  # the word has another one
            search = tuple(np.concatenate(column) for column in zip(*following))
        pairs = np.unique(np.concatenate([q.astype(np.int64) << 32 | w for q, w in found]))
        return pairs >> 32, pairs & 0xFFFFFFFF


def word_runs(docs: DataFrame) -> DataFrame:
    """All words of all documents (doc_id, text): rows (doc_id, word). Only A-Z become lower case; null texts have none."""
    run = F.col("word")
    ascii_only = F.octet_length(run) == F.char_length(run)
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word")).select(
        "doc_id", F.when(ascii_only, F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase)).alias("word"))


def vocabulary(runs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words (word, n) of rows with a column ``word``, without short and rare ones."""
    return runs.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _by_halves(words: DataFrame, shards: int) -> DataFrame:
    """Copies of words (word, n) for the shards where words with the same half meet.

    ``text`` is the word as seen from the half's end, and ``exact`` the half's length where the
    word asks for its own neighbours; elsewhere it is only there to be found.
    """
    size = F.char_length("word")

    def copies(side: str, text: Column, half: Callable[[Column], Column]) -> Column:
        shard = lambda length: F.pmod(F.xxhash64(F.lit(side), F.right(text, length)), F.lit(shards))
        lengths = F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))
        return F.transform(lengths, lambda length: F.struct(
            F.lit(side).alias("side"), shard(length).alias("shard"), text.alias("text"), F.when(length == half(size), length).alias("exact")))

    both = F.concat(copies("start", F.reverse("word"), lambda m: F.floor(m / 2)), copies("end", F.col("word"), lambda m: F.ceil(m / 2)))
    return words.select("n", F.explode(both).alias("c")).select("c.*", "n")


def _neighbours(table: pa.Table) -> pa.Table:
    """Of each word that asks in a shard: how many neighbours it has here, and the most frequent one."""
    mirrored = table["side"][0].as_py() == "start"
    count, exact = {}, {}
    for text, length, n in zip(table["text"].to_pylist(), table["exact"].to_pylist(), table["n"].to_pylist()):
        text = text.encode("latin-1")
        count[text] = n
        if length:
            exact[text] = length
    words, queries = sorted(count), sorted(exact)
    query, word = WordIndex(words).one_edit_away(queries, np.array([exact[q] for q in queries], np.int64)) if queries else (np.empty(0, np.int64),) * 2
    if not mirrored:  # words that share the first half too are found from there
        heads = [q[: len(q) - exact[q]] for q in queries]
        apart = np.array([not words[w].startswith(heads[q]) for q, w in zip(query.tolist(), word.tolist())], bool)
        query, word = query[apart], word[apart]
    plain = [w[::-1] if mirrored else w for w in words]
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=plain.__getitem__)] = np.arange(len(words))
    n = np.array([count[w] for w in words], np.int64)
    order = np.lexsort((place[word], -n[word], query))
    query, first, near = np.unique(query[order], return_index=True, return_counts=True)
    best = word[order][first]
    asked = [queries[q][::-1] if mirrored else queries[q] for q in query.tolist()]
    return pa.table({"word": pa.array([w.decode("latin-1") for w in asked], pa.string()), "n_near": pa.array(near, pa.int64()),
                     "form": pa.array([plain[w].decode("latin-1") for w in best.tolist()], pa.string()), "form_n": pa.array(n[best], pa.int64())})


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for ``forms`` (word, form): the last form that can be reached. Every round doubles the steps taken."""
    roots, moving = cut_lineage(forms.select("word", F.col("form").alias("root"))), True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moving = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Groups the variants in a vocabulary of distinct words (word, n).

    Two words are near if one inserted, deleted or replaced letter turns one into the other.
    A word's ``form`` is the most frequent near word (of ties, the first in code-point order)
    if it is ``ratio`` times as frequent or more, else null. ``root`` is where the chain of
    forms ends, the word itself if it has none. Returns word, form, root, n, n_near and form_n.
    Words may only hold letters up to U+00FF. Other columns are ignored.
    """
    words = cut_lineage(words.select("word", "n"))
    shards = max(1, math.ceil(2 * words.count() / WORDS_PER_SHARD))
    near = (
        _by_halves(words, shards).groupBy("side", "shard").applyInArrow(_neighbours, "word string, n_near long, form string, form_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    )
    suits = -F.col("best.rank") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(suits, F.col("best.form")).alias("form"), F.when(suits, -F.col("best.rank")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
