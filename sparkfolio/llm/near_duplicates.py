"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian candidate pruning.

MinHash values cut in bands bring likely pairs together. Inside a band's bucket the values of
two documents are compared a few at a time; as soon as what has been seen makes it very
unlikely that their similarity reaches the threshold, the pair is dropped. The rest is
verified on the complete sets of n-grams.

No list of pairs is ever written. A bucket passes on only as many links as keep its surviving
pairs connected. Documents linked that way are then compared exactly, in blocks, each block
pair in one task, which counts links on the spot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import components, documents, row_key, slices, text_bytes, window_hashes, word_hashes
from sparkfolio.session import cut_lineage

NGRAM_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 values: a pair at the threshold shares no band with probability 0.00007.
BANDS, BAND_VALUES = 24, 5
#: A pair is dropped when its chance of reaching the threshold falls below this.
TOLERANCE = 1e-5
#: Values compared between two looks at the chance.
STEP = 12
#: Members of a bucket whose pairs are pruned; larger buckets go to verification as they are.
BUCKET = 256
#: Members of a group that are verified together.
BLOCK = 256
#: Bytes of text hashed at a time.
SLICE = 1 << 20

_numbers = np.random.default_rng(7)
FACTORS = _numbers.integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(flat: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; one n-gram of all words if there are fewer."""
    words, first = word_hashes(flat, offsets)
    grams = window_hashes(words, NGRAM_WORDS)
    short = {n: window_hashes(words, n) for n in range(1, NGRAM_WORDS)}
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        n = b - a
        sets.append(np.unique(grams[a : b - NGRAM_WORDS + 1]) if n >= NGRAM_WORDS else short[n][a : a + 1] if n else grams[:0])
    return sets


def set_keys(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each n-gram set, of sets laid end to end."""
    return np.add.reduceat(grams * (grams >> np.uint64(17) | np.uint64(1)), starts).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of the n-gram set, MinHash values (their lowest bytes) and band keys of every text with a word."""
    for batch in batches:
        ids = batch.select(["doc_id", "row_key"])
        flat, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets, SLICE):
            sets = ngram_sets(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            full = [i for i, s in enumerate(sets) if len(s)]
            if not full:
                continue
            grams = np.concatenate([sets[i] for i in full])
            starts = np.cumsum([0, *(len(sets[i]) for i in full)])[:-1]
            values = np.stack([np.minimum.reduceat((grams * f) >> np.uint64(32), starts) for f in FACTORS], 1)
            bands = values.reshape(-1, BANDS, BAND_VALUES)
            keys = np.full(bands.shape[:2], 7, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_VALUES):
                keys = (keys ^ bands[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            yield pa.record_batch([
                *ids.take(pa.array(np.array(full) + a)).columns, pa.array(set_keys(grams, starts)),
                pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())),
            ], names=["doc_id", "row_key", "set_key", "signature", "bands"])


def least_matches(n: int, threshold: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Matches among n values below which a pair is dropped.

    With every similarity equally likely beforehand, the chance that it is ``threshold`` or
    more after m matches is that of at most m successes in n + 1 trials.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if chance >= tolerance:
            return m
    return n


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member reachable from each of n members over links a - b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _prune(table: pa.Table) -> pa.Table:
    """Links that connect the pairs of each bucket which survive the comparison of their values."""
    order = np.argsort(table["band"].to_numpy(), kind="stable")
    band, keys = table["band"].to_numpy()[order], table["set_key"].to_numpy()[order]
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)[order]
    edges = np.append(np.flatnonzero(np.diff(band, prepend=~band[0])), len(band))
    ends = np.repeat(edges[1:], np.diff(edges))
    later = ends - np.arange(len(band)) - 1
    found_a, found_b = [], []
    for part in np.array_split(np.arange(len(band)), later.sum() // 500_000 + 1):
        a = np.repeat(part, later[part])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[part]) - later[part], later[part])
        matches = np.zeros(len(a), int)
        for at in range(0, values.shape[1], STEP):
            matches += (values[a, at : at + STEP] == values[b, at : at + STEP]).sum(1)
            alive = matches >= least_matches(min(at + STEP, values.shape[1]))
            a, b, matches = a[alive], b[alive], matches[alive]
        found_a.append(a)
        found_b.append(b)
    label = local_components(len(band), np.concatenate(found_a), np.concatenate(found_b))
    linked = np.flatnonzero(label != np.arange(len(band)))
    return pa.table({"a": keys[linked], "b": keys[label[linked]]})


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) over which every pair that may reach the threshold is connected.

    ``sets`` has set_key, signature and bands, one row per distinct n-gram set.
    """
    bands = sets.select("set_key", F.explode("bands").alias("band"))
    buckets = cut_lineage(bands.groupBy("band").agg(F.count("*").alias("members"), F.min("set_key").alias("first")).where("members > 1"))
    shared = bands.join(buckets, "band")
    large = shared.where(F.col("members") > BUCKET).select(F.col("set_key").alias("a"), F.col("first").alias("b"))
    groups = max(64, buckets.where(F.col("members") <= BUCKET).agg(F.sum("members")).first()[0] or 0) // 20_000 + 64
    small = (
        shared.where(F.col("members") <= BUCKET).select("band", "set_key").join(sets.select("set_key", "signature"), "set_key")
        .groupBy(F.pmod(F.xxhash64("band"), F.lit(groups)).alias("g")).applyInArrow(_prune, "a long, b long")
    )
    return large.where("a <> b").union(small).distinct()


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["set_key", "copies", "component", "blocks", "grams"]
    for batch in batches:
        flat, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets, SLICE):
            sets = ngram_sets(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            # Where ids repeat, other texts may come along with the one that was asked for.
            right = [bool(len(s)) and key == set_keys(s, np.zeros(1, int))[0] for s, key in zip(sets, batch["set_key"][a:b].to_pylist())]
            part = pa.record_batch([*(batch[c][a:b] for c in names[:-1]), pa.array([s.tobytes() for s in sets], pa.binary())], names=names)
            yield part.filter(pa.array(right, pa.bool_()))


def _verify(table: pa.Table) -> pa.Table:
    """Exact similarities of all pairs of a task's blocks: links counted, and a few that connect them."""
    by = ("component", "i", "j", "set_key")
    table = table.sort_by([(c, "ascending") for c in by])
    table = table.filter(pa.array(np.any([np.diff(table[c].to_numpy(), prepend=table[c][0].as_py() - 1) != 0 for c in by], 0)))  # rows may repeat
    key, copies, block = (table[c].to_numpy() for c in ("set_key", "copies", "block"))
    i, j = table["i"].to_numpy(), table["j"].to_numpy()
    same = (np.diff(table["component"].to_numpy()) == 0) & (np.diff(i) == 0) & (np.diff(j) == 0)
    cuts = [0, *(np.flatnonzero(~same) + 1).tolist(), len(key)]
    grams = table["grams"].to_pylist()
    keys, links, least = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        sets = [np.frombuffer(g, np.uint64) for g in grams[a:b]]
        size = np.array([len(s) for s in sets])
        where = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owner, common = np.repeat(np.arange(b - a), size), np.zeros((b - a, b - a))
        order = np.argsort(where, kind="stable")
        where, owner = where[order], owner[order]
        for low in range(0, int(where[-1]) + 1, 8192):  # columns of the incidence matrix at a time
            x, y = np.searchsorted(where, (low, low + 8192))
            part = np.zeros((b - a, min(8192, int(where[-1]) + 1 - low)), np.float32)
            part[owner[x:y], where[x:y] - low] = 1
            common += part @ part.T
        similar = common >= SIMILARITY * (size[:, None] + size - common) - 1e-9
        np.fill_diagonal(similar, False)
        if i[a] != j[a]:  # pairs inside a block are another task's
            similar &= block[a:b, None] != block[a:b]
        label = local_components(b - a, *np.nonzero(similar))
        keys.append(key[a:b])
        links.append(similar @ copies[a:b])
        least.append(key[a:b][label])
    return pa.table({"set_key": np.concatenate(keys), "links": np.concatenate(links), "linked": np.concatenate(least)})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicates among documents (doc_id, text): similarity of word 5-gram sets 0.8 or more.

    Returns one row per document row: doc_id, class_id (smallest doc_id with the same n-gram
    set), n_links (other documents linked directly, copies included), component_id (smallest
    doc_id reachable over links), kept (the row that stays of each component) and row_key. A
    text of fewer than five words counts as one n-gram. Null texts and texts without a word
    link with nothing and stay. Rows repeated as a whole count as copies and are marked alike.
    """
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    first = F.struct("doc_id", "row_key")
    signed = cut_lineage(rows.mapInArrow(_signatures, "doc_id long, row_key long, set_key long, signature binary, bands array<long>"))
    classes = cut_lineage(signed.groupBy("set_key").agg(F.min(first).alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    groups = components(candidate_links(classes.select("set_key", "signature", "bands")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    wanted = cut_lineage(groups.withColumnRenamed("node", "set_key").join(sizes, "component").join(classes.select("set_key", "first.row_key", "copies"), "set_key"))

    # One text of every class that needs verification; a block meets every other in one task.
    texts = rows.join(wanted, "row_key")
    grams = texts.select("set_key", "copies", "component", "blocks", "text").mapInArrow(_sets_of, "set_key long, copies long, component long, blocks long, grams binary")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    met = grams.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other", "blocks")
    tasks = wanted.agg(F.sum("blocks")).first()[0] or 0
    verified = cut_lineage(met.groupBy(F.pmod(F.xxhash64("component", "i", "j"), F.lit(tasks // 1000 + 64)).alias("g")).applyInArrow(_verify, "set_key long, links long, linked long"))
    links = verified.groupBy("set_key").agg(F.sum("links").alias("links"))
    joined = components(verified.select(F.col("set_key").alias("a"), F.col("linked").alias("b")))

    classes = classes.select("set_key", "first", "copies").join(links, "set_key", "left").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    classes = cut_lineage(classes)
    names = classes.groupBy("component").agg(F.min("first").alias("stays"))
    classes = cut_lineage(classes.join(names, "component").select("set_key", F.col("first.doc_id").alias("class_id"), "stays", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("doc_id", "row_key", "set_key").join(classes, "set_key").select(
        "doc_id", "class_id", "n_links", F.col("stays.doc_id").alias("component_id"), (F.col("row_key") == F.col("stays.row_key")).alias("kept"), "row_key")
    plain = rows.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "row_key")
    return found.union(plain)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(documents(spark, data_dir)).drop("row_key")
