"""Near-duplicate embeddings by product quantisation.

Vectors are put into inverted lists around coarse centroids, and what remains of each is
coded by subspaces. A query looks into every list that may hold a vector close enough, reads
distances from lookup tables, and computes the exact cosine where the coded distance, less the
error of the code, allows a link. Both bounds are geometric, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.common import components, sample_rows
from sparkfolio.llm.near_duplicates import local_components
from sparkfolio.session import cut_lineage, load

COSINE = 0.98
#: Vectors that the centroids and codes are fitted on, at most (about).
TRAINING_ROWS = 10_000
SUBSPACES, CODES = 8, 64
#: Vectors to a list on average, and members and queries that one task compares.
PER_LIST = 1000
MOST_LISTS = 1024
BLOCK = 2048


def centroids(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means centres (fewer if there are fewer distinct rows), from evenly spaced first centres."""
    rows = np.unique(rows, axis=0)
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return np.unique(centres, axis=0)


class Quantiser:
    """Coarse centroids and, for what is left, a codebook for each subspace."""

    def __init__(self, units: np.ndarray, lists: int) -> None:
        self.coarse = centroids(units, lists)
        rest = units - self.coarse[self.nearest(units)]
        self.cuts = np.linspace(0, units.shape[1], min(SUBSPACES, units.shape[1]) + 1).astype(int)
        self.books = [centroids(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]

    def nearest(self, units: np.ndarray) -> np.ndarray:
        return (units @ self.coarse.T - (self.coarse**2).sum(1) / 2).argmax(1)

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all subspaces, and the distance of each vector from what its code stands for."""
        rest = units - self.coarse[lists]
        codes = np.stack([(rest[:, a:b] @ book.T - (book**2).sum(1) / 2).argmax(1) for a, b, book in zip(self.cuts, self.cuts[1:], self.books)], 1)
        decoded = np.hstack([book[codes[:, s]] for s, book in enumerate(self.books)])
        return codes.astype(np.uint8), np.linalg.norm(rest - decoded, axis=1)

    def probes(self, units: np.ndarray, reach: float) -> np.ndarray:
        """Which lists may hold a vector within ``reach``: those whose border is no farther away."""
        squares = ((units[:, None] - self.coarse) ** 2).sum(2)
        own = squares.argmin(1)
        apart = np.linalg.norm(self.coarse[own][:, None] - self.coarse, axis=2)
        return squares - squares.min(1, keepdims=True) <= 2 * apart * (reach + 1e-9)

    def coded_distances(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries from coded members of list ``at``, by table lookup."""
        rest = queries - self.coarse[at]
        total = np.zeros((len(queries), len(codes)))
        for s, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            table = ((rest[:, None, a:b] - book) ** 2).sum(2)
            total += table[:, codes[:, s]]
        return np.sqrt(total)


def units_of(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(column.to_pylist(), float)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of very large and small values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filed(model: Quantiser, reach: float):
    """Every vector once as a member of its list and once as a query for each list to probe."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch[a : a + 1024]
                units = units_of(part["embedding"])
                own = model.nearest(units)
                codes, errors = model.encode(units, own)
                query, probed = np.nonzero(model.probes(units, reach))
                at = np.append(np.arange(len(units)), query)
                member = np.arange(len(at)) < len(units)
                packed = np.array([u.tobytes() for u in units], object)
                yield pa.record_batch([
                    part["node"].take(pa.array(at)), part["copies"].take(pa.array(at)), part["label"].take(pa.array(at)), pa.array(np.append(own, probed).astype(np.int32)), pa.array(member),
                    pa.array(packed[at], pa.binary()), pa.array([codes[i].tobytes() if m else None for i, m in zip(at, member)], pa.binary()), pa.array(np.where(member, errors[at], 0.0)),
                ], names=["node", "copies", "label", "list", "member", "unit", "code", "error"])

    return run


FILED = "node long, copies long, label long, list int, member boolean, unit binary, code binary, error double"


def _compared(model: Quantiser, cosine: float, reach: float):
    def run(table: pa.Table) -> pa.Table:
        node, copies, member = (table[c].to_numpy() for c in ("node", "copies", "member"))
        units = np.frombuffer(b"".join(table["unit"].to_pylist()), float).reshape(len(table), -1)
        members, queries = np.flatnonzero(member), np.flatnonzero(~member)
        if not len(members) or not len(queries):
            return pa.table({"node": node[:0], "links": copies[:0], "linked": node[:0]})
        codes = np.frombuffer(b"".join(table["code"].take(pa.array(members)).to_pylist()), np.uint8).reshape(len(members), -1)
        allowed = reach + table["error"].to_numpy()[members] + 1e-9
        links, ends = np.zeros(len(queries), np.int64), [np.empty((2, 0), int)]
        for a in range(0, len(queries), 256):
            some = queries[a : a + 256]
            close = model.coded_distances(units[some], table["list"][0].as_py(), codes) <= allowed
            rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
            exact = units[some[rows]] @ units[members[columns]].T
            linked = (exact >= cosine) & (node[some[rows], None] != node[members[columns]])
            links[a + rows] = linked @ copies[members[columns]]
            x, y = np.nonzero(linked)
            ends.append(np.stack([some[rows[x]], members[columns[y]]]))
        # A vector may be here as query and as member: both are one node.
        nodes, where = np.unique(node, return_inverse=True)
        x, y = where[np.hstack(ends)]
        label = local_components(len(nodes), x, y)
        return pa.table({"node": node[queries], "links": links, "linked": nodes[label[where[queries]]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of equal label with a cosine of ``cosine`` or more.

    Returns one row per row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable over links) and kept. Vectors without a label, null, empty or
    zero vectors, and those with null or non-finite components link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and counted as often as they
    stand. Lists with many members are cut in blocks, each met by all its queries.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable).withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    classes = cut_lineage(rows.where("usable").groupBy("node", "label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    found = []
    for length in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:  # one length, as a rule
        found.append(_links(classes.where(F.size("embedding") == length), cosine))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    verified = found[0]
    for other in found[1:]:
        verified = verified.union(other)
    verified = cut_lineage(verified)
    joined = components(verified.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    classes = classes.select("node", "first_id", "copies").join(verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
    classes = cut_lineage(classes.withColumn("component", F.coalesce("component", "node")))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = cut_lineage(classes.join(names, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (
        rows.select("vec_id", "node").join(classes, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links per vector and a few that connect them: rows (node, links, linked), for vectors of one length."""
    sample = sample_rows(classes, TRAINING_ROWS, "node").select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = classes.select("embedding").limit(1).toArrow()["embedding"].combine_chunks()
    model = Quantiser(units_of(sample), min(MOST_LISTS, classes.count() // PER_LIST + 1))
    reach = float(np.sqrt(2 - 2 * cosine))
    filed = cut_lineage(classes.select("node", "copies", "label", "embedding").mapInArrow(_filed(model, reach), FILED))
    sizes = filed.groupBy("label", "list").agg(F.ceil(F.sum(F.col("member").cast("long")) / BLOCK).alias("m"), F.ceil(F.sum((~F.col("member")).cast("long")) / BLOCK).alias("q"))
    met = filed.join(cut_lineage(sizes.where("m > 0 and q > 0")), ["label", "list"])
    own = F.pmod(F.xxhash64("node"), F.when(F.col("member"), F.col("m")).otherwise(F.col("q")))
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("member"), F.col("q")).otherwise(F.col("m")) - 1)))
    met = met.withColumn("mb", F.when(F.col("member"), F.col("own")).otherwise(F.col("other"))).withColumn("qb", F.when(F.col("member"), F.col("other")).otherwise(F.col("own")))
    return met.groupBy("label", "list", "mb", "qb").applyInArrow(_compared(model, cosine, reach), "node long, links long, linked long")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))
