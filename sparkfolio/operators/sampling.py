"""Reproducible sampling and splitting by key hash.

Randomness comes from a 64-bit hash of ``(seed, key)``, so a row's draw does
not depend on partitioning, task order or retries: a lost executor recomputes
the same sample.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def key_uniform(key: str | Column, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) from a hash of seed, salt and key."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), k.cast("string"))
    return (F.abs(h.cast("double")) / F.lit(_TWO_63)).alias("_u")


def sample_per_class(
    df: DataFrame, label: str, n: int, key: str, seed: int, margin_sd: float = 8.0
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per class, uniformly without replacement.

    A row is chosen when its hash draw is among the n smallest of its class.
    To avoid ranking a whole class in one task, rows are first thinned by a
    per-class threshold on the draw that keeps n plus a wide safety margin in
    expectation; the exact n smallest are then ranked among the survivors. If
    a class keeps too few (vanishingly unlikely), its threshold is widened.
    """
    u = key_uniform(key, seed)
    # The draws are read up to three times (class counts, thinned counts, final rank): keep them cached.
    drawn = df.withColumn("_u", u).persist()
    counts = {r[label]: r["c"] for r in drawn.groupBy(label).agg(F.count("*").alias("c")).collect()}

    def threshold(total: int, factor: float) -> float:
        if total <= n:
            return 1.0
        want = n + margin_sd * math.sqrt(n) + 50
        return min(1.0, factor * want / total)

    factor = 1.0
    while True:
        cut = {c: threshold(t, factor) for c, t in counts.items()}
        expr = None
        for c, t in cut.items():
            cond = (F.col(label) == F.lit(c)) & (F.col("_u") < F.lit(t))
            expr = cond if expr is None else (expr | cond)
        thinned = drawn.where(expr) if expr is not None else drawn.limit(0)
        kept = {r[label]: r["c"] for r in thinned.groupBy(label).agg(F.count("*").alias("c")).collect()}
        if all(kept.get(c, 0) >= min(n, t) for c, t in counts.items()):
            break
        factor *= 2.0
    w = Window.partitionBy(label).orderBy("_u", key)
    return thinned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "_u")


def split_flag(key: str | Column, seed: int, train_share: float, salt: str = "split") -> Column:
    """True for training rows: a hash draw below ``train_share`` (about that share of rows)."""
    return key_uniform(key, seed, salt) < F.lit(float(train_share))


def fold_id(key: str | Column, seed: int, k: int, salt: str = "fold") -> Column:
    """Fold number 0..k-1 from a hash draw."""
    return F.floor(key_uniform(key, seed, salt) * F.lit(k)).cast("int")


def stratified_flag(df: DataFrame, stratum: str, key: str, share: float, seed: int, bins: int = 4096, flag: str = "selected") -> DataFrame:
    """Marks ``share`` of each stratum's rows, rounded to the nearest row, by the smallest hash draws.

    A histogram of the draws tells which bin holds a stratum's border; only the rows of that bin
    are ranked, so a very large stratum never meets in one task. ``key`` must be unique within a
    stratum. The choice doesn't depend on how the rows are partitioned.
    """
    drawn = df.withColumn("_u", key_uniform(key, seed, "stratum")).withColumn("_bin", F.floor(F.col("_u") * bins))
    counts = drawn.groupBy(F.col(stratum).alias("_s"), "_bin").agg(F.count("*").alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("_s").orderBy("_bin"))
    quota = F.round(F.sum("_n").over(Window.partitionBy("_s")) * share)
    border = counts.select("_s", F.col("_bin").alias("_border"), (quota - up_to + F.col("_n")).alias("_left"), (up_to >= quota).alias("_full")).where("_full")
    border = border.groupBy("_s").agg(F.min_by(F.struct("_border", "_left"), "_border").alias("_b")).select("_s", "_b.*")
    marked = drawn.join(border, F.col(stratum).eqNullSafe(F.col("_s")), "left")
    inside, at = F.col("_bin") < F.col("_border"), F.col("_bin") == F.col("_border")
    ranked = marked.where(at).withColumn("_rank", F.row_number().over(Window.partitionBy(stratum).orderBy("_u", key)))
    apart = marked.where(~at).withColumn("_rank", F.lit(0))
    return apart.unionByName(ranked).withColumn(flag, inside | (at & (F.col("_rank") <= F.col("_left")))).drop("_u", "_bin", "_s", "_border", "_left", "_rank")
