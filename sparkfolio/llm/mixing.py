"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits; the rest of its
target is drawn by exponential keys: each document gets an exponential variate divided by its
quality weight (Efraimidis and Spirakis), and documents are taken in key order until their
summed words reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents, join_small, row_key
from sparkfolio.session import cut_lineage

#: A source is repeated this often at most.
MOST_REPEATS = 3
#: A source this near its target, as a share of it, takes no more documents.
NEAR = 0.005
#: Keys are exponential variates; a part of this width (1 / 4,096) holds at most that share of a source.
PARTS_PER_UNIT = 4096


def word_count(text: Column) -> Column:
    """Number of words ([^\\x20\\x09-\\x0D]+) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Weight of a document, 0.1 to 1: the share of its bytes that are letters, digits or white space."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, "#$%&*+/<=>@[\\]^_`{|}~", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 5 * symbols / F.when(length > 0, length), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Targets of all sources: ``sizes`` (source, source_size) plus target.

    Sources in code-point order (null last) weigh 1, 2, 3, repeating, and share the sum of
    all sizes. None gets more than ``most`` times its size; what is over goes to the others
    by weight. Filling up from the source that is capped first, every step has a level
    (words per unit of weight) for those left; the first level that the next source can take
    holds. All windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap_level", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(F.lit(float(most)) * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weight: Column | None = None, seed: int = 0) -> DataFrame:
    """How many words of each document (doc_id, text, source) the mix takes.

    Returns doc_id, size, source_size, target and taken, one row per document row, plus
    row_key. Each source is taken whole ``floor(target / size)`` times; the rest is drawn by
    key. Where the next document in key order would overshoot the budget, the largest documents that
    still fit fill the gap, until the source is within 0.5% of its target or none fits. Null and empty texts have size 0 and are never taken. Repeated rows count each
    for itself. Keys come from a hash, so reruns agree.

    A source's keys are first summed in narrow parts of their range; only documents in the
    part where the budget ends are ranked one by one, so no task sorts a whole source.
    """
    weight = quality_weight(F.col("text")) if weight is None else weight
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), weight.alias("weight"), row_key().alias("row_key"))
    rows = rows.groupBy("row_key", "doc_id", "source", "size", "weight").count().withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "row_key", "copy"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    rows = cut_lineage(rows.withColumn("key", -F.log(uniform) / F.col("weight")).withColumn("part", F.floor(F.col("key") * PARTS_PER_UNIT)).drop("count", "weight"))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("part")
    plan = (
        join_small(parts.withColumn("upto", F.sum("words").over(in_order)), source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"))), "source")
        .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .groupBy("source", "source_size", "target", "whole", "budget")
        .agg(F.min(F.when(F.col("upto") > F.col("budget"), F.struct("part", (F.col("upto") - F.col("words")).alias("before")))).alias("edge"))
    )
    rows = join_small(rows, plan, "source")
    ranked = Window.partitionBy("source").orderBy("key", "row_key", "copy")
    at_edge = rows.where(F.col("part") == F.col("edge.part")).withColumn("chosen", F.col("edge.before") + F.sum("size").over(ranked) <= F.col("budget"))
    others = rows.where("edge is null or part <> edge.part").withColumn("chosen", F.col("edge").isNull() | (F.col("part") < F.col("edge.part")))
    rows = cut_lineage(others.unionByName(at_edge).drop("edge"))

    # The largest documents that fit fill the gap first, so every round at least halves it.
    largest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    while True:
        gaps = rows.groupBy("source").agg((F.first("budget") - F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))).alias("gap"))
        rows = join_small(rows.drop("gap"), gaps, "source").withColumn(
            "fits", ~F.col("chosen") & (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("gap") > NEAR * F.col("target")))
        by_size = rows.where("fits").groupBy("source", "size").agg(F.count("*").alias("n"), F.first("gap").alias("gap"))
        larger = F.sum(F.col("n") * F.col("size")).over(largest_first) - F.col("n") * F.col("size")
        by_size = by_size.withColumn("room", F.floor((F.col("gap") - larger) / F.col("size")))
        edges = cut_lineage(by_size.groupBy("source").agg(F.max(F.when(F.col("room") < F.col("n"), F.struct("size", "room"))).alias("edge")))
        if edges.isEmpty():
            break
        rows = join_small(rows, edges, "source")
        at = F.coalesce(F.col("fits") & (F.col("size") == F.col("edge.size")), F.lit(False))
        at_edge = rows.where(at).withColumn("chosen", F.row_number().over(ranked) <= F.col("edge.room"))
        others = rows.where(~at).withColumn("chosen", F.col("chosen") | (F.col("fits") & F.coalesce(F.col("size") > F.col("edge.size"), F.lit(True))))
        rows = cut_lineage(others.unionByName(at_edge).drop("edge"))
    times = F.col("whole") + F.col("chosen").cast("long")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to source weights 1, 2, 3 in code-point order."""
    return mix_sources(documents(spark, data_dir)).drop("row_key")
