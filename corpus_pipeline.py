"""From raw documents to packed training sequences.

Five stages in a row: toxic documents go, then exact copies and near-duplicates; what is left
is mixed to source weights and packed. Each stage's result is written as Parquet in the
checkpoint folder and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm import exact, mixing, near_duplicates, packing, toxicity
from sparkfolio.llm.common import distinct_rows, documents
from sparkfolio.session import checkpoint_dir, cut_lineage, load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted toxic, by a model learned from the labels of those given."""
    model = toxicity.fit_toxicity(toxicity.training_rows(docs, load(spark, data_dir, "labels")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    return toxicity.score_toxicity(rows, model).where("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    marks = exact.duplicate_groups(docs).groupBy("row_key").agg(F.max("kept").alias("kept"))
    gone = cut_lineage(marks.where("not kept").select("row_key"))
    return distinct_rows(docs).join(gone, "row_key", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    gone = cut_lineage(near_duplicates.near_duplicate_groups(docs).where("not kept").select("row_key").distinct())
    return distinct_rows(docs).join(gone, "row_key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    taken = mixing.mix_sources(docs).where("taken > 0").groupBy("row_key").agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return distinct_rows(docs).join(taken, "row_key").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
