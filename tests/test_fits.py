import os
import threading

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from sparkfolio.operators.models import LEAST_TASK_ROWS, TASK_ROWS, TermDesign, best_kmeans, deal_for_fit, repeated_cv
from sparkfolio.sources.tables import  write_table


def test_rows_of_a_fit_take_as_many_partitions_as_their_number_asks_for(spark):
    few = deal_for_fit(spark.range(500).repartition(200), "id")
    more = deal_for_fit(spark.range(2 * LEAST_TASK_ROWS), "id")
    many = deal_for_fit(spark.range(20 * TASK_ROWS), "id")
    cores = spark.sparkContext.defaultParallelism
    assert [df.rdd.getNumPartitions() for df in (few, more, many)] == [1, min(2, cores), max(20, cores)]
    assert few.count() == 500 and more.agg(F.sum("id")).first()[0] == sum(range(2 * LEAST_TASK_ROWS))
    assert deal_for_fit(spark.range(0), "id").count() == 0


def test_cross_validation_prefers_the_setting_that_predicts_better(spark):
    rows = spark.range(400).select("id", (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 2 + F.rand(1)).alias("x"), F.lit("a").alias("c"))
    design = TermDesign(["x"], ["c"]).fit(rows)
    data = design.assemble(design.transform(rows), ["x", "c"])
    model = LogisticRegression(elasticNetParam=1.0)
    grid = ParamGridBuilder().addGrid(model.regParam, [100.0, 0.001]).build()
    best, means = repeated_cv(model, grid, BinaryClassificationEvaluator(), data, key="id", folds=3, repeats=2)
    assert best == grid[1] and means[0] == 0.5 and means[1] > 0.9


def test_clusters_of_a_few_rows_are_found_in_one_partition(spark):
    rows = spark.range(60).select("id", (F.col("id") % 3 * 10.0).alias("x")).repartition(50)
    found = best_kmeans(rows, ["x"], k=3, restarts=2)
    assert found.rdd.getNumPartitions() == 1
    assert found.groupBy("x").agg(F.countDistinct("prediction").alias("n")).where("n = 1").count() == 3
