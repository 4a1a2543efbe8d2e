"""Model fitting on Spark: linear models, k-means, standardisation and scoring helpers.

Fits use MLlib estimators, whose work (Gram matrices, gradient sums, tree
statistics) is distributed over the rows. Only results bounded by the number
of features, levels or clusters come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.sampling import fold_id
from sparkfolio.operators.summary import attach_row
from sparkfolio.session import cut_lineage


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def standardize(df: DataFrame, columns: Mapping[str, str], fit_on: DataFrame | None = None) -> DataFrame:
    """z-scores (mean and sample sd of ``fit_on``, default ``df``) as new columns ``{out: source}``."""
    src = fit_on if fit_on is not None else df
    stats = src.agg(
        *[F.avg(c).alias(f"_m_{o}") for o, c in columns.items()],
        *[F.stddev_samp(c).alias(f"_s_{o}") for o, c in columns.items()],
    )
    out = attach_row(df, stats)
    out = out.withColumns(
        {o: (F.col(c) - F.col(f"_m_{o}")) / F.col(f"_s_{o}") for o, c in columns.items()}
    )
    return out.drop(*[f"_m_{o}" for o in columns], *[f"_s_{o}" for o in columns])


def ols_table(df: DataFrame, y: str, xs: Sequence[str], weight: str | None = None) -> DataFrame:
    """Ordinary least squares with a coefficient table.

    One row per term (the intercept named ``(Intercept)``): estimate,
    std_error, t_value, p_value (Student's t on n - p - 1 df), with r2 and n
    repeated on every row. The normal equations are accumulated on the
    executors; the driver solves a (p + 1)-square system.
    """
    data = assemble(df.where(F.col(y).isNotNull()), xs).where(F.col("features").isNotNull())
    lr = LinearRegression(featuresCol="features", labelCol=y, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    if weight:
        lr = lr.setWeightCol(weight)
    model = lr.fit(data)
    s = model.summary
    terms = list(xs) + ["(Intercept)"]
    est = list(model.coefficients.toArray()) + [model.intercept]
    rows = [
        (t, float(e), float(se), float(tv), float(pv), float(s.r2), int(s.numInstances))
        for t, e, se, tv, pv in zip(terms, est, s.coefficientStandardErrors, s.tValues, s.pValues)
    ]
    rows = rows[-1:] + rows[:-1]
    return df.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double, r2 double, n bigint"
    )


def best_kmeans(
    df: DataFrame, cols: Sequence[str], k: int, restarts: int = 5, seed: int = 1, max_iter: int = 100
) -> DataFrame:
    """k-means with several seeded restarts; the lowest within-cluster cost wins.

    Iterations run to convergence (tolerance 0), so each centroid is the mean
    of its members and each row sits in its nearest cluster.
    """
    data = deal_for_fit(assemble(df, cols))
    best = None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=0.0, featuresCol="features").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1].transform(data).drop("features")


def probability_of_one(col: str = "probability"):
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


# --- censored (Tobit) regression ---------------------------------------------------

_SQRT2 = 2.0 ** 0.5
_LN_SQRT_2PI = 0.5 * math.log(2 * math.pi)


def with_log_upper_tail(df: DataFrame, r: str, out: str) -> DataFrame:
    """Add ``ln(1 - Phi(r))`` as a column, computed in staged projections.

    Uses a Chebyshev fit of erfc (relative error below 1.2e-7) evaluated in
    log form, so far tails do not underflow. Each stage is its own projection,
    which keeps the generated code small (shared terms are not re-expanded).
    """
    staged = df.withColumn("_z", F.abs(F.col(r)) / _SQRT2).withColumn("_t", 1.0 / (1.0 + 0.5 * F.col("_z")))
    t = F.col("_t")
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587,
              -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    staged = staged.withColumn("_lhe", F.log(F.lit(0.5)) + F.log(t) - F.col("_z") * F.col("_z") + poly)
    staged = staged.withColumn(
        out, F.when(F.col(r) >= 0, F.col("_lhe")).otherwise(F.log1p(-F.exp(F.col("_lhe"))))
    )
    return staged.drop("_z", "_t", "_lhe")


def tobit_right_censored(
    df: DataFrame, y: str, censored: str, xs: Sequence[str], max_iter: int = 50, tol: float = 1e-10
) -> DataFrame:
    """Maximum-likelihood Gaussian regression with right-censored outcomes.

    Parameters are the coefficients (with an intercept) and log sigma. Each
    Newton step is one distributed aggregate of the gradient and Hessian over
    the cached rows; only the (p + 2)-sized parameter vector and matrix come
    back to the driver, so lineage does not grow between steps. Standard
    errors come from the inverse observed information. Returns one row per
    term plus ``log_sigma``: estimate, std_error and the log-likelihood.
    """
    terms = ["(Intercept)", *xs]
    data = df.select(
        F.col(y).cast("double").alias("_y"), F.col(censored).cast("boolean").alias("_c"),
        F.lit(1.0).alias("(Intercept)"), *[F.col(f"`{x}`").cast("double").alias(x) for x in xs],
    ).cache()
    p = len(terms)
    # Start from least squares on all rows.
    ols = data.agg(*[F.sum(F.col(f"`{a}`") * F.col(f"`{b}`")).alias(f"xx_{i}_{j}")
                     for i, a in enumerate(terms) for j, b in enumerate(terms)],
                   *[F.sum(F.col(f"`{a}`") * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(terms)],
                   F.count("*").alias("n")).first()
    xx = np.array([[ols[f"xx_{i}_{j}"] for j in range(p)] for i in range(p)])
    xy = np.array([ols[f"xy_{i}"] for i in range(p)])
    beta = np.linalg.solve(xx, xy)
    resid = data.select(
        (F.col("_y") - sum(F.col(f"`{t}`") * float(b) for t, b in zip(terms, beta))).alias("r")
    ).agg(F.stddev_samp("r")).first()[0]
    theta = np.append(beta, np.log(resid if resid and resid > 0 else 1.0))

    xcols = [F.col(f"`{t}`") for t in terms]

    def step(theta):
        b, s = theta[:-1], theta[-1]
        sigma = float(np.exp(s))
        xb = sum(x * float(v) for x, v in zip(xcols, b))
        # Per-row residual terms are computed once in a projection; the
        # aggregate then only sums simple products of those columns.
        rows = data.select(*xcols, F.col("_c"), ((F.col("_y") - xb) / sigma).alias("_r"))
        rows = with_log_upper_tail(rows, "_r", "_lq")
        rows = rows.withColumn(
            "_lam", F.when(F.col("_c"), F.exp(-0.5 * F.col("_r") ** 2 - F.lit(_LN_SQRT_2PI) - F.col("_lq")))
        )
        rows = rows.select(
            *xcols, "_r", "_c",
            F.when(F.col("_c"), -F.col("_lam")).otherwise(-F.col("_r")).alias("_g"),
            F.when(F.col("_c"), -F.col("_lam") * (F.col("_lam") - F.col("_r"))).otherwise(F.lit(-1.0)).alias("_h"),
            F.when(F.col("_c"), F.col("_lq")).otherwise(
                -F.lit(s) - F.lit(_LN_SQRT_2PI) - 0.5 * F.col("_r") ** 2
            ).alias("_ll"),
        )
        g, h, r = F.col("_g"), F.col("_h"), F.col("_r")
        # The -log(sigma) term of uncensored rows adds -1 to the log-sigma gradient.
        grads = [(-g * x / sigma) for x in xcols] + [-g * r - F.when(F.col("_c"), 0.0).otherwise(1.0)]
        dr = [(-x / sigma) for x in xcols] + [-r]
        hess = []
        for i in range(p + 1):
            for j in range(i, p + 1):
                if i < p and j < p:
                    second = F.lit(0.0)
                elif i < p or j < p:
                    second = xcols[min(i, j)] / sigma
                else:
                    second = r
                hess.append(F.sum(h * dr[i] * dr[j] + g * second).alias(f"h_{i}_{j}"))
        row = rows.agg(F.sum("_ll").alias("ll"), *[F.sum(v).alias(f"g_{i}") for i, v in enumerate(grads)], *hess).first()
        grad = np.array([row[f"g_{i}"] for i in range(p + 1)])
        H = np.array([[row[f"h_{min(i, j)}_{max(i, j)}"] for j in range(p + 1)] for i in range(p + 1)])
        return row["ll"], grad, H

    ll, grad, H = step(theta)
    for _ in range(max_iter):
        delta = np.linalg.solve(H, grad)
        scale = 1.0
        while True:
            cand = theta - scale * delta
            ll_new, g_new, H_new = step(cand)
            if ll_new >= ll - 1e-12 or scale < 1e-6:
                break
            scale /= 2.0
        converged = abs(ll_new - ll) < tol * (1 + abs(ll))
        theta, ll, grad, H = cand, ll_new, g_new, H_new
        if converged:
            break
    cov = np.linalg.inv(-H)
    se = np.sqrt(np.diag(cov))
    rows = [(t, float(v), float(e), float(ll)) for t, v, e in zip([*terms, "log_sigma"], theta, se)]
    data.unpersist()
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, loglik double")


# --- term designs and diagnostics --------------------------------------------------


class TermDesign:
    """Model terms mapped to design columns: a numeric column, or a one-hot vector for a category.

    A category's levels are those of the fitted rows in alphabetical order. The
    last one is the base level, so each categorical term adds (levels - 1)
    columns; nulls and levels not seen before count as the base level.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str]):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.terms = self.numeric + self.categorical
        self.levels: dict[str, list[str]] = {}

    def fit(self, df: DataFrame) -> "TermDesign":
        if self.categorical:
            found = df.agg(*(F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in self.categorical)).first()
            self.levels = {c: found[c] for c in self.categorical}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        # With its length known, a vector is put together with others without a look at the rows.
        return df.withColumns({self.column(c): self._indicators(c).alias(self.column(c), metadata={"ml_attr": {"num_attrs": self.width(c)}}) for c in self.categorical})

    def _indicators(self, term: str):
        value = F.coalesce(F.col(term).cast("string"), F.lit(self.levels[term][-1] if self.levels[term] else ""))
        return array_to_vector(F.array(*((value == lv).cast("double") for lv in self.levels[term][:-1])).cast("array<double>"))

    def column(self, term: str) -> str:
        return f"{term}__vec" if term in self.categorical else term

    def width(self, term: str) -> int:
        return max(len(self.levels[term]) - 1, 0) if term in self.categorical else 1

    def names(self, terms: Sequence[str]) -> list[str]:
        out = []
        for t in terms:
            if t in self.categorical:
                out += [f"{t}[{lv}]" for lv in self.levels[t][:-1]]
            else:
                out.append(t)
        return out

    def assemble(self, df: DataFrame, terms: Sequence[str], out: str = "features") -> DataFrame:
        return VectorAssembler(inputCols=[self.column(t) for t in terms], outputCol=out).transform(df)


def fit_logistic_glm(df: DataFrame, design: TermDesign, terms: Sequence[str], label: str = "label", weight=None):
    data = design.assemble(df, terms)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol=label, featuresCol="features",
                                      maxIter=50, regParam=0.0)
    if weight:
        glm = glm.setWeightCol(weight)
    return glm.fit(data)


def glm_coefficients(spark, model, design: TermDesign, terms: Sequence[str]) -> DataFrame:
    """Coefficient table of a fitted GLM: term, estimate, std_error, z_value, p_value."""
    s = model.summary
    names = design.names(terms) + ["(Intercept)"]
    est = list(model.coefficients.toArray()) + [model.intercept]
    rows = [(n, float(e), float(se), float(tv), float(pv))
            for n, e, se, tv, pv in zip(names, est, s.coefficientStandardErrors, s.tValues, s.pValues)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, p_value double")


def variance_inflation(df: DataFrame, design: TermDesign, terms: Sequence[str]) -> DataFrame:
    """GVIF and GVIF^(1/(2 df)) per term from the design's correlation matrix.

    The correlation matrix (features x features) is computed distributedly;
    the determinants are taken on the driver, since the matrix is small.
    """
    data = design.assemble(df, terms)
    corr = Correlation.corr(data, "features").first()[0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    np.fill_diagonal(corr, 1.0)
    widths = [design.width(t) for t in terms]
    bounds = np.cumsum([0] + widths)
    det_all = np.linalg.det(corr)
    rows = []
    for t, a, b in zip(terms, bounds[:-1], bounds[1:]):
        inside = list(range(a, b))
        rest = [i for i in range(corr.shape[0]) if i not in inside]
        d1 = np.linalg.det(corr[np.ix_(inside, inside)])
        d2 = np.linalg.det(corr[np.ix_(rest, rest)]) if rest else 1.0
        gvif = float(d1 * d2 / det_all) if det_all > 0 else float("inf")
        dfree = b - a
        rows.append((t, gvif, int(dfree), float(gvif ** (1.0 / (2 * dfree))) if dfree > 0 else float("nan")))
    return df.sparkSession.createDataFrame(rows, "term string, gvif double, df int, gvif_scaled double")


#: Rows in one task of a fit, about: at most, and at least if there are fewer tasks than cores.
TASK_ROWS, LEAST_TASK_ROWS = 100_000, 10_000


def deal_for_fit(df: DataFrame, *keys: str) -> DataFrame:
    """The rows, worked out once and cached in as many partitions as their number asks for.

    A fit goes over its rows hundreds of times and starts a task per partition each time, so
    hundreds of nearly empty partitions cost far more than the rows in them.
    """
    rows = cut_lineage(df)
    n = rows.count()
    parts = max(math.ceil(n / TASK_ROWS), min(math.ceil(n / LEAST_TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), 1)
    return rows.repartition(parts, *keys).cache()


def repeated_cv(estimator, grid, evaluator, df: DataFrame, key: str, folds: int = 3, repeats: int = 3,
                seed: int = 1, parallelism: int = 8):
    """Grid search by repeated k-fold cross-validation; returns (best params, mean metric per setting).

    Fold numbers come from a hash of the row key per repeat, so folds are
    reproducible and independent of partitioning. Fits of all repeats, folds
    and settings share one queue, of which ``parallelism`` run at a time.
    """
    def score(repeat: int, fold: int, params) -> float:
        held_out = fold_id(key, seed + repeat, folds) == fold
        return evaluator.evaluate(estimator.fit(df.where(~held_out), params).transform(df.where(held_out)))

    runs = [partial(score, *run) for run in product(range(repeats), range(folds), grid)]
    with ThreadPoolExecutor(parallelism) as pool:
        metrics = list(pool.map(lambda run: run(), map(inheritable_thread_target(df.sparkSession), runs)))
    means = [sum(metrics[i::len(grid)]) / (repeats * folds) for i in range(len(grid))]
    pick = max if evaluator.isLargerBetter() else min
    best = means.index(pick(means))
    return grid[best], means
