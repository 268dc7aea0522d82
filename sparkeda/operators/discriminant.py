"""Classification by normal distributions that share one covariance matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean_double, with_one_row


def _whitening(spread: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Centre, and the matrix that turns deviations from it into independent ones of variance 1;
    None if the shared covariance is undefined or has no inverse."""
    facts = spread.first()
    free = (facts["_n"] or 0) - facts["_groups"]
    if free <= 0:
        return None
    cov = np.zeros((size, size))
    for i in range(size):
        for j in range(i + 1):
            cov[i, j] = cov[j, i] = facts[f"_c{i}_{j}"] / free
    scale = np.sqrt(np.diag(cov))
    centre = np.array([facts[f"_m{i}"] for i in range(size)])
    # Judged free of units: variances against the size of the values, the rest as correlations.
    if not np.isfinite(cov).all() or (scale <= 1e-12 * np.abs(centre)).any():
        return None
    correlations = cov / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlations, tol=1e-10, hermitian=True) < size:
        return None
    return centre, np.linalg.inv(np.linalg.cholesky(correlations)) / scale


def classify(rows: DataFrame, learning: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """``rows`` with ``predicted``, the most probable ``label`` given the ``columns``, and its
    ``probability``; ties go to the smallest label.

    ``learning`` holds labelled rows without missing values.  Every label is a normal distribution around its
    mean, as likely beforehand as its share of these rows, and all share the covariance of the deviations from
    their means.  Both results are null where a column is missing, or everywhere if that covariance is undefined
    or has no inverse.  The number of labels should be small: all are sent to every task.
    """
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col(c).cast("double") for c in columns]
    groups = learning.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(x[i]).alias(f"_m{i}") for i in range(size)], *[F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    )
    spread = groups.agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_groups"),
        *[F.avg(f"_m{i}").alias(f"_m{i}") for i in range(size)], *[F.sum(F.col("_n") * F.col(f"_c{i}_{j}")).alias(f"_c{i}_{j}") for i, j in pairs],
    )
    found = _whitening(spread, size)
    if found is None:
        return rows.withColumns({"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    centre, turn = found

    def whitened(values: Sequence[F.Column]) -> list[F.Column]:
        off = [v - float(m) for v, m in zip(values, centre)]
        return [sum((off[j] * float(turn[i, j]) for j in range(i + 1)), F.lit(0.0)) for i in range(size)]

    means = F.array(*whitened([F.col(f"_m{i}") for i in range(size)]))
    labels = groups.agg(F.sort_array(F.collect_list(F.struct(F.col(label).alias("label"), F.log("_n").alias("prior"), means.alias("mean")))).alias("_labels"))
    values = F.array(*whitened([clean_double(rows, c) for c in columns]))
    # The log of each label's probability, up to a constant: nearer means are likelier.
    distance = lambda mean: F.aggregate(F.zip_with("_values", mean, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    scores = F.transform("_labels", lambda g: g["prior"] - distance(g["mean"]) / 2)
    best = F.array_max("_scores")
    chance = 1 / F.aggregate("_scores", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    scored = rows.withColumn("_values", values).transform(with_one_row, labels).withColumn("_scores", scores)
    known = F.forall("_values", lambda v: v.isNotNull())
    return scored.withColumns(
        {"predicted": F.when(known, F.element_at("_labels", F.array_position("_scores", best).cast("int"))["label"]), "probability": F.when(known, chance)}
    ).drop("_values", "_labels", "_scores")
