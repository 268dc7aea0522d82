"""Logistic regression by Newton's method on sums over all rows.

Each step needs one pass: the likelihood, its slope and its curvature are sums
over the rows, and only these few numbers reach the driver.  A step that doesn't
raise the likelihood is halved until it does, so the search can't run away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What one pass returns: the likelihood to raise, its slope and minus its curvature.
Sums = tuple[float, np.ndarray, np.ndarray]


class NoMaximumError(ValueError):
    """The likelihood has no single finite maximum."""


def newton(sums: Callable[[np.ndarray], Sums], size: int, steps: int = 40, tolerance: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Weights at the maximum of a concave likelihood, and minus its curvature there.

    Raises :class:`NoMaximumError` where the curvature vanishes in some direction, or
    the weights still move after ``steps`` steps, as they do without end when the
    labels can be told apart perfectly.  Inputs should be of similar scale.
    """
    weights = np.zeros(size)
    value, slope, curve = sums(weights)
    for _ in range(steps):
        # Few rows can make the curvature small, but not small against its largest part.
        if not np.isfinite(curve).all() or np.linalg.matrix_rank(curve, tol=1e-11 * max(np.abs(curve).max(), 1e-300), hermitian=True) < size:
            raise NoMaximumError("some combination of the factors has no effect on the likelihood")
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance * (1 + np.abs(weights).max()):
            return weights, curve
        for _ in range(60):
            found = sums(weights + step)
            # Near the maximum the likelihood changes by less than its rounding.
            if found[0] >= value - 1e-12 * abs(value):
                break
            step = step / 2
        weights, (value, slope, curve) = weights + step, found
    raise NoMaximumError("the weights grow without end")


def logistic_sums(x: np.ndarray, y: np.ndarray, row_weights: np.ndarray, ridge: np.ndarray) -> Callable[[np.ndarray], Sums]:
    """The sums of rows held in memory.  ``ridge`` holds what half a squared
    weight costs, for each weight."""

    def sums(weights: np.ndarray) -> Sums:
        z = x @ weights
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        value = float(row_weights @ (y * z - np.logaddexp(0, z))) - float(ridge @ weights**2) / 2
        curve = (x * (row_weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        return value, x.T @ (row_weights * (y - p)) - ridge * weights, curve

    return sums


@dataclass
class LogisticModel:
    """Effect of each factor on the log odds, per unit of the factor as given."""

    factors: list[str]
    coefficients: np.ndarray
    intercept: float
    # Of the factors in order, then of the intercept.
    std_errors: np.ndarray

    def log_odds(self) -> F.Column:
        return sum((F.col(f) * float(c) for f, c in zip(self.factors, self.coefficients)), F.lit(float(self.intercept)))

    def probability(self) -> F.Column:
        """The probability of label 1, from columns named as the factors."""
        return 1 / (1 + F.exp(-self.log_odds()))


def _distributed_sums(rows: DataFrame, factors: Sequence[str], centre: np.ndarray, scale: np.ndarray, ridge: np.ndarray) -> Callable[[np.ndarray], Sums]:
    """The sums over ``rows`` (factors, ``_y`` and ``_w``), with standardised
    factors and the intercept last."""
    size = len(factors) + 1
    scaled = rows.select(
        *[((F.col(f) - float(m)) / float(s)).alias(f"_x{i}") for i, (f, m, s) in enumerate(zip(factors, centre, scale))],
        F.lit(1.0).alias(f"_x{size - 1}"), "_y", "_w",
    )
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]

    def sums(weights: np.ndarray) -> Sums:
        z = sum((F.col(f"_x{i}") * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.col("_z")))
        # log(1 + exp(z)) without overflow.
        loss = F.greatest("_z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_z")))
        found = (
            scaled.withColumn("_z", z).withColumn("_p", p)
            .withColumns({"_r": F.col("_w") * (F.col("_y") - F.col("_p")), "_c": F.col("_w") * F.col("_p") * (1 - F.col("_p"))})
            .agg(
                F.sum(F.col("_w") * (F.col("_y") * F.col("_z") - loss)),
                *[F.sum(F.col("_r") * F.col(f"_x{i}")) for i in range(size)],
                *[F.sum(F.col("_c") * F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs],
            )
            .first()
        )
        curve = np.zeros((size, size))
        for (i, j), value in zip(pairs, found[size + 1 :]):
            curve[i, j] = curve[j, i] = value
        return found[0] - float(ridge @ weights**2) / 2, np.array(found[1 : size + 1]) - ridge * weights, curve + np.diag(ridge)

    return sums


def fit_logistic(rows: DataFrame, factors: Sequence[str], label: str, balanced: bool = False, penalty: float = 0.0) -> LogisticModel:
    """Fit the chance that ``label`` is 1 rather than 0 on every row.

    Rows with a null in a factor or the label are left out.  ``balanced`` gives both
    labels the same total weight; else every row weighs 1.  ``penalty`` is added to the
    weighted mean loss for each squared coefficient, taken per standard deviation
    of its factor (n - 1), the intercept excepted; with a penalty, constant factors
    get the coefficient 0.  Raises :class:`NoMaximumError` where no single finite
    maximum exists, among others for rows of one label only.

    ``rows`` is read about ten times, so it should be a stored table.
    """
    factors = list(factors)
    rows = rows.select(*[F.col(f).cast("double").alias(f) for f in factors], F.col(label).cast("double").alias("_y")).dropna()
    facts = rows.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("_y"), F.lit(0.0)),
        *[F.avg(f) for f in factors], *[F.stddev_samp(f) for f in factors],
    ).first()
    count, ones = facts[0], facts[1]
    if not 0 < ones < count:
        raise NoMaximumError("the rows don't hold both labels")
    centre = np.array(facts[2 : 2 + len(factors)], dtype=float)
    scale = np.array(facts[2 + len(factors) :], dtype=float)
    moving = scale > 1e-12 * np.abs(centre)
    if not moving.all() and not penalty:
        raise NoMaximumError("a factor is constant")
    used = [f for f, m in zip(factors, moving) if m]
    # Weights sum to the number of rows, whatever the labels' shares.
    weight = F.when(F.col("_y") == 1, count / (2 * ones)).otherwise(count / (2 * (count - ones))) if balanced else F.lit(1.0)
    ridge = np.array([2 * penalty * count] * len(used) + [0.0])
    sums = _distributed_sums(rows.withColumn("_w", weight), used, centre[moving], scale[moving], ridge)
    weights, curve = newton(sums, len(used) + 1)
    # From standardised factors back to the factors as given.
    back = np.diag(np.append(1 / scale[moving], 1.0))
    back[-1, :-1] = -centre[moving] / scale[moving]
    plain = back @ weights
    errors = np.sqrt(np.diag(back @ np.linalg.inv(curve) @ back.T))
    coefficients, std_errors = np.zeros(len(factors)), np.zeros(len(factors) + 1)
    coefficients[moving], std_errors[np.append(moving, True)] = plain[:-1], errors
    return LogisticModel(factors, coefficients, float(plain[-1]), std_errors)
