"""Distributed logistic regression against a plain NumPy fit, and the jobs that use it."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkeda.operators.regression import NoMaximumError, fit_logistic
from sparkeda.plans import passengers, transfers
from sparkeda.streaming.fraud import fraud_scores, start_fraud_scoring


def plain_fit(x, y, weights=None, penalty=0.0):
    """Coefficients (the intercept last) and standard errors by undamped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.ones(len(y)) if weights is None else weights
    ridge = 2 * penalty * weights.sum() * np.append(np.ones(x.shape[1] - 1), 0)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        w = w + np.linalg.solve(curve, x.T @ (weights * (y - p)) - ridge * w)
    return w, np.sqrt(np.diag(np.linalg.inv(curve)))


def test_equals_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal([0, 50, 1000], [1, 9, 400], (3000, 3))
    y = (rng.random(3000) < 1 / (1 + np.exp(-(x[:, 0] - 0.05 * x[:, 1] + 0.002 * x[:, 2])))).astype(int)
    rows = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)] + [(None, 1.0, 1.0, 1)], "a double, b double, c double, y int")
    model = fit_logistic(rows, ["a", "b", "c"], "y")
    weights, errors = plain_fit(x, y)
    assert np.allclose([*model.coefficients, model.intercept], weights, rtol=1e-7) and np.allclose(model.std_errors, errors, rtol=1e-6)


@pytest.mark.parametrize("labels", [[0, 0, 0, 1, 1, 1], [0, 0, 0, 0, 0, 0], [0, 0, 1, 0, 1, 1]])
def test_no_single_finite_maximum(spark, labels):
    # Separated at 3, one label only, and separated but for a tie at 3.
    x = [1.0, 2.0, 3.0, 3.0 if labels[2] else 4.0, 5.0, 6.0]
    with pytest.raises(NoMaximumError):
        fit_logistic(spark.createDataFrame(list(zip(x, labels)), "x double, y int"), ["x"], "y")
    with pytest.raises(NoMaximumError):
        fit_logistic(spark.createDataFrame([(v, 2 * v, i % 2) for i, v in enumerate(x * 3)], "x double, twice double, y int"), ["x", "twice"], "y")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_factors(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = passengers.clean_passengers(passengers.tables.passengers(spark, folder)).toPandas()
    rows["female"] = rows.sex.map({"female": 1, "male": 0})
    factors = ["female", "pclass", "age", "fare_capped", "family_size"]
    rows = rows.dropna(subset=factors)
    weights, errors = plain_fit(rows[factors].to_numpy(float), rows.survived.to_numpy(float))
    found = passengers.survival_factors(spark, folder).toPandas().set_index("factor").loc[[*factors, "intercept"]]
    assert np.allclose(found.coefficient, weights, rtol=1e-6) and np.allclose(found.std_error, errors, rtol=1e-6)
    assert np.allclose(found.odds_ratio, np.exp(weights))


def test_separated_survivors_have_no_factors(spark, data_root):
    rows = passengers.clean_passengers(passengers.tables.passengers(spark, f"{data_root}/sf0.001"))
    assert passengers.survival_effects(rows.withColumn("survived", (rows.sex == "female").cast("bigint"))).count() == 0
    assert passengers.survival_effects(rows.limit(0)).columns == ["factor", "coefficient", "std_error", "odds_ratio"]


def expected_scores(rows):
    """txn_id -> fraud probability of the last fifth of the steps of cleaned transfers."""
    money = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    kind = rows["type"].fillna("").str.strip().str.upper()
    x = np.column_stack([
        np.log1p(rows[money].to_numpy()), (rows.oldbalanceOrg - rows.newbalanceOrig - rows.amount).abs() > 1, kind == "TRANSFER", kind == "CASH_OUT",
    ]).astype(float)
    past = (5 * rows.step <= 4 * rows.step.max()).to_numpy()
    scale = x[past].std(axis=0, ddof=1)
    y = rows.isFraud.to_numpy(float)
    weights = np.where(y == 1, 0.5 / y[past].mean(), 0.5 / (1 - y[past].mean()))
    w, _ = plain_fit((x / scale)[past], y[past], weights[past], 0.005)
    later = rows.txn_id[~past]
    return dict(zip(later, 1 / (1 + np.exp(-(x / scale)[~past] @ w[:-1] - w[-1]))))


def same_scores(found, expected):
    found = found.toPandas()
    assert len(found) == len(expected) and found.txn_id.is_unique
    assert np.allclose(found.score, found.txn_id.map(expected), rtol=1e-6, atol=1e-9)


def test_fraud_scoring_resumes(spark, data_root):
    clean = transfers.cleaned(transfers.tables.transfers(spark, f"{data_root}/sf0.01"))
    expected = expected_scores(clean.toPandas())
    table = pq.read_table(f"{data_root}/sf0.01/transfers.parquet")
    work = tempfile.mkdtemp(prefix="scoring-")
    os.makedirs(f"{work}/source")
    for part in (1, 0, 2):
        third = -(-table.num_rows // 3)
        pq.write_table(table.slice(part * third, third), f"{work}/source/part-{part}.parquet")
        start_fraud_scoring(spark, f"{work}/source", clean, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    same_scores(fraud_scores(spark, f"{work}/out"), expected)
