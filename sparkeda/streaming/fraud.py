"""Fraud scores for transfers as they land.

A model is learnt from past transfers and saved; later transfers are then read as a
stream and scored with it.  A resumed run takes the saved model, so all scores of a
folder come from one model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkeda.functions.expr import clean, safe_div
from sparkeda.operators.clean import safe_log1p
from sparkeda.operators.quality import mismatch_predicate
from sparkeda.operators.regression import LogisticModel, NoMaximumError, fit_logistic
from sparkeda.operators.rows import all_non_negative
from sparkeda.sources.tables import MONEY_COLUMNS
from sparkeda.sources.workspace import ensure_checkpoint_dir
from sparkeda.streaming.transfers import start_stream, transfer_stream

FEATURES = [*[f"log_{c}" for c in MONEY_COLUMNS], "mismatch", "is_transfer", "is_cash_out"]
# Cost of a squared coefficient beside the mean loss.
PENALTY = 0.005

_MODEL = "last_step bigint, coefficients array<double>, intercept double"
_SCORES = "txn_id bigint, step bigint, isFraud tinyint, score double"


def fraud_features(df: DataFrame) -> DataFrame:
    """Add the factors of the model: logarithms of the five amounts, whether the sender's
    balances don't fit the amount, and two transaction types."""
    kind = F.upper(F.trim("type"))
    flags = {"mismatch": mismatch_predicate(df), "is_transfer": kind == "TRANSFER", "is_cash_out": kind == "CASH_OUT"}
    return df.withColumns(
        {**{f"log_{c}": safe_log1p(clean(df, c)) for c in MONEY_COLUMNS}, **{n: F.when(met, 1.0).otherwise(0.0) for n, met in flags.items()}}
    )


def _saved_model(cleaned: DataFrame, folder: str, share: float) -> tuple[int | None, LogisticModel | None]:
    """The last step learnt from and the model saved in ``folder``; it is learnt first if
    there is none.  The model is None if the past holds only frauds or none."""
    spark = cleaned.sparkSession
    spark.createDataFrame([], _MODEL).write.mode("ignore").parquet(folder)
    if spark.read.schema(_MODEL).parquet(folder).isEmpty():
        ensure_checkpoint_dir(spark)
        last = cleaned.agg(F.floor(F.max("step") * F.lit(share).cast("decimal(6,4)")).cast("bigint")).first()[0]
        past = fraud_features(cleaned.where(F.col("step") <= last)).select(*FEATURES, "isFraud").checkpoint(eager=True)
        try:
            model = fit_logistic(past, FEATURES, "isFraud", balanced=True, penalty=PENALTY)
            found = (last, model.coefficients.tolist(), model.intercept)
        except NoMaximumError:
            found = (last, None, None)
        spark.createDataFrame([found], _MODEL).write.mode("overwrite").parquet(folder)
    saved = spark.read.schema(_MODEL).parquet(folder).first()
    if saved.intercept is None:
        return saved.last_step, None
    return saved.last_step, LogisticModel(FEATURES, np.array(saved.coefficients), saved.intercept, np.zeros(0))


def start_fraud_scoring(
    spark: SparkSession, source: str, cleaned: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, share: float = 0.8, **kw
) -> StreamingQuery:
    """Learn from the first ``share`` of the steps of ``cleaned``, unless a model is
    saved in ``out_dir``, and start scoring the valid later transfers that land at ``source``."""
    last_step, model = _saved_model(cleaned, f"{out_dir}/model", share)

    def store(new: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(all_non_negative(new, MONEY_COLUMNS), F.lit(False))
        later = fraud_features(new.where(valid & (F.col("step") > last_step)))
        score = model.probability() if model else F.lit(None).cast("double")
        later.select("txn_id", "step", "isFraud", score.alias("score")).write.mode("overwrite").parquet(f"{out_dir}/scores/batch_id={batch_id}")

    return start_stream(transfer_stream(spark, source, **kw), out_dir, checkpoint, available_now, store)


def fraud_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything that :func:`start_fraud_scoring` has scored."""
    return spark.read.schema(_SCORES + ", batch_id bigint").parquet(f"{out_dir}/scores").drop("batch_id")


def alert_quality(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision and recall of alerts from ``threshold`` on; null where undefined."""
    alert, fraud = F.col("score") >= threshold, F.col("isFraud") == 1
    counts = scores.agg(F.count_if(alert).alias("alerts"), F.count_if(fraud).alias("frauds"), F.count_if(alert & fraud).alias("caught"))
    return counts.withColumns({"precision": safe_div("caught", "alerts"), "recall": safe_div("caught", "frauds")})
