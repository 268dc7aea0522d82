"""Jobs over the ``transfers`` table of mobile-money transactions.

Each job takes a Spark session and a folder of Parquet tables and returns a
DataFrame; nothing is collected.  ``transfer_audit`` is the end-to-end audit
that also writes its intermediate reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean, clean_double, with_one_row
from sparkeda.operators import categorical as cat
from sparkeda.operators import numeric as num
from sparkeda.operators import quality as q
from sparkeda.operators import rows
from sparkeda.operators.clean import drop_duplicates, log_transform_skewed, safe_log1p
from sparkeda.operators.comparison import largest_gap
from sparkeda.operators.correlation import corr_matrix, target_correlations
from sparkeda.operators.distributions import (
    binned_kde,
    box_stats,
    density_by,
    histogram,
    kde,
    with_density,
)
from sparkeda.operators.grouped import group_stats
from sparkeda.operators.matching import close_pairs, latest_before
from sparkeda.operators.quantiles import approx_quantiles_by, broadcast_if_small, quantiles_by
from sparkeda.operators.ranking import positions
from sparkeda.sources import tables
from sparkeda.sources.tables import MONEY_COLUMNS, TRANSFER_NUMERIC, TRANSFER_TEXT
from sparkeda.sources.workspace import ensure_checkpoint_dir, run_dir, tasks_for, write_reports

# Rows equal in txn_id are copies of one record, so duplicates are found by
# shuffling the id alone.
KEY = ["txn_id"]
BALANCES = MONEY_COLUMNS[1:]


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transfers(spark, data_dir)


def audit_rules(df: DataFrame) -> dict:
    """The audit's named row rules."""
    return {
        "negative_amount": F.col("amount") < 0,
        "negative_balance": rows.any_negative(df, BALANCES),
        "overdraft": rows.overdraft_predicate(df),
    }


def cleaned(df: DataFrame) -> DataFrame:
    """Exact duplicates dropped, then rows with a missing, NaN or negative
    amount or balance dropped; overdrafts are kept and values unchanged."""
    deduped = drop_duplicates(df)
    return tables.mark_categorical(rows.keep_non_negative(deduped, MONEY_COLUMNS), "type")


# -- inspection and quality -------------------------------------------------


def transfer_shape(spark, data_dir):
    return q.shape(_t(spark, data_dir))


def transfer_schema_report(spark, data_dir):
    return q.schema_report(_t(spark, data_dir))


def transfer_size_report(spark, data_dir):
    return q.size_report(_t(spark, data_dir))


def transfer_null_report(spark, data_dir):
    return q.null_report(_t(spark, data_dir))


def transfer_null_total(spark, data_dir):
    return q.null_total(_t(spark, data_dir))


def transfer_duplicate_report(spark, data_dir):
    return q.duplicate_report(_t(spark, data_dir), key=KEY)


def transfer_numeric_text_report(spark, data_dir):
    return q.numeric_text_report(_t(spark, data_dir), TRANSFER_TEXT)


def transfer_negative_counts(spark, data_dir):
    return q.negative_counts(_t(spark, data_dir), MONEY_COLUMNS)


def transfer_rule_counts(spark, data_dir):
    df = _t(spark, data_dir)
    return q.rule_counts(df, audit_rules(df))


def balance_mismatch_count(spark, data_dir):
    return q.balance_mismatch(_t(spark, data_dir))


def balance_mismatch_by_type(spark, data_dir):
    return q.balance_mismatch_by(_t(spark, data_dir), "type")


def transfer_quality_summary(spark, data_dir):
    df = _t(spark, data_dir)
    return q.quality_summary(
        df,
        negative_cols=MONEY_COLUMNS,
        mismatch_cols=["oldbalanceOrg", "newbalanceOrig"],
        mismatch=q.mismatch_predicate(df),
        key=KEY,
    )


def transfer_null_map(spark, data_dir):
    return q.null_map(_t(spark, data_dir), "txn_id", 100)


def _stage_quality(df: DataFrame, stage: str) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        sum((F.count(F.when(q.is_missing(df, c), 1)) for c in df.columns), F.lit(0)).cast("bigint").alias("null_cells"),
        F.count(F.when(rows.any_negative(df, MONEY_COLUMNS), 1)).alias("negative_rows"),
        F.count(F.when(q.mismatch_predicate(df), 1)).alias("mismatches"),
    )
    dups = q.duplicate_report(df, key=KEY).select("duplicates")
    return counts.transform(with_one_row, dups).select(
        F.lit(stage).alias("stage"), "rows", "duplicates", "null_cells", "negative_rows", "mismatches"
    )


def quality_before_after(spark, data_dir):
    df = _t(spark, data_dir)
    return _stage_quality(df, "raw").unionByName(_stage_quality(cleaned(df), "clean"))


# -- rows ------------------------------------------------------------------


def transfer_head(spark, data_dir):
    return rows.head(_t(spark, data_dir), 5, [F.col("txn_id").asc()])


def transfers_by_amount(spark, data_dir):
    df = _t(spark, data_dir).select("txn_id", "type", "amount")
    order = [clean(df, "amount").desc_nulls_last(), F.col("txn_id").asc()]
    return positions(df, order, "position").select("position", "txn_id", "type", "amount")


def transfer_sample(spark, data_dir):
    return rows.sample_n(_t(spark, data_dir), 100_000, 42)


def transfer_dedup(spark, data_dir):
    return drop_duplicates(_t(spark, data_dir), key=KEY)


def transfer_valid_rows(spark, data_dir):
    return rows.keep_non_negative(_t(spark, data_dir), MONEY_COLUMNS)


def negative_rows(spark, data_dir):
    return rows.negative_rows(_t(spark, data_dir), MONEY_COLUMNS)


def overdraft_rows(spark, data_dir):
    return rows.overdraft_rows(_t(spark, data_dir))


def amount_outlier_rows(spark, data_dir):
    return num.outlier_rows(_t(spark, data_dir), "amount")


def transfer_log_features(spark, data_dir):
    df = _t(spark, data_dir).select("txn_id", *MONEY_COLUMNS)
    return log_transform_skewed(df, MONEY_COLUMNS)


# -- numeric statistics ------------------------------------------------------


def transfer_numeric_profile(spark, data_dir):
    return num.numeric_profile(_t(spark, data_dir), TRANSFER_NUMERIC)


def transfer_distribution_flags(spark, data_dir):
    return num.distribution_flags(_t(spark, data_dir), TRANSFER_NUMERIC)


def transfer_skew_class(spark, data_dir):
    return num.classify_skew(_t(spark, data_dir), TRANSFER_NUMERIC)


def log_transform_effect(spark, data_dir):
    return num.log_transform_effect(_t(spark, data_dir), TRANSFER_NUMERIC, 2.0)


def top_variability(spark, data_dir):
    return num.top_variability(_t(spark, data_dir), TRANSFER_NUMERIC, 3)


def transfer_iqr_fences(spark, data_dir):
    return num.iqr_fences(_t(spark, data_dir), MONEY_COLUMNS)


def transfer_outlier_report(spark, data_dir):
    out = num.outlier_report(_t(spark, data_dir), MONEY_COLUMNS)
    return out.select("column", "lower", "upper", "outliers", "pct", "max")


def approx_money_quartiles(spark, data_dir):
    df = _t(spark, data_dir)
    long = num.numeric_long(df, MONEY_COLUMNS)
    probs = [0.25, 0.5, 0.75]
    qs = approx_quantiles_by(long, "x", probs, ["p25", "p50", "p75"], by=["column"], accuracy=10_000)
    entries = [F.struct(F.lit(p).alias("p"), F.col(n).alias("value")) for p, n in zip(probs, ["p25", "p50", "p75"])]
    return qs.select("column", F.inline(F.array(*entries)))


def amount_stats_by_type(spark, data_dir):
    st = group_stats(_t(spark, data_dir), "type", ["amount"])
    return st.select("type", "count", "mean", "std", "min", "max")


def transfer_corr_matrix(spark, data_dir):
    return corr_matrix(_t(spark, data_dir), TRANSFER_NUMERIC)


def fraud_correlations(spark, data_dir):
    others = [c for c in TRANSFER_NUMERIC if c != "isFraud"]
    return target_correlations(_t(spark, data_dir), "isFraud", others)


# -- categorical statistics ------------------------------------------------


def transfer_value_counts(spark, data_dir):
    return cat.value_counts(_t(spark, data_dir), ["type", "nameOrig", "nameDest", "isFraud", "isFlaggedFraud"])


def transfer_value_shares(spark, data_dir):
    return cat.value_shares(_t(spark, data_dir), ["type", "isFraud", "isFlaggedFraud"], 4)


def transfer_cardinality(spark, data_dir):
    return cat.cardinality(_t(spark, data_dir), TRANSFER_TEXT)


def approx_id_cardinality(spark, data_dir):
    return cat.approx_cardinality(_t(spark, data_dir), ["nameOrig", "nameDest"], rsd=0.01)


def rare_categories(spark, data_dir):
    return cat.rare_categories(_t(spark, data_dir), "type")


def dominant_category(spark, data_dir):
    return cat.dominant_category(_t(spark, data_dir), ["type", "nameOrig", "nameDest", "isFraud"])


def fraud_class_balance(spark, data_dir):
    return cat.class_balance(_t(spark, data_dir), "isFraud")


def categorical_profile(spark, data_dir):
    return cat.categorical_profile(_t(spark, data_dir), TRANSFER_TEXT)


def top_values(spark, data_dir):
    return cat.top_values(_t(spark, data_dir), ["nameOrig", "nameDest"], 10)


def fraud_rate_by_type(spark, data_dir):
    df = _t(spark, data_dir)
    out = df.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("isFraud").cast("bigint").alias("frauds")
    )
    return out.withColumn("fraud_rate", F.col("frauds") * 100.0 / F.col("rows"))


def fraud_rate_by_step(spark, data_dir):
    df = _t(spark, data_dir)
    out = df.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("isFraud").cast("bigint").alias("frauds"),
        F.sum(clean(df, "amount")).alias("amount_total"),
    )
    return out.select("step", "rows", "frauds", (F.col("frauds") * 100.0 / F.col("rows")).alias("fraud_rate"), "amount_total")


# -- distributions ---------------------------------------------------------


def money_histograms(spark, data_dir):
    long = num.numeric_long(_t(spark, data_dir), MONEY_COLUMNS)
    return histogram(long, 50, by=["column"])


def _log_amount(df: DataFrame, keys=()) -> DataFrame:
    return df.select(*keys, safe_log1p(clean_double(df, "amount")).alias("x"))


def amount_density_by_fraud(spark, data_dir):
    long = _log_amount(_t(spark, data_dir), ["isFraud"])
    return density_by(long, "isFraud", 60).select("isFraud", "bin", "lo", "hi", "count", "density")


def amount_log_histograms(spark, data_dir):
    df = _t(spark, data_dir)
    x = clean_double(df, "amount")
    entries = [
        F.struct(F.lit("before").alias("stage"), x.alias("x")),
        F.struct(F.lit("after").alias("stage"), safe_log1p(x).alias("x")),
    ]
    long = df.select(F.inline(F.array(*entries)))
    return histogram(long, 50, by=["stage"])


def amount_kde(spark, data_dir):
    df = _t(spark, data_dir)
    long = df.select(clean_double(df, "amount").alias("x"))
    curve = kde(long, points=200)
    rng = long.agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    scaled = F.col("density") * F.col("_n") * (F.col("_hi") - F.col("_lo")) / 50.0
    return curve.transform(with_one_row, rng).select("point", "x", "density", scaled.alias("scaled"))


def amount_kde_by_fraud(spark, data_dir):
    long = _log_amount(_t(spark, data_dir), ["isFraud"])
    return kde(long, by=["isFraud"], points=200, grid_by=[]).select("isFraud", "point", "x", "density")


def raw_amount_density_by_fraud(spark, data_dir):
    """Density of the amount itself per fraud class: 50 bins that the classes
    share, and a smooth curve over the same range."""
    df = _t(spark, data_dir)
    long = df.select("isFraud", clean_double(df, "amount").alias("x"))
    bars = density_by(long, "isFraud", 50).select("isFraud", F.lit("histogram").alias("layer"), F.col("bin").alias("point"), F.col("lo").alias("x"), "density")
    curve = kde(long, by=["isFraud"], points=200, grid_by=[]).select("isFraud", F.lit("curve").alias("layer"), "point", "x", "density")
    return bars.unionByName(curve)


def balance_density_curves(spark, data_dir):
    """Smooth curves of the hour and the four balances, also scaled to lie
    over a 50-bin count histogram."""
    long = num.numeric_long(_t(spark, data_dir), ["step", *BALANCES])
    curve = kde(long, by=["column"], points=200)
    width = (F.max("x").over(Window.partitionBy("column")) - F.min("x").over(Window.partitionBy("column"))) / 50.0  # 200 rows each
    return curve.select("column", "point", "x", "density", (F.col("density") * F.col("_n") * width).alias("scaled"))


def approx_amount_kde(spark, data_dir):
    return binned_kde(_log_amount(_t(spark, data_dir)), points=200)


def amount_box_by_type(spark, data_dir):
    df = _t(spark, data_dir).where(F.col("type").isNotNull())
    long = df.select("type", clean_double(df, "amount").alias("x"))
    stats = box_stats(long, ["type"])
    types = df.select("type").distinct()
    out = types.join(stats, "type", "left")
    return out.select(
        "type",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "q1", "median", "q3", "lower", "upper", "whisker_low", "whisker_high",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )


# -- the end-to-end audit ----------------------------------------------------


def violation_rows(df: DataFrame, rules: dict) -> DataFrame:
    """Every row breaking a rule, once per rule it breaks, with the rule's
    name in ``rule``.  One scan serves all rules: the OR of the rules reaches
    the Parquet reader, and each surviving row is tagged with its rules."""
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))
    any_rule = reduce(lambda a, b: a | b, rules.values())  # NULL drops the row, as false does
    return df.where(any_rule).select("*", F.explode(names).alias("rule"))


def run_transfer_audit(df: DataFrame, out_dir: str) -> DataFrame:
    """Audit and clean a transfers table, writing every report below
    ``out_dir``, and return the cleaned table read back from storage.

    Order: quality summary of the raw table and, beside it, cleaning (duplicates,
    then impossible negatives); violation rows (one table partitioned by rule,
    from one scan); profiles of the written clean
    table, so they read the stored copy instead of recomputing the cleaning.
    """
    spark = df.sparkSession
    rules = audit_rules(df)
    write_reports(
        {
            "quality_summary": q.quality_summary(
                df, MONEY_COLUMNS, ["oldbalanceOrg", "newbalanceOrig"], q.mismatch_predicate(df), key=KEY
            ),
            "clean": cleaned(df),
        },
        out_dir,
    )
    violation_rows(df, rules).write.mode("overwrite").partitionBy("rule").parquet(f"{out_dir}/violations")
    clean_df = tables.mark_categorical(spark.read.parquet(f"{out_dir}/clean"), "type")
    long_money = num.numeric_long(clean_df, MONEY_COLUMNS)
    # Moments and quartiles of the clean table, computed once for both reports.
    num.column_stats(clean_df, TRANSFER_NUMERIC).write.mode("overwrite").parquet(f"{out_dir}/column_stats")
    stats = spark.read.parquet(f"{out_dir}/column_stats")
    write_reports(
        {
            "numeric_profile": num.numeric_profile(clean_df, TRANSFER_NUMERIC, stats=stats),
            "distribution_flags": num.distribution_flags(clean_df, TRANSFER_NUMERIC, stats=stats),
            "categorical_profile": cat.categorical_profile(clean_df, TRANSFER_TEXT),
            "class_balance": cat.class_balance(clean_df, "isFraud"),
            "money_histograms": histogram(long_money, 50, by=["column"]),
            "amount_density_by_fraud": density_by(_log_amount(clean_df, ["isFraud"]), "isFraud", 60),
        },
        out_dir,
    )
    write_reports({"money_densities": with_density(spark.read.parquet(f"{out_dir}/money_histograms"), ["column"])}, out_dir)
    return clean_df


def transfer_audit(spark, data_dir):
    return run_transfer_audit(_t(spark, data_dir), run_dir(spark, "transfer_audit"))


# -- further audit views ---------------------------------------------------


def alert_rule_evaluation(spark, data_dir):
    """How well each audit rule, an upper fence on the amount and the system's
    own flag detect fraud, over one record for each transaction."""
    ensure_checkpoint_dir(spark)
    df = _t(spark, data_dir).select(*KEY, "type", *MONEY_COLUMNS, "isFraud", "isFlaggedFraud").dropDuplicates(KEY).checkpoint(eager=True)
    x = clean_double(df, "amount")
    fence = quantiles_by(df, x, [0.25, 0.75], ["_q1", "_q3"]).select((F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))).alias("_fence"))
    rules = {
        **audit_rules(df), "balance_mismatch": q.mismatch_predicate(df), "high_amount": x > F.col("_fence"), "system_flag": F.col("isFlaggedFraud") == 1,
    }
    rules = {name: F.coalesce(met, F.lit(False)) for name, met in rules.items()}
    rules["any"] = reduce(lambda a, b: a | b, rules.values())
    fraud = F.col("isFraud") == 1
    entries = [
        F.struct(F.lit(name).alias("rule"), met.alias("met"), fraud.alias("fraud"), x.alias("amount")) for name, met in rules.items()
    ]
    met, caught = F.col("met"), F.col("met") & F.col("fraud")
    # Grouping all entries, not just the alerts, keeps rules that never fire.
    counts = df.transform(with_one_row, fence).select(F.inline(F.array(*entries))).groupBy("rule").agg(
        F.count(F.when(met, 1)).alias("alerts"), F.count(F.when(caught, 1)).alias("caught"), F.count(F.when(F.col("fraud"), 1)).alias("_frauds"),
        F.coalesce(F.sum(F.when(caught, F.col("amount"))), F.lit(0.0)).alias("amount_caught"),
    )
    return counts.select(
        "rule", "alerts", "caught", (F.col("alerts") - F.col("caught")).alias("false_alarms"),
        F.try_divide(F.col("caught") * 100.0, F.col("alerts")).alias("precision"), F.try_divide(F.col("caught") * 100.0, F.col("_frauds")).alias("recall"),
        "amount_caught",
    )


def fraud_rate_by_amount_decile(spark, data_dir):
    """Fraud rate within each amount decile.  Cut points are the exact 10%,
    20%, ... 90% quantiles of the non-missing amounts; a decile holds the
    amounts above the previous cut point and up to its own (the first decile
    starts at the minimum), as right-closed quantile bins do."""
    df = _t(spark, data_dir)
    x = clean_double(df, "amount")
    probs = [i / 10 for i in range(1, 10)]
    names = [f"c{i}" for i in range(1, 10)]
    cuts = quantiles_by(df, x, probs, names)
    decile = sum((F.when(x > F.col(n), 1).otherwise(0) for n in names), F.lit(1))
    tagged = df.where(x.isNotNull()).transform(with_one_row, cuts).select(
        decile.cast("int").alias("decile"), x.alias("amount"), "isFraud"
    )
    out = tagged.groupBy("decile").agg(
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("isFraud").cast("bigint").alias("frauds"),
    )
    return out.withColumn("fraud_rate", F.col("frauds") * 100.0 / F.col("rows"))


def type_spelling_variants(spark, data_dir):
    """Stored type values that differ from their canonical spelling (upper
    case, no surrounding spaces), with the canonical form and row count;
    the rows a strict type filter would miss."""
    df = _t(spark, data_dir).where(F.col("type").isNotNull())
    canonical = F.upper(F.trim(F.col("type")))
    counts = df.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("type") != canonical).select(
        canonical.alias("canonical"), F.col("type").alias("value"), "rows"
    )


def recipient_concentration(spark, data_dir, min_share: float = 1.0):
    """Recipients receiving at least ``min_share`` percent of all rows, with
    their share of rows and of the total amount.  At most 100 / min_share
    recipients can qualify, so the result is small by construction; counts
    are combined per recipient before the shuffle, so a hot recipient does
    not load one task."""
    df = _t(spark, data_dir)
    x = clean_double(df, "amount")
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), F.sum(x).alias("_amount"))
    per = df.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(x).alias("amount")
    )
    j = per.transform(with_one_row, totals)
    share = F.col("rows") * 100.0 / F.col("_rows")
    return j.where(share >= min_share).select(
        "nameDest",
        "rows",
        share.alias("row_share"),
        (F.col("amount") * 100.0 / F.col("_amount")).alias("amount_share"),
    )


def sender_balance_chain(spark, data_dir, tol: float = 1.0):
    """Breaks in each sender's running balance: for every pair of consecutive
    transfers of one sender in (step, txn_id) order, the pairs whose old
    balance differs from the previous transfer's new balance by more than
    ``tol``.  Copies of a transaction count once; pairs with a missing
    balance on either side are left out.

    Consecutive pairs come from gap-free positions over the global sort by
    (sender, step, txn_id) and a join of each position with the one before,
    so a sender with a large share of all rows is spread over many tasks
    rather than held in one window partition."""
    df = drop_duplicates(_t(spark, data_dir), key=KEY)
    slim = df.select(
        "nameOrig",
        "step",
        "txn_id",
        clean(df, "oldbalanceOrg").alias("oldbalanceOrg"),
        clean(df, "newbalanceOrig").alias("newbalanceOrig"),
    )
    order = [F.col("nameOrig").asc_nulls_first(), F.col("step").asc_nulls_first(), F.col("txn_id").asc_nulls_first()]
    ranked = positions(slim, order, name="_pos")
    prev = ranked.select(
        (F.col("_pos") + 1).alias("_next"),
        F.col("nameOrig").alias("_prev_name"),
        F.col("txn_id").alias("prev_txn_id"),
        F.col("step").alias("prev_step"),
        F.col("newbalanceOrig").alias("prev_newbalanceOrig"),
    )
    pairs = ranked.join(
        prev, (ranked["_pos"] == prev["_next"]) & ranked["nameOrig"].eqNullSafe(prev["_prev_name"])
    )
    gap = F.col("oldbalanceOrg") - F.col("prev_newbalanceOrig")
    return pairs.where(F.abs(gap) > tol).select(
        "nameOrig",
        "txn_id",
        "step",
        "prev_txn_id",
        "prev_step",
        "prev_newbalanceOrig",
        "oldbalanceOrg",
        gap.alias("gap"),
    )


_DAY_MICROS = 86_400 * 1_000_000


def late_arrival_report(spark, data_dir):
    """How late records land: per transaction type and whole number of days
    between a record's landing time and the first landing of its simulated
    hour, the number of distinct records and of deliveries (copies included).
    Records without a step have no hour and are counted under a null lateness.

    The first landing per hour is a partial aggregate, one row per hour; it
    is broadcast back to the rows when measured small, so a hot hour is not
    gathered in one task.  Distinct records are counted by Spark's
    two-level distinct aggregate, which shuffles on the record id first."""
    df = _t(spark, data_dir)
    first = broadcast_if_small(df.groupBy("step").agg(F.min("loaded_at").alias("_first")))
    late = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("_first"))
    days = F.floor(late / F.lit(_DAY_MICROS)).cast("long")
    return (
        df.join(first, "step", "left")
        .groupBy("type", days.alias("days_late"))
        .agg(F.countDistinct("txn_id").alias("records"), F.count(F.lit(1)).alias("deliveries"))
    )


def daily_drift_report(spark, data_dir):
    """How far the amounts and balances of each day lie from those of the last day
    before it that has rows."""
    df = _t(spark, data_dir).withColumn("day", F.floor((F.col("step") - 1) / 24) + 1)
    # As many rows as there are days.
    order = Window.orderBy("day")
    days = df.select("day").distinct().select("day", F.lag("day").over(order).alias("previous_day"), F.lead("day").over(order).alias("_next"))
    days = broadcast_if_small(days)
    # Counted in parts of bounded size.  A frequent value is spread over 16 of them and keeps a count from each.
    values = num.numeric_long(df.withColumn("_part", F.pmod("txn_id", F.lit(16))), MONEY_COLUMNS, ["day", "_part"]).where("x is not null")
    keys = ["column", "day", "x", "_part"]
    values = values.repartition(tasks_for(spark, df.count() * len(MONEY_COLUMNS)), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # Each day's values count for that day, and for the next one as those before it.
    sides = F.array(
        F.struct("day", F.col("n").alias("n"), F.lit(0).alias("previous_n")), F.struct(F.col("_next").alias("day"), F.lit(0).alias("n"), F.col("n").alias("previous_n"))
    )
    counts = values.join(days, "day").select("column", "x", F.inline(sides)).where("day is not null")
    gaps = largest_gap(counts, ["column", "day"], one="n", other="previous_n")
    rows = days.where("previous_day is not null").select(F.explode(F.array(*map(F.lit, MONEY_COLUMNS))).alias("column"), "day", "previous_day")
    none = F.lit(0).cast("bigint")
    return rows.join(gaps, ["column", "day"], "left").select(
        "column", "day", "previous_day", F.coalesce("n", none).alias("n"), F.coalesce("previous_n", none).alias("previous_n"), "distance"
    )


def transfer_then_cash_out(spark, data_dir):
    """Each cash-out with the transfer that reached its account last, at most a day before."""
    df = cleaned(_t(spark, data_dir))
    kind = F.upper(F.trim("type"))
    paid = F.when(kind == "TRANSFER", F.struct("txn_id", "step", "amount", "isFraud"))
    account = F.when(kind == "TRANSFER", F.col("nameDest")).otherwise(F.col("nameOrig"))
    events = df.where(kind.isin("TRANSFER", "CASH_OUT")).select("txn_id", "step", "amount", "isFraud", account.alias("account"), paid.alias("paid"))
    found = latest_before(events.where("account is not null"), "account", ["step", "txn_id"], "paid", "source")
    hours = F.col("step") - F.col("source.step")
    return found.where(F.col("paid").isNull() & (hours <= 24)).select(
        F.col("txn_id").alias("cash_out_id"), F.col("source.txn_id").alias("transfer_id"), "account", hours.alias("hours"), F.col("source.amount").alias("transfer_amount"),
        F.col("amount").alias("cash_out_amount"), F.col("source.isFraud").alias("transfer_fraud"), F.col("isFraud").alias("cash_out_fraud"),
    )


def resubmitted_transfers(spark, data_dir):
    """Pairs of transfers of one sender and type within a day whose amounts differ by 1% at most."""
    df = cleaned(_t(spark, data_dir)).select("txn_id", "step", "nameOrig", "nameDest", "amount", F.upper(F.trim("type")).alias("kind")).where("kind is not null")
    pairs = close_pairs(df, ["nameOrig", "kind"], "step", "txn_id", "amount", within=24, share=0.01)
    return pairs.select(
        F.col("first.txn_id").alias("first_id"), F.col("second.txn_id").alias("second_id"), (F.col("second.step") - F.col("first.step")).alias("hours"),
        F.col("first.amount").alias("first_amount"), F.col("second.amount").alias("second_amount"),
        F.coalesce(F.col("first.nameDest") == F.col("second.nameDest"), F.lit(False)).alias("same_recipient"),
    )
