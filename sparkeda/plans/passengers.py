"""Jobs over the ``passengers`` list: the clean/explore cycle.

:func:`clean_passengers` is the lazy cleaning plan (drop redundant columns,
impute age by class median, port by mode and fare by median, derive family
and age-group features, cap fares); the exploration jobs read its output.
:func:`run_passenger_cleaning` also writes the checks and the CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean_double, count_where, rint_round, with_one_row
from sparkeda.operators import numeric as num
from sparkeda.operators import quality as q
from sparkeda.operators.categorical import frequencies, with_all_variables
from sparkeda.operators.clean import (
    cut,
    impute_group_median,
    impute_median,
    impute_mode,
    winsorize,
)
from sparkeda.operators.comparison import largest_gap
from sparkeda.operators.correlation import corr_matrix
from sparkeda.operators.dependencies import determined_columns
from sparkeda.operators.distributions import box_stats, histogram
from sparkeda.operators.grouped import (
    group_median,
    group_stats,
    rate_by,
    rate_dashboard,
    rate_ratio,
    target_rate,
)
from sparkeda.operators.quantiles import median_by, quantiles_by
from sparkeda.operators.regression import NoMaximumError, fit_logistic
from sparkeda.sources import tables
from sparkeda.sources.csv import read_csv, write_csv
from sparkeda.sources.workspace import ensure_checkpoint_dir, run_dir

# Text copies of other columns and the mostly empty deck, dropped in cleaning.
REDUNDANT = ["deck", "class", "who", "embark_town", "alive"]

# Age groups: right-closed bins on these edges, with these labels in order.
AGE_EDGES = [0, 12, 18, 35, 60, 100]
AGE_LABELS = ["Niño", "Adolescente", "Adulto joven", "Adulto", "Mayor"]

CLEAN_SCHEMA = (
    "passenger_id bigint, survived bigint, pclass bigint, sex string, age double, sibsp bigint, "
    "parch bigint, fare double, embarked string, adult_male boolean, alone boolean, "
    "family_size bigint, is_alone bigint, age_group string, fare_capped double"
)
CLEAN_COLUMNS = [f.split()[0] for f in CLEAN_SCHEMA.split(", ")]
CORR_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare", "family_size", "is_alone"]


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.passengers(spark, data_dir)


def family_columns(df: DataFrame) -> DataFrame:
    size = F.col("sibsp") + F.col("parch") + 1
    return df.withColumns(
        {"family_size": size, "is_alone": F.when(size == 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")}
    )


def clean_passengers(raw: DataFrame) -> DataFrame:
    """Every input row, 15 columns: redundant columns dropped, age imputed by
    its class median (over all rows), port by the most frequent port, fare
    by the median fare; family size, alone flag and age group derived from
    the imputed values; fare capped at the upper Tukey fence of the imputed
    fare."""
    df = raw.drop(*REDUNDANT)
    df = impute_group_median(df, "age", "pclass")
    df = impute_mode(df, "embarked")
    df = impute_median(df, "fare")
    df = family_columns(df)
    df = cut(df, "age", AGE_EDGES, AGE_LABELS, "age_group")
    df = winsorize(df, "fare", 1.5, "fare_capped")
    return df.select(*CLEAN_COLUMNS)


def run_passenger_cleaning(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean, writing the missing-cell totals before and after imputation,
    the fare outlier report before capping, the cleaned table (Parquet and
    CSV with a header) below ``out_dir``; returns the stored clean table."""
    spark = raw.sparkSession
    cleaned = clean_passengers(raw)
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/clean")
    stored = spark.read.parquet(f"{out_dir}/clean")
    before = q.null_total(raw.drop(*REDUNDANT)).select(F.lit("before").alias("stage"), "null_cells")
    after = q.null_total(stored.drop("fare_capped", "age_group")).select(F.lit("after").alias("stage"), "null_cells")
    before.unionByName(after).write.mode("overwrite").parquet(f"{out_dir}/null_totals")
    fare_outliers(stored).write.mode("overwrite").parquet(f"{out_dir}/fare_outlier_report")
    write_csv(stored, f"{out_dir}/csv")
    return stored


def passenger_cleaning(spark, data_dir):
    return run_passenger_cleaning(_p(spark, data_dir), run_dir(spark, "passenger_cleaning"))


def _clean(spark, data_dir) -> DataFrame:
    """The cleaned table, stored once below the shared checkpoint folder.
    Cleaning chains four whole-table statistics (class medians, mode,
    median, fence); without storing, every pass a job makes over the clean
    table would recompute them from the raw rows."""
    ensure_checkpoint_dir(spark)
    return clean_passengers(_p(spark, data_dir)).checkpoint(eager=True)


def passenger_csv_export(spark, data_dir):
    out = run_dir(spark, "passenger_csv_export") + "/csv"
    write_csv(_clean(spark, data_dir), out)
    return read_csv(spark, out, CLEAN_SCHEMA)


# -- imputation and features -----------------------------------------------


def impute_age_by_class(spark, data_dir):
    df = _p(spark, data_dir).select("passenger_id", "pclass", "age")
    out = impute_group_median(df, "age", "pclass", out="age_filled", median_name="class_median")
    return out.select("passenger_id", "pclass", "age", "class_median", "age_filled")


def impute_embarked_mode(spark, data_dir):
    df = _p(spark, data_dir).select("passenger_id", "embarked")
    return impute_mode(df, "embarked", out="embarked_filled")


def impute_fare_median(spark, data_dir):
    df = _p(spark, data_dir).select("passenger_id", "fare")
    return impute_median(df, "fare", out="fare_filled")


def family_features(spark, data_dir):
    return family_columns(_p(spark, data_dir).select("passenger_id", "sibsp", "parch"))


def age_groups(spark, data_dir):
    df = _p(spark, data_dir).select("passenger_id", "age")
    return cut(df, "age", AGE_EDGES, AGE_LABELS, "age_group", "age_order")


def fare_capping(spark, data_dir):
    df = _p(spark, data_dir).select("passenger_id", "fare")
    return winsorize(df, "fare", 1.5, "fare_capped")


# -- quality ---------------------------------------------------------------


def passenger_duplicate_report(spark, data_dir):
    return q.duplicate_report(_p(spark, data_dir), key=["passenger_id"])


def passenger_null_map(spark, data_dir):
    return q.null_map(_p(spark, data_dir), "passenger_id", 100)


def fare_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Upper-side Tukey report of ``fare``: quartiles, fence, count above it,
    its share of all rows (1 decimal) and the maximum."""
    qs = quantiles_by(df, clean_double(df, "fare"), [0.25, 0.75], ["q1", "q3"])
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("upper", F.col("q3") + k * F.col("iqr"))
    x = clean_double(df, "fare")
    counts = df.transform(with_one_row, qs.select("upper")).agg(
        count_where(x > F.col("upper")).alias("outliers"), F.max(x).alias("max"), F.count(F.lit(1)).alias("_rows")
    )
    return qs.transform(with_one_row, counts).select(
        "q1", "q3", "iqr", "upper", "outliers",
        rint_round(F.try_divide(F.col("outliers") * 100.0, F.col("_rows")), 1).alias("pct"), "max",
    )


def fare_outlier_report(spark, data_dir):
    df = impute_median(_p(spark, data_dir).select("fare"), "fare")
    return fare_outliers(df)


# -- rates -----------------------------------------------------------------


def survival_rate(spark, data_dir):
    return target_rate(_p(spark, data_dir), "survived")


def survival_rate_by_sex(spark, data_dir):
    return rate_by(_p(spark, data_dir), "survived", "sex")


def survival_ratio(spark, data_dir):
    comparisons = [("sex female/male", "sex", "female", "male"), ("pclass 1/3", "pclass", 1, 3)]
    return rate_ratio(_p(spark, data_dir), "survived", comparisons)


def survival_pivot(spark, data_dir):
    return rate_by(_p(spark, data_dir), "survived", ["sex", "pclass"])


def survival_dashboard(spark, data_dir):
    return rate_dashboard(_clean(spark, data_dir), "survived", ["pclass", "sex", "age_group", "embarked", "is_alone"])


# -- grouped statistics ------------------------------------------------------


def passenger_group_stats(spark, data_dir):
    return group_stats(_clean(spark, data_dir), "survived", ["age", "fare", "family_size"])


def median_age_by_class(spark, data_dir):
    return group_median(_p(spark, data_dir), "pclass", "age", "ages", "median_age")


def passenger_corr_matrix(spark, data_dir):
    return corr_matrix(_clean(spark, data_dir), CORR_COLUMNS, triangle=True)


def fare_box_by_class(spark, data_dir):
    df = _p(spark, data_dir)
    long = df.select("pclass", clean_double(df, "fare").alias("x"))
    return box_stats(long, ["pclass"])


# -- distributions ---------------------------------------------------------


def age_histogram(spark, data_dir):
    df = _p(spark, data_dir)
    long = df.select(clean_double(df, "age").alias("x"))
    stats = median_by(long, "x", "median", extra=[F.avg("_x").alias("mean")])
    return histogram(long, 30).transform(with_one_row, stats).select("bin", "lo", "hi", "count", "mean", "median")


def age_histogram_by_survival(spark, data_dir):
    c = _clean(spark, data_dir)
    long = c.select("survived", F.col("age").alias("x"))
    means = long.groupBy("survived").agg(F.avg("x").alias("mean_age"))
    return histogram(long, 25, by=["survived"]).join(means, "survived")


def fare_histogram_compare(spark, data_dir):
    c = _clean(spark, data_dir)
    entries = [
        F.struct(F.lit("before").alias("stage"), F.col("fare").alias("x")),
        F.struct(F.lit("after").alias("stage"), F.col("fare_capped").alias("x")),
    ]
    return histogram(c.select(F.inline(F.array(*entries))), 40, by=["stage"])


def survival_by_family_size(spark, data_dir):
    """Survival rate in percent and passengers of each family size."""
    sized = family_columns(_p(spark, data_dir).select("survived", "sibsp", "parch"))
    return sized.groupBy("family_size").agg(F.count(F.lit(1)).alias("rows"), (F.avg("survived") * 100.0).alias("rate"))


def fare_box_by_survival(spark, data_dir):
    """Box-plot statistics of the imputed fare for survivors and others."""
    c = _clean(spark, data_dir)
    box = box_stats(c.select("survived", F.col("fare").alias("x")), ["survived"])
    return c.select("survived").distinct().join(box, "survived", "left").fillna(0, ["n", "outliers"])


def age_fare_points(spark, data_dir):
    """Each point of the age and fare scatter chart with its passengers."""
    c = _clean(spark, data_dir).where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    return c.groupBy("survived", "age", "fare").agg(F.count(F.lit(1)).alias("passengers"))


def capped_fare_histogram_by_survival(spark, data_dir):
    """Capped fares of survivors and others, each on their own 25 equal bins."""
    return histogram(_clean(spark, data_dir).select("survived", F.col("fare_capped").alias("x")), 25, by=["survived"])


# -- describe --------------------------------------------------------------

_DESCRIBE_NUMERIC = ["survived", "age", "sibsp", "parch", "fare", "family_size", "is_alone", "fare_capped"]
_DESCRIBE_LABELS = ["pclass", "sex", "embarked", "age_group", "adult_male", "alone"]


def describe_all(df: DataFrame, numeric_cols, label_cols) -> DataFrame:
    """Numeric statistics for number columns; count, unique, top (most
    frequent, ties to the smallest text) and freq for label columns."""
    st = num._with_all_columns(num.column_stats(df, numeric_cols), df, numeric_cols)
    numeric_part = st.select(
        "column",
        F.col("n").alias("count"),
        F.lit(None).cast("bigint").alias("unique"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )
    freq = frequencies(df, label_cols, "column")
    labels = freq.groupBy("column").agg(
        F.sum("count").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "count"), F.struct(-F.col("count"), F.col("value"))).alias("_t"),
    )
    zero = F.lit(0)
    label_part = with_all_variables(labels, df, label_cols, "column").select(
        "column", F.coalesce("count", zero).cast("bigint").alias("count"), F.coalesce("unique", zero).cast("bigint").alias("unique"),
        F.col("_t.value").alias("top"), F.col("_t.count").cast("bigint").alias("freq"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )
    return numeric_part.unionByName(label_part)


def passenger_describe_all(spark, data_dir):
    return describe_all(_clean(spark, data_dir), _DESCRIBE_NUMERIC, _DESCRIBE_LABELS)


def age_imputation_comparison(spark, data_dir):
    """What filling missing ages does to their distribution: by the median of the
    class, and by that of all passengers."""
    ensure_checkpoint_dir(spark)
    ages = _p(spark, data_dir).select("pclass", "age")
    filled = impute_group_median(ages, "age", "pclass", out="class_median")
    filled = filled.withColumn("none", clean_double(filled, "age"))
    filled = filled.transform(with_one_row, median_by(filled, F.col("none"), "_median"))
    filled = filled.withColumn("overall_median", F.coalesce("none", "_median")).checkpoint(eager=True)
    names = ["none", "class_median", "overall_median"]
    entries = [F.struct(F.lit(n).alias("strategy"), F.col(n).alias("x"), F.when(F.col("none").isNotNull(), 1).otherwise(0).alias("stored")) for n in names]
    long = filled.select(F.inline(F.array(*entries))).where("x is not null")
    extra = [F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std")]
    stats = quantiles_by(long, "x", [0.25, 0.5, 0.75], ["q25", "median", "q75"], by=["strategy"], extra=extra)
    # A stored age is never filled, so it has the same value under every strategy.
    counts = long.groupBy("strategy", "x").agg(F.count(F.lit(1)).alias("one"), F.sum("stored").alias("other"))
    gaps = largest_gap(counts, ["strategy"])
    every = spark.createDataFrame([(n,) for n in names], "strategy string")
    return every.join(stats, "strategy", "left").join(gaps, "strategy", "left").select(
        "strategy", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "q25", "median", "q75", "distance"
    )


def survival_effects(cleaned: DataFrame) -> DataFrame:
    """The effect of sex, class, age, fare and family size on the log odds of
    survival, each with the others held equal.  No rows if the data don't
    determine the effects, for example where a factor separates the survivors."""
    factors = ["female", "pclass", "age", "fare_capped", "family_size"]
    female = F.when(F.col("sex") == "female", 1).when(F.col("sex") == "male", 0)
    schema = "factor string, coefficient double, std_error double, odds_ratio double"
    try:
        model = fit_logistic(cleaned.withColumn("female", female), factors, "survived")
    except NoMaximumError:
        return cleaned.sparkSession.createDataFrame([], schema)
    effects = zip([*factors, "intercept"], [*model.coefficients.tolist(), model.intercept], model.std_errors.tolist())
    return cleaned.sparkSession.createDataFrame(list(effects), "factor string, coefficient double, std_error double").withColumn("odds_ratio", F.exp("coefficient"))


def survival_factors(spark, data_dir):
    return survival_effects(_clean(spark, data_dir))


def redundant_columns(spark, data_dir):
    """Columns that one or two others determine, the candidates for dropping."""
    df = _p(spark, data_dir)
    by = F.col("determined_by")
    found = determined_columns(df, [c for c in df.columns if c != "passenger_id"])
    return found.select("column", F.get(by, 0).alias("first"), F.get(by, 1).alias("second"), "combinations")
