"""From raw documents to shuffled training shards.

Five stages run in turn over a folder's ``documents``: drop texts of low quality,
keep one document of each group of copies, drop documents that hold benchmark
passages, mix the sources to their target weights, and shuffle the mix into
shards.  Each stage is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.llm import jobs, mixture, near_copies, phrases, quality, shards
from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.tables import table_path
from sparkeda.sources.workspace import run_dir


def _with_row(docs: DataFrame) -> DataFrame:
    """Rows equal in every column share ``_row``; keys may repeat or be null."""
    columns = [F.col(c) for c in docs.columns]
    # The hash passes over nulls, so it also takes where they are.
    return docs.withColumn("_row", F.xxhash64(*columns, *(c.isNull() for c in columns)))


def _stored(marks: DataFrame, name: str) -> DataFrame:
    """Marks of single rows, sent to the scan of the texts if they are small."""
    path = run_dir(marks.sparkSession, name)
    marks.write.parquet(path)
    return broadcast_if_small(marks.sparkSession.read.parquet(path), stored=True)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, doesn't reject."""
    model = quality.fit_quality(docs, jobs.training_labels(spark, sf_dir))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= jobs.GOOD_SCORE).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    rows = _with_row(docs)
    groups = near_copies.near_copy_groups(rows, key="_row").groupBy("_row", (F.col("_row") == F.col("group_id")).alias("first")).count()
    # Only rows that come more than once are shuffled; all others stay or go where they are read.
    marked = _stored(groups.where("not first or count > 1"), "copies")
    repeated = rows.join(marked.where("first"), "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(marked, "_row", "left_anti").unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    rows, path = _with_row(docs), run_dir(spark, "phrase-index")
    phrases.build_index(rows, path, key="_row")
    windows = phrases.test_windows(spark.read.parquet(table_path(sf_dir, "benchmark")))
    found = phrases.find_phrases(spark, path, windows).where(phrases.contaminated()).select(F.col("key").alias("_row"))
    return rows.join(_stored(found, "contaminated"), "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources: documents repeated or cut as their source's target asks."""
    mixed = mixture.mixed_texts(mixture.mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return shards.shuffle_into_shards(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_copies),
    ("decontamination", drop_contaminated),
    ("mixture", mix_to_weights),
    ("shards", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
