"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.llm import curves, language_model, lexical, merkle, mixture, near_copies, ngram_join, phrases, quality, shards, token_files, web_archive
from sparkeda.sources.tables import table_path
from sparkeda.sources.workspace import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(key: str) -> Column:
    """Which fifth of the keys a row is in, from the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


# Documents that score less are taken for bad ones.
GOOD_SCORE = 0.3


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that a model may learn from: all but one fifth, held out to test it."""
    return _table(spark, data_dir, "labels").where(_fold("doc_id") != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from labels outside one held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, training_labels(spark, data_dir))
    scored = quality.score_quality(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near copies among all documents."""
    return near_copies.near_copy_groups(_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 13-word passages of the benchmark in every document."""
    path = run_dir(spark, "phrase-index")
    phrases.build_index(_table(spark, data_dir, "documents"), path)
    found = phrases.find_phrases(spark, path, phrases.test_windows(_table(spark, data_dir, "benchmark")))
    items = F.array_distinct("items")
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(items, lambda x: x.cast("string"))), ","), 256).alias("items_sha256"),
        phrases.contaminated().alias("contaminated"), F.size(F.array_distinct("near_items")).cast("bigint").alias("n_near_items"),
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 5, 2, 1 in turn."""
    mixed = mixture.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(_table(spark, data_dir, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    path = run_dir(spark, "web-archive")
    web_archive.write_archives(_table(spark, data_dir, "pages"), path)
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files and read them back."""
    path = run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.with_ids_crc32(token_files.read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth one."""
    return curves.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model of all but one fifth of them."""
    docs, folder = _table(spark, data_dir, "documents"), run_dir(spark, "language-model")
    held_out = _fold("doc_id") == 1
    model = language_model.fit_language_model(docs.where(~F.coalesce(held_out, F.lit(False))), folder)
    return language_model.score_texts(docs, model, folder).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove that every document is part of the table's manifest.

    Every third document by its key's checksum is checked with its text in lower case
    instead, which must not lead to the same root where that changes the text.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, data_dir, "documents").select(*columns)
    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle.row_digest(*columns)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(altered, merkle.row_digest(*columns[:-1], lower)).otherwise(leaf).alias("found"))
    proven = merkle.manifest(leaves, group="lang", order="doc_id").withColumn("folded_root", merkle.folded_root("found"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.witness_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share nine tenths of their three-word shingles."""
    return ngram_join.jaccard_components(_table(spark, data_dir, "documents"))
