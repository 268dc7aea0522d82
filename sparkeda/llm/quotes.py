"""Conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level.  Every run of lines of one level
is a passage; its normalised text is hashed and joined to the message of the same
mailbox that wrote it first.  What a message quotes at its lowest level is what it
answers, and messages connected by answers are one conversation.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.operators.ranking import positions
from sparkeda.sources.workspace import run_dir

# Possessive quantifiers keep long quotes from deepening the regex recursion.
_PASSAGE = r"(?md)^((?:> ?)++)(?!>).*(?:\n\1(?! ?>).*)*+"
_MARKS = r"(?md)^(?:> ?)++"
_QUOTED_LINES = r"(?md)^>.*(?:\n|\z)"


def _hash(text: Column) -> Column:
    """Hash of a passage without case, quote marks and line breaks; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def quoted_passages(text: Column) -> Column:
    """The quoted passages of a text in order: an array of (level, hash)."""
    found = F.regexp_extract_all(text, F.lit(_PASSAGE), F.lit(0))
    level = lambda p: F.length(F.regexp_replace(F.regexp_extract(p, _MARKS, 0), "[^>]", ""))
    return F.filter(F.transform(found, lambda p: F.struct(level(p).alias("level"), _hash(p).alias("hash"))), lambda p: p["hash"].isNotNull())


def without_quotes(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, _QUOTED_LINES, ""), F.lit(" \t\r\n"))


def _roots(answers: DataFrame, folder: str) -> DataFrame:
    """Root and depth of every message by doubling: each round looks twice as far up."""
    spark, step = answers.sparkSession, 0
    known = answers.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("bigint").alias("depth"))
    while True:
        known.write.parquet(f"{folder}/up-{step}")
        known = spark.read.parquet(f"{folder}/up-{step}")
        above = known.where("depth > 0").select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        if not known.select("up").join(above, "up", "left_semi").take(1):
            return known.withColumnRenamed("up", "conversation")
        known = known.join(above, "up", "left").select("id", F.coalesce("_up", "up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"))
        step += 1


def link_conversations(messages: DataFrame, key: str = "message_id", mailbox: str = "mailbox", sent: str = "sent", text: str = "text") -> DataFrame:
    """One row for each message: conversation (key of its first message), position
    (from 1, in order of sending), message_id, parent_id, depth, sent and text
    without quotes.

    A message answers an earlier one (by ``sent``, then key) of the same mailbox.
    If several match at the lowest quoted level, the latest is the parent; a
    passage that several messages wrote belongs to the first of them.  Of rows that
    repeat a key the smallest by ``sent`` counts; rows with a null key are no
    messages and are left out.  A null text, time or mailbox is empty, earliest, or
    a mailbox of its own kind.  Quotes that match nothing link nothing.
    """
    folder = run_dir(messages.sparkSession, "conversations")
    row = F.min(F.struct(F.col(sent).alias("sent"), F.xxhash64(mailbox).alias("box"), F.coalesce(text, F.lit("")).alias("text"))).alias("row")
    rows = messages.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(row).select("id", "row.*")
    rows.select("*", quoted_passages(F.col("text")).alias("quotes"), without_quotes(F.col("text")).alias("own")).drop("text").write.parquet(f"{folder}/parsed")
    parsed = messages.sparkSession.read.parquet(f"{folder}/parsed")

    paragraphs = F.array_distinct(F.transform(F.array_append(F.split("own", r"\n\s*\n"), F.col("own")), _hash))
    when = F.struct("sent", "id")
    wrote = parsed.select("box", when.alias("by"), F.explode(paragraphs).alias("hash")).where("hash is not null")
    wrote = wrote.groupBy("box", "hash").agg(F.min("by").alias("by"))
    quoted = parsed.select("id", "box", when.alias("at"), F.explode("quotes").alias("quote")).select("id", "box", "at", "quote.*")
    answers = quoted.join(wrote, ["box", "hash"]).where("by < at").groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("level"), "by")).alias("best"))
    links = parsed.select("id").join(answers.select("id", F.col("best.by.id").alias("parent")), "id", "left")
    links.write.parquet(f"{folder}/links")
    links = messages.sparkSession.read.parquet(f"{folder}/links")

    linked = parsed.select("id", "sent", "own").join(links, "id").join(_roots(links, folder), "id")
    return positions(linked, [F.col("sent").asc_nulls_first(), F.col("id")], within=["conversation"]).select(
        "conversation", "position", F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "depth", "sent", F.col("own").alias("text")
    )
