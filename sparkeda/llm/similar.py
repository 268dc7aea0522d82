"""Groups of similar texts, without a table of pairs.

A measure of similarity describes each text by a fingerprint, which equal texts
share, and by signatures, of which two similar texts share at least one.  Sorting
the signatures links every text to its neighbours there, and what such links
connect is a candidate group.  Within a candidate group every two different texts are
compared, so no link between them is lost.  Groups are compared in pairs of
blocks of bounded size, each pair by a task of its own that returns one row a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.words import SMALL_SLICE, slices
from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.workspace import run_dir

_DESCRIBED = "id bigint, text_id bigint, size bigint, same bigint, signatures array<bigint>"


@dataclass(frozen=True)
class Measure:
    """How texts are described and compared.

    ``describe`` gives for a text column each text's size, its fingerprint, all
    signatures, and where each text's begin and end; texts of size 0 without
    signatures may be ``lonely``, similar to nothing.  ``parts`` gives what is compared of
    each text, as hashes that don't repeat within a text, with the same kind of bounds.
    ``link`` takes the parts of several texts and a mask of the pairs to
    look at, and returns for each text a number that connected ones share, and how many
    it is similar to.
    """

    describe: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    parts: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    link: Callable[[list[np.ndarray], np.ndarray], tuple[np.ndarray, np.ndarray]]
    lonely: bool = False


def overlaps(texts: list[np.ndarray], fragment: int = 4096) -> np.ndarray:
    """How many parts every two texts share.

    The order of all parts is cut into fragments; the overlaps inside each
    fragment are counted apart from the others and summed for every pair.
    """
    total = np.zeros((len(texts), len(texts)))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    values = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.append(True, values[1:] != values[:-1])[: len(values)]
    place = np.cumsum(fresh) - 1
    # A part that a single text holds overlaps with nothing.
    shared = (np.bincount(place) > 1)[place] if len(place) else fresh
    owner, place = owner[shared], (np.cumsum(fresh & shared) - 1)[shared]
    edges = np.searchsorted(place, np.arange(0, place[-1] + 1 + fragment, fragment)) if len(place) else []
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        held = np.zeros((len(texts), fragment), np.float32)
        held[owner[low:high], place[low:high] - number * fragment] = 1
        total += held @ held.T
    return total


def connected_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row it is connected with."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        frontier = np.array([first])
        root[first] = first
        while len(frontier):
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (root < 0))
            root[frontier] = first
    return root


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node but
    the roots, by alternating large-star and small-star steps over the edges (a, b);
    every step only takes minima over neighbours."""
    spark = edges.sparkSession

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.where("a > b").distinct().write.parquet(f"{folder}/step-{step}")
        edges = spark.read.parquet(f"{folder}/step-{step}")
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    step = 0
    while state[0]:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(edges.join(least, "a").where("m = b").select("a", "b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        step += 1
        edges, now = stored(small, step)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link consecutive texts with the same signature.  The first and the last row of
    the partition come too, because their signature may go on in another one."""

    def out(a: np.ndarray, b: np.ndarray, signature: np.ndarray | None = None) -> pa.RecordBatch:
        rest = pa.nulls(len(a), pa.int64()) if signature is None else pa.array(signature)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), rest], names=["a", "b", "signature"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, same = batch.column("signature").to_numpy(), batch.column("same").to_numpy()
        if last is None:
            yield out(same[:1], same[:1], signature[:1])
        else:
            signature, same = np.append(last[0], signature), np.append(last[1], same)
        equal = signature[1:] == signature[:-1]
        yield out(same[1:][equal], same[:-1][equal])
        last = signature[-1:], same[-1:]
    if last is not None:
        yield out(last[1], last[1], last[0])


def _candidates(texts: DataFrame, folder: str) -> DataFrame:
    """``same`` and ``candidate``, the candidate group, of every text in one."""
    signatures = texts.where(F.size("signatures") > 0).select("same", "signatures").dropDuplicates(["same"]).select("same", F.explode("signatures").alias("signature"))
    ordered = signatures.repartitionByRange("signature", "same").sortWithinPartitions("signature", "same")
    ordered.mapInArrow(_neighbours, "a bigint, b bigint, signature bigint").write.parquet(f"{folder}/neighbours")
    found = texts.sparkSession.read.parquet(f"{folder}/neighbours")
    # Two rows a partition at most.
    ends = found.where("signature is not null").select("a", F.min("a").over(Window.partitionBy("signature")).alias("b"))
    members = connected(found.where("signature is null").select("a", "b").union(ends), f"{folder}/candidates")
    return members.union(members.select("root", "root").distinct()).toDF("same", "candidate")


def similar_groups(
    docs: DataFrame, measure: Measure, key: str = "doc_id", text: str = "text", block_rows: int = 128, block_parts: int = 1 << 20,
) -> DataFrame:
    """One row for each row of ``docs``: id (its key), size, group_id (the smallest
    key of its group), group_size (rows in it) and n_links (other different texts
    similar to its own).

    Texts are told apart by 64-bit fingerprints.  A block holds about ``block_rows``
    texts and ``block_parts`` parts, or one longer text.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "similar-texts")
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE):
            sizes, same, signatures, bounds = measure.describe(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(signatures.view(np.int64)))
            columns = [batch.column("id"), batch.column("text_id"), pa.array(sizes), pa.array(same.view(np.int64), mask=(sizes == 0) & measure.lonely), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_id", "size", "same", "signatures"])

    rows.mapInArrow(describe, _DESCRIBED).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    texts.select("same", "size", "id", "text_id").join(_candidates(texts, folder), "same").dropDuplicates(["same"]).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_rows, F.sum("size") / block_parts))
    large = members.groupBy("candidate").agg(blocks.alias("blocks")).where("blocks > 1")
    members = members.join(large, "candidate", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE):
            values, bounds = measure.parts(batch.column("text"))
            held = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("same", "candidate", "blocks")), held], names=["same", "candidate", "blocks", "parts"])

    # A repeated row may find its text more than once; the comparison takes one.
    # Sent to the scan of the texts if small, so that these aren't shuffled.
    chosen = broadcast_if_small(members.select("same", "candidate", "blocks", F.col("id").alias("_id"), "text_id"))
    texts_of = rows.join(chosen, (rows.text_id == chosen.text_id) & rows.id.eqNullSafe(chosen._id)).select("same", "candidate", "blocks", "text")
    texts_of.mapInArrow(parts, "same bigint, candidate bigint, blocks bigint, parts binary").write.parquet(f"{folder}/parts")

    def compare(group: pa.Table) -> pa.Table:
        same, first = np.unique(group.column("same").to_numpy(), return_index=True)
        block = group.column("block").to_numpy()[first]
        held = group.column("parts").take(pa.array(first)).to_pylist()
        # Two blocks meet each other here, and themselves in tasks of their own.
        apart = block[:, None] != block if group.column("low")[0] != group.column("high")[0] else ~np.eye(len(same), dtype=bool)
        root, links = measure.link([np.frombuffer(x, np.uint64) for x in held], apart)
        return pa.table({"a": same, "b": same[root], "links": links.astype(np.int64)})

    block = F.pmod(F.xxhash64("same"), F.col("blocks"))
    placed = spark.read.parquet(f"{folder}/parts").select("same", "candidate", "parts", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    task = ["candidate", "low", "high"]
    placed.repartitionByRange(*task).groupBy(*task).applyInArrow(compare, "a bigint, b bigint, links bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = connected(links.select("a", "b"), f"{folder}/groups")
    known = links.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("n_links")).join(roots.withColumnRenamed("node", "same"), "same", "left")
    grouped = texts.where("same is not null").select("id", "size", "same").join(known, "same", "left")
    grouped.select("id", "size", F.coalesce("root", "same").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")).write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    groups = grouped.groupBy("root").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    alone = texts.where("same is null").select("id", "size", F.col("id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(0).cast("bigint").alias("n_links"))
    return grouped.join(groups, "root").select("id", "size", "group_id", "group_size", "n_links").unionByName(alone)
