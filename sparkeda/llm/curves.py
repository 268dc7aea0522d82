"""Approximate nearest neighbours by shifted space-filling curves.

Every vector is projected to a few dimensions in several random ways, each
shifted differently, and put in the order of its place on a Hilbert curve.
Vectors close together in space are close on at least one of the curves.  Each
curve is sorted across the cluster and cut into blocks; a query visits the
blocks that its window of neighbouring places overlaps, is compared there with
the original vectors, and the best of all curves are merged.

How wide the windows must be depends on the data.  It is measured: for a small
sample of queries the true neighbours are searched, and the window is the
smallest that holds the wanted share of them on some curve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.operators.ranking import positions
from sparkeda.sources.workspace import run_dir

_DIMENSIONS, _BITS = 8, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells (a line each, one column a
    dimension, ``bits`` bits wide), by Skilling's transform."""
    one = np.uint64(1)
    x = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        low = (one << np.uint64(bit)) - one
        for axis in range(len(x)):
            is_set = (x[axis] >> np.uint64(bit)) & one == one
            swap = np.where(is_set, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] = np.where(is_set, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & one == one, (one << np.uint64(bit)) - one, np.uint64(0))
    x ^= flip
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | ((axis >> np.uint64(bit)) & one)
    return key.astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _curve_keys(vectors: np.ndarray, curve: int, seed: int) -> np.ndarray:
    random = np.random.default_rng([seed, curve])
    size = vectors.shape[1]
    axes = np.linalg.qr(random.standard_normal((size, min(size, _DIMENSIONS))))[0]
    # A unit vector's projections spread by about 1 / sqrt(size).
    places = _unit(vectors) @ axes * np.sqrt(size) / 8 + 0.5 + (random.random(axes.shape[1]) - 0.5) / 5
    return hilbert_keys(np.clip(places * 2**_BITS, 0, 2**_BITS - 1).astype(np.int64), _BITS)


def _best(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query line, vector line, cosine) of the ``keep`` best allowed vectors."""
    scores = np.where(allowed, _unit(queries) @ _unit(vectors).T, -np.inf)
    keep = min(keep, len(vectors))
    top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
    lines, found = np.repeat(np.arange(len(queries)), keep), top.reshape(-1)
    values = scores[lines, found]
    real = np.isfinite(values)
    return lines[real], found[real], values[real]


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of paired lines, each from its own two vectors alone."""
    squares = np.einsum("ij,ij->i", queries, queries) * np.einsum("ij,ij->i", vectors, vectors)
    return np.einsum("ij,ij->i", queries, vectors) / np.sqrt(squares)


def _ranks(groups: DataFrame, curves: int, seed: int) -> DataFrame:
    """Every vector's place in the order of each curve."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                for curve in range(curves):
                    columns = [pa.array(np.full(len(vectors), curve, np.int32)), pa.array(_curve_keys(vectors, curve, seed)), batch.column("rep")]
                    yield pa.RecordBatch.from_arrays(columns, names=["curve", "place", "rep"])

    placed = groups.select("rep", "vector").mapInArrow(keys, "curve int, place bigint, rep bigint")
    return positions(placed, [F.col("place"), F.col("rep")], "rank", within=["curve"]).select("curve", "rank", "rep")


def _window(groups: DataFrame, asked: DataFrame, ranks: DataFrame, neighbours: int, recall: float, sample: int) -> int:
    """The smallest distance on the curves within which a sample of queries finds
    the share ``recall`` of its true neighbours."""
    picked = groups.join(asked, "rep", "left_semi").orderBy(F.xxhash64("rep")).limit(sample).select("rep", "vector").toArrow()
    if not picked.num_rows:
        return 1
    queries, names = _matrix(picked.column("vector").combine_chunks()), picked.column("rep").to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                reps = batch.column("rep").to_numpy()
                lines, found, scores = _best(queries, _matrix(batch.column("vector")), names[:, None] != reps, neighbours)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[lines], reps[found], scores)], names=["query", "rep", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    near = groups.select("rep", "vector").mapInArrow(search, "query bigint, rep bigint, score double")
    pairs = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= neighbours).select("query", "rep").collect()
    if not pairs:
        return 1
    wanted = groups.sparkSession.createDataFrame([(r,) for r in {x for pair in pairs for x in pair}], "rep bigint")
    at = {(r.curve, r.rep): r.rank for r in ranks.join(F.broadcast(wanted), "rep").collect()}
    curves = {curve for curve, _ in at}
    apart = [min(abs(at[c, a] - at[c, b]) for c in curves) for a, b in pairs]
    return int(np.quantile(apart, recall, method="higher")) + 1


def nearest_neighbours(
    vectors: DataFrame, is_query, neighbours: int = 5, key: str = "vec_id", vector: str = "embedding",
    curves: int = 12, recall: float = 0.97, sample: int = 100, block_rows: int = 4096, seed: int = 3,
) -> DataFrame:
    """The ``neighbours`` rows of largest cosine found for each row where the
    column ``is_query`` holds: query_id, rank (from 1), vec_id and score.

    Scores are exact, in double precision; ties go to the smaller key.  Of a
    query's own row nothing is returned, but its copies under other keys are.
    Rows whose key or vector is null, or whose vector is empty, zero or holds a
    null or non-finite component, take no part; the others must have one length.
    ``recall`` is the share of true neighbours that the windows are to reach,
    measured on ``sample`` queries against all rows.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "curves")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.withColumn("_asked", is_query).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), "_asked")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one: its smallest keys are all that an answer can hold.
    order = Window.partitionBy("vector").orderBy("id")
    smallest = rows.select("id", "vector").withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= neighbours + 1)
    groups = smallest.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    groups = stored(groups.select(F.col("ids")[0].alias("rep"), "ids", "vector"), "groups")
    queries = stored(rows.where("_asked").select("id", "vector").join(groups.select("vector", "rep"), "vector").select(F.col("id").alias("query_id"), "rep").distinct(), "queries")
    asked = queries.select("rep").distinct()
    ranks = stored(_ranks(groups, curves, seed), "ranks")
    reach = _window(groups, asked, ranks, neighbours, recall, sample)

    placed = ranks.join(groups.select("rep", "vector"), "rep")
    block = lambda rank: F.floor(rank / block_rows)
    visits = placed.join(asked, "rep", "left_semi").withColumn(
        "block", F.explode(F.sequence(block(F.greatest(F.col("rank") - reach, F.lit(0))), block(F.col("rank") + reach)))
    )
    # Wide windows bring many queries to a block; they are dealt to as many tasks as
    # keep about ``block_rows`` of them in each, and the block's rows go to all of these.
    expected = asked.count() / max(groups.count(), 1) * (2 * reach + block_rows)
    parts = max(math.ceil(expected / block_rows), 1)
    visits = visits.withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int"))
    members = placed.withColumn("block", block(F.col("rank"))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    both = members.withColumn("asks", F.lit(False)).unionByName(visits.withColumn("asks", F.lit(True)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        names, places, lines = table.column("rep").to_numpy(), table.column("rank").to_numpy(), np.flatnonzero(asks)
        there = np.flatnonzero(~asks)
        out = []
        if len(there) and len(lines):
            every = _matrix(table.column("vector").combine_chunks())
            for i in range(0, len(lines), 256):
                some = lines[i : i + 256]
                a, b, _ = _best(every[some], every[there], np.abs(places[some][:, None] - places[there]) <= reach, neighbours + 1)
                out.append((names[some[a]], names[there[b]], _cosines(every[some[a]], every[there[b]])))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["rep", "found", "score"])

    compared = both.groupBy("curve", "block", "part").applyInArrow(compare, "rep bigint, found bigint, score double").distinct()
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "found")
    merged = compared.withColumn("n", F.row_number().over(best)).where(F.col("n") <= neighbours + 1)
    answers = (
        merged.join(groups.select(F.col("rep").alias("found"), "ids"), "found")
        .join(queries, "rep")
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id")
    )
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
