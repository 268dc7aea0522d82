"""Mix sources to target weights by Sainte-Laguë apportionment.

The words of each source are laid end to end in a seeded order of its
documents and cut into blocks of equal size.  Blocks are awarded to sources one
at a time to the highest quotient ``target / (2 * awarded + 1)``; because that
method never takes a block back when more are awarded, cutting the sequence of
awards into equal runs gives every output shard its own whole-number quota of
each source.  A source whose quota exceeds its blocks is read again from its
start.  Blocks follow one another in the seeded order, so at most one document
of a source is cut, where its last block ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words in a block, unless a source wants less than this many blocks.
BLOCK_WORDS, LEAST_BLOCKS = 128, 16
_NO_SOURCE = "\u0000none"
_READING_SHARDS = """transform(sequence(0L, passes - if(cut > 0, 0, 1)),
    reading -> size(filter(_ends, upto -> upto <= reading * _blocks + _block)))"""


@dataclass
class Source:
    name: str | None
    size: int
    target: float
    blocks: int


def targets(sizes: np.ndarray, weights: np.ndarray, limit: float = 3.0) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``; what a source would get above
    ``limit`` times its size goes to the others by weight."""
    out, free = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while free.any():
        shares = left * weights / weights[free].sum()
        over = free & (shares > limit * sizes)
        if not over.any():
            out[free] = shares[free]
            break
        out[over] = limit * sizes[over]
        left -= out[over].sum()
        free &= ~over
    return out


def apportion(target: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Whole numbers summing to ``blocks`` by the highest quotients
    ``target / (2 n + 1)``, none above ``most``; ties go to the first source."""
    if not blocks or not target.sum():
        return np.zeros(len(target), dtype=np.int64)

    def awarded(price: float) -> np.ndarray:
        return np.minimum(np.floor((target / price + 1) / 2).astype(np.int64), most)

    low, high = 0.0, float(target.max()) * 2
    blocks = min(blocks, int(most[target > 0].sum()))
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if awarded(middle).sum() >= blocks else (low, middle)
    out = awarded(high)
    while out.sum() < blocks:
        quotients = np.where(out < most, target / (2 * out + 1), -1)
        out[int(np.argmax(quotients))] += 1
    return out


def shard_quotas(target: np.ndarray, blocks: int, most: np.ndarray, shards: int) -> np.ndarray:
    """Blocks of each source (column) in each of ``shards`` output shards (row)."""
    upto = [apportion(target, blocks * k // shards, most) for k in range(shards + 1)]
    return np.diff(np.array(upto), axis=0)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), key: str = "doc_id", text: str = "text", source: str = "source",
    limit: int = 3, shards: int = 24, group_rows: int = 5_000, seed: int = 11,
) -> DataFrame:
    """Add what the mix takes of each document.

    Sources in code-point order, null last, weigh ``weights`` in turn, and
    together are to hold as many words as ``docs``.  New columns: size (words
    between ASCII white space; 0 for null), source_size, target (words wanted of
    the source), passes (whole readings of the document), cut (words from its
    start in one more reading), taken (``passes * size + cut``) and reading_shards
    (for each reading the output shard whose quota holds its first block).  A
    document is never read more than ``limit`` times.  Every row comes back
    once; columns of these names are replaced.  A source's words differ from its target by
    about two blocks at most; blocks are cut small enough for the smallest source.

    The driver holds one line for each source.  Positions within a source are
    summed over hash groups of about ``group_rows`` rows, so that a source with
    most of the rows is still spread over many tasks.
    """
    added = ["size", "source_size", "target", "passes", "cut", "taken", "reading_shards"]
    rows = docs.drop(*added).withColumns(
        {
            "size": F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"),
            "_source": F.coalesce(source, F.lit(_NO_SOURCE)),
            "_order": F.xxhash64(F.lit(seed), key, F.crc32(F.coalesce(text, F.lit("")).cast("binary"))),
        }
    )
    totals = rows.groupBy("_source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    names = sorted((r._source for r in totals), key=lambda n: (n == _NO_SOURCE, n))
    found = {r._source: r for r in totals}
    sizes = np.array([found[n].size for n in names], dtype=np.int64)
    wanted = targets(sizes, np.resize(np.array(weights, dtype=float), len(names)), limit)
    smallest = min((t for t in wanted if t), default=BLOCK_WORDS)
    block_words = int(min(BLOCK_WORDS, max(1, smallest // LEAST_BLOCKS)))
    whole = -(-sizes // block_words)
    quotas = shard_quotas(wanted, round(sizes.sum() / block_words), limit * whole, shards)
    quota = quotas.sum(axis=0)

    spark = docs.sparkSession
    passes = quota // np.maximum(whole, 1)
    # From Arrow, as a list of rows would start more Python workers on each executor to read it.
    plan = spark.createDataFrame(
        pa.table(
            {
                "_source": pa.array(names, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(wanted, pa.float64()),
                "_blocks": pa.array(whole, pa.int64()),
                "_passes": pa.array(passes, pa.int64()),
                "_upto": pa.array((quota - passes * whole) * block_words, pa.int64()),
                "_ends": pa.array(np.cumsum(quotas, axis=0).T.tolist(), pa.list_(pa.int64())),
            }
        )
    )
    groups = max(1, sum(r.rows for r in totals) // group_rows)
    grouped = rows.withColumn("_group", F.pmod(F.shiftright("_order", 20), F.lit(groups)))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("_source", "_group").agg(F.sum("size").alias("_words")).select(
        "_source", "_group", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_first")
    )
    inside = Window.partitionBy("_source", "_group").orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["_source", "_group"])
    start = F.col("_first") + F.col("_start")
    return (
        placed.join(F.broadcast(plan), "_source")
        .withColumn("passes", F.col("_passes"))
        .withColumn("cut", F.greatest(F.lit(0), F.least(F.col("size"), F.col("_upto") - start)))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("cut"))
        .withColumn("_block", F.floor(start / block_words))
        .withColumn("reading_shards", F.when(F.col("taken") > 0, F.expr(_READING_SHARDS)).otherwise(F.expr("array()").cast("array<int>")))
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row for each whole reading of a document and one for a
    cut reading, which holds the document's first ``cut`` words.  ``mix_shard``
    is the output shard whose quota the reading fills."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return (
        mixed.select("*", F.posexplode("reading_shards").alias("_reading", "mix_shard"))
        .withColumn(
            text,
            F.when((F.col("_reading") == F.col("passes")) & (F.col("cut") < F.col("size")), F.array_join(F.slice(words, 1, F.col("cut").cast("int")), ""))
            .otherwise(F.col(text)),
        )
        .drop("_reading")
    )
