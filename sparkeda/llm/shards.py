"""A uniform random shuffle of a table into shards of exact sizes.

The table's rows are counted in fixed blocks of its files.  How many rows of
each block go to each shard is drawn from the multivariate hypergeometric
distribution, which is what a uniform permutation of all rows would give, with
every shard's size fixed in advance.  Each block then permutes its rows and
deals them out by its line of that matrix, the rows are exchanged, and each
shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.sources.workspace import run_dir

BLOCK_ROWS = 1 << 16


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good.

    Probabilities around the mode follow from the exact ratio of neighbours,
    so populations beyond the range of NumPy's own sampler work too.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    if total < 1_000_000_000:
        return int(random.hypergeometric(good, bad, draws))
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = 20 + int(12 * (draws * (good / total) * (bad / total)) ** 0.5)
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    here = values[:-1]
    ratios = (good - here) * (draws - here) / ((here + 1) * (bad - draws + here + 1))
    weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(values[np.searchsorted(chances, random.random() * chances[-1])])


def exchange_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block (line) sends to each shard (column).  Lines sum to
    the blocks' sizes, columns to sizes at most one apart."""
    random = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(blocks), shards), dtype=np.int64)
    for b, rows in enumerate(blocks):
        left, others = rows, sum(room)
        for s in range(shards):
            others -= room[s]
            out[b, s] = taken = hypergeometric(random, room[s], others, left)
            left -= taken
        room = [r - int(t) for r, t in zip(room, out[b])]
    return out


def _placed(docs: DataFrame, block_rows: int) -> DataFrame:
    """Each row with its file block and its place in the block."""
    row = F.col("_metadata.row_index")
    return docs.select("*", F.col("_metadata.file_path").alias("_file"), F.floor(row / block_rows).alias("_part"), (row % block_rows).alias("_place"))


def _counted(placed: DataFrame) -> list:
    return (
        placed.groupBy("_file", "_part")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_place").isNull()).alias("lost"), F.max("_place").alias("last"))
        .orderBy("_file", "_part")
        .collect()
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int = 24, seed: int = 5, shard: str = "shard", slot: str = "slot",
    block_rows: int = BLOCK_ROWS, sort_rows: int = 5_000,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard),
    a uniform random arrangement of all rows; shard sizes differ by one at most.

    Rows must keep their places when they are read again, as those of Parquet
    files do.  A ``docs`` that is not a plain read of files is stored once below
    ``spark.checkpoint.dir`` first.  The driver holds one line of the exchange
    matrix for each ``block_rows`` rows.  Values play no part, so nulls, ties and
    repeated rows are rows like any other; columns called ``shard`` or ``slot``
    are replaced.
    """
    docs = docs.drop(shard, slot)
    try:
        placed = _placed(docs, block_rows)
        blocks = _counted(placed)
        stable = all(b.rows == b.last + 1 and not b.lost for b in blocks)
    except AnalysisException:
        stable = False
    if not stable:
        path = run_dir(docs.sparkSession, "shards")
        docs.write.parquet(path)
        placed = _placed(docs.sparkSession.read.schema(docs.schema).parquet(path), block_rows)
        blocks = _counted(placed)
    total = sum(b.rows for b in blocks)
    matrix = exchange_matrix([b.rows for b in blocks], shards, seed)
    lines = docs.sparkSession.sparkContext.broadcast({(b._file, b._part): (i, matrix[i]) for i, b in enumerate(blocks)})

    recent: dict[tuple, np.ndarray] = {}

    def dealt(key: tuple) -> np.ndarray:
        if key not in recent:
            recent.clear()
            number, line = lines.value[key]
            recent[key] = np.random.default_rng([seed, 1, number]).permutation(np.repeat(np.arange(len(line), dtype=np.int32), line))
        return recent[key]

    # On Arrow columns, as workers that load pandas for it hold nearly twice the memory.
    @F.arrow_udf("int")
    def shard_of(file: pa.Array, part: pa.Array, place: pa.Array) -> pa.Array:
        files, parts, places = file.dictionary_encode(), part.to_numpy(), place.to_numpy()
        numbers, out = files.indices.to_numpy(), np.empty(len(places), dtype=np.int32)
        for number, path in enumerate(files.dictionary.to_pylist()):
            for block in np.unique(parts[numbers == number]).tolist():
                rows = (numbers == number) & (parts == block)
                out[rows] = dealt((path, block))[places[rows]]
        return pa.array(out)

    # Else the null check of the join below runs it again, in a second worker for each task.
    shard_of = shard_of.asNondeterministic()

    # The second permutation: rows of a shard are put in the order of a random
    # number, sorted in ranges of about sort_rows rows.
    ranges = max(1, total // shards // sort_rows)
    ticket = F.xxhash64(F.lit(seed), "_file", "_part", "_place")
    sent = placed.withColumn(shard, shard_of("_file", "_part", "_place")).withColumn("_ticket", ticket)
    sent = sent.withColumn("_range", F.pmod(F.shiftright("_ticket", 24), F.lit(ranges)).cast("int"))
    order = Window.partitionBy(shard, "_range").orderBy("_ticket", "_file", "_part", "_place")
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        sent.groupBy(shard, "_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    return (
        sent.withColumn("_at", F.row_number().over(order) - 1)
        .join(firsts, [shard, "_range"])
        .withColumn(slot, F.col("_first") + F.col("_at"))
        .select(*docs.columns, shard, slot)
    )
