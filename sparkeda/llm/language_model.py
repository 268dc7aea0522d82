"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts of words and word pairs over all training texts are quantised to powers
of two.  A pair counted ``c`` times puts ``1 + floor(log2 c)`` entries into the
filter, one for each power; a worker finds the power again by probing for one
entry after the other until one is missing.  The filter grows with the texts, so
it is split into ranges of keys, and a worker holds one range at a time: it probes
for the keys of many texts in one range before it loads the next.

The plain unigram score beside it uses exact counts.  Those of the most frequent
words are sent to the workers, the many rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.words import SPACED_LOWER, hashes, mix, slices
from sparkeda.sources.workspace import run_dir

_END = np.uint64(0x5EED0FE7D)
_PROBES, _BITS_PER_ENTRY, _BLOCK_BITS = 5, 12, 1 << 22
_POWERS = range(1, 48)
# Text whose keys are probed for together if the filter has several ranges.
_PROBED_BYTES = 32 << 20
# Weight of the pair estimate against the single word's.
_PAIR_WEIGHT = 0.2


def _places(keys: np.ndarray, blocks: int, power: int, probe: int) -> np.ndarray:
    """The bit that one of an entry's probes tests, in the key's own block."""
    inside = mix(keys + np.uint64(power * 0x9E3779B97F4A7C15 % 2**64) + np.uint64(probe * 0xC2B2AE3D27D4EB4F % 2**64))
    return (keys % np.uint64(blocks)) * np.uint64(_BLOCK_BITS) + inside % np.uint64(_BLOCK_BITS)


@dataclass
class CountFilter:
    """The filter's blocks, one after the other, in ranges of ``width`` blocks."""

    ranges: list[Broadcast]
    blocks: int
    width: int

    def powers(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each key: 1 for the count 1, 2 for 2 and 3, 3 for 4 to 7, and so on; 0 if it has none."""
        out = np.zeros(len(keys), np.uint8)
        if not self.blocks:
            return out
        owner = (keys % np.uint64(self.blocks) // np.uint64(self.width)).astype(np.int32)
        for i, part in enumerate(self.ranges):
            left, power = np.flatnonzero(owner == i), 0
            # A broadcast's value stays in memory once it is asked for.
            path = getattr(part, "_path", None) if len(self.ranges) > 1 else None
            bits = part.load_from_path(path) if path else part.value
            while len(left):
                power += 1
                for probe in range(_PROBES):
                    at = _places(keys[left], self.blocks, power, probe) - np.uint64(i * self.width * _BLOCK_BITS)
                    left = left[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                out[left] = power
            del bits
        return out


@dataclass
class LanguageModel:
    """What the workers need: the filter, exact counts of frequent words, and totals."""

    filter: CountFilter
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text in lower case followed by an end token, and row boundaries."""
    words, bounds = hashes(column, SPACED_LOWER)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one (a text starts after an end) and the pair's key."""
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return before, mix(before * np.uint64(0x100000001B3) + tokens)


def _counted(texts: DataFrame) -> DataFrame:
    """Counts of every word and word pair of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, bounds = _tokens(batch.column("text"))
            for is_pair, keys in ((False, tokens), (True, _pairs(tokens, bounds)[1])):
                found, times = np.unique(keys, return_counts=True)
                columns = [pa.array(found.view(np.int64)), pa.array(np.full(len(found), is_pair)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=["gram", "is_pair", "n"])

    return texts.mapInArrow(count, "gram bigint, is_pair boolean, n bigint").groupBy("gram", "is_pair").agg(F.sum("n").alias("n"))


def _build_filter(counts: DataFrame, entries: int, max_range_bytes: int = 64 << 20) -> CountFilter:
    """Blocks are built apart from each other, each by one task from the keys that fall into it."""
    blocks, width = -(-entries * _BITS_PER_ENTRY // _BLOCK_BITS), max(1, max_range_bytes * 8 // _BLOCK_BITS)
    if not blocks:
        return CountFilter([], 0, width)

    def build(table: pa.Table) -> pa.Table:
        keys, powers = table.column("gram").to_numpy().view(np.uint64), table.column("power").to_numpy()
        first = int(keys[0] % np.uint64(blocks))
        bits = np.zeros(_BLOCK_BITS, np.uint8)
        for power in range(1, int(powers.max()) + 1):
            for probe in range(_PROBES):
                bits[_places(keys[powers >= power], blocks, power, probe) - np.uint64(first * _BLOCK_BITS)] = 1
        return pa.table({"block": pa.array([first]), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    # The remainder of the key as an unsigned number.
    block = F.pmod(F.pmod(F.col("gram"), F.lit(blocks)) + F.when(F.col("gram") < 0, F.lit(2**64 % blocks)).otherwise(0), F.lit(blocks))
    spark, folder = counts.sparkSession, run_dir(counts.sparkSession, "count-filter")
    built = counts.withColumn("_block", block).groupBy("_block").applyInArrow(build, "block bigint, bits binary")
    built.withColumn("range", F.floor(F.col("block") / width).cast("int")).write.partitionBy("range").parquet(folder)
    built, ranges = spark.read.schema("block bigint, bits binary, range int").parquet(folder), []
    for first in range(0, blocks, width):
        bits = np.zeros((min(width, blocks - first), _BLOCK_BITS // 8), np.uint8)
        for row in built.where(F.col("range") == first // width).toLocalIterator():
            bits[row.block - first] = np.frombuffer(row.bits, np.uint8)
        ranges.append(spark.sparkContext.broadcast(bits.reshape(-1)))
    return CountFilter(ranges, blocks, width)


def fit_language_model(
    texts: DataFrame, folder: str, text: str = "text", frequent_words: int = 500_000, max_range_bytes: int = 64 << 20,
) -> LanguageModel:
    """Count all ``texts`` and build the model; exact word counts stay in ``folder``.

    Tokens are words between ASCII white space, A-Z in lower case, and one end
    for each text; null is an empty text.  ``frequent_words`` bounds the exact
    counts sent to the workers, ``max_range_bytes`` the part of the filter that a
    worker holds at a time.
    """
    spark = texts.sparkSession
    _counted(texts.select(F.col(text).alias("text"))).write.partitionBy("is_pair").parquet(f"{folder}/counts")
    counts = spark.read.schema("gram bigint, n bigint, is_pair boolean").parquet(f"{folder}/counts")
    words = counts.where("not is_pair")
    power = (F.floor(F.log2("n")) + 1).cast("int")
    sums = counts.agg(
        F.coalesce(F.sum(F.when(~F.col("is_pair"), F.col("n"))), F.lit(0)).alias("tokens"), F.count_if(~F.col("is_pair")).alias("distinct"),
        *(F.count_if(~F.col("is_pair") & (F.col("n") >= 2**p)).alias(f"words_{p}") for p in _POWERS),
        F.coalesce(F.sum(power), F.lit(0)).alias("entries"),
    ).first()
    known = 0 if sums.distinct <= frequent_words else next(p for p in _POWERS if sums[f"words_{p}"] <= frequent_words)
    frequent = words.where(F.col("n") >= 2**known).select("gram", "n").toArrow()
    keys = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return LanguageModel(
        _build_filter(counts.select("gram", power.alias("power")), sums.entries, max_range_bytes), keys[order], frequent.column("n").to_numpy()[order], sums.tokens, sums.distinct
    )


def _exact(model: LanguageModel, tokens: np.ndarray) -> np.ndarray:
    """Exact counts of frequent words, -1 for other tokens."""
    if not len(model.frequent):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(model.frequent, tokens), len(model.frequent) - 1)
    return np.where(model.frequent[at] == tokens, model.frequent_counts[at], -1)


def _score(total: float, exact: np.ndarray, bounds: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each token.  ``powers`` holds the
    quantised counts of the tokens that are no frequent words, then of all pairs."""
    # The middle of the counts that share a power of two.
    found = np.where(powers > 1, 0.7 * 2.0 ** powers.astype(float), np.where(powers == 1, 1.0, 0.5))
    count, rare = exact.astype(float), np.flatnonzero(exact < 0)
    count[rare] = found[: len(rare)]
    single = (count + 0.5) / total
    context = np.concatenate([[count[bounds[1] - 1]], count[:-1]])
    after = np.where(powers[len(rare) :] > 0, np.minimum(found[len(rare) :] / np.maximum(context, 1), 1), 0)
    return np.log10((1 - _PAIR_WEIGHT) * single + _PAIR_WEIGHT * after)


def _together(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Slices of the batches in lists that hold ``min_bytes`` or, at the end, less."""
    held, size = [], 0
    for batch in slices(batches, "text"):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= min_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def score_texts(docs: DataFrame, model: LanguageModel, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: key, n_tokens, n_known (tokens seen in
    training), base_score (unigram log10 probability, half a count added to every
    word and to one unseen word) and score (the model's log10 probability).

    ``folder`` is that of the fit.  Null and empty texts hold an end alone.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(replace(model, filter=None))
    total, stored = model.total, model.filter
    probed_bytes = _PROBED_BYTES if len(stored.ranges) > 1 else 0

    def scored_batch(model: LanguageModel, batch: pa.RecordBatch, powers: np.ndarray) -> pa.RecordBatch:
        tokens, bounds = _tokens(batch.column("text"))
        exact = _exact(model, tokens)
        known, logs = exact >= 0, _score(total, exact, bounds, powers)
        sums = lambda x: np.add.reduceat(x, bounds[:-1])
        rare = np.concatenate([[0], np.cumsum(~known)])[bounds]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("key"), pa.array(np.diff(bounds)), pa.array(sums(known.astype(np.int64))),
                pa.array(sums(np.where(known, np.log10((np.maximum(exact, 0) + 0.5) / total), 0.0))), pa.array(sums(logs)),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~known].view(np.int64))),
            ],
            names=["key", "n_tokens", "known", "base", "score", "rare"],
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for held in _together(batches, probed_bytes):
            keys = []
            for batch in held:
                tokens, bounds = _tokens(batch.column("text"))
                keys += [tokens[_exact(model, tokens) < 0], _pairs(tokens, bounds)[1]]
            ends = np.cumsum([0, *map(len, keys)])[::2]
            powers = stored.powers(np.concatenate(keys))
            del keys
            for batch, low, high in zip(held, ends[:-1], ends[1:]):
                yield scored_batch(model, batch, powers[low:high])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, "key bigint, n_tokens bigint, known bigint, base double, score double, rare array<bigint>")
    # Stored, so that a row keeps its number.
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    words = spark.read.schema("gram bigint, n bigint, is_pair boolean").parquet(f"{folder}/counts").where("not is_pair")
    rare = scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").agg(F.count(F.lit(1)).alias("times"))
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(words.select("gram", "n"), "gram", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_known"), F.sum(F.col("times") * F.log10((n + 0.5) / total)).alias("_base")
    )
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("_known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("_base", zero)).alias("base_score"), "score",
    )
