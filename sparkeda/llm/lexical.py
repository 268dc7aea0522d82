"""Ranked search of a corpus for the words of many items, without an index.

All terms of all items form one Aho-Corasick automaton, each term with a blank on
either side so that it only matches whole words.  Every text runs through it once
per pass, which counts all terms of all items together; each term then leads to
the items that hold it.  The first pass counts in how many texts a term occurs, the
second scores the texts, and a task keeps only the best of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.llm.words import ALNUM_LOWER, slices, utf8

_BLANKED = np.where(ALNUM_LOWER == 0, np.uint8(0x20), ALNUM_LOWER).tobytes()
_COUNTS = "term int, docs bigint, words bigint, found bigint"
_BEST = "item int, score bigint, key bigint"
# Scores held at a time: documents of a batch times items.
_CELLS = 1 << 21


def words_of(text: str | None) -> str:
    """The text with A-Z in lower case and every separator a blank."""
    return (text or "").encode().translate(_BLANKED).decode()


@dataclass
class ItemTerms:
    """Distinct terms of the items, and for each the items (by position) that hold it."""

    terms: list[str]
    starts: np.ndarray
    items: np.ndarray
    n_items: int
    weights: np.ndarray | None = None
    _automaton: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": []}

    def counts(self, text: str | None) -> Counter:
        """How often each term occurs in the text."""
        if not self.terms:
            return Counter()
        if not self._automaton:
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for place, term in enumerate(self.terms):
                automaton.add_word(f" {term} ", place)
            automaton.make_automaton()
            self._automaton.append(automaton)
        return Counter(map(itemgetter(1), self._automaton[0].iter(f" {words_of(text)} ")))


def item_terms(texts: list[list[str | None]]) -> ItemTerms:
    """The terms of every item; an item may have several texts."""
    held: dict[str, list[int]] = {}
    for item, parts in enumerate(texts):
        for term in {term for text in parts for term in words_of(text).split()}:
            held.setdefault(term, []).append(item)
    terms = sorted(held)
    sizes = [len(held[t]) for t in terms]
    return ItemTerms(terms, np.cumsum([0, *sizes]), np.array([i for t in terms for i in held[t]], np.int64), len(texts))


def _word_counts(column: pa.Array) -> np.ndarray:
    data, bounds = utf8(column)
    inside = np.append(ALNUM_LOWER[data] != 0, False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    begins[-1] = False
    return np.diff(np.concatenate([[0], np.cumsum(begins[:-1])])[bounds])


def _corpus_counts(docs: DataFrame, items: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Texts with words, their words, and for each term the texts that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found = shared.value, np.zeros(len(items.terms) + 1, np.int64)
        docs = words = 0
        for batch in slices(batches, "text"):
            sizes = _word_counts(batch.column("text"))
            docs, words = docs + int(np.count_nonzero(sizes)), words + int(sizes.sum())
            for text in batch.column("text").to_pylist():
                found[list(terms.counts(text))] += 1
        held = np.flatnonzero(found)
        # One more row carries the totals of the task.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1), pa.int32()), pa.array([0] * len(held) + [docs]), pa.array([0] * len(held) + [words]), pa.array(np.append(found[held], 0))],
            names=["term", "docs", "words", "found"],
        )

    rows = docs.mapInArrow(count, _COUNTS).groupBy("term").agg(F.sum("docs"), F.sum("words"), F.sum("found")).collect()
    found = np.zeros(len(items.terms), np.int64)
    for term, _, _, n in rows:
        if term >= 0:
            found[term] = n
    return sum(r[1] for r in rows), sum(r[2] for r in rows), found


class _Best:
    """The best rows of each item seen so far: more score first, then the smaller key, null last."""

    def __init__(self, n_items: int, most: int) -> None:
        self.most, self.least = most, np.ones(n_items, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 4

    def add(self, scores: np.ndarray, keys: np.ndarray, unknown: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        new = (item, -scores[doc, item], unknown[doc].astype(np.int64), keys[doc])
        rows = [np.concatenate(pair) for pair in zip(self.rows, new)]
        order = np.lexsort(rows[::-1])
        rows = [r[order] for r in rows]
        edges = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        place = np.arange(len(order)) - edges[rows[0]]
        self.rows = [r[place < self.most] for r in rows]
        full = np.flatnonzero(np.diff(edges) >= self.most)
        self.least[full] = -rows[1][edges[full] + self.most - 1]

    def batch(self) -> pa.RecordBatch:
        item, score, unknown, key = self.rows
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(-score), pa.array(key, mask=unknown == 1)], names=["item", "score", "key"])


def _scores(items: ItemTerms, texts: list[str | None], lengths: np.ndarray, total_docs: int, total_words: int) -> np.ndarray:
    """One row for each text, one column for each item."""
    out = np.zeros((len(texts), items.n_items), np.int64)
    for row, text in enumerate(texts):
        found = items.counts(text)
        if not found:
            continue
        terms, times = np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))
        damping = 10 + 90 * int(lengths[row]) * total_docs // total_words
        gains = items.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping))
        sizes = items.starts[terms + 1] - items.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(items.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        np.add.at(out[row], items.items[at], np.repeat(gains, sizes))
    return out


def _search(docs: DataFrame, items: ItemTerms, most: int) -> DataFrame:
    total_docs, total_words, found = _corpus_counts(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * total_docs + 2) / (2 * int(n) + 1))) for n in found], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(replace(items, weights=weights, _automaton=[]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best, step = _Best(items.n_items, most), max(1, _CELLS // max(items.n_items, 1))
        for large in slices(batches, "text"):
            for first in range(0, large.num_rows, step):
                batch = large.slice(first, step)
                keys, texts = batch.column("key"), batch.column("text")
                scores = _scores(items, texts.to_pylist(), _word_counts(texts), total_docs, max(total_words, 1))
                best.add(scores, keys.fill_null(0).to_numpy(zero_copy_only=False), keys.is_null().to_numpy(zero_copy_only=False))
        yield best.batch()

    return docs.mapInArrow(score, _BEST)


def search(
    docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", max_bytes: int = 64 << 20,
) -> DataFrame:
    """The ``most`` documents that score highest for each item: item key, rank (from
    1), key and score.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, A-Z in
    lower case.  An item's rows, which share its key, count as one text, and a term
    counts once.  A term that few documents hold weighs more; its repeats count less
    and less, and the less the longer the document.  Documents without any of an item's
    terms, and so null and empty ones, are not listed; equal scores follow the
    key, null last, and repeated rows are documents of their own.

    Items go to every task, so they are searched in parts of about ``max_bytes`` of
    text; each part scans the corpus anew.  ``key`` must be an integer column.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    parts, kind = max(1, -(-size // max_bytes)), items.schema["item"].dataType.simpleString()
    found = []
    for part in range(parts):
        texts: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toLocalIterator():
            texts.setdefault(row.item, []).append(row.text)
        names = spark.createDataFrame(list(enumerate(texts)), f"item int, name {kind}")
        best = _search(docs, item_terms(list(texts.values())), most)
        found.append(best.join(F.broadcast(names), "item").withColumn("item", F.struct(F.lit(part), "item")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score")
