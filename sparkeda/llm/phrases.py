"""Exact phrases and near matches of a test set in a corpus, from a
distributed positional inverted index.

:func:`build_index` stores the postings of every token: each stored row is one
segment, the sorted terms of about 260,000 consecutive corpus words with the
positions of each.  A segment is built by one task from the rows it reads and
is complete in itself, so neither building nor searching shuffles a posting,
and a frequent term is spread over all segments.

:func:`find_phrases` looks every window of the test items up in every segment.
It starts from the positions of the window's rarest term there, shifts the next
rarest term's positions by its offset in the window and intersects, until no
position or no term is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.llm.words import ALNUM_LOWER, SMALL_SLICE, hashes, slices

# A segment is one value of a row (5 MB), which Spark and its Python workers hold several times.
SEGMENT_WORDS = 1 << 18

_INDEX = "keys array<bigint>, bounds binary, terms binary, firsts binary, positions binary"
_FOUND = "key bigint, n_words bigint, n_hit bigint, items array<bigint>, near_items array<bigint>"


@dataclass
class Windows:
    """Distinct windows of the test items: term hashes, padded to one width,
    and the items (by position in ``items``) that hold each window."""

    terms: np.ndarray
    lengths: np.ndarray
    owner_starts: np.ndarray
    owners: np.ndarray
    items: pa.Array


def _segment(keys: list[pa.Array], words: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    tokens = np.concatenate(words)
    words.clear()
    order = np.argsort(tokens, kind="stable").astype(np.int32)
    ordered = tokens[order]
    del tokens
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    all_keys = pa.concat_arrays(keys)
    binary = [x.tobytes() for x in (bounds.astype(np.int64), ordered[firsts], firsts.astype(np.int64), order)]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(all_keys)], all_keys), *(pa.array([x], pa.binary()) for x in binary)],
        names=["keys", "bounds", "terms", "firsts", "positions"],
    )


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Store the index of every text of ``docs`` as Parquet below ``path``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    in lower case.  ``key`` must be an integer column; it comes back with each
    document found and may repeat or be null.  Null and empty texts are
    documents without words.  A segment ends with the document that fills it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, counts, size = [], [], [], 0
        for batch in slices(batches, text, SMALL_SLICE):
            found, bounds = hashes(batch.column(text), ALNUM_LOWER)
            keys.append(batch.column(key).cast(pa.int64()))
            words.append(found)
            counts.append(np.diff(bounds))
            size += len(found)
            if size >= SEGMENT_WORDS:
                yield _segment(keys, words, counts)
                keys, words, counts, size = [], [], [], 0
        if keys:
            yield _segment(keys, words, counts)

    docs.select(key, text).mapInArrow(index, _INDEX).write.option("parquet.block.size", 16 << 20).parquet(path)


def test_windows(items: DataFrame, size: int = 13, key: str = "item_id", text: str = "text", max_bytes: int = 256 << 20) -> Windows:
    """Every run of ``size`` words of each item; a shorter item is one window.

    The test set goes to every task, so its size is checked first: above
    ``max_bytes`` of text this raises a ``ValueError``, and the set must be
    searched in several parts.
    """
    items = items.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if total > max_bytes:
        raise ValueError(f"the test set holds {total} bytes of text, more than {max_bytes}; search it in parts")
    table = items.toArrow().combine_chunks()
    if not table.num_rows:
        empty = np.zeros(0, dtype=np.int64)
        return Windows(np.zeros((0, size), np.uint64), empty, np.zeros(1, np.int64), empty, pa.array([], pa.int64()))
    words, bounds = hashes(table.column("text").combine_chunks(), ALNUM_LOWER)
    counts = np.diff(bounds)
    lengths = np.minimum(counts, size)
    windows = np.where(counts > 0, counts - lengths + 1, 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[:-1][owner]
    steps = np.arange(size)
    inside = steps < lengths[owner][:, None]
    terms = np.where(inside, words[np.minimum(start[:, None] + steps, max(len(words) - 1, 0))] if len(words) else 0, 0)
    distinct, which = np.unique(np.column_stack([lengths[owner].astype(np.uint64), terms]), axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([which.reshape(-1), owner]), axis=0).astype(np.int64)
    owner_starts = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Windows(distinct[:, 1:].copy(), distinct[:, 0].astype(np.int64), owner_starts, pairs[:, 1].copy(), table.column("key").combine_chunks())


def _search(windows: Windows, bounds, terms, firsts, positions, slop: int):
    """Starts in the segment of every window that occurs: (window, start, exact)."""
    if not len(windows.terms) or not len(terms):
        return
    steps = np.arange(windows.terms.shape[1])
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    used = steps < windows.lengths[:, None]
    sizes = np.diff(np.append(firsts, len(positions)))
    for w in np.flatnonzero(((terms[at] == windows.terms) | ~used).all(axis=1)):
        length = windows.lengths[w]
        rarest = sorted(range(length), key=lambda i: sizes[at[w, i]])
        starts = exact = None
        for offset in rarest:
            term = at[w, offset]
            places = positions[firsts[term] : firsts[term] + sizes[term]]
            if starts is None:
                starts = places.astype(np.int64) - offset
                last = bounds[np.searchsorted(bounds, places, side="right")]
                starts = starts[(starts >= bounds[np.searchsorted(bounds, places, side="right") - 1]) & (starts + length <= last)]
                exact = np.ones(len(starts), dtype=bool)
            else:
                wanted = starts + offset
                after = np.searchsorted(places, wanted)
                gap = np.minimum(
                    np.abs(places[np.minimum(after, len(places) - 1)] - wanted), np.abs(places[np.maximum(after - 1, 0)] - wanted)
                )
                keep = gap <= slop
                starts, exact = starts[keep], (exact & (gap == 0))[keep]
            if not len(starts):
                break
        if len(starts):
            yield w, starts, exact


def _lists(docs: np.ndarray, items: np.ndarray, n_docs: int, names: pa.Array) -> pa.Array:
    pairs = np.unique(np.column_stack([docs, items]), axis=0) if len(docs) else np.zeros((0, 2), np.int64)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(n_docs + 1)), pa.int32()), names.take(pa.array(pairs[:, 1])))


def find_phrases(spark: SparkSession, path: str, windows: Windows, slop: int = 2) -> DataFrame:
    """One row for each document of the index at ``path``.

    Returns key, n_words, n_hit (words inside an exact occurrence of any window),
    items (keys of the items with a window that occurs exactly) and near_items
    (items with a window whose words all occur, each at most ``slop`` words from
    its place, but not exactly).  Items that repeat a key are listed as often.
    An occurrence never crosses from one document into the next.
    """
    shared = spark.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column("keys")[row].values
                types = {"bounds": np.int64, "terms": np.uint64, "firsts": np.int64, "positions": np.int32}
                bounds, terms, firsts, positions = (np.frombuffer(batch.column(n)[row].as_buffer(), t) for n, t in types.items())
                edges = np.zeros(len(positions) + 1, dtype=np.int64)
                found: dict[bool, list] = {True: [], False: []}
                for w, starts, exact in _search(windows, bounds, terms, firsts, positions, slop):
                    np.add.at(edges, starts[exact], 1)
                    np.add.at(edges, starts[exact] + windows.lengths[w], -1)
                    owners = windows.owners[windows.owner_starts[w] : windows.owner_starts[w + 1]]
                    for kind in (True, False):
                        docs = np.unique(np.searchsorted(bounds, starts[exact == kind], side="right") - 1)
                        found[kind].append((np.repeat(docs, len(owners)), np.tile(owners, len(docs))))
                covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
                pairs = {k: [np.concatenate([p[i] for p in v]) if v else np.zeros(0, np.int64) for i in (0, 1)] for k, v in found.items()}
                near = ~np.isin(pairs[False][0] * len(windows.items) + pairs[False][1], pairs[True][0] * len(windows.items) + pairs[True][1])
                yield pa.RecordBatch.from_arrays(
                    [
                        keys, pa.array(np.diff(bounds)), pa.array(np.diff(covered[bounds])),
                        _lists(*pairs[True], len(keys), windows.items),
                        _lists(pairs[False][0][near], pairs[False][1][near], len(keys), windows.items),
                    ],
                    names=["key", "n_words", "n_hit", "items", "near_items"],
                )

    return spark.read.parquet(path).mapInArrow(search, _FOUND)


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", share: int = 20):
    """Whether test phrases cover at least one word in ``share`` of a document."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * share >= F.col(n_words))
