"""Documents whose sets of word n-grams overlap almost entirely, by vertical
partitioning.

All n-grams have one global order, that of their hashes, which is cut into fragments
of equal width; a document's set falls into one segment for each fragment.  Two sets
of high Jaccard similarity differ in fewer n-grams than there are fragments,
so at least one segment is the same in both and brings them together.  Their similarity then
is exact: overlaps are counted fragment by fragment and summed for each pair.

Larger sets may differ in more n-grams and are cut finer.  A set near a limit is cut
both ways, to meet smaller and larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.similar import Measure, connected_rows, overlaps, similar_groups
from sparkeda.llm.words import SPACED_LOWER, hashes, mix, shingles


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in global order, and their bounds."""
    grams, starts = shingles(*hashes(column, SPACED_LOWER), size)
    owner = np.repeat(np.arange(len(column)), np.diff(starts))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(column) + 1))


def _level(size: np.ndarray, percent: int) -> np.ndarray:
    """Sets up to ``size`` that are similar differ in fewer than 2**level n-grams."""
    most = 2 * size * (100 - percent) // (100 + percent)
    return np.ceil(np.log2(most + 1)).astype(np.int64)


def segment_signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of those segments of each set of which two similar sets share one.

    A set can leave out as many segments as it surely shares more than one.  It
    leaves out those with the fewest n-grams, which unrelated sets share most easily.
    """
    sizes = np.diff(bounds)
    largest = 100 * sizes // percent
    differ = (sizes + largest) * (100 - percent) // (100 + percent)
    low, high = _level(sizes, percent), _level(largest, percent)
    owners, found = [], []
    for level in range(1, int(high.max(initial=0)) + 1):
        rows = np.flatnonzero((low <= level) & (level <= high) & (sizes > 0))
        if not len(rows):
            continue
        count = sizes[rows]
        at = np.arange(count.sum()) + np.repeat(bounds[rows] - np.cumsum(count) + count, count)
        owner, here = np.repeat(rows, count), grams[at]
        fragment = (here >> np.uint64(64 - level)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])))
        held, owner, fragment = np.diff(np.append(first, len(here))), owner[first], fragment[first]
        content = np.add.reduceat(mix(here), first)
        kept = np.minimum(differ + 1, 1 << level)
        # Empty segments count too where a set has too few others.
        filled = np.bincount(owner, minlength=len(sizes))
        for row in rows[filled[rows] < kept[rows]]:
            empty = np.setdiff1d(np.arange(1 << level), fragment[owner == row])[: kept[row] - filled[row]]
            owner, fragment = np.append(owner, np.full(len(empty), row)), np.append(fragment, empty)
            held, content = np.append(held, np.zeros(len(empty), np.int64)), np.append(content, np.zeros(len(empty), np.uint64))
        order = np.lexsort((fragment, -held, owner))
        owner, fragment, content = owner[order], fragment[order], content[order]
        chosen = np.arange(len(owner)) - np.searchsorted(owner, owner) < kept[owner]
        owners.append(owner[chosen])
        found.append(mix(content[chosen] + mix((fragment[chosen] + (1 << level)).astype(np.uint64))))
    if not owners:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def _measure(size: int, percent: int) -> Measure:
    def describe(column: pa.Array):
        grams, bounds = ngram_sets(column, size)
        sums = np.append(np.uint64(0), np.cumsum(mix(grams)))[bounds]
        return np.diff(bounds), mix(sums[1:] - sums[:-1]), *segment_signatures(grams, bounds, percent)

    def link(sets: list[np.ndarray], apart: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        shared = overlaps(sets)
        linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & apart
        return connected_rows(linked), linked.sum(axis=1)

    return Measure(describe, lambda column: ngram_sets(column, size), link, lonely=True)


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """One row for each row of ``docs``: key, n_shingles (distinct n-grams),
    component_id (the smallest key that links reach) and n_links (other different
    sets that this one is linked with).

    Words are what white space separates, A-Z in lower case.  An n-gram is ``size``
    consecutive words, or all words of a shorter text.  Two documents are linked if their
    sets' Jaccard similarity is at least ``percent`` hundredths, over 50; equal sets always
    are.  Null and empty texts have no n-grams and are linked with nothing.  ``key`` must be an
    integer column; rows with a null key are linked too, but give a component no id.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    found = similar_groups(docs, _measure(size, percent), key, text)
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.col("group_id").alias("component_id"), "n_links")
