"""Near-duplicate texts by Order MinHash.

A text is the sequence of its five-word shingles, each labelled with how often
it occurred before, so that no labelled shingle repeats within a text.  A sketch
takes, under one of many hash functions, the few smallest labelled shingles
and keeps them in text order: two texts agree on it with a chance that follows
their edit similarity, not just the words they share.

Texts that agree on a sketch are candidates, together with those that these agree
with.  Every two texts of such a group are compared: where they share enough labelled
shingles at all, the two sequences are aligned inside the widest band that the wanted
similarity allows.  Texts that are already connected need no alignment, so many copies of
one text cost about one alignment each.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.llm.similar import Measure, overlaps, similar_groups
from sparkeda.llm.words import ALNUM_LOWER, hashes, mix, shingles

SHINGLE_WORDS = 5
# At a similarity of 0.8 two texts agree on a sketch with a chance of about 0.17, so
# that one of ten thousand such pairs agrees on none.
SKETCHES = 48
# Shingles that a sketch keeps, for texts of at least and at most so many shingles.
KEPT = ((4, 0, 40), (8, 32, None))


def labelled_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts, labelled with their earlier occurrences in the
    text.  A text of one to four words is one shingle."""
    out, starts = shingles(words, bounds, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.argsort(out, kind="stable")
    same = (out[order][1:] == out[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    place = np.arange(len(out))
    begin = np.maximum.accumulate(np.where(np.concatenate([[True], ~same])[: len(out)], place, 0))
    earlier = np.empty(len(out), np.uint64)
    earlier[order] = place - begin
    return mix(out + earlier * np.uint64(0x9E3779B97F4A7C15)), starts


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[bounds])


def _sketches(values: np.ndarray, counts: np.ndarray, keep: int) -> np.ndarray:
    """All sketches (columns) of texts (rows) with ``counts`` labelled shingles."""
    texts, owner = np.arange(len(counts) + 1), np.repeat(np.arange(len(counts)), counts)
    # Three times the wanted shingles rank below this, so the rest needs no sorting.
    share = np.where(counts > 4 * keep, 3 * keep / np.maximum(counts, 1), 1)
    limit = np.repeat((share * float(2**63)).astype(np.uint64), counts)
    out = []
    for number in range(SKETCHES):
        seed = mix(np.array([keep * 1000 + number], np.uint64))
        ranked = mix(values ^ seed) >> np.uint64(1)
        low = np.flatnonzero(ranked <= limit)
        low = low[np.argsort((owner[low].astype(np.uint64) << np.uint64(40)) | (ranked[low] >> np.uint64(23)))]
        place = np.arange(len(low)) - np.searchsorted(owner[low], texts)[owner[low]]
        # Back to text order.
        chosen = np.sort(low[place < keep])
        edges = np.searchsorted(owner[chosen], texts)
        place = (np.arange(len(chosen)) - edges[owner[chosen]]).astype(np.uint64)
        out.append(mix(_sums(mix(values[chosen] + place * np.uint64(0x9E3779B97F4A7C15)), edges) + seed))
    return np.column_stack(out)


def _describe(column: pa.Array):
    words, bounds = hashes(column, ALNUM_LOWER)
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    same = mix(_sums(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), bounds))
    for row in np.flatnonzero(np.diff(bounds) == 0):
        same[row] = xxhash.xxh3_64_intdigest((column[int(row)].as_py() or "").encode())
    values, starts = labelled_shingles(words, bounds)
    counts, owners, found = np.diff(starts), [], []
    for keep, least, most in KEPT:
        rows = np.flatnonzero((counts >= max(least, 1)) & (counts <= (most or counts.max(initial=0))))
        inside = np.zeros(len(counts), bool)
        inside[rows] = True
        found.append(_sketches(values[np.repeat(inside, counts)], counts[rows], keep).reshape(-1))
        owners.append(np.repeat(rows, SKETCHES))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return counts, same, np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles aligned in order over all distinct places of both sequences
    (1.0 for equal ones); 0.0 where that is surely below ``least``.

    At a similarity of ``least`` at most ``band`` places stay unaligned, so no
    aligned shingles can lie further apart than that.
    """
    n, m = len(a), len(b)
    if min(n, m) < least * max(n, m):
        return 0.0
    band = int((n + m) * (1 - least) / (1 + least) + 1e-6)
    order = np.argsort(b, kind="stable")
    ordered = b[order]
    low, high = np.searchsorted(ordered, a), np.searchsorted(ordered, a, side="right")
    counts = high - low
    left = np.repeat(np.arange(n), counts)
    right = order[np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts - low, counts)]
    near = np.abs(left - right) <= band
    left, right = left[near], right[near]
    if len(left) and not (np.all(left[1:] > left[:-1]) and np.all(right[1:] > right[:-1])):
        # Longest run of matches rising in both texts; of one place's matches
        # the furthest comes first, so that at most one is used.
        tails: list[int] = []
        for place in right[np.lexsort((-right, left))].tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        aligned = len(tails)
    else:
        aligned = len(left)
    return aligned / (n + m - aligned) if aligned else 0.0


def _measure(least: float) -> Measure:
    def link(texts: list[np.ndarray], apart: np.ndarray):
        sizes, shared = np.array([len(t) for t in texts]), overlaps(texts)
        # Aligned shingles are shared ones, so no other pair can be similar enough.
        close = np.triu(shared >= least * (sizes[:, None] + sizes - shared) - 1e-6) & apart
        root = list(range(len(texts)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in zip(*(x.tolist() for x in np.nonzero(close))):
            a, b = sorted((find(i), find(j)))
            if a != b and aligned_similarity(texts[i], texts[j], least) >= least:
                root[b] = a
        return np.array([find(i) for i in range(len(texts))]), np.zeros(len(texts))

    return Measure(_describe, lambda column: labelled_shingles(*hashes(column, ALNUM_LOWER)), link)


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs``: key, group_id (the smallest key of its
    group) and group_size (rows in the group).

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    in lower case.  Texts with the same words are one text; texts without words
    are the same only if equal, null counting as empty.  Two texts are linked if
    their five-word shingles align to at least ``similarity``, which should not be below 0.8;
    groups are what links connect.  ``key`` must be an integer column; rows with a null key are
    grouped too, but give their group no id unless all its keys are null.
    """
    return similar_groups(docs, _measure(similarity), key, text).select(F.col("id").alias(key), "group_id", "group_size")
