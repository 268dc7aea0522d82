import random
import re

import numpy as np
import pytest

from sparkeda.llm import jobs, ngram_join


def _set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _components(rows, percent=90):
    """key -> (set size, smallest key reached), comparing all pairs of different sets."""
    sets = {}
    for key, text in rows:
        sets.setdefault(frozenset(_set(text)), []).append(key)
    sets = {s: keys for s, keys in sets.items() if s}
    root = {s: s for s in sets}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    ordered = sorted(sets, key=len)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if 100 * len(a) < percent * len(b):
                break
            both = len(a & b)
            if 100 * both >= percent * (len(a) + len(b) - both):
                root[find(a)] = find(b)
    least = {}
    for s, keys in sets.items():
        least[find(s)] = min([*keys, least.get(find(s), keys[0])])
    return {key: (len(_set(text)), least[find(frozenset(_set(text)))] if _set(text) else key) for key, text in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_comparing_all_pairs(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.document_overlaps(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows)


def test_large_groups_around_the_threshold(spark):
    # Texts made up for the test: copies of texts of many lengths, with few to many words changed.
    rng, rows = random.Random(4), []
    for length in (11, 12, 20, 21, 39, 60, 100, 160, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(300 if length == 160 else 40):
            words = list(base)
            for k in rng.sample(range(length), rng.randrange(0, 2 + length // 40)):
                words[k] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words[rng.randrange(2) :])))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, size string")
    found = ngram_join.jaccard_components(docs).collect()
    expected = _components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({c for _, c in expected.values()}) > 20
    sets = {frozenset(_set(t)) for _, t in rows}
    for row in found[::60]:
        own = frozenset(_set(rows[row.doc_id][1]))
        assert row.n_links == sum(10 * len(own & s) >= 9 * len(own | s) for s in sets) - 1


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(400):
        size = int(rng.integers(3, 200))
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        differ = int(rng.integers(0, 2 + len(a) // 9))
        b = np.unique(np.append(a[rng.permutation(len(a))[differ // 2 :]], rng.integers(0, 2**64, differ - differ // 2, dtype=np.uint64)))
        shared = len(np.intersect1d(a, b))
        if len(a) == len(b) == shared or 10 * shared < 9 * (len(a) + len(b) - shared):
            continue
        found, bounds = ngram_join.segment_signatures(np.append(a, b), np.array([0, len(a), len(a) + len(b)]), 90)
        assert set(found[: bounds[1]].tolist()) & set(found[bounds[1] :].tolist())


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE  two"), (6, "one"), (7, "w " * 50000), (8, "w w w w"), (9, "a b c d"), (9, "a b c d"), (None, "a b c d")]
    found = ngram_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in found) == [
        (0, 2, 9), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 7), (9, 2, 9), (9, 2, 9),
    ]
    assert ngram_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
