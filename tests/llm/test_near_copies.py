import random
import re

import numpy as np

from sparkeda.llm import jobs, near_copies


def _shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def _aligned(a, b):
    """Longest common subsequence over all places, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_alignment_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(150):
        a = [rng.randrange(40) for _ in range(rng.randrange(1, 60))]
        b = [x for x in a if rng.random() > 0.05]
        b[len(b) // 2 : len(b) // 2] = [rng.randrange(40) for _ in range(rng.randrange(4))]
        if not b:
            continue
        expected = _aligned(a, b)
        found = near_copies.aligned_similarity(np.array(a, np.uint16), np.array(b, np.uint16), 0.8)
        assert (found >= 0.8) == (expected >= 0.8)
        if expected >= 0.8:
            assert abs(found - expected) < 1e-12


def test_groups_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").toPandas()
    shingles = [_shingles(t) for t in docs.text]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = [set(s) for s in shingles]
    for i in range(len(docs)):
        for j in range(i):
            if docs.text[i] == docs.text[j] or (
                sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.6 * max(len(sets[i]), len(sets[j])) and _aligned(shingles[i], shingles[j]) >= 0.8
            ):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    least = {}
    for i, key in enumerate(docs.doc_id):
        least[root(i)] = min(least.get(root(i), key), key)
    found = jobs.document_near_copies(spark, f"{data_root}/sf0.001").toPandas().set_index("doc_id").group_id
    assert found.to_dict() == {key: least[root(i)] for i, key in enumerate(docs.doc_id)}


def test_odd_rows_and_large_groups(spark):
    # Texts made up for the test.
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    copies = [(i, " ".join(base[:k] + [f"edit{i}"] + base[k + 1 :])) for i, k in enumerate(rng.choices(range(200), k=120))]
    rows = [*copies, (1000, None), (1001, ""), (1002, "..."), (1003, "..."), (1004, "one two"), (1005, "One, two!"), (None, "alone here"), (1006, "w " * 30000), (1006, "w " * 30000)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, group_id string")
    found = near_copies.near_copy_groups(docs).toPandas()
    assert len(found) == len(rows)
    ids = found.dropna(subset=["doc_id"]).drop_duplicates("doc_id").set_index("doc_id").group_id.to_dict()
    assert {ids[i] for i in range(120)} == {0}
    assert ids[1001] == 1000 and ids[1003] == 1002 and ids[1002] == 1002 and ids[1005] == 1004 and ids[1006] == 1006
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_copies_closer_to_their_original_than_to_each_other(spark):
    # Texts made up for the test: two originals with 250 copies each, 4 to 6 words changed.
    rng = random.Random(7)
    rows = []
    for first in (0, 1000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        rows.append((first, " ".join(base)))
        for i in range(first + 1, first + 251):
            words = list(base)
            for k in rng.sample(range(300), rng.randrange(4, 7)):
                words[k] = f"edit{i}at{k}"
            rows.append((i, " ".join(words)))
    sets = [set(_shingles(t)) for _, t in rows]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8
    # Words change in place, so shared shingles are aligned ones.
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and alike(i, j):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copy_groups(docs).toPandas().set_index("doc_id").group_id.to_dict()
    assert found == {key: rows[g][0] for (key, _), g in zip(rows, group)}
    assert len(set(group)) == 2


def test_copies_of_revised_originals(spark):
    # Texts made up for the test: eleven revisions of a text, each with copies of its own.
    rng = random.Random(2)

    def edited(words, times, mark):
        words = list(words)
        for k in rng.sample(range(300), times):
            words[k] = f"{mark}at{k}"
        return words

    texts = [[f"w{rng.randrange(10**6)}" for _ in range(300)]]
    for i in range(10):
        texts.append(edited(texts[-1], 5, f"revision{i}"))
    texts += [edited(texts[i % 11], 4, f"copy{i}") for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = near_copies.near_copy_groups(docs).toPandas()
    assert set(found.group_id) == {0} and set(found.group_size) == {len(texts)}
