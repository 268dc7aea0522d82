import math
import re
from collections import Counter

import pytest

from sparkeda.llm import jobs, lexical


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs, items, most=10):
    """(item, rank) -> (key, score), from every document's term counts."""
    counts = [(key, Counter(_terms(text))) for key, text in docs]
    total = sum(1 for _, c in counts if c)
    words = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = {}
    for item, terms in wanted.items():
        scores = []
        for key, c in counts:
            m = 10 + 90 * c.total() * total // max(words, 1)
            parts = (math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores.append((-sum(parts), key is None, key))
        for rank, (score, _, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            out[item, rank] = key, -score
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_scoring_every_document(spark, data_root, scale):
    docs, items = (spark.read.parquet(f"{data_root}/{scale}/{name}.parquet").select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = jobs.item_documents(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len({(r.item_id, r.rank) for r in found})
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == _ranked(docs, items)


def test_odd_rows_and_items_in_parts(spark):
    # Texts made up for the test.
    docs = [(1, "Red fox, red DOG"), (2, "red fox red dog"), (2, "red fox red dog"), (None, "red fox red dog"), (3, None), (4, ""), (5, "?!"), (6, "été red9 " * 5000), (7, "redfox")]
    items = [("a", "RED fox"), ("a", "Été"), (None, "dog dog"), ("b", None), ("c", "..."), ("d", "absent")]
    frame = spark.createDataFrame([(k, t, 0, 0) for k, t in docs], "doc_id long, text string, score long, item_id long")
    named = spark.createDataFrame([(k, t, 0) for k, t in items], "item_id string, text string, rank long")
    for limit in (64 << 20, 20):
        found = lexical.search(frame, named, most=4, max_bytes=limit).collect()
        assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == _ranked(docs, items, 4)
    assert lexical.search(frame.limit(0), named).count() == 0
    assert lexical.search(frame, named.limit(0)).count() == 0
