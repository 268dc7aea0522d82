import hashlib
import re

from sparkeda.llm import jobs, phrases
from sparkeda.sources.workspace import run_dir


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items, size=13):
    windows = {}
    for key, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(key)
    lengths = {len(w) for w in windows}
    out = []
    for key, text in docs:
        words = _words(text)
        hit, found = set(), set()
        for i in range(len(words)):
            for n in lengths:
                if (w := tuple(words[i : i + n])) in windows and len(w) == n:
                    hit |= set(range(i, i + n))
                    found |= windows[w]
        out.append((key, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def test_contamination_equals_brute_force(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        docs, items = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        expected = _expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
        found = jobs.document_contamination(spark, f"{data_root}/{folder}").drop("n_near_items").collect()
        assert sorted(map(tuple, found), key=str) == expected
        assert any(row[-1] for row in expected)


def test_odd_rows(spark):
    # Texts made up for the test.
    items = [(1, "alpha beta gamma"), (2, "Alpha, beta gamma"), (3, None), (4, ""), (5, " ".join(f"t{i}" for i in range(20))), (6, "the the the"), (None, "omega")]
    docs = [
        (1, "x alpha beta gamma y"), (2, None), (3, ""), (3, ""), (None, "alpha beta"), (4, "gamma"), (5, "alpha extra beta gamma"),
        (6, "the the the the"), (7, " ".join(f"t{i}" for i in range(3, 17)) + " pad" * 400), (8, "alpha beta"), (9, "gamma"),
    ]
    path = run_dir(spark, "phrase-test")
    phrases.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), path)
    test_set = spark.createDataFrame(items, "item_id long, text string")
    found = phrases.find_phrases(spark, path, phrases.test_windows(test_set)).collect()
    got = sorted([(r.key, r.n_words, r.n_hit, len(set(r["items"]))) for r in found], key=str)
    assert got == sorted([e[:4] for e in _expected(docs, items)], key=str)
    assert {r.key: sorted(r.near_items) for r in found if r.near_items} == {5: [1, 2]}
    empty = phrases.find_phrases(spark, path, phrases.test_windows(test_set.limit(0))).collect()
    assert len(empty) == len(docs) and not any(r.n_hit for r in empty)


def test_segments_stay_small(spark):
    # 700,000 words made up for the test, in one task.
    docs = spark.range(0, 700, 1, 1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 1000), i -> id * 1000 + i)) AS text")
    path = run_dir(spark, "phrase-test")
    phrases.build_index(docs, path)
    sizes = [r[0] for r in spark.read.parquet(path).selectExpr("length(terms) + length(firsts) + length(positions)").collect()]
    assert sum(sizes) == 20 * 700_000 and max(sizes) < 6 << 20
    items = spark.createDataFrame([(1, "262144 262145 262146"), (2, "699999 700000"), (3, "1000 1001")], "item_id long, text string")
    found = phrases.find_phrases(spark, path, phrases.test_windows(items)).where("n_hit > 0").collect()
    assert sorted((r.key, r.n_hit, r["items"]) for r in found) == [(262, 3, [1]), (699, 2, [2])]
