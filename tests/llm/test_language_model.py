import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkeda.llm import language_model
from sparkeda.sources.workspace import run_dir


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\0end"]


def test_scores(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()] + [(None, None), (-1, ""), (-1, ""), (-2, "Unseen " * 9000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    train, folder = docs.where("doc_id % 5 != 1 and doc_id >= 0"), run_dir(spark, "model-test")
    # Few frequent words, so that most counts come by the join.
    model = language_model.fit_language_model(train, folder, frequent_words=200)
    found = language_model.score_texts(docs, model, folder).toPandas()
    assert len(found) == len(rows) and 0 < len(model.frequent) <= 200
    counts = Counter(w for k, t in rows if k is not None and k >= 0 and k % 5 != 1 for w in _tokens(t))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = {k: (len(w := _tokens(t)), sum(x in counts for x in w), sum(math.log10((counts[x] + 0.5) / total) for x in w)) for k, t in rows}
    for r in found.dropna(subset=["doc_id"]).itertuples():
        tokens, known, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known) == (tokens, known) and math.isclose(r.base_score, base, rel_tol=1e-9)
    held = found[found.doc_id % 5 == 1]
    assert held.score.sum() > held.base_score.sum() and (found.score <= 0).all()


def test_filter_never_loses_a_count(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    powers = np.arange(20_000) % 5 + 1
    rows = spark.createDataFrame(list(zip(keys.tolist(), powers.tolist())), "gram long, power int")
    found = language_model._build_filter(rows, int(powers.sum())).powers(keys.view(np.uint64))
    assert (found >= powers).all() and (found > powers).mean() < 0.05
    other = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    assert (language_model._build_filter(rows, int(powers.sum())).powers(other) > 0).mean() < 0.05


def test_nothing_to_learn(spark):
    docs, folder = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), run_dir(spark, "model-test")
    model = language_model.fit_language_model(docs.limit(0), folder)
    row = language_model.score_texts(docs, model, folder).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)


def test_ranges_keep_every_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    scores = []
    for size in (1 << 19, 64 << 20):
        folder = run_dir(spark, "model-test")
        model = language_model.fit_language_model(docs, folder, frequent_words=200, max_range_bytes=size)
        scores.append(language_model.score_texts(docs, model, folder).select("doc_id", "score").toPandas().sort_values(["doc_id", "score"]).score.to_numpy())
        if size == 1 << 19:
            assert len(model.filter.ranges) == model.filter.blocks
    assert np.array_equal(*scores)
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, 900_000)
    rows = spark.createDataFrame(pa.table({"gram": keys, "power": np.ones(len(keys), np.int32)}))
    split = language_model._build_filter(rows, len(keys), 1 << 19)
    assert len(split.ranges) == 3 and (split.powers(keys.view(np.uint64)) > 0).all()


def test_pairs_seen_once_count(spark):
    docs, folder = spark.createDataFrame([(1, "red fox"), (2, "blue owl"), (3, "red owl")], "doc_id long, text string"), run_dir(spark, "model-test")
    model = language_model.fit_language_model(docs.where("doc_id < 3"), folder)
    found = language_model.score_texts(docs, model, folder).toPandas().set_index("doc_id")
    assert math.isclose(found.base_score[1], found.base_score[3]) and found.score[1] > found.score[3] + 0.1
