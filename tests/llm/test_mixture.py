import re

import numpy as np

from sparkeda.llm import jobs, mixture


def test_apportionment_equals_one_by_one():
    random = np.random.default_rng(1)
    for _ in range(60):
        target = random.random(6) * random.choice([1, 10, 1000], 6)
        most = random.integers(0, 40, 6)
        blocks = int(random.integers(0, 100))
        seats = np.zeros(6, int)
        for _ in range(min(blocks, most.sum())):
            seats[np.argmax(np.where(seats < most, target / (2 * seats + 1), -1))] += 1
        assert mixture.apportion(target, blocks, most).tolist() == seats.tolist()


def test_shard_quotas_add_up():
    target, most = np.array([500.0, 30.0, 3.0]), np.array([600, 60, 9])
    quotas = mixture.shard_quotas(target, 533, most, 24)
    assert quotas.min() >= 0 and quotas.sum(axis=0).tolist() == mixture.apportion(target, 533, most).tolist()
    assert set(quotas.sum(axis=1)) <= {22, 23}


def test_mixture(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        found = jobs.document_mixture(spark, f"{data_root}/{folder}").toPandas()
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").toPandas()
        words = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in zip(docs.doc_id, docs.text)}
        assert found.set_index("doc_id")["size"].to_dict() == words
        joined = found.merge(docs, on="doc_id")
        by = joined.groupby("source").agg(size=("size", "sum"), said=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
        assert (by["size"] == by.said).all() and abs(by.target.sum() - by["size"].sum()) < 1e-3
        weights = np.resize([5.0, 2.0, 1.0], len(by))
        free = by.target < 3 * by["size"] - 1e-6
        assert np.ptp((by.target / weights)[free]) < 1e-3
        assert (abs(by.taken - by.target) <= 2 * mixture.BLOCK_WORDS).all()
        assert (found.taken <= 3 * found["size"]).all()
        again = jobs.document_mixture(spark, f"{data_root}/{folder}").toPandas()
        assert found.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_odd_rows_and_mixed_texts(spark):
    # Texts made up for the test.
    rows = [(i, f"w{i} " * 300, "big", "x") for i in range(40)] + [(100 + i, " a\n b" * 70, None, "x") for i in range(9)] + [(200, None, "none", "x"), (201, "", "none", "x"), (None, "q", "big", "x"), (5, "w5 " * 300, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    mixed = mixture.mix_sources(docs)
    assert mixed.count() == len(rows)
    texts = mixture.mixed_texts(mixed).toPandas()
    assert texts.text.map(lambda t: len(t.split())).sum() == mixed.toPandas().taken.sum()
    assert texts.mix_shard.between(0, 23).all()
    whole = {r[1] for r in rows}
    assert all(t in whole or any(w and w.startswith(t) for w in whole) for t in texts.text)
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_get_their_share(spark):
    # Texts made up for the test: three sources of 20 words beside a large one.
    rows = [(i, "a b c d e", f"s{i % 3}") for i in range(12)] + [(100 + i, "w " * 50, "z") for i in range(200)]
    found = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 0.15 * by.target).all() and by.target["s0"] == 60


def test_plan_of_sources_needs_no_python_workers(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan = mixture.mix_sources(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in plan and "LogicalRDD" not in plan
