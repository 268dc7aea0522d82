import subprocess
import sys

import numpy as np

from sparkeda.llm import jobs, shards


def test_large_populations_match_the_moments():
    random = np.random.default_rng(2)
    good, bad, draws = 2_000_000_000, 6_000_000_000, 100_000
    found = np.array([shards.hypergeometric(random, good, bad, draws) for _ in range(2000)])
    assert abs(found.mean() - 25_000) < 5 * 137 / 2000**0.5
    assert 0.9 < found.std() / 136.9 < 1.1


def test_exchange_matrix_keeps_both_sums():
    matrix = shards.exchange_matrix([10, 0, 7, 100, 1], 6, 3)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 100, 1] and sorted(matrix.sum(axis=0)) == [19, 19, 20, 20, 20, 20] and matrix.min() >= 0


def _check(found, total, count=24):
    sizes = found.groupby("shard").size()
    assert len(found) == total and sizes.max() - sizes.min() <= 1 and len(sizes) == min(total, count)
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_document_shards(spark, data_root):
    found = jobs.document_shards(spark, f"{data_root}/sf0.1").toPandas()
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text").toPandas()
    _check(found, len(docs))
    assert sorted(found.doc_id) == sorted(docs.doc_id)
    assert found.set_index("doc_id")["size"].to_dict() == {k: len((t or "").encode()) + 8 for k, t in zip(docs.doc_id, docs.text)}
    # Neighbours in the table land independently of each other.
    shard = found.set_index("doc_id").shard.loc[docs.doc_id].to_numpy()
    assert abs(np.mean(shard[1:] == shard[:-1]) - 1 / 24) < 0.01


def test_odd_rows(spark):
    rows = [(None, None, "a")] * 5 + [(1, "", "b")] * 40 + [(2, "x" * 10**6, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    found = shards.shuffle_into_shards(docs, 5).toPandas()
    _check(found, 46, 5)
    assert shards.shuffle_into_shards(docs.limit(0), 5).count() == 0
    assert len(shards.shuffle_into_shards(docs.limit(2), 5).toPandas()) == 2


def test_each_row_is_dealt_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan = shards.shuffle_into_shards(docs, 5)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the rows and once for the sizes of their ranges.
    assert plan.count("ArrowEvalPython") == 2


def test_workers_do_without_pandas():
    # Python workers import this module to deal rows, and keep what it loads.
    code = "import sys, sparkeda.llm.shards; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], check=False).returncode == 0
