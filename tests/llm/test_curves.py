import numpy as np
from pyspark.sql import functions as F

from sparkeda.llm import curves, jobs


def test_hilbert_curve_visits_neighbours():
    for size, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * size), -1).reshape(-1, size)
        keys = curves.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_against_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    vectors = np.stack(rows.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    found = jobs.embedding_neighbours(spark, f"{data_root}/sf0.1").toPandas().sort_values(["query_id", "rank"])
    hits, queries = 0, np.flatnonzero(rows.vec_id % 50 == 0)
    for q in queries:
        scores = vectors @ vectors[q]
        scores[q] = -9
        mine = found[found.query_id == rows.vec_id[q]]
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(rows.vec_id[np.argsort(-scores)[:5]]) & set(mine.vec_id))
    assert hits / (5 * len(queries)) >= 0.9


def test_odd_rows(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(1, 40)] + [(50, None), (51, [0.0, 0.0]), (52, [float("nan"), 1.0]), (53, [1.0, None]), (54, []), (None, same), (60, [2.0, 1.0]), (1, same)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, rank string")
    found = curves.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {10: [1, 2, 3, 4, 5], 20: [1, 2, 3, 4, 5], 30: [1, 2, 3, 4, 5], 60: [1, 2, 3, 4, 5]}
    assert curves.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_block_size_changes_no_answer(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("vec_id < 700")
    answers = [sorted(curves.nearest_neighbours(table, F.lit(True), block_rows=rows).collect()) for rows in (4096, 50)]
    assert len(answers[0]) == 5 * table.count()
    assert [r[:3] for r in answers[0]] == [r[:3] for r in answers[1]]
