import numpy as np
from pyspark.sql import functions as F

from sparkeda.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    scored = jobs.document_quality(spark, f"{data_root}/sf0.1").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").toPandas()
    assert len(scored) == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    assert scored.score.between(0, 1).all()
    held = scored[scored.held_out].merge(labels.dropna(subset=["quality"]), on="doc_id")
    good, bad = held[held.quality == 1].predicted.mean(), 1 - held[held.quality == 0].predicted.mean()
    assert good > 0.97 and bad > 0.85


def test_odd_rows(spark):
    # Texts made up for the test: two easily told kinds.
    random = np.random.default_rng(0)
    good = [" ".join(random.choice(["river", "stone", "quiet", "morning", "walked", "under"], 40)) for _ in range(60)]
    bad = [" ".join(random.choice(["$$$", "BUY!!", "###", "%%%"], 40)) for _ in range(60)]
    rows = [(i, t, "kept") for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", None), (1, "", None), (2, good[0] * 5000, "x"), (3, "\x00", "x")], docs.schema)
    scored = quality.score_quality(odd, model).toPandas()
    assert len(scored) == 5 and scored.quality_score.between(0, 1).all()
    assert scored.quality_score.iloc[0] == scored.quality_score.iloc[1]
    assert quality.score_quality(docs.limit(0), model).count() == 0
    both = quality.score_quality(docs, model).toPandas()
    assert both.quality_score[:60].min() > both.quality_score[60:].max()
    for one_sided in (labels.where(F.col("quality") == 1), labels.limit(0)):
        blind = quality.fit_quality(docs, one_sided)
        assert set(quality.score_quality(docs, blind).toPandas().quality_score) == {0.5}


def test_no_sample_of_labels_scores_all_texts_alike(spark, data_root):
    folder = f"{data_root}/sf0.1"
    model = quality.fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), jobs.training_labels(spark, folder))
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = rows.where("quality is not null").select("text", "quality").toPandas()
    x, y = model.features(rows.text), rows.quality.to_numpy(dtype=float)
    random = np.random.default_rng(1)
    for _ in range(300):
        good, bad = (random.choice(np.flatnonzero(y == v), 400) for v in (1, 0))
        picked = np.concatenate([good, bad])
        weights = quality._calibrate(x[picked], y[picked], (1 - y.mean(), y.mean()))
        right = (x @ weights >= np.log(jobs.GOOD_SCORE / (1 - jobs.GOOD_SCORE))) == (y == 1)
        assert right[y == 1].mean() > 0.95 and right[y == 0].mean() > 0.75
