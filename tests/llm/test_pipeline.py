import corpus_pipeline
from sparkeda.llm import jobs


def test_stages_on_a_small_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).toPandas()
    assert list(out.columns) == [*docs.columns, "shard", "slot"]
    sizes = out.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    bad = jobs.document_contamination(spark, folder).where("contaminated").toPandas().doc_id
    assert len(bad) and not set(bad) & set(out.doc_id)
    groups = jobs.document_near_copies(spark, folder).toPandas().set_index("doc_id").group_id
    kept = out.doc_id.drop_duplicates()
    assert groups.loc[kept].is_unique and len(kept) > 0.3 * groups.nunique()


def test_odd_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(40).unionByName(docs.limit(3)).unionByName(docs.limit(4).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "cast(null as string) source", "cast(null as long) n_chars"))
    for rows in (odd, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            kept = stage(spark, rows, folder)
            assert kept.columns[: len(docs.columns)] == docs.columns, name
            kept.toPandas()


def test_texts_are_not_shuffled_to_drop_some(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage in (corpus_pipeline.keep_one_of_copies, corpus_pipeline.drop_contaminated):
            plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_of_each_repeated_row_stays(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60).localCheckpoint()
    once = corpus_pipeline.keep_one_of_copies(spark, docs, folder).toPandas()
    twice = corpus_pipeline.keep_one_of_copies(spark, docs.unionByName(docs.limit(30)), folder).toPandas()
    assert len(once) and sorted(once.doc_id) == sorted(twice.doc_id)
