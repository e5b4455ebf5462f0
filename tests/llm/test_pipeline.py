from pyspark.sql import functions as F

import corpus_pipeline
from anemo.llm import jobs


def test_every_stage_works_on_what_the_last_one_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and ids and ids <= before, name
        before = ids
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before


def test_stages_keep_columns_named_like_their_own(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["score", "lang_pred", "text_quality", "quality", "host", "_size", "_due", "mixed_id", "size", "code", "kept_id", "a b"]
    value = lambda name: F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string"))
    docs = docs.select("*", *[value(c).alias(c) for c in clashing])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        same = [F.col(f"`{c}`") == value(c) for c in clashing]
        assert docs.where(~F.forall(F.array(*same), lambda s: F.coalesce(s, F.lit(False)))).isEmpty(), name


def test_jobs_return_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    count = lambda table: spark.read.parquet(f"{folder}/{table}.parquet").count()
    assert jobs.archived_pages(spark, folder).count() == count("pages")
    assert jobs.near_duplicate_embeddings(spark, folder).count() == count("embeddings")
    for job in (jobs.document_shards, jobs.document_mix, jobs.document_quality):
        assert job(spark, folder).count() == count("documents")
