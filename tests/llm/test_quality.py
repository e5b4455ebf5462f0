import numpy as np

from anemo.llm.quality import judge_documents, keep_good, with_site_posteriors


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    got = judge_documents(docs, labels.where("doc_id % 2 = 0"))
    assert got.count() == docs.count()
    rows = got.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "toxic", labels.quality).collect()
    share = lambda quality, toxic: np.mean([r.kept for r in rows if (r.quality, r.toxic) == (quality, toxic)])
    assert share(1, 0) > 0.97 and share(0, 0) < 0.2 and share(1, 1) < 0.12


def test_sparse_sites_are_shrunk(spark):
    rows = [("a", "x", 0.9)] * 200 + [("b", "x", 0.1)] * 200 + [("c", "x", 0.9)] + [("b", "y", 0.9)] * 2 + [(None, None, 0.5)]
    got = with_site_posteriors(spark.createDataFrame(rows, "host string, path string, text_quality double"), "host", "path")
    site = {(r.host, r.path): r.site_quality for r in got.collect()}
    average = np.mean([r[2] for r in rows])
    assert site["a", "x"] > 0.85 and site["b", "x"] < 0.15
    # A site's only document is not evidence of its own site.
    assert abs(site["c", "x"] - average) < 1e-9 and site["b", "x"] < site["b", "y"] < 0.9
    assert len(site) == 5


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1.0), (2, "", "s", "en", 1.0), (2, "", "s", "en", 1.0), (None, "some text", "s", None, 1.0), (4, "word " * 50000, "t", "en", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality double")
    labels = spark.createDataFrame([(1, 1, 0), (4, None, None), (9, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert judge_documents(docs, known).count() == 5
        kept = keep_good(docs, known)
        assert kept.columns == docs.columns and kept.count() == 5
        assert keep_good(docs.limit(0), known).count() == 0 == judge_documents(docs.limit(0), known).count()
