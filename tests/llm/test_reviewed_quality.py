from pyspark.sql import functions as F

from anemo.llm.jobs import reviewed_document_quality
from anemo.llm.reviewed_quality import rate_documents

COLUMNS = "doc_id long, host string, path string, text string, verdict boolean"


def rate(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    return [tuple(r) for r in rate_documents(docs, F.col("verdict"), F.col("host"), F.col("path")).collect()]


def test_later_verdicts_agree(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/site_documents.parquet")
    rated = reviewed_document_quality(spark, folder)
    assert rated.count() == docs.count() and rated.where("quality is null or quality not between 0 and 1").isEmpty()
    checked = docs.where("approved is not null and reviewed_at >= '2026-03-21 00:00:00'").join(rated, "doc_id").toPandas()
    rank, good = checked["quality"].rank(), checked["approved"].astype(bool)
    n = good.sum()
    assert (rank[good].sum() - n * (n + 1) / 2) / (n * (len(good) - n)) >= 0.87


def test_text_and_site_both_count(spark):
    # Made-up texts: 'fine' words were approved, and so was site a.
    rows = [(i, "ab"[i % 2], "x", "fine words" if i % 4 < 2 else "poor show", i % 4 != 3) for i in range(80)]
    rows += [(100, "a", "x", "fine words", None), (101, "b", "x", "poor show", None), (102, "a", "x", None, None), (103, "b", "x", "", None)]
    quality = dict(rate(spark, rows))
    assert quality[100] > 0.5 > quality[101] and quality[102] > quality[103]


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a", None, "", True), (4, "a", "x", "word " * 50000, False)]
    assert len(rate(spark, rows)) == 4
    assert {q for _, q in rate(spark, rows[:2])} == {0.5}
    assert rate(spark, []) == []
