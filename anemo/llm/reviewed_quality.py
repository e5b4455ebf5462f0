"""Quality of documents, learned from reviewers' verdicts on some of them.

Words and pairs of neighbouring words are weighed by how much more often
approved texts hold them than rejected ones.  The site counts through the
verdicts on its other documents, shrunk from path to host to all documents.
A last step learns how much the text and the site should count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.quality import add_site_quality, log_odds
from anemo.session import run_folder

#: Terms are hashed to so many numbers, which bounds what is sent to every task.
TERM_BUCKETS = 1 << 18
PRIOR = 3.0
#: How much text and site count is fitted on about so many reviewed documents, chosen by hashed ids.
WEIGHING_DOCUMENTS = 20_000


def hashed_terms(text: Column) -> Column:
    """The distinct words and neighbouring pairs of a text as numbers; none for null."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    number = lambda term: F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")
    terms = F.array_distinct(F.transform(F.concat(words, pairs), number))
    return F.coalesce(terms, F.array().cast("array<int>"))


def count_terms(rows: DataFrame) -> np.ndarray:
    """How many rejected and approved documents hold each term; the last column counts documents."""
    reviewed = rows.where("verdict is not null")
    # A number that no term has stands for the document itself.
    terms = reviewed.select("verdict", F.explode(F.concat("terms", F.array(F.lit(TERM_BUCKETS)))).alias("term"))
    found = terms.groupBy("term").agg(F.count_if(F.col("verdict") == 0).alias("no"), F.count_if(F.col("verdict") == 1).alias("yes")).toPandas()
    counts = np.zeros((2, TERM_BUCKETS + 1))
    counts[:, found["term"].to_numpy(dtype=int)] = found[["no", "yes"]].to_numpy().T
    return counts


def text_evidence(terms: np.ndarray, verdict: float | None, counts: np.ndarray) -> float:
    """How much a text's terms speak for it; its own verdict is taken off the counts first."""
    if not len(terms):
        return 0.0
    held, documents = counts[:, terms].copy(), counts[:, -1].copy()
    if verdict is not None and not np.isnan(verdict):
        held[int(verdict)] -= 1
        documents[int(verdict)] -= 1
    no, yes = np.log((held + PRIOR) / (documents[:, None] + 2 * PRIOR))
    return float((yes - no).sum() / np.sqrt(len(terms)))


def _weigh(evidence: np.ndarray, verdict: np.ndarray) -> np.ndarray:
    """Logistic weights of a constant and the columns of ``evidence``, by Newton steps with a ridge."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(inputs.shape[1])
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (verdict - chance) - weights)
    return weights


def rate_documents(docs: DataFrame, verdict: Column, host: Column, path: Column) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of every document.

    ``verdict`` is true, false, or null where nothing is known; ``host`` and
    ``path`` name the site and its part.  Null and empty texts are rated by
    their site alone, and without any verdict all documents get 0.5.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "reviewed")
    docs.select("doc_id", host.alias("host"), path.alias("path"), verdict.cast("double").alias("verdict"),
                hashed_terms(F.col("text")).alias("terms")).write.parquet(f"{folder}/terms")
    rows = spark.read.parquet(f"{folder}/terms")
    counts = spark.sparkContext.broadcast(count_terms(rows))

    @F.pandas_udf("double")
    def evidence(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for terms, known in batches:
            yield pd.Series([text_evidence(t, v, counts.value) for t, v in zip(terms, known)], dtype=float)

    rows.select("doc_id", "host", "path", "verdict", evidence("terms", "verdict").alias("text")).write.parquet(f"{folder}/evidence")
    judged, _ = add_site_quality(spark.read.parquet(f"{folder}/evidence"), "host", "path", "verdict")
    judged = judged.withColumn("site", log_odds(F.col("site_quality")))
    reviewed = judged.where("verdict is not null")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = reviewed.where(share < WEIGHING_DOCUMENTS / max(reviewed.count(), 1)).select("text", "site", "verdict").toPandas().sort_values(
        ["text", "site", "verdict"]
    )
    constant, text, site = map(float, _weigh(sample[["text", "site"]].to_numpy(dtype=float), sample["verdict"].to_numpy(dtype=float)))
    odds = constant + text * F.col("text") + site * F.col("site")
    return judged.select("doc_id", (1 / (1 + F.exp(-odds))).alias("quality"))
