"""Judge documents by their text and by the sites they come from.

A classifier reads each whole text.  Its evidence is then summed by host and
by path, and every site gets a posterior that is shrunk toward the level above
it: paths toward their host, hosts toward all documents.  How strongly is
estimated from how much the sites differ, so that sparse sites say little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.batches import one_by_one
from anemo.llm.columns import keeping_columns
from anemo.session import run_folder

TRAINING_DOCUMENTS = 6000
MARKED_WORDS = 2000
MIN_WORD_DOCUMENTS = 4
PARTS = 4
KEEP_ABOVE = 0.5
#: Site tables up to this many rows are sent to every task, larger ones are joined by a shuffle.
BROADCAST_SITES = 100_000
EPSILON = 1e-4


class Judge(NamedTuple):
    """Words that mark unwanted texts, with their log odds, and a logistic model."""

    marks: dict[str, float]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, texts: list[str]) -> np.ndarray:
        """Chance that a text is wanted."""
        found = (np.array([features(t, self.marks) for t in texts]).reshape(len(texts), -1) - self.centre) / self.scale
        odds = np.clip(found, -8, 8) @ self.weights[1:] + self.weights[0]
        return np.clip(1 / (1 + np.exp(-odds)), EPSILON, 1 - EPSILON)


def _terms(text: str) -> set[str]:
    return {w.strip(".,!?;:\"'()") for w in text.lower().split()}


def features(text: str, marks: dict[str, float]) -> list[float]:
    """Shape of a text, and how strongly its marked words speak against it."""
    words = text.split()
    chars, count = max(len(text), 1), max(len(words), 1)
    upper = sum(map(str.isupper, words)) / count
    plain = sum(map(str.isalpha, (w.rstrip(".,;:?!") for w in words))) / count
    against = sorted((marks[w] for w in marks.keys() & _terms(text)), reverse=True)[:3]
    against += [0.0] * (3 - len(against))
    return [
        math.log(count), upper, plain, len(set(words)) / math.sqrt(count), text.count("!") / count, text.count("|") / count,
        sum(map(len, words)) / count, text.count("\n") / chars, *against,
    ]


def marked_terms(rows: list[tuple[str, bool]]) -> dict[str, float]:
    """Terms that speak against a text, with their log odds, from (text, wanted) pairs."""
    good, bad, n_good = Counter(), Counter(), 0
    for text, keep in rows:
        (good if keep else bad).update(_terms(text))
        n_good += keep
    odds = {
        w: math.log((n + 0.5) / (len(rows) - n_good + 1)) - math.log((good[w] + 0.5) / (n_good + 1))
        for w, n in bad.items() if w and n + good[w] >= MIN_WORD_DOCUMENTS
    }
    return dict(sorted(((w, o) for w, o in odds.items() if o > 1), key=lambda x: (-x[1], x[0]))[:MARKED_WORDS])


def train_judge(rows: list[tuple[str, bool]]) -> Judge:
    """Fit on (text, wanted) pairs."""
    # Each part is weighed with the terms that the others mark, so that chance marks get no weight.
    parts = [rows[i::PARTS] for i in range(PARTS)]
    table, target = [], []
    for i, part in enumerate(parts):
        marks = marked_terms([r for j, other in enumerate(parts) if j != i for r in other])
        table += [features(text, marks) for text, _ in part]
        target += [float(keep) for _, keep in part]
    marks, table, target = marked_terms(rows), np.array(table or [features("", {})]), np.array(target)
    judge = Judge(marks, table.mean(axis=0), table.std(axis=0) + 1e-3, np.zeros(table.shape[1] + 1))
    if not 0 < target.sum() < len(target):
        judge.weights[0] = 8.0 if not len(target) or target.all() else -8.0
        return judge
    inputs = np.column_stack([np.ones(len(table)), np.clip((table - judge.centre) / judge.scale, -8, 8)])
    for _ in range(30):  # Newton steps with a ridge
        chance = 1 / (1 + np.exp(-inputs @ judge.weights))
        slope = inputs.T @ (target - chance) - 0.5 * judge.weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(inputs.shape[1])
        judge.weights[:] += np.linalg.solve(curve, slope)
    return judge


def learn_judge(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Judge:
    """Train on about ``training_documents`` labelled documents, chosen by hashed ids.

    A document is wanted if its ``quality`` is 1 and it is not ``toxic``.
    """
    usable = labels.where("doc_id is not null and quality is not null")
    total = usable.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # A bounded number of rows, so it may go to every task.
    sample = usable.where(share < training_documents / max(total, 1)).select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("wanted")
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").collect()
    return train_judge([(r.text, r.wanted) for r in sorted(rows, key=lambda r: (r.doc_id, r.text, r.wanted))])


def judge_texts(docs: DataFrame, judge: Judge) -> DataFrame:
    """Add ``text_quality``: the chance that the text alone is wanted; null texts count as empty."""
    typed = docs.withColumn("text", F.col("text").cast("string")).drop("text_quality")
    at = typed.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            chance = np.concatenate([judge.probability([t.as_py() or ""]) for t in batch.column(at)] or [np.empty(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "text_quality"])

    return typed.mapInArrow(run, typed.limit(0).withColumn("text_quality", F.lit(0.0)).schema)


def _strength(sites: DataFrame, prior: Column) -> float:
    """How many documents the level above is worth, from the spread between sites.

    ``sites`` has ``total`` (summed evidence) and ``n``.  The variance that
    chance explains is taken off the variance between the sites' means.
    """
    n, mean = F.col("n"), F.col("total") / F.col("n")
    row = sites.agg(
        F.sum(n).alias("n"), F.count("*").alias("sites"), F.sum(n * (mean - prior) ** 2).alias("between"),
        F.sum(n * prior * (1 - prior)).alias("within"),
    ).first()
    if not row["n"]:
        return 1.0
    within = row["within"] / row["n"]
    between = row["between"] / row["n"] - within * row["sites"] / row["n"]
    return max(1.0, within / max(between, within * 1e-4))


def add_site_quality(rows: DataFrame, host: str, path: str, evidence: str) -> tuple[DataFrame, float]:
    """Add ``site_quality``, what the other documents of a site say, and give the average evidence.

    ``evidence`` is a number from 0 to 1, or null for documents that say
    nothing.  A document does not count towards its own site, so it is never
    heard twice.  ``rows`` should be stored, as it is read twice.  Null hosts
    and paths form sites of their own.
    """
    total = [F.coalesce(F.sum(evidence), F.lit(0.0)).alias("total"), F.count(evidence).alias("n")]
    paths = rows.groupBy(F.col(host).alias("at_host"), F.col(path).alias("at_path")).agg(*total).checkpoint()
    hosts = paths.groupBy("at_host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    everything = paths.agg(F.sum("total"), F.sum("n")).first()
    average = everything[0] / everything[1] if everything[0] and everything[1] else 0.5
    average = min(max(average, EPSILON), 1 - EPSILON)
    host_strength = _strength(hosts.where("n > 0"), F.lit(average))
    prior = lambda total, n: (total + host_strength * average) / (n + host_strength)
    hosts = hosts.select(F.col("at_host").alias("of_host"), F.col("total").alias("host_total"), F.col("n").alias("host_n"))
    sites = paths.join(hosts, F.col("at_host").eqNullSafe(F.col("of_host"))).drop("of_host")
    strength = _strength(sites.where("n > 0").withColumn("prior", prior(F.col("host_total"), F.col("host_n"))), F.col("prior"))
    if paths.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    own, heard = F.coalesce(evidence, F.lit(0.0)), F.col(evidence).isNotNull().cast("int")
    level = prior(F.col("host_total") - own, F.col("host_n") - heard)
    posterior = (F.col("total") - own + strength * level) / (F.col("n") - heard + strength)
    joined = rows.join(sites, F.col(host).eqNullSafe(F.col("at_host")) & F.col(path).eqNullSafe(F.col("at_path")))
    kept = [F.col(c) for c in rows.columns]
    return joined.select(*kept, F.greatest(F.lit(EPSILON), F.least(F.lit(1 - EPSILON), posterior)).alias("site_quality")), average


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def with_site_posteriors(judged: DataFrame, host: str, path: str) -> DataFrame:
    """Combine ``text_quality`` with posteriors of the columns ``host`` and ``path``.

    Adds ``site_quality`` (posterior of the path, from its other documents)
    and ``quality``: the text's odds, with the site's odds in place of the
    average ones.
    """
    joined, average = add_site_quality(judged, host, path, "text_quality")
    shift = log_odds(F.col("site_quality")) - math.log(average / (1 - average))
    return joined.withColumn("quality", 1 / (1 + F.exp(-(log_odds(F.col("text_quality")) + shift))))


def judge_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Quality of every document from its text and its site.

    Returns one row per input row: ``doc_id``, ``host``, ``path``,
    ``text_quality``, ``site_quality``, ``quality`` (all 0 to 1) and ``kept``.
    Null and empty texts are judged like any other text; without labels every
    document is kept.  No rows give no rows.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text")
    folder = run_folder(docs.sparkSession, "quality")
    judge_texts(rows, learn_judge(docs, labels)).drop("text").write.parquet(folder)
    judged = with_site_posteriors(docs.sparkSession.read.parquet(folder), "host", "path")
    return judged.withColumn("kept", F.col("quality") >= KEEP_ABOVE)


def keep_good(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The documents judged worth keeping, with all their columns, whatever their names."""
    return keeping_columns(docs, ("doc_id", "text", host, path), lambda rows: _judged_good(rows, labels, host, path))


def _judged_good(docs: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    folder = run_folder(docs.sparkSession, "quality")
    names = [f"c{i}" for i in range(len(docs.columns))]
    judged = judge_texts(docs, learn_judge(docs, labels))
    own = dict(zip(docs.columns, names))
    judged.select(*[F.col(c).alias(n) for c, n in own.items()], "text_quality").write.parquet(folder)
    found = with_site_posteriors(docs.sparkSession.read.parquet(folder), own[host], own[path])
    return found.where(F.col("quality") >= KEEP_ABOVE).select(*[F.col(n).alias(c) for c, n in own.items()])
