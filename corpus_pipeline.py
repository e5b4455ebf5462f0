"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, folder of the tables).  Its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.llm import language_id, mixing, packing, quality, simhash_groups
from anemo.session import run_folder
from anemo.sources.files import read_table

#: Runs of the training order that are packed separately.  The passes of a document are further apart than one run.
SPANS = 8


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one recognisable language."""
    return language_id.keep_identified(docs)


def judge(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents judged worth keeping."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_groups.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, packed into training sequences that follow the order of the mix."""
    return packing.pack_documents(docs, spans=SPANS)


STAGES = [
    ("language ID", identify),
    ("quality classifier", judge),
    ("SimHash near-dedup", deduplicate),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = run_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
