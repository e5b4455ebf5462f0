"""Ranked lexical search: the best documents for each item of a query set.

Every document is read once into an index of the terms that some item asks
for.  The search then reads the index in batches.  In a batch, each item's
documents are grouped by the set of its terms they hold, written as a bit
mask.  The terms' highest contributions in the batch bound the score of every
document of a mask, so masks are evaluated from the highest bound down, until
no other can reach the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.session import run_folder

TOP = 20
#: Items are searched in blocks of about so many distinct terms, which every task gets to know.
BLOCK_TERMS = 1 << 16
SLICE_BYTES = 16 << 20
HITS = "item long, item_id long, doc_id long, score long"
#: Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z counts as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[str]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).decode().split(" ") if text else []


@dataclass(frozen=True)
class Item:
    """One query: its distinct terms by number and how often each is asked for."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def _blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[dict[str, int], list[Item]]]:
    """Runs of items with the numbers of their terms."""
    numbers, block = {}, []
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        asked = Counter(t for t in text_terms(row.text) if t)
        if asked:
            terms = [numbers.setdefault(t, len(numbers)) for t in asked]
            block.append(Item(row.item_id, np.array(terms), np.array(list(asked.values()))))
        if len(numbers) >= block_terms:
            yield numbers, block
            numbers, block = {}, []
    if block:
        yield numbers, block


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold a bounded number of bytes, or one row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right"))
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def _blank_marks(texts: pa.Array) -> pa.Array:
    """Texts with terms in lower case and every other character a space; lengths stay as they are."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    data = (data.to_pybytes() if data else b"").translate(TERM_BYTES)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)], 0, texts.offset)


def index_documents(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Per document its number of terms, and those that have a ``number`` with their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _blank_marks(batch.column(1))
            for start, stop in _slices(texts):
                split = pc.ascii_split_whitespace(texts.slice(start, stop - start))
                words = split.flatten().dictionary_encode()
                names = words.dictionary.to_pylist()
                number = np.array([known.value.get(w, -1 if w else -2) for w in names] + [-2])[:-1]
                term = number[words.indices.to_numpy()]
                doc = np.repeat(np.arange(stop - start), np.diff(split.offsets.to_numpy()))
                lengths = np.bincount(doc[term > -2], minlength=stop - start)
                keys, counts = np.unique((doc * len(known.value) + term)[term >= 0], return_counts=True)
                ends = np.searchsorted(keys, np.arange(stop - start + 1) * len(known.value)).astype(np.int32)
                found = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (keys % len(known.value), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(lengths), *found], ["doc_id", "length", "terms", "counts"]
                )

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that start at ``first``, one range after the other."""
    ends = np.cumsum(length)
    return np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def _distinct_masks(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table of 64-bit words, and which of them each row is."""
    joined = masks[:, 0] if masks.shape[1] == 1 else np.ascontiguousarray(masks).view(f"V{8 * masks.shape[1]}")[:, 0]
    distinct, group = np.unique(joined, return_inverse=True)
    return distinct.view(np.uint64).reshape(-1, masks.shape[1]), group


class Batch:
    """Some indexed documents: what each term contributes to each document's score."""

    def __init__(self, batch: pa.RecordBatch, documents: int, all_terms: int, vocabulary: int):
        lengths = batch.column(1).to_numpy()
        terms, counts = batch.column(2), batch.column(3)
        self.doc_ids = batch.column(0).to_numpy()
        bounds = terms.offsets.to_numpy()
        self.bounds, self.terms = bounds - bounds[0], terms.flatten().to_numpy()
        often, doc = counts.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lengths)), np.diff(bounds))
        size = 75 + 25 * lengths * documents // max(all_terms, 1)
        self.parts = 1_000_000_000 * often // (1000 * often + 12 * size[doc])
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = doc[by_term]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.terms, minlength=vocabulary))])
        self.peaks = np.zeros(vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.peaks[held] = np.maximum.reduceat(self.parts[by_term], self.starts[held])

    def search(self, terms: np.ndarray, weights: np.ndarray, value: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge an item's best documents of this batch into the ``best`` scores and ids so far.

        ``value`` is room for a number for each term, zero before and after.
        """
        masks = np.zeros((len(self.doc_ids), -(-len(terms) // 64)), np.uint64)
        for bit, term in enumerate(terms):
            masks[self.holders[self.starts[term]: self.starts[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(axis=1))
        if not len(docs):
            return best
        distinct, group = _distinct_masks(masks[docs])
        held = np.unpackbits(distinct.view(np.uint8), axis=1, bitorder="little")[:, : len(terms)]
        bound = (held @ (weights * self.peaks[terms]).astype(np.float64))[group]
        value[terms] = weights
        scores, ids = best
        goal = lambda: scores[top - 1] if len(scores) >= top else 1
        hopeful = bound >= goal()
        docs, bound = docs[hopeful], bound[hopeful]
        order = np.argsort(-bound, kind="stable")
        docs, bound = docs[order], bound[order]
        done, step = 0, 2 * top
        while done < len(docs) and bound[done] >= goal():
            # All documents of a mask share its bound and are evaluated together.
            last = min(done + step, len(docs)) - 1
            stop = int(np.searchsorted(-bound, -bound[last], "right"))
            chosen = docs[done:stop]
            length = self.bounds[chosen + 1] - self.bounds[chosen]
            at = _ranges(self.bounds[chosen], length)
            found = np.add.reduceat(value[self.terms[at]] * self.parts[at], np.cumsum(length) - length)
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, self.doc_ids[chosen]])
            kept = np.lexsort((ids, -scores))[:top]
            kept = kept[scores[kept] > 0]
            scores, ids = scores[kept], ids[kept]
            done, step = stop, 2 * step
        value[terms] = 0
        return scores, ids


def _search_block(docs: DataFrame, numbers: dict[str, int], items: list[Item], top: int) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "term-index")
    index_documents(docs, numbers).write.parquet(folder)
    index = spark.read.parquet(folder)
    totals = index.agg(F.count(F.when(F.col("length") > 0, 1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(numbers), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals.n + 2) / (2 * df + 1))) for df in holders.tolist()])
    asked = spark.sparkContext.broadcast([(i.item_id, i.terms, i.repeats * weights[i.terms]) for i in items])
    vocabulary = len(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked.value)
        value = np.zeros(vocabulary, np.int64)
        for rows in batches:
            batch = Batch(rows, totals.n, totals.terms, vocabulary)
            best = [batch.search(terms, w, value, so_far, top) for (_, terms, w), so_far in zip(asked.value, best)]
        found = [len(scores) for scores, _ in best]
        item = np.repeat(np.arange(len(best)), found)
        item_ids = pa.array([i for i, _, _ in asked.value], pa.int64()).take(pa.array(item))
        columns = [np.concatenate([b[k] for b in best]) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(item), item_ids, *map(pa.array, columns)], ["item", "item_id", "doc_id", "score"])

    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    hits = index.select("doc_id", "length", "terms", "counts").mapInArrow(run, HITS)
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Takes documents with ``doc_id`` and ``text`` and items with ``item_id``
    and ``text``; other columns are ignored.  Rare terms weigh more, repeats
    in a document count ever less, and long documents are held back; equal
    scores are in order of doc_id.  Null and empty texts have no terms: such
    documents are never found and such items find nothing.  Repeated items
    count once, repeated documents are found as often as they come, and
    documents without an id are left out.  Empty tables give no rows.
    """
    found = [_search_block(docs, numbers, block, top) for numbers, block in _blocks(items, block_terms)]
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part)
    return found[0] if len(found) == 1 else result
