"""Pack documents into training sequences, lexical neighbours together.

The tokenized documents are sorted by their most telling terms and cut into
shards, so related ones share a shard wherever they were stored.  Each shard has a BM25 inverted index
over its documents; a seed document queries it, and unused neighbours fill the
seed's window in order of score.  The document that overruns the window is cut
and its rest seeds the next one, so only a shard's last window can stay short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.batches import one_by_one
from anemo.llm.tokens import WordTokenizer, vocabulary_path
from anemo.session import run_folder

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 1 << 20
#: So many shards' tokens are sorted and packed by one task.
TASK_SHARDS = 4
SLICE_ROWS = 1000
SLICE_BYTES = 4 << 20
K1, B = 1.2, 0.75
#: Where a row stands in the order of its table: file, start of the part of it that a task reads, row.
PLACE = {"_file": "string", "_block": "long", "_nth": "long"}
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, with its cache of words."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold a bounded number of bytes, or one row."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_numpy()):
        if i > start and (size + length > SLICE_BYTES or i - start == SLICE_ROWS):
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: little-endian 32-bit token ids.

    The path of the vocabulary must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for start, stop in _slices(batch.column(1)):
                rows = batch.slice(start, stop - start)
                ids, bounds = _tokenizer(vocabulary).encode(rows.column(1))
                data = pa.py_buffer(ids.astype("<u4"))
                texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(4 * bounds.astype(np.int64)), data])
                yield pa.RecordBatch.from_arrays([rows.column(0), texts.cast(pa.binary()), *rows.columns[2:]], ["doc_id", "ids", *rows.schema.names[2:]])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[c for c in docs.columns if c in PLACE])
    return rows.mapInArrow(run, ", ".join(["doc_id long, ids binary", *[f"{c} {k}" for c, k in PLACE.items() if c in docs.columns]]))


def count_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and how often each occurs.  The work depends on the document alone, not on the vocabulary."""
    ids = np.sort(ids)
    bounds = np.flatnonzero(np.concatenate([[len(ids) > 0], ids[1:] != ids[:-1], [True]]))
    return ids[bounds[:-1]].astype(np.int64), bounds[1:] - bounds[:-1]


def document_frequencies(tokenized: DataFrame, vocabulary_size: int) -> tuple[np.ndarray, int, float]:
    """Over all documents: documents with each id, documents, and mean length.

    The result has one number for each id of the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary_size + 2, np.int64)
        for batch in one_by_one(batches):
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                found[count_terms(ids)[0]] += 1
                found[-2:] += (1, len(ids))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["id", "n"])

    counts = np.zeros(vocabulary_size + 2, np.int64)
    for row in tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts[:-2], int(counts[-2]), counts[-1] / max(counts[-2], 1)


def _weighted_terms(ids: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct terms and their BM25 weights."""
    terms, often = count_terms(ids)
    return terms, idf[terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * len(ids) / max(mean_length, 1)))


def with_place(docs: DataFrame) -> DataFrame:
    """Add where each row stands.  Files are in the order of their names, in which Spark writes them."""
    places = (F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id())
    return docs.select("doc_id", "text", *[place.alias(c) for place, c in zip(places, PLACE)])


def with_span(placed: DataFrame, spans: int) -> DataFrame:
    """Replace the place of each row by the number of its span: ``spans`` runs of equally many rows."""
    parts = [F.col("_file"), F.col("_block"), F.shiftright("_nth", 33).alias("_task")]
    runs = placed.groupBy(*parts).agg(F.min("_nth").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_file", "_block", "_task")) - F.col("n")
    runs = runs.select("_file", "_block", "_task", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy()).alias("total"))
    joined = placed.withColumn("_task", parts[2]).join(F.broadcast(runs), ["_file", "_block", "_task"])
    return joined.select("doc_id", "ids", F.floor((F.col("_nth") + F.col("shift")) * spans / F.col("total")).alias("span"))


class LexicalIndex:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms, weights = [], []
        for ids in docs:
            terms, weight = _weighted_terms(ids, idf, mean_length)
            self.terms.append(terms)
            weights.append(weight)
        sizes = [len(t) for t in self.terms]
        term = np.concatenate([*self.terms, np.empty(0, np.int64)])
        order = np.argsort(term, kind="stable")
        self.docs = np.repeat(np.arange(len(docs)), sizes)[order]
        self.weights = np.concatenate([*weights, np.empty(0)])[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(idf)))])

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the terms of one."""
        first = self.starts[self.terms[doc]]
        length = self.starts[self.terms[doc] + 1] - first
        ends = np.cumsum(length)
        postings = np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.docs[postings], self.weights[postings], len(self.terms))


def fill_windows(lengths: list[int], index: LexicalIndex, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length), each token in exactly one piece.

    The rest after the last full window is cut into powers of two, which need
    no padding.
    """
    free = np.ones(len(lengths), bool)
    sequence, space, neighbours = [], window, None
    for _ in range(len(lengths)):
        # Without a seed the first unused document becomes one.
        doc = int(np.argmax(free if neighbours is None else np.where(free, neighbours, -1.0)))
        free[doc] = False
        start = 0
        while start < lengths[doc]:
            length = min(space, lengths[doc] - start)
            sequence.append((doc, start, length))
            start, space = start + length, space - length
            if not space:
                yield sequence
                sequence, space, neighbours = [], window, None
        if sequence and neighbours is None and free.any():
            neighbours = index.scores(doc)
    yield from _powers_of_two(sequence)


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    left = sum(length for _, _, length in sequence)
    pieces = iter(sequence)
    doc, start, length = next(pieces, (0, 0, 0))
    while left:
        space = size = 1 << (left.bit_length() - 1)
        out = []
        while space:
            if not length:
                doc, start, length = next(pieces)
            part = min(space, length)
            out.append((doc, start, part))
            start, length, space = start + part, length - part, space - part
        yield out
        left -= size


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS, spans: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A document is
    its token ids and an end id; a null or empty text is the end id alone.
    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``token_ids`` (little-endian, 32 bits each).  Every token lies in exactly
    one piece and every sequence is full or a power of two long, so none needs
    padding.  Repeated rows are packed as often as they come; no rows give
    no rows.  With several ``spans``, the rows are in training order and are cut
    into so many runs: the ids of sequences follow the runs, and only documents
    of one run are packed together.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or vocabulary_path()
    folder = run_folder(spark, "tokens")
    tokenize(with_place(docs) if spans > 1 else docs, vocabulary).write.option("compression", "zstd").parquet(folder)
    tokenized = spark.read.parquet(folder)
    size = WordTokenizer(vocabulary).vocabulary_size
    found, total, mean_length = document_frequencies(tokenized, size)
    idf = spark.sparkContext.broadcast(np.log1p((total - found + 0.5) / (found + 0.5)))

    # A leading term is in enough documents to fill half a shard, so that a shard has few of them.
    common = np.where(found >= shard_tokens / max(mean_length + 1, 1) / 2, found, 0) > 0

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            leading = np.full((3, len(batch)), -1)
            for i, data in enumerate(batch.column(1)):
                ids = np.frombuffer(data.as_buffer(), "<u4")
                terms, weights = _weighted_terms(ids, idf.value, mean_length)
                weights = np.where(common[terms], weights, 0)
                best = terms[np.argsort(-weights, kind="stable")[: min(3, np.count_nonzero(weights))]]
                leading[: len(best), i] = best
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, leading)], ["doc_id", "ids", "span", "first", "second", "third"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        ids, docs, tokens, current = [], [], 0, None

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            index = LexicalIndex([d[:-1] for d in docs], idf.value, mean_length)
            columns = [[] for _ in range(7)]
            for sequence in fill_windows([len(d) for d in docs], index, window):
                offset = 0
                for doc, start, length in sequence:
                    values = (ids[doc], start, length, len(docs[doc]), sequence_id, offset, docs[doc][start: start + length].tobytes())
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += length
                sequence_id += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])
            ids.clear()
            docs.clear()

        for batch in one_by_one(batches):
            for doc_id, data, span in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if docs and span != current:
                    yield from shard()
                    tokens = 0
                current = span
                ids.append(doc_id)
                docs.append(np.append(np.frombuffer(data.as_buffer(), "<u4"), np.uint32(END_ID)))
                tokens += len(docs[-1])
                if tokens >= shard_tokens:
                    yield from shard()
                    tokens = 0
        if docs:
            yield from shard()

    placed = with_span(tokenized, spans) if spans > 1 else tokenized.withColumn("span", F.lit(0).cast("long"))
    led = placed.mapInArrow(lead, "doc_id long, ids binary, span long, first long, second long, third long")
    # The last key lets a group of equal documents be split.
    order = ["span", "first", "second", "third", F.xxhash64("doc_id")]
    tasks = 1 + int(total * (mean_length + 1) / (TASK_SHARDS * shard_tokens))
    return led.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "ids", "span").mapInArrow(pack, PIECES)
