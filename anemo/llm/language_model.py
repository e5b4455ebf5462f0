"""Score documents with a hashed maximum-entropy language model.

The next word's class is predicted from hashed n-gram and skip features of the
words before it; within its class a word has its share of the corpus count.
Frequent words have learned classes.  All other words form one class, which
needs no list of them on any machine: their counts are joined.  The weights
are trained on all documents: each task makes gradient updates on its part, and
the tasks' weights are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.session import checkpoint_root, run_folder

#: Ends every document.  No word holds a blank, so it cannot be mistaken for one.
END = " "
#: A word is frequent if it makes up more than this share of all tokens, so there are at most as
#: many frequent words as fit into the whole, and no other word can skew a join.
FREQUENT_SHARE = 2.0**-19
CLASSES = 32
FEATURE_ROWS = 1 << 14
#: Which words before the next one make a feature: an n-gram, or single words with gaps.
FEATURES = ((1,), (1, 2), (2,), (3,), (4,))
#: Words are grouped by how often they stand near each of so many most frequent words.
COMMON = 64
ROUNDS, BATCH, RATE = 3, 1024, 0.3
#: Gradients of so many tokens or fewer are summed for many rows of the weights at once.
SHORT = 8
#: So many tasks' weights are merged at a time.
FAN_IN = 16
#: So much text is split into words at a time, and so many bytes of word numbers are learned from in one random order.
TEXT_BYTES, SLICE_BYTES = 2 << 20, 8 << 20
#: Features and neighbours are found for about so many tokens at a time: getting memory for all would take longer than the work.
GROUP_TOKENS = 1 << 13


class Vocabulary(NamedTuple):
    """The frequent words by hash, and totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word among the frequent ones, or their count for others."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` over all tokens, document ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch.column(0)):
                hashes, codes, _ = _coded_tokens(texts)
                found = np.bincount(codes, minlength=len(hashes))
                used = found > 0
                yield pa.RecordBatch.from_arrays([pa.array(hashes[used]), pa.array(found[used])], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long")
    return found.groupBy("word").agg(F.sum("n").alias("count"))


def learn_vocabulary(counts: DataFrame, share: float = FREQUENT_SHARE) -> Vocabulary:
    total = counts.agg(F.sum("count"), F.count("*")).first()
    top = counts.where(F.col("count") > (total[0] or 0) * share).toPandas().sort_values("word")
    return Vocabulary(top["word"].to_numpy(np.int64), top["count"].to_numpy(np.int64), int(total[0] or 0), int(total[1]))


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word, 42)


def _coded_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words of all texts, the place of each token's word among them, and the texts' bounds.

    Each text is closed by an end.
    """
    closed = pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "\n", "")
    split = pc.ascii_split_whitespace(closed)
    found = split.flatten().dictionary_encode()
    # The line break added above leaves one empty string at the end of each list: the end token.
    words = found.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(_hash, (w or END for w in words)), np.uint64, len(words)).view(np.int64)
    codes, bounds = found.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
    # White space before the first word leaves an empty string there too, which is no token.
    empty = np.array([not w for w in words], bool)[codes] if len(words) else np.zeros(0, bool)
    empty[bounds[1:] - 1] = False
    kept = np.concatenate([[0], np.cumsum(~empty)])
    return hashes, codes[~empty], kept[bounds]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by an end, and their bounds."""
    hashes, codes, bounds = _coded_tokens(texts)
    return hashes[codes], bounds


def _slices(texts: pa.Array, most: int = TEXT_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a column with a bounded number of bytes, or one row, and where they start."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most)))
        yield start, texts.slice(start, stop - start)
        start = stop


def feature_rows(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of the weights that speak for each token, from the words before it."""
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = {}
    for back in {b for feature in FEATURES for b in feature}:
        earlier = np.concatenate([np.zeros(min(back, len(ids)), np.int64), ids[:-back]])
        before[back] = np.where(place >= back, earlier + 1, 0).astype(np.uint64)
    rows = []
    for number, feature in enumerate(FEATURES, 1):
        mixed = np.full(len(ids), number, np.uint64)
        for back in feature:
            mixed = (mixed ^ before[back]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        rows.append((mixed % np.uint64(FEATURE_ROWS)).astype(np.int32))
    return np.array(rows)


def _groups(bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last place of a few documents' tokens, and the documents' bounds between them."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + GROUP_TOKENS, "right")) - 1)
        yield bounds[start], bounds[stop], bounds[start: stop + 1] - bounds[start]
        start = stop


class Model(NamedTuple):
    """``classes`` and ``shares`` (log10) of the frequent words; the last class has all others."""

    classes: np.ndarray
    shares: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def room(self) -> np.ndarray:
        """Two tables for the classes of up to ``BATCH`` tokens.  New ones for each batch would cost more than the sums in them."""
        return np.empty((2, BATCH, self.weights.shape[1]), np.float32)

    def class_odds(self, rows: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of every class for tokens with these feature rows, its exponential, and each token's sum of those.

        Both tables are in ``room``.
        """
        scores, odds = room[:, : rows.shape[1]]
        self.weights.take(rows[0], axis=0, out=scores, mode="clip")
        scores += self.bias
        for row in rows[1:]:
            scores += self.weights.take(row, axis=0, out=odds, mode="clip")
        with np.errstate(over="ignore"):
            sums = np.einsum("ij->i", np.exp(scores, out=odds))
        # Only scores far from zero must be moved there first.
        if not 1e-20 < sums.min() <= sums.max() < 1e20:
            scores -= scores.max(axis=1, keepdims=True)
            sums = np.exp(scores, out=odds).sum(axis=1)
        return scores, odds, sums

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each token; for other words, that of their class."""
        out, room = np.empty(len(ids)), self.room()
        for start, stop, inside in _groups(bounds):
            rows = feature_rows(ids[start:stop], inside)
            for at in range(start, stop, BATCH):
                words = ids[at: min(at + BATCH, stop)]
                scores, _, sums = self.class_odds(rows[:, at - start: at - start + BATCH], room)
                logs = scores[np.arange(len(words)), self.classes[words]] - np.log(sums)
                out[at: at + len(words)] = logs / np.log(10) + self.shares[words]
        return out


def add_near_common(table: np.ndarray, ids: np.ndarray, bounds: np.ndarray, column: np.ndarray) -> None:
    """Add how often each frequent word stands up to four words from each common one to a flat table.

    ``column`` has the number of each word among the common ones, or -1.
    """
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    number, known = column[ids], ids < len(column) - 1
    common = number >= 0
    for gap in (1, 2, 3, 4):
        inside = place[gap:] >= gap
        later, earlier = slice(gap, None), slice(None, -gap)
        for here, there in ((later, earlier), (earlier, later)):
            used = np.flatnonzero(inside & known[here] & common[there])
            cells = ids[here][used] * np.int64(COMMON) + number[there][used]
            np.add.at(table, cells, np.ones(len(cells), table.dtype))


def cluster_words(table: np.ndarray, seen: np.ndarray, common: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Group frequent words by the company they keep: k-means on neighbour counts."""
    table = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
    # Start from frequent words that differ most from those chosen before.
    centres = table[common[:1]]
    while 0 < len(centres) < min(classes, len(common)):
        centres = np.concatenate([centres, table[common[[np.argmin((table[common] @ centres.T).max(axis=1))]]]])
    group = np.zeros(len(table), np.int64)
    for _ in range(12 if len(centres) else 0):
        group = (table @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, table * seen[:, None].astype(np.float32))
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return group


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of stored documents and the documents' bounds, a bounded number at a time."""
    for batch in batches:
        for _, part in _slices(batch.column(0), SLICE_BYTES):
            lengths = pc.binary_length(part).to_numpy() // 4
            yield np.frombuffer(b"".join(part.to_pylist()), np.int32), np.concatenate([[0], np.cumsum(lengths)])


def _learn_classes(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The class of each frequent word, from its neighbours in all documents."""
    frequent = len(vocabulary.hashes)
    common = np.argsort(-vocabulary.counts, kind="stable")[:COMMON]
    column = np.full(frequent + 1, -1)
    column[common] = np.arange(len(common))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(frequent * COMMON, np.int64)
        for ids, bounds in _documents(batches):
            for start, stop, inside in _groups(bounds):
                add_near_common(table, ids[start:stop], inside, column)
        cells = np.flatnonzero(table)
        for at in range(0, len(cells), 1 << 16):
            part = cells[at: at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(table[part])], ["cell", "n"])

    found = encoded.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    table = np.zeros(frequent * COMMON, np.float32)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return cluster_words(table.reshape(frequent, COMMON), vocabulary.counts, common)


def sum_runs(values: np.ndarray, at: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum ``values[at]`` over runs of ``at``, those of more than ``SHORT`` rows first.

    The sums come in the order of the runs given, which is by falling size for the short ones.
    """
    long = np.count_nonzero(sizes > SHORT)
    sums = values.take(at[starts], axis=0)
    # Short runs are many: all their second rows are added at once, then all third ones, and so on.
    for nth, stop in enumerate(len(sizes) - np.cumsum(np.bincount(np.minimum(sizes, SHORT), minlength=SHORT))[1:SHORT], 1):
        sums[long:stop] += values.take(at[starts[long:stop] + nth], axis=0)
    if long:
        ends = np.cumsum(sizes[:long])
        places = np.arange(ends[-1]) + np.repeat(starts[:long] - ends + sizes[:long], sizes[:long])
        np.add.reduceat(values.take(at[places], axis=0), ends - sizes[:long], axis=0, out=sums[:long])
    return sums


class Learner:
    """Gradient steps of one task; ``seen`` counts the tokens that spoke through each row."""

    def __init__(self, model: Model, seed: int):
        self.model = model._replace(weights=model.weights.copy())
        # Rows are written back as single values, which is faster than class by class.
        self.whole_rows = self.model.weights.view(f"V{self.model.weights[0].nbytes}").ravel()
        self.moved = np.empty((BATCH * len(FEATURES), self.model.weights.shape[1]), np.float32)
        self.squares = np.full(len(model.weights), 1e-2, np.float32)
        self.seen = np.zeros(len(model.weights))
        self.rng = np.random.default_rng(seed)

    def update(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """One pass over some documents, their tokens in random order."""
        # Feature rows and class of a token lie side by side, so that one look finds them.
        by_token = np.empty((len(ids), len(FEATURES) + 1), np.uint16)
        for start, stop, inside in _groups(bounds):
            rows = feature_rows(ids[start:stop], inside)
            self.seen += np.bincount(rows.ravel(), minlength=len(self.seen))
            by_token[start:stop, :-1], by_token[start:stop, -1] = rows.T, self.model.classes[ids[start:stop]]
        order, room = self.rng.permutation(np.arange(len(ids), dtype=np.int32)), self.model.room()
        for at in range(0, len(ids), BATCH):
            batch = by_token.take(order[at: at + BATCH], axis=0).T.astype(np.int64, order="C")
            self._step(batch[:-1], batch[-1], room)

    def _step(self, spoke: np.ndarray, classes: np.ndarray, room: np.ndarray) -> None:
        """Move the weights that spoke for some tokens against their gradient."""
        _, error, sums = self.model.class_odds(spoke, room)
        error /= sums[:, None]
        tokens = np.arange(len(classes))
        error[tokens, classes] -= 1
        # The errors of tokens that share a row are summed.
        by_row = np.argsort(spoke.astype(np.uint16), axis=None, kind="stable")
        key = spoke.ravel()[by_row]
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        starts, sizes = edges[:-1], edges[1:] - edges[:-1]
        falling = np.argsort((SHORT + 1 - np.minimum(sizes, SHORT + 1)).astype(np.uint8), kind="stable")
        starts, sizes = starts[falling], sizes[falling]
        gradient, rows = sum_runs(error, np.tile(tokens, len(spoke))[by_row], starts, sizes), key[starts]
        squares = self.squares[rows] + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self.squares[rows] = squares
        gradient *= (RATE / len(FEATURES) / np.sqrt(squares))[:, None]
        moved = self.model.weights.take(rows, axis=0, out=self.moved[: len(rows)], mode="clip")
        moved -= gradient
        self.whole_rows[rows] = moved.view(self.whole_rows.dtype).ravel()


def _merge(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """Mean of several tasks' weights; each counts by the tokens it saw of a row."""
    total, mean = np.zeros(FEATURE_ROWS), np.zeros((FEATURE_ROWS, CLASSES + 1))
    for weights, seen in zip(parts["weights"], parts["seen"]):
        seen = np.frombuffer(seen.as_buffer())
        total += seen
        share = np.where(seen > 0, seen / np.maximum(total, 1), 0)[:, None]
        mean += share * (np.frombuffer(weights.as_buffer(), np.float32).reshape(mean.shape) - mean)
    return pa.table({"part": [key[0].as_py()], "weights": [mean.astype(np.float32).tobytes()], "seen": [total.tobytes()]})


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Fit classes and weights on all documents.

    The documents are stored as word numbers, in an order of hashes that gives
    every task a mixture of them.  In each round every task makes gradient
    updates on its part; the weights are merged a few tasks at a time, and
    only the merged ones reach the driver.
    """
    spark = docs.sparkSession
    context, folder = spark.sparkContext, run_folder(spark, "word-numbers")
    words = context.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                hashes, codes, bounds = _coded_tokens(texts)
                ids = words.value.find(hashes).astype(np.int32)[codes]
                parts = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(parts, pa.binary())], ["turn", "ids"])

    turned = docs.select(F.xxhash64("doc_id", "text").alias("turn"), "text").mapInArrow(encode, "turn long, ids binary")
    turned.repartition("turn").sortWithinPartitions("turn").select("ids").write.parquet(folder)
    encoded = spark.read.parquet(folder)

    classes = np.append(_learn_classes(encoded, vocabulary), CLASSES)
    known = np.bincount(classes[:-1], vocabulary.counts, CLASSES + 1)
    known[-1] = vocabulary.tokens - known.sum()
    shares = np.append(np.log10(np.maximum(vocabulary.counts, 1) / np.maximum(known[classes[:-1]], 1)), 0.0)
    bias = np.log((known + 0.5) / (known + 0.5).sum()).astype(np.float32)
    # A class without words must not take any probability.
    bias[:-1][known[:-1] == 0] = -60
    model = Model(classes, shares, bias, np.zeros((FEATURE_ROWS, CLASSES + 1), np.float32))
    tasks = encoded.rdd.getNumPartitions()
    for number in range(ROUNDS):
        shared = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            learner = Learner(shared.value, ROUNDS * part + number)
            for ids, bounds in _documents(batches):
                learner.update(ids, bounds)
            if learner.seen.any():
                values = [[part], [learner.model.weights.tobytes()], [learner.seen.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["part", "weights", "seen"])

        schema, left = "part long, weights binary, seen binary", tasks
        merged = encoded.mapInArrow(learn, schema)
        while left > 1:
            merged = merged.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part").applyInArrow(_merge, schema)
            left = -(-left // FAN_IN)
        for row in merged.select("weights").collect():
            model = model._replace(weights=np.frombuffer(row.weights, np.float32).reshape(model.weights.shape))
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score all documents after learning from the rows ``learn_from`` selects (all by default).

    Takes ``doc_id`` and ``text``; other columns are ignored, a null text
    counts as empty.  Tokens are the words with A-Z in lower case, then one
    end.  Returns one row per input row: ``doc_id``, ``held_out`` (not learned
    from), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (log10 probability under the model).  With nothing
    to learn from, every token is unknown and has probability 1.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    learned = rows.where(chosen)
    count_words(learned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = learn_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train_model(learned, vocabulary)))
    frequent = len(vocabulary.hashes)
    smooth = lambda count, tokens, distinct: np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
    rest = (vocabulary.tokens - int(vocabulary.counts.sum()), vocabulary.distinct - frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        base = np.append(smooth(words.counts, words.tokens, words.distinct), 0.0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, texts in _slices(batch.column(2)):
                hashes, codes, bounds = _coded_tokens(texts)
                ids = words.find(hashes)[codes]
                rare = ids == frequent
                sums = lambda values: np.add.reduceat(values, bounds[:-1])
                rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(texts))), batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)),
                    pa.array(np.diff(bounds)), pa.array(sums((~rare).astype(np.int64))), pa.array(sums(base[ids])),
                    pa.array(sums(model.score(ids, bounds))), pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(hashes[codes[rare]])),
                ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])
                row += len(texts)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"
    rows.select("doc_id", (~chosen).alias("held_out"), "text").mapInArrow(score, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    # Words that are not frequent meet their counts in a join; none of them is common enough to skew it.
    count = F.coalesce("count", F.lit(0))
    of = lambda tokens, distinct: F.log10((count + 0.5) / float(tokens + 0.5 * (distinct + 1)))
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum((count > 0).cast("long")).alias("more_known"),
        F.sum(of(vocabulary.tokens, vocabulary.distinct)).alias("more_base"), F.sum(of(*rest)).alias("more_model"),
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base")).alias("base_score"), (F.col("model") + more("more_model")).alias("score"),
    )


def evaluate_language_model(docs: DataFrame, part: int = 1, parts: int = 5) -> DataFrame:
    """Score all documents after learning from all but one part of them, by the checksum of their ids."""
    return score_documents(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts != part, F.lit(True)))
