"""Language of a text from a bidirectional gated recurrent network over bytes.

The network reads a text as segments of bytes, labels every byte from both
directions, and a document's probabilities are the mean over its bytes.  It is
trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.batches import one_by_one
from anemo.llm.columns import keeping_columns

SEGMENT = 64
HIDDEN = 8
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300
TRAINING_STEPS = 160
BATCH = 256
RATE = 0.02
SEED = 7
SCORED_SEGMENTS = 4096
LETTER = re.compile(r"[^\W\d_]")
PAD = ord(" ")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by the hyperbolic tangent, which numpy computes fastest."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class GatedLayer:
    """One direction; arrays are (feature, sequence), which keeps gates contiguous."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.weights = {
            "input": rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32),
            "state": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)).astype(np.float32),
        }

    def forward(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (time, sequence)."""
        size, w = self.hidden, self.weights
        state = np.zeros((size, data.shape[1]), np.float32)
        states = np.empty((len(data), size, data.shape[1]), np.float32)
        read = np.empty((3 * size, data.shape[1]), np.float32)
        for t, column in enumerate(data):
            fresh, carried = read[2 * size:], w["state"] @ state
            np.take(w["input"], column, axis=1, mode="clip", out=read)
            gates = _sigmoid(read[: 2 * size] + carried[: 2 * size])
            update, reset = gates[:size], gates[size:]
            fresh = np.tanh(fresh + reset * carried[2 * size:])
            if trace is not None:
                trace.append((state, update, reset, fresh, carried[2 * size:]))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def backward(self, data: np.ndarray, trace: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given those of every state."""
        carried_error = np.zeros_like(errors[0])
        state_gradient = np.zeros_like(self.weights["state"])
        read_errors = np.empty((len(data), 3 * self.hidden, data.shape[1]), np.float32)
        for t in range(len(data) - 1, -1, -1):
            before, update, reset, fresh, recalled = trace[t]
            error = errors[t] + carried_error
            fresh_error = error * (1 - update) * (1 - fresh**2)
            update_error = error * (before - fresh) * update * (1 - update)
            reset_error = fresh_error * recalled * reset * (1 - reset)
            read_errors[t] = np.concatenate([update_error, reset_error, fresh_error])
            into = np.concatenate([update_error, reset_error, fresh_error * reset])
            state_gradient += into @ before.T
            carried_error = error * update + self.weights["state"].T @ into
        flat = data.ravel()
        by_byte = [np.bincount(flat, row.ravel(), 256) for row in read_errors.transpose(1, 0, 2)]
        return {"input": np.array(by_byte, np.float32), "state": state_gradient}


class ByteTagger:
    """Labels every byte of a segment with probabilities of the languages."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [GatedLayer(rng, hidden), GatedLayer(rng, hidden)]
        self.head = {
            "out": rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32),
            "bias": np.zeros((len(languages), 1), np.float32),
        }

    def _states(self, data: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        ahead, back = self.layers
        return np.concatenate([ahead.forward(data, traces[0]), back.forward(data[::-1], traces[1])[::-1]], axis=1)

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, sequence) for bytes (time, sequence)."""
        return self._softmax(self._states(data))

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        # States lie between -1 and 1, so the scores cannot overflow.
        scores = self.head["out"] @ states
        scores += self.head["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[tuple[dict, dict]]:
        """Weights and their gradients of the mean cross entropy over all bytes."""
        traces = ([], [])
        states = self._states(data, traces)
        error = self._softmax(states)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= data.size
        spread = self.head["out"].T @ error
        size = self.layers[0].hidden
        head = {"out": np.einsum("tls,ths->lh", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        ahead = self.layers[0].backward(data, traces[0], spread[:, :size])
        back = self.layers[1].backward(data[::-1], traces[1], spread[::-1, size:])
        return [(self.head, head), (self.layers[0].weights, ahead), (self.layers[1].weights, back)]


def segments(data: bytes) -> np.ndarray:
    """A text's bytes as rows of ``SEGMENT`` bytes, the last one padded with spaces."""
    rows = -(-len(data) // SEGMENT)
    return np.frombuffer(data.ljust(rows * SEGMENT, b" "), np.uint8).reshape(rows, SEGMENT)


def train(texts: list[tuple[str, str]], steps: int = TRAINING_STEPS) -> ByteTagger:
    """Fit a tagger on (text, language) pairs; each language is drawn as often."""
    pools: dict[str, list[np.ndarray]] = {}
    for text, language in texts:
        if LETTER.search(text):
            pools.setdefault(language, []).append(segments(text.encode("utf-8", "replace")))
    languages = sorted(pools)
    tagger = ByteTagger(languages)
    if len(languages) < 2:
        return tagger
    stacked = [np.concatenate(pools[name]) for name in languages]
    rng = np.random.default_rng(SEED)
    moments: dict[int, tuple] = {}
    for step in range(1, steps + 1):
        labels = rng.integers(0, len(languages), BATCH)
        rows = np.array([stacked[k][rng.integers(len(stacked[k]))] for k in labels])
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, gradients in tagger.gradients(np.ascontiguousarray(rows.T), labels):
            for name, gradient in gradients.items():
                mean, square = moments.get(id(weights[name]), (0, 0))
                mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
                moments[id(weights[name])] = (mean, square)
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def predict(tagger: ByteTagger, texts: Iterator[str | None]) -> tuple[list[str], list[float]]:
    """Language and its probability for each text, from all of its bytes."""
    texts = [t if t and LETTER.search(t) else "" for t in texts]
    data = [t.encode("utf-8", "replace") for t in texts]
    totals = np.zeros((len(data), len(tagger.languages)))

    def score(owners: list[int], parts: list[np.ndarray], ends: list[int]) -> None:
        rows = np.concatenate(parts)
        labels = tagger.label(np.ascontiguousarray(rows.T))
        for end, sequence in ends:  # padding has no say
            labels[end:, :, sequence] = 0
        np.add.at(totals, owners, labels.sum(axis=0).T)

    owners, parts, ends, held = [], [], [], 0
    for i, text in enumerate(data):
        rows = segments(text) if text else np.empty((0, SEGMENT), np.uint8)
        for at in range(0, len(rows), SCORED_SEGMENTS):
            block = rows[at: at + SCORED_SEGMENTS]
            owners += [i] * len(block)
            parts.append(block)
            held += len(block)
            if at + len(block) == len(rows) and len(text) % SEGMENT:
                ends.append((len(text) % SEGMENT, held - 1))
            if held >= SCORED_SEGMENTS:
                score(owners, parts, ends)
                owners, parts, ends, held = [], [], [], 0
    if held:
        score(owners, parts, ends)
    if not tagger.languages:
        return [UNKNOWN] * len(data), [0.0] * len(data)
    best = totals.argmax(axis=1)
    names = [tagger.languages[k] if text else UNKNOWN for k, text in zip(best, data)]
    return names, [min(1.0, float(totals[i, k]) / len(text)) if text else 0.0 for i, (k, text) in enumerate(zip(best, data))]


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteTagger:
    """Train on about ``per_language`` documents of each language in ``docs``.

    The sample follows hashed ids, so that it is the same on every run.  Rows
    without a text, language or id are not used.
    """
    usable = docs.where("text is not null and lang is not null and doc_id is not null")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return train([])
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rates = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])
    chosen = usable.where(share < F.element_at(rates, F.col("lang"))).select("doc_id", "text", "lang").collect()
    return train([(r.text, r.lang) for r in sorted(chosen, key=lambda r: (r.doc_id, r.lang, r.text))])


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, predicted from their whole texts.

    Learns from ``text`` and ``lang`` of the rows that ``learn_from`` selects
    (all by default); predictions use only ``text``.  A text that is null or
    has no letter gets ``und`` with score 0.  Other columns are kept, but
    those named like a new one are replaced; no rows give no rows.
    """
    typed = docs.withColumn("text", F.col("text").cast("string"))
    tagger = learn_languages(typed if learn_from is None else typed.where(learn_from))
    kept = typed.drop("lang_pred", "score")
    at = kept.columns.index("text")
    schema = kept.limit(0).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            names, scores = predict(tagger, (t.as_py() for t in batch.column(at)))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def held_out(part: int = 1, parts: int = 3) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def evaluate_languages(docs: DataFrame) -> DataFrame:
    """Predict all documents after learning from two thirds of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    # The language is dropped before the prediction; it only reads texts.
    return identify_languages(rows, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents with a recognisable language.

    Rejects texts without letters, and those whose best language is hardly
    likelier than the others.  Texts that mix languages stay, and so do all
    columns, whatever their names.
    """
    def recognised(rows: DataFrame) -> DataFrame:
        return identify_languages(rows).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))

    return keeping_columns(docs, ("doc_id", "text", "lang"), recognised)
