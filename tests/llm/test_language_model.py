import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from anemo.llm.language_model import (
    CLASSES,
    FEATURE_ROWS,
    FEATURES,
    GROUP_TOKENS,
    RATE,
    SHORT,
    Learner,
    Model,
    _hash,
    count_words,
    evaluate_language_model,
    feature_rows,
    learn_vocabulary,
    sum_runs,
    tokens_of,
    train_model,
)


def held_out(doc):
    return doc is not None and zlib.crc32(str(doc).encode()) % 5 == 1


def expected(rows):
    tokens = lambda t: [*(t or "").encode().lower().split(), b" "]
    counts = Counter(w for d, t in rows if not held_out(d) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    out = []
    for doc, text in rows:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        out.append((str(doc), held_out(doc), len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(base, rel=1e-9, abs=1e-9)))
    return sorted(out, key=lambda r: r[:4])


def values(got):
    return sorted(((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), key=lambda r: r[:4])


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = evaluate_language_model(docs).collect()
    assert values(got) == expected([(r.doc_id, r.text) for r in docs.collect()])
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.98
    assert all(r.score < 0 for r in got)


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(["", None, " \n", " A b\tB", "É é", "w " * 40000, "a b", "a b", "\x0b q"])] + [(None, "a"), (6, "a b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    assert values(evaluate_language_model(docs).collect()) == expected(rows)
    assert evaluate_language_model(docs.limit(0)).count() == 0
    alone = next(i for i in range(100) if held_out(i))
    unseen = spark.createDataFrame([(alone, "a b")], "doc_id long, text string")
    assert [(r.n_known, r.base_score) for r in evaluate_language_model(unseen).collect()] == [(0, 0.0)]


def test_tokens():
    hashes, bounds = tokens_of(pa.array([" A b ", None, "", "c"]).slice(1))
    end = np.array([_hash(" ")], np.uint64).view(np.int64)[0]
    assert bounds.tolist() == [0, 1, 2, 4] and (hashes[[0, 1, 3]] == end).all()


def test_every_document_reaches_the_weights(spark):
    texts = [f"a{i} b{i}" for i in range(5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    vocabulary = learn_vocabulary(count_words(docs))
    model = train_model(docs, vocabulary)
    hashes, bounds = tokens_of(pa.array(texts))
    assert model.weights[feature_rows(vocabulary.find(hashes), bounds)].any(axis=2).all()


def test_gradients_of_shared_rows_are_summed():
    rng = np.random.default_rng(1)
    sizes = np.array([40, 3 * SHORT, SHORT, SHORT, 5, 3, 2, 2])
    values, at, starts = rng.random((60, 3), np.float32), rng.integers(0, 60, sizes.sum()), np.cumsum(sizes) - sizes
    for first, last in ((0, 8), (0, 2), (2, 8), (6, 8)):
        wanted = [values[at[a: a + n]].sum(axis=0) for a, n in zip(starts[first:last], sizes[first:last])]
        assert sum_runs(values, at, starts[first:last], sizes[first:last]) == pytest.approx(np.array(wanted), rel=1e-5)


def test_rows_of_one_token_are_runs_too():
    values, at = np.random.default_rng(2).random((9, 3), np.float32), np.arange(9)[::-1]
    starts, sizes = np.array([0, 3, 5, 7, 8]), np.array([3, 2, 2, 1, 1])
    wanted = [values[at[a: a + n]].sum(axis=0) for a, n in zip(starts, sizes)]
    assert sum_runs(values, at, starts, sizes) == pytest.approx(np.array(wanted), rel=1e-5)


def some_model(rng, spread):
    classes = np.append(rng.integers(0, CLASSES, 50), CLASSES)
    bias, weights = rng.normal(size=CLASSES + 1), rng.normal(size=(FEATURE_ROWS, CLASSES + 1)) * spread
    return Model(classes, np.zeros(51), bias.astype(np.float32), weights.astype(np.float32))


def class_logs(model, rows):
    scores = model.bias + model.weights.astype(float)[rows].sum(axis=0)
    top = scores.max(axis=1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


@pytest.mark.parametrize("spread", [1, 100])
def test_scores_are_those_of_a_softmax(spread):
    rng = np.random.default_rng(3)
    bounds = np.array([0, 1000, 1000, 3000, 3000 + 2 * GROUP_TOKENS, 3001 + 2 * GROUP_TOKENS])
    model, ids = some_model(rng, spread), rng.integers(0, 51, bounds[-1])
    wanted = class_logs(model, feature_rows(ids, bounds))[np.arange(len(ids)), model.classes[ids]] / np.log(10)
    assert model.score(ids, bounds) == pytest.approx(wanted, rel=1e-4, abs=1e-4)


def test_one_step_follows_the_summed_gradient():
    rng = np.random.default_rng(4)
    model, ids, bounds = some_model(rng, 1), rng.integers(0, 51, 600), np.array([0, 200, 600])
    learner, rows = Learner(model, 0), feature_rows(ids, bounds)
    learner.update(ids, bounds)
    error = np.exp(class_logs(model, rows))
    error[np.arange(600), model.classes[ids]] -= 1
    gradient = np.zeros(model.weights.shape)
    for row in rows:
        np.add.at(gradient, row, error)
    moved = RATE * gradient / np.sqrt(1e-2 + np.square(gradient).mean(axis=1, keepdims=True)) / len(FEATURES)
    assert learner.model.weights == pytest.approx(model.weights - moved, abs=1e-4)
