import numpy as np
import pytest

from anemo.llm.language_id import ByteTagger, evaluate_languages, keep_identified, predict, train


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(["a", "b", "c"], hidden=3)
    for part in [*(layer.weights for layer in tagger.layers), tagger.head]:
        for name in part:
            part[name] = part[name].astype(np.float64)
    data, labels = rng.integers(97, 101, (6, 5)), rng.integers(0, 3, 5)
    loss = lambda: -np.mean(np.log(tagger.label(data)[:, labels, np.arange(5)]))
    for weights, gradients in tagger.gradients(data, labels):
        for name, gradient in gradients.items():
            for at in zip(*np.nonzero(np.abs(gradient) > np.abs(gradient).max() / 3)):
                kept = weights[name][at]
                weights[name][at] = kept + 1e-2
                above = loss()
                weights[name][at] = kept - 1e-2
                below = loss()
                weights[name][at] = kept
                assert gradient[at] == pytest.approx((above - below) / 2e-2, rel=0.02, abs=1e-4)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    languages = {r.doc_id: r.lang for r in docs.collect()}
    got = evaluate_languages(docs).collect()
    assert len(got) == len(languages) and all(0 <= r.score <= 1 for r in got)
    judged = [r.lang_pred == languages[r.doc_id] for r in got if r.held_out and languages[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(judged) >= 0.95


def test_odd_rows(spark):
    rows = [(i, f"{'the of and' if i % 2 else 'der die und'} {i}", ("en", "de")[i % 2 == 0], 1) for i in range(40)]
    rows += [(50, None, "en", 1), (51, "", "en", 1), (52, "12 !? \n", None, 1), (None, "the and of", None, 1), (53, "der und die " * 30000, None, 1), (1, *rows[1][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = evaluate_languages(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    found = {r.doc_id: r.lang_pred for r in got}
    assert {found[i] for i in (50, 51, 52)} == {"und"} and (found[None], found[53]) == ("en", "de")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {50, 51, 52}
    assert evaluate_languages(docs.limit(0)).count() == 0


def test_one_or_no_language():
    assert predict(train([("some text", "en")]), ["more text", None])[0] == ["en", "und"]
    assert predict(train([]), ["text"]) == (["und"], [0.0])
