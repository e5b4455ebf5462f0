import re
from collections import Counter, defaultdict

import pytest

from anemo.llm.mixing import mix_sources, source_targets, take_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            rest -= target[s]
        open_ -= full
    return target


def check_mix(rows, got):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    expected = plain_targets(sizes)
    source_of = {d: s for d, _, s in rows}
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size and len(r.due) == (r.taken > 0) + (r.taken > r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    first = [r.due[0] for r in got if r.due]
    assert first == sorted(first) and all(0 <= t <= 1 for r in got for t in r.due)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    got = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len(WORD.findall(t or ""))) for d, t, _ in rows)
    check_mix(rows, got)
    assert got == mix_sources(docs.repartition(5)).collect()


def test_odd_rows(spark):
    rows = [(1, " a\tb  c ", "x"), (2, None, "x"), (3, "", None), (4, " \n ", "é"), (5, "one word two", "z"), (6, "w " * 50000, "Z"), (7, "q", None)]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, source string, size string, rank int")
    got = mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in got} == {1: 3, 2: 0, 3: 0, 4: 0, 5: 2, 6: 50000, 7: 1}
    check_mix(rows, got)
    assert mix_sources(docs.limit(0)).count() == 0
    assert take_mix(docs.limit(0)).count() == 0


def test_curriculum_shifts_weight_over_time(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    times = defaultdict(list)
    for r in mix_sources(docs).collect():
        times["abc"[r.doc_id % 3]] += r.due
    mean = {s: sum(t) / len(t) for s, t in times.items()}
    assert mean["a"] > 0.55 and abs(mean["b"] - 0.5) < 0.02 and mean["c"] < 0.45


def test_taken_documents_repeat(spark):
    rows = [(i, f"text {i} " * 5, "ab"[i > 5]) for i in range(60)] + [(3, "text 3 " * 5, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    passes = Counter()
    for r in mix_sources(docs).collect():
        passes[r.doc_id] += len(r.due)
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == +passes


def test_taken_documents_are_in_training_order(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    due = sorted((t, r.doc_id) for r in mix_sources(docs).collect() for t in r.due)
    assert [r.doc_id for r in take_mix(docs).collect()] == [doc for _, doc in due]


def test_all_sources_can_fill_up(spark):
    sizes = spark.createDataFrame([("a", 0), (None, 0)], "source string, size long")
    assert [r.target for r in source_targets(sizes).collect()] == [0.0, 0.0]
