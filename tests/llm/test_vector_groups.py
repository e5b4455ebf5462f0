import numpy as np

from anemo.llm.vector_groups import near_duplicate_vectors, required_collisions
from tests.llm.test_simhash_groups import plain_components


def brute_force(rows):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = list(good)
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = unit @ unit.T >= 0.9
    at = {i: k for k, i in enumerate(ids)}
    links = {i: int(near[at[i]].sum()) - 1 if i in at else 0 for i, _ in rows}
    groups = plain_components(sorted(links), lambda a, b: a in at and b in at and near[at[a], at[b]])
    return {(i, links[i], groups[i], groups[i] == i) for i in links}


def collect(df):
    return {(r.vec_id, r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_matches_brute_force_in_many_slabs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 24))
    points = np.repeat(centres, 12, axis=0) + rng.standard_normal((480, 24)) * rng.choice([0.05, 0.2, 0.4], 480)[:, None]
    rows = [(int(i), [float(x) for x in p]) for i, p in zip(rng.permutation(480) * 3, points)]
    rows += [(5000 + i, [2 * x for x in rows[0][1]]) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected, got = brute_force(rows), collect(near_duplicate_vectors(df, slab_rows=100))
    assert sum(n for _, n, _, _ in got) >= 0.995 * sum(n for _, n, _, _ in expected)
    assert len(got & expected) >= 0.97 * len(expected)


def test_odd_vectors(spark):
    rows = [
        (4, [1.0, 0.0]), (2, [3.0, 0.1]), (9, [1.0, 0.0]), (5, [0.0, 0.0]), (6, None), (7, []), (8, [1.0, None]),
        (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]), (12, [-1.0, 0.0]), (13, [1.0, 0.0, 0.0]),
    ]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, label string")
    alone = {(i, 0, i, True) for i in (5, 6, 7, 8, 10, 11, 12, 13)}
    assert collect(near_duplicate_vectors(df)) == alone | {(4, 2, 2, False), (2, 2, 2, True), (9, 2, 2, False)}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_stored_vectors(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    assert collect(near_duplicate_vectors(df)) == brute_force([(r.vec_id, r.embedding) for r in df.collect()])


def test_required_count_leaves_few_misses():
    assert 16 < required_collisions() < 24
