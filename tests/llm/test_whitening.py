import numpy as np

from anemo.llm.whitening import leading_components, whiten


def test_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((600, 12)) @ (rng.standard_normal((12, 12)) * np.linspace(1, 3, 12))
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    rows += [(1000 + i, rows[3][1], "copy") for i in range(500)]
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3]
    rows += [(2000 + i, v, None) for i, v in enumerate(bad)]
    # A clashing column name must not matter.
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(4)).toPandas()
    x = np.floor(np.array([r[1] for r in rows[:1100]]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 4 * 1100 and set(got.n) == {n} and got.identity_error.max() < 1e-11
    for k in range(1, 5):
        part = got[got.component == k].set_index("vec_id").loc[[r[0] for r in rows[:1100]]]
        expected = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected @ part.whitened)
        assert np.abs(part.whitened - sign * expected).max() < 1e-9
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-10)
        assert (part.deviation == ((n * x - sums) ** 2).sum(axis=1)).all()


def test_close_eigenvalues_in_a_wide_space():
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[1.003, 1.002, 1.001, 1.0], np.linspace(0.99, 0.01, 296)])
    covariance = (basis * values) @ basis.T
    products = []
    found, vectors = leading_components(lambda q: products.append(1) or covariance @ q, 300)
    assert np.abs(found - values[:4]).max() < 1e-13
    assert np.linalg.norm(covariance @ vectors - vectors * found, axis=0).max() < 1e-12
    assert len(products) < 200


def test_few_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0])] * 3, schema)).count() == 0
    two = whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(r.whitened, 9)) for r in two) in ([(1, 1, -1.0), (2, 1, 1.0)], [(1, 1, 1.0), (2, 1, -1.0)])
