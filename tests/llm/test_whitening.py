import random

import numpy as np
import pytest

from skyledger.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def residual(matrix, values, vectors):
    return np.abs(matrix @ vectors - vectors * values).max(), np.abs(vectors.T @ vectors - np.eye(len(matrix))).max()


@pytest.mark.parametrize("spectrum", [
    np.geomspace(1, 1e-6, 40), np.r_[1, 1 + 1e-9, 1 + 2e-9, np.linspace(.1, .5, 20)], np.r_[np.full(5, 2.0), np.full(5, 1.0)],
    np.r_[3.0, np.zeros(6)], np.zeros(4)])
def test_eigenvectors_of_spread_close_equal_and_missing_values(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    assert np.allclose(values, np.sort(spectrum)[::-1], rtol=1e-9, atol=1e-14) and (np.diff(values) <= 0).all()
    assert max(residual(matrix, values, vectors)) < 5e-15 * max(1, spectrum.max())


def test_whitened_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * .2 + 3).astype(np.float32)
    data = [(i, v.tolist(), "x", 0) for i, v in enumerate(rows)]
    data += [(900, data[0][1], "copy", 0), (901, data[0][1], "copy", 0), (902, None, None, None), (903, [], "", 1),
             (904, [None] * 20, "", 1), (905, [float("nan")] * 20, "", 1), (906, [1.0] * 19 + [float("inf")], "", 1)]
    random.Random(1).shuffle(data)
    got = whiten(spark.createDataFrame(data, SCHEMA).repartition(4)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in [*range(300), 900, 901] for c in range(1, 17)]

    x = np.floor(64 * rows.astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors / np.sqrt(values)
    ours = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 17):
        column = np.array([ours[i, c].whitened for i in range(300)])
        assert min(np.abs(column - s * white[:, c - 1]).max() for s in (1, -1)) < 1e-8
        assert ours[7, c].explained == pytest.approx(values[c - 1] / np.trace(covariance), rel=1e-9)
        assert ours[900, c][1:] == ours[0, c][1:] == ours[901, c][1:]
    for i in range(300):
        assert int(ours[i, 1].deviation) == sum((n * int(a) - int(t)) ** 2 for a, t in zip(x[i], total))
    assert {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-9


def test_no_vectors_equal_vectors_and_few_dimensions(spark):
    assert whiten(spark.createDataFrame([(1, None, "", 0)], SCHEMA)).count() == 0
    equal = whiten(spark.createDataFrame([(i, [1.5, 2.0], "", 0) for i in range(3)], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.identity_error) for r in equal] == [(1, 0, None, None)] * 6
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0], "", 0) for i in range(3)], SCHEMA)).collect()
    assert [r.whitened is None for r in sorted(line)] == [False, True] * 3
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA))
