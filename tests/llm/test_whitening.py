from fractions import Fraction

import numpy as np
import pytest

from tablesmith.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("spread", [3, 1 << 20, 1 << 61])
def test_scatter_is_exact(spread):
    z = np.random.default_rng(spread).integers(-spread, spread, (150, 5))
    z[:, 3] = 7
    assert (scatter(z) == z.astype(object).T @ z.astype(object)).all()


def vectors(rows):
    draw = np.random.default_rng(5)
    return draw.normal(size=(rows, 6)) @ draw.normal(size=(6, 6)) / 3


@pytest.mark.parametrize("unit", [1.0, 1e9])
def test_equals_plain_linear_algebra(spark, unit):
    base = [[float(np.float32(x * unit)) for x in v] for v in vectors(300)]
    rows = [(i, v, "x", None) for i, v in enumerate(base + base[:40])]
    rows += [(None, base[0], None, None), (7, None, None, None), (8, [], None, None), (9, [None] * 6, None, None),
             (10, [float("nan")] * 6, None, None), (11, [float("inf")] + [0.0] * 5, None, None), (12, [1.0] * 5, None, None), (13, [3e38] * 6, None, None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=4).collect()
    used = [(i, v) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.abs(v).max() < 1e38]
    x = {i: tuple(int(np.floor(c * 64)) + 1_000_000 for c in v) for i, v in used}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(a * n - s, n)) for a, s in zip(v, sums)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(used) and {r.n for r in found} == {n}
    signs = {}
    for r in found:
        v, k = x[r.vec_id], r.component
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(v, sums))
        expected = np.array([float(Fraction(a * n - s, n)) for a, s in zip(v, sums)]) @ axes[:, -k] / np.sqrt(values[-k])
        if abs(expected) > 1e-3:
            signs.setdefault(k, set()).add(np.sign(expected) == np.sign(r.whitened))
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-6)
        assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_components_without_variance_are_left_out(spark):
    line = [(i, [float(i), 2.0 * i, 1.0], None, None) for i in range(10)]
    assert {r.component for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], None, None)] * 3, SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
