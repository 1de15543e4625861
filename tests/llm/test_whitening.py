import numpy as np
import pytest

from tessera.llm.whitening import whiten

VECTORS = "vec_id bigint, embedding array<float>, key string, x int"


def expected(vectors: list[list[float]], copies: bool) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Deviation, whitened components and explained shares, straight from the definition."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    fit = x if copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:4]
    return ([int(((n * v - sums) ** 2).sum()) for v in x], (x - sums / n) @ axes[:, order] / np.sqrt(variances[order]),
            variances[order] / np.trace(covariance))


@pytest.mark.parametrize("copies", [False, True])
def test_matches_the_definition(spark, copies):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) + 2).round(2).tolist()
    vectors += [vectors[0]] * 30 + [[v + 1e-6 for v in vectors[1]]]
    rows = [(i, v, "text", None) for i, v in enumerate(vectors)]
    odd = [(100, None, "", 1), (101, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", 1), (102, [float("nan")] * 6, "", 1), (103, [float("inf")] * 6, "", 1)]
    found = sorted(whiten(spark.createDataFrame(rows + odd, VECTORS), count_copies=copies).collect())
    deviation, whitened, explained = expected(vectors, copies)
    assert [r.vec_id for r in found] == list(range(91))
    assert [int(r.deviation) for r in found] == deviation
    got = np.array([r.whitened for r in found])
    assert np.allclose(np.abs(got), np.abs(whitened), atol=1e-9)
    assert np.allclose(got * np.sign(got[0]), whitened * np.sign(whitened[0]), atol=1e-9)   # one sign for all rows
    assert np.allclose(found[0].explained, explained) and all(r.identity_error < 1e-9 for r in found)


def test_odd_vectors_have_defined_results(spark):
    rows = [(None, [1.0, 2.0], None, None), (1, [1.0, 2.0], None, None), (1, [1.0, 2.0], None, None), (2, [], None, None),
            (3, [1.0], None, None), (4, [2.0], None, None), (5, [3e38, -3e38, 1.0], None, None), (6, [0.0, 1.0, 1.0], None, None)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    by_id = {r.vec_id: r for r in found}
    assert len(found) == 8 and by_id[1].n == 1 and by_id[1].whitened == [None, None] and by_id[1].explained == [None, None]
    assert by_id[1].deviation == 0 and by_id[2].whitened == [] and by_id[3].n == 2
    assert sorted([by_id[3].whitened[0], by_id[4].whitened[0]]) == pytest.approx([-1, 1]) and by_id[3].explained == [1]
    assert by_id[5].deviation == by_id[6].deviation
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None, None)], VECTORS)).count() == 0
