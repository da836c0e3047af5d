import numpy as np
import pytest
from pyspark.sql import functions as F

from rowkeep.llm.whitening import fit, identity_error, whiten


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else int(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)


def compare(spark, vectors, components=8):
    """Whiten the vectors, compare with a dense eigendecomposition, return the variances."""
    rows = table(spark, vectors)
    model = fit(rows, components)
    found = whiten(rows, model).orderBy("id").collect()
    x = np.array([v for v in vectors if v is not None and None not in v], object)
    away = x * len(x) - x.sum(axis=0)
    assert [int(r["deviation"]) for r in found] == [int(d) for d in (away * away).sum(axis=1)]
    centred = (away / len(x)).astype(float)
    covariance = centred.T @ centred / len(x)
    want = np.linalg.eigvalsh(covariance)[::-1]
    assert len(model.variances) == min(components, np.linalg.matrix_rank(centred))
    np.testing.assert_allclose(model.variances, want[: len(model.variances)], rtol=1e-10)
    np.testing.assert_allclose(covariance @ model.components.T, model.components.T * model.variances, atol=1e-10 * want[0])
    assert model.total_variance == pytest.approx(np.trace(covariance))
    whitened = np.array([r["whitened"] for r in found])
    np.testing.assert_allclose(whitened, centred @ model.components.T / np.sqrt(model.variances), atol=1e-9)
    assert identity_error(whiten(rows, model), len(model.variances)) < 1e-9
    return model.variances


def test_vectors_of_the_table(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(F.forall("embedding", lambda x: F.abs(x) < 9)).collect()
    compare(spark, (np.array([r["embedding"] for r in rows], float) * 1024).round().astype(int).tolist())


def test_equal_variances_and_few_dimensions(spark):
    cross = np.concatenate([np.eye(12), -np.eye(12)]) * 1000 + 100_000
    assert compare(spark, cross.tolist()) == pytest.approx([1_000_000 / 12] * 8)
    strong = np.random.default_rng(5).normal(0, [5000, 5000, 300, 2, 0], (200, 5)).round()
    assert len(compare(spark, strong.tolist())) == 4


def test_odd_rows(spark):
    # Repeated rows, nulls, an entry so large that squares need more than 64 bits.
    compare(spark, [[1, 2, 3], [1, 2, 3], None, [4, None, 6], [7, 8, 10**11], [0, 5, 1]], 1)
    same = table(spark, [[5, 5], [5, 5]])
    assert [(int(r["deviation"]), r["whitened"]) for r in whiten(same, fit(same)).collect()] == [(0, []), (0, [])]
    none = table(spark, [None, []])
    assert whiten(none, fit(none)).count() == 0
    assert "other" in whiten(same.withColumn("other", F.lit(1)).withColumn("deviation", F.lit("own")), fit(same)).columns
    with pytest.raises(ValueError):
        fit(table(spark, [[1], [1, 2]]))
