import math

import numpy as np

from rowkeep.llm.nearest import top_k

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, asked, k):
    usable = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in asked:
        if q in usable:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_against_all_pairs(spark, tables):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    rows = [tuple(r) for r in vectors.collect()]
    got = sorted(map(tuple, top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    assert got == brute(rows, [i for i, _ in rows if i is not None and i % 50 == 0], 5)


def test_ties_odd_vectors_and_few_candidates(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(700)]
    rows += [(700, None), (701, []), (702, [1.0, None, 0.0]), (703, [float("nan"), 0.0, 1.0]), (704, [float("inf"), 0.0, 1.0]), (705, [1.0]), (706, [2.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, top_k(vectors, vectors.where("vec_id % 5 = 0")).collect()))
    assert got == brute(rows, range(0, 707, 5), 5)
    assert top_k(vectors.where("false"), vectors).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows * 3 + [(3, [0.25, 9.0])], SCHEMA)
    assert sorted(map(tuple, top_k(vectors, vectors).collect())) == brute(rows, [1, 2, 3], 5)


def test_large_components(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 4) * 10.0 ** rng.integers(0, 7, 4)]) for i in range(600)]
    rows += [(600, [1e8, 0.0, 1.0, 0.0]), (601, [1e8, 0.0, 0.0, 0.0]), (602, [3e38, 0.0, 0.0, 0.0])]
    schema = "vec_id long, embedding array<double>"
    got = sorted(map(tuple, top_k(spark.createDataFrame(rows[:600], schema), spark.createDataFrame(rows[:600], schema)).collect()))
    assert got == brute(rows[:600], range(600), 5)
    huge = spark.createDataFrame(rows[600:], schema)
    assert {tuple(r) for r in top_k(huge, huge, k=1).collect()} == {(600, 1, 601, 2**63 - 1), (601, 1, 600, 2**63 - 1), (602, 1, 600, 2**63 - 1)}
