import numpy as np
import pytest

from roadlake.llm.topk import search_block, top_k

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(queries, rows, k):
    found = []
    for own, q in queries:
        scores = [(-int(np.floor(256 * np.array(q)) @ np.floor(256 * np.array(v))), i) for i, v in rows if i != own]
        found += [(own, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # many equal vectors
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    asked = [r for r in rows if r[0] % 7 == 0]
    found = top_k(vectors.where("vec_id % 7 = 0"), vectors, 5).collect()
    assert sorted(map(tuple, found)) == brute_force(asked, rows, 5)


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, None, 1), (2, [None, 1.0], 1), (3, [float("nan"), 1.0], 1), (4, [], 1)]
    rows += [(5, [float("inf"), 1.0], 1), (6, [0.5, 0.5], 1), (6, [0.5, 0.5], 2), (7, [1.0], 1), (None, [1.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_k(vectors, vectors, 3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 6, 256 * 128), (6, 1, 0, 256 * 128)]
    assert top_k(vectors.limit(0), vectors, 3).count() == 0
    assert top_k(vectors, vectors.limit(0), 3).count() == 0


@pytest.mark.parametrize("scale", [1, 2**18])
def test_stopping_early_keeps_the_best(scale):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(2000, 8)) * 256) * scale
    ids = np.arange(2000)
    for own, found, scores in search_block(ids[:40], vectors[:40], ids, vectors, 5):
        exact = [sum(int(a) * int(b) for a, b in zip(v, vectors[own], strict=True)) for v in vectors]
        best = sorted((-s, i) for i, s in enumerate(exact) if i != own)[:5]
        assert [(-s, i) for i, s in zip(found.tolist(), scores.tolist(), strict=True)] == best
