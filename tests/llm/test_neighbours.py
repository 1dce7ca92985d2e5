import numpy as np

from roadlake.llm import neighbours
from roadlake.llm.neighbours import nearest


def test_members_of_a_crowded_key_all_meet_others_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 40)
    codes = neighbours.encode(np.random.default_rng(1).normal(size=(100, 4)))
    rows = [(key, i, bytearray(codes[i].tobytes()), float("inf")) for key, n in ((1, 100), (2, 9)) for i in range(n)]
    members = spark.createDataFrame(rows, "key long, id long, code binary, worst float")
    pairs = neighbours._compare(members, size=8, best=7, step=1)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    found = [(r.id, r.other) for r in pairs.collect()]
    assert {i for i, _ in found} == set(range(100))
    assert all((b, a) in found for a, b in found)
    assert len(found) <= 109 * 7


def test_finds_nearly_what_brute_force_finds(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.5 * rng.normal(size=16)).tolist()) for i in range(2_500)]
    rows += [(i, rows[7][1]) for i in range(2_500, 2_900)]  # many equal vectors
    rows += [(i, rng.normal(size=8).tolist()) for i in range(2_900, 3_000)]  # shorter ones
    odd = [(3_000, None), (3_001, []), (3_002, [0.0] * 16), (3_003, [None] + [1.0] * 15), (3_004, [float("nan")] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest(spark, vectors.where("vec_id % 25 = 7 or vec_id >= 3000"), vectors, k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    asked = [(i, v) for i, v in rows if i % 25 == 7]
    assert set(found) == {i for i, _ in asked}
    right = 0
    for query, vector in asked:
        distances = {i: float(np.linalg.norm(np.subtract(v, vector))) for i, v in rows if i != query and len(v) == len(vector)}
        best = sorted(distances, key=lambda i: (distances[i], i))[:10]
        own = sorted(found[query])
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(score - distances[i]) < 1e-9 for _, i, score in own)
        right += len({i for _, i, _ in own} & set(best))
    assert right >= 0.9 * 10 * len(asked)
