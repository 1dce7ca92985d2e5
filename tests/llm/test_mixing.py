import numpy as np
import pytest

from roadlake.llm.mixing import mix_sources, mixed_documents, permuted, taken_words, targets


def test_targets_reshare_what_full_sources_leave():
    sizes, weights = np.array([100, 1000, 1000, 0]), np.array([5.0, 2.0, 1.0, 5.0])
    found = targets(sizes, weights, 3150.0)
    assert found.tolist() == [200.0, 2 * 2950 / 3, 2950 / 3, 0.0]
    assert targets(sizes, weights, 10_000.0).tolist() == [200, 2000, 2000, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_permutation_is_one(size):
    index = np.arange(size)
    for key in (0, 9):
        found = permuted(index, np.full(size, size), np.full(size, key))
        assert sorted(found) == index.tolist()


def test_mixture_meets_targets_and_repeats_evenly(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "word " * int(rng.integers(0, 900)), str(rng.choice(["a", "b", "B", "é"]))) for i in range(900)]
    rows += [(900, None, "a"), (901, " \n", None), (902, "long " * 50_000, None), (903, "x", "tiny"), (5, "again", "b")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    mixture = taken_words(*mix_sources(spark, documents)).collect()
    assert sorted((r.doc_id, r.size) for r in mixture) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in mixture)
    total = sum(r.size for r in mixture)
    assert sum(r.target for r in {r.source: r for r in mixture}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in mixture}:
        own = [r for r in mixture if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 130
    again = taken_words(*mix_sources(spark, documents.repartition(7))).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixture))
    assert taken_words(*mix_sources(spark, documents.limit(0))).count() == 0


def test_small_sources_beside_a_large_one_get_their_share(spark):
    rows = [(n, "word " * n, f"s{n}") for n in (1, 16, 40, 65, 130, 20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for row in taken_words(*mix_sources(spark, documents)).collect():
        assert row.taken == pytest.approx(row.target, rel=0.01)


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, "  ".join(f"w{i}.{j}" for j in range(i % 200)), "ab"[i % 3 == 0], "x") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    mixture, fragments = mix_sources(spark, documents)
    taken = {r.doc_id: r.taken for r in taken_words(mixture, fragments).collect()}
    words = dict.fromkeys(taken, 0)
    for row in mixed_documents(documents, fragments).collect():
        own = row.text.split()
        assert len(set(own)) == len(own) and set(own) <= set(rows[row.doc_id][1].split())
        words[row.doc_id] += len(own)
    assert words == taken
