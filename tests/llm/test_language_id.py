import numpy as np
import pytest

from roadlake.llm.language_id import identify, train, viterbi

# Invented words: each language has its own syllables; one is written in Cyrillic.
SYLLABLES = {"aa": ["ta", "mo", "ri"], "bb": ["sch", "un", "ge"], "cc": ["то", "ка", "ми"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(5)
    rows = [(text(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("ta mo", None)]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_labels_unseen_and_mixed_texts(spark, model):
    rng = np.random.default_rng(6)
    rows = [(text(rng, lang, n), lang) for lang in SYLLABLES for n in (3, 50, 3000)]
    mixed = [text(rng, "aa", 40), text(rng, "bb", 25)]
    rows += [(". ".join(mixed), "aa"), (None, "und"), ("", "und"), ("12 + 3 = ?!", "und")]
    found = identify(spark.createDataFrame(rows, "text string, score string"), model).collect()
    assert [row.lang_pred for row in found] == [lang for _, lang in rows]
    assert all(0 <= row.score <= 1 for row in found)
    spans = found[9].spans
    assert [s.lang for s in spans] == ["aa", "bb"]
    assert [found[9].text[s.start : s.end] for s in spans] == mixed
    assert found[10].spans == [] and found[10].score == 0


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], "text string, lang string")
    assert identify(empty, model).count() == 0
    untrained = train(empty)
    row = identify(spark.createDataFrame([("ta mo",)], "text string"), untrained).first()
    assert tuple(row) == ("ta mo", "und", 0.0, [])


def test_viterbi_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(7)
    owner = np.repeat([0, 1, 2], [5, 1, 4])
    scores = rng.normal(size=(10, 3))
    found = viterbi(scores, owner, 0.7)
    for own in range(3):
        rows = np.flatnonzero(owner == own)
        value = lambda path: sum(scores[r, k] for r, k in zip(rows, path, strict=True)) - 0.7 * np.count_nonzero(np.diff(path))
        assert value(found[rows]) == pytest.approx(max(map(value, product(range(3), repeat=len(rows)))))
