import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_keep_clean_documents_and_one_copy(spark, scratch):
    syllables = {"aa": ["ta", "mo", "ri"], "bb": ["sch", "un", "ge"]}
    text = lambda lang, i: " ".join(syllables[lang][(i * j * j + j) % 3] * (1 + (i + j) % 4) + f"{i}a"[-2:] for j in range(80))
    rows = [(i, text("ab"[i % 2] * 2, i), "ab"[i % 2] * 2, f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, rows[i][1], None, None, None) for i in range(10)]  # copies
    rows += [(200, None, "aa", "s1", 0), (201, "12 34", "aa", "s1", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert {r.doc_id for r in known.collect()} == {r[0] for r in rows} - {200, 201}
    assert known.columns == docs.columns
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.collect()} <= set(range(60))
    assert result.where("size(token_ids) = 0").count() == 0


def test_odd_rows_pass_through_all_stages(spark, scratch):
    text = lambda i, n: " ".join(f"{'abc'[(i * j) % 3]}word{'xyz'[(i + j * j) % 3]}{'klmn'[j % 4 * (i % 2)]}{i}x" for j in range(n))
    rows = [(i, text(i, 90), "aa", None if i % 2 else "s", 0.5, i) for i in range(30)]
    rows += [(7, text(31, 4), "aa", "s", 0.5, 31), (None, text(32, 70), None, "s", None, 32), (None, text(33, 9), None, "s", None, 33)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, taken_parts int")
    table.write.parquet(f"{scratch}/documents.parquet")
    stages, docs = corpus_pipeline.STAGES, spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in stages[:2]:
        docs = stage(spark, docs, scratch)
    kept = docs.collect()
    assert {(r.taken_parts, r.score) for r in kept} == {(r[5], r[4]) for r in rows}
    whole = {r[5]: r[1].split() for r in rows}
    result = corpus_pipeline.run(spark, scratch).collect()
    assert len({r.taken_parts for r in result}) > 20
    assert all(set(r.text.split()) <= set(whole[r.taken_parts]) for r in result)


def test_stages_accept_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.count() == 0
