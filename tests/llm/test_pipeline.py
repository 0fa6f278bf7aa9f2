"""Stages of the pipeline on small tables."""

import corpus_pipeline
from aerogap.llm.storage import stored
from tests.llm.rows import prose, table


def test_wrong_and_missing_languages_are_named_by_the_text(spark):
    docs = table(spark, [(k, prose("en", 80, k)) for k in range(40)]).union(
        table(spark, [(100 + k, prose("fr", 80, k)) for k in range(40)], "fr"))
    # Texts with a wrong language, made up for this test; all are short enough to get into the samples.
    wrong = table(spark, [(200 + k, prose("fr", 60, 500 + k)) for k in range(4)], "en").union(
        table(spark, [(300, prose("en", 60, 500))], "fr"))
    other = table(spark, [(400, prose("en", 60, 600)), (401, None), (402, "12 !")], None).union(
        table(spark, [(500, "\u65e5\u672c\u8a9e \u30c6\u30ad\u30b9\u30c8")], "ja"))
    rows = corpus_pipeline.identify_languages(spark, docs.union(wrong).union(other), "").collect()
    want = {k: "en" for k in [*range(40), 300, 400]} | {k: "fr" for k in [*range(100, 140), *range(200, 204)]} | {500: "ja"}
    assert {r.doc_id: r.lang for r in rows} == want and len(rows) == len(want)


def test_all_stages_over_a_folder(spark, tmp_path):
    notice = "All rights reserved by the owner of this page"
    words = prose("en", 300, 1000).split()
    texts = [*((k, f"{notice}\n{prose('en', 60, k)}") for k in range(50)),
             *((100 + k, " ".join(["new"] * (k > 0) + words[k:])) for k in range(4)),  # near copies
             (200, prose("en", 40, 200)), (200, prose("en", 40, 200)), (300, None), (301, "12 !"), (302, notice)]
    docs = table(spark, texts).unionByName(table(spark, [(400 + k, prose("fr", 60, k)) for k in range(50)], "fr", "b"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    named = stored(corpus_pipeline.identify_languages(spark, docs, ""), "test")
    lines = stored(corpus_pipeline.drop_recurring_lines(spark, named, ""), "test")
    got = {r.doc_id: r for r in lines.collect()}
    assert [i for i, r in got.items() if notice in r.text] == [0] and 302 not in got and 301 not in got
    assert all(r.n_chars == len(r.text) for r in got.values())
    single = [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, lines, "").collect()]
    assert sorted(single) == [*range(50), 100, 200, *range(400, 450)]
    assert lines.columns == named.columns == docs.columns

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= set(single) and all(r.exact and r.n_tokens > 0 for r in rows)
    assert max(sum(r.doc_id == i for r in rows) for i in single) <= 3
