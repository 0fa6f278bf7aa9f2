"""Learned operators on held-out rows, and exact vector search."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from aerogap.llm import languages, quality_model, secret_scan, vector_search
from tests.llm.rows import ODD, prose, table


def test_languages_of_unseen_texts(spark):
    known = table(spark, [(k, prose("en", 80, k)) for k in range(30)]).union(
        table(spark, [(k, prose("fr", 80, k)) for k in range(30)], "fr"))
    samples = languages.learn(known)
    new = [(k, prose(x, 6 + k, 1000 + k)) for k, x in enumerate(["en", "fr"] * 20)]
    got = {r[0]: r[1] for r in table(spark, new).select("doc_id", languages.identify("text", samples)).collect()}
    assert [got[k].lang for k in range(40)] == ["en", "fr"] * 20
    odd = [r[0] for r in table(spark, list(enumerate(ODD))).orderBy("doc_id").select(
        languages.identify("text", samples)).collect()]
    assert [r.lang == "und" for r in odd[:5]] == [True] * 4 + [False]
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = languages.learn(table(spark, [(1, "text")], None))
    assert table(spark, [(1, "text")]).select(languages.identify("text", nothing)["lang"]).head()[0] == "und"


def test_one_long_text_with_the_wrong_language_changes_nothing(spark):
    known = table(spark, [(k, prose("en", 80, k)) for k in range(60)]).union(
        table(spark, [(100 + k, prose("fr", 80, k)) for k in range(60)], "fr"))
    long = table(spark, [(200, prose("fr", 20_000, 7))])  # French, marked as English for this test
    new = table(spark, [(k, prose(x, 10, 2000 + k)) for k, x in enumerate(["en", "fr"] * 40)])
    got = [[r[0] for r in new.orderBy("doc_id").select(languages.identify("text", languages.learn(docs))["lang"]).collect()]
           for docs in (known, known.union(long))]
    assert got[0] == got[1] == ["en", "fr"] * 40


def test_phrases_are_longest_matches():
    sample, text = "abracadabra", "abrabracadxbra"
    automaton = languages.SuffixAutomaton(np.frombuffer(sample.encode(), np.uint8))
    count, at = 0, 0
    while at < len(text):
        n = max((n for n in range(1, len(text) - at + 1) if text[at:at + n] in sample), default=1)
        count, at = count + 1, at + n
    columns = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert automaton.phrases(columns, np.ones(len(text), int)).tolist() == [count]


def test_quality_scores_of_unseen_texts(spark):
    good = [(k, prose("en", 60, k)) for k in range(100)]
    poor = [(100 + k, " | ".join(prose("en", 60, 500 + k).split())) for k in range(100)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(0, 200, 2)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    df = table(spark, good + poor + list(enumerate(ODD, 300)))
    model = quality_model.fit(df, labels)
    got = {r[0]: r[1] for r in df.select("doc_id", quality_model.score("text", model)).collect()}
    assert all(got[i] > 0.7 for i in range(1, 100, 2)) and all(got[i] < 0.5 for i in range(101, 200, 2))
    assert all(0 <= x <= 1 for x in got.values())
    assert table(spark, [(1, "a")]).select(quality_model.score("text", quality_model.fit(
        df, labels.limit(0)))).head()[0] == 0.5


def test_secrets_are_told_from_numbers_and_addresses(spark):
    draw = random.Random(4)  # all values below are made up for this test

    def value(signs: str, n: int) -> str:
        return "".join(draw.choices(signs, k=n))

    texts, secret = [], {}
    for k in range(400):
        kind = k % 5
        word = [f"AKIA{value('ABCDEFGH234567', 15)}7", f'token = "{value("0123456789abcdef", 39)}4"',
                f"4{value('0123456789', 15)}", f"{value('abcdef', 6)}.17@mail{k % 9}.example.com",
                f"password={value('0123456789abcdef', 17)}7"][kind]
        begin = prose("en", 10, k)
        texts.append((k, f"{begin} {word} {prose('en', 10, -k)}"))
        secret[k] = kind in (0, 1, 4)
    found = secret_scan.findings(table(spark, texts + [(None, None), (-1, "")]))
    labelled = secret_scan.label_by_format(found.filter("doc_id < 200"))
    rows = secret_scan.judge(found.filter("doc_id >= 200"), secret_scan.fit(labelled)).collect()
    got = {r.doc_id for r in rows if r.secret}
    assert got == {k for k in range(200, 400) if secret[k]}


def test_secrets_with_signs_in_name_or_value(spark):
    draw = random.Random(5)  # all values below are made up for this test

    def value(signs: str, n: int) -> str:
        return "".join(draw.choices(signs, k=n))

    code, hexadecimal = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", "0123456789abcdef"
    forms = ["api-key={}", "db.password={}", "--token={}", "auth-token:{}", 'secret_access_key = "{}"', "{}", "{}"]
    texts, secret = [], {}
    for k in range(700):
        kind = k % 7
        word = (f"{value(code, 12)}/{value(code, 12)}/{value(code, 12)}7" if kind == 4 else
                f"/home/{value('abcdef', 5)}/report/{value('0123456789', 4)}.txt" if kind == 5 else
                f"4{value('0123456789', 15)}" if kind == 6 else value(hexadecimal, 31) + "7")
        before, after = forms[kind].split("{}")
        begin = f"{prose('en', 10, k)} {before}"
        texts.append((k, f"{begin}{word}{after} {prose('en', 10, -k)}"))
        if kind < 5:
            secret[k] = (len(begin), len(word))
    texts.append((700, f"sk-live-{value(hexadecimal, 24)}7"))
    secret[700] = (0, 33)
    found = secret_scan.findings(table(spark, texts))
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(701))
    labelled = secret_scan.label_by_format(found)
    assert labelled.filter("label = 0 and doc_id % 7 < 5 and doc_id < 700").count() == 0
    rows = secret_scan.judge(found.filter("doc_id >= 350"), secret_scan.fit(labelled.filter("doc_id < 350"))).collect()
    got = {r.doc_id: (r.begin, int(r.size)) for r in rows if r.secret}
    assert got == {k: v for k, v in secret.items() if k >= 350}


def test_tokens_and_passwords_that_look_like_addresses(spark):
    draw = random.Random(6)  # all values below are made up for this test
    code = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"

    def value(n: int, signs: str = code) -> str:
        return "".join(draw.choices(signs, k=n)) + "7"

    texts, secret = [], {}
    for k in range(600):
        before, word, after = [
            ('token = "', f"eyJ{value(30)}.eyJ{value(60)}.{value(42)}", '"'),
            ("password=", f"{value(6)}@{value(8)}", ""),
            ("see postgres://admin:", value(13), "@db1.example.com/sales for it"),
            ("write to ", f"{value(6, 'abcdef')}@mail{k % 9}.example.com", ""),
            ("api_key: ", value(31, "0123456789abcdef"), ""),
            ("at ", f"www{k % 9}.{value(5, 'abcdef')}.example.org/page{k}", "")][k % 6]
        begin = f"{prose('en', 10, k)} {before}"
        texts.append((k, f"{begin}{word}{after} {prose('en', 10, -k)}"))
        if k % 6 in (0, 1, 2, 4):
            secret[k] = (len(begin), len(word))
    found = secret_scan.findings(table(spark, texts))
    labelled = secret_scan.label_by_format(found)
    rows = secret_scan.judge(found.filter("doc_id >= 300"), secret_scan.fit(labelled.filter("doc_id < 300"))).collect()
    assert {r.doc_id: (r.begin, int(r.size)) for r in rows if r.secret} == {k: v for k, v in secret.items() if k >= 300}


def test_top_products_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(700, 8)).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [
        (700, None), (800, [math.nan] * 8), (900, [None] * 8), (1000, [math.inf] * 8), (1100, []), (1200, [1.0, 2.0]),
        (3, vectors[3])]
    got = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                     F.col("vec_id") % 100 == 0, k=5).collect()
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 700, 100):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_search_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    test_top_products_match_all_pairs(spark)
