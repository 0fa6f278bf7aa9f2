"""Document filters and joins against brute-force versions on small tables."""

import re
from collections import Counter

from pyspark.sql import functions as F

from aerogap.llm import jaccard_join, line_templates, mixture, quality_rules
from tests.llm.rows import ODD, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _changed(text: str, every: int) -> str:
    return " ".join(f"x{i}" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_copies_match_all_pairs(spark):
    texts = [*ODD, *(prose("en", 200, k) for k in range(8))]
    texts += [_changed(t, e) for t in texts[-8:] for e in (60, 90, 150)] + [texts[-1]] * 3 + [None, "a b", "a b"]
    texts += [_changed(prose("fr", 400, 1), 390 - k) for k in range(40)]
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, root = Counter(), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    df = table(spark, list(enumerate(texts))).withColumn("keep", F.lit("clash"))
    got = {r.doc_id: r for r in jaccard_join.near_copies(df).collect()}
    assert {i: (got[i].class_id, got[i].n_links) for i in got} == {i: (root[i], links[i]) for i in range(len(texts))}
    assert {i for i in got if got[i].keep} == set(root)


def test_pruning_keeps_pairs_at_the_threshold():
    needed = jaccard_join.least_matches(0.8, 1e-5)
    assert needed[128] < 0.8 * 128 and all(a <= b for a, b in zip(needed, needed[1:], strict=False))


def test_recurring_lines_stay_in_the_first_document_only(spark):
    notice, signed = "All rights reserved by the owner", "Posted on 2019-01-0{} by {} in the old forum for news and notes"
    texts = [(1, f"one of a kind here\n{notice}\n{signed.format(1, 'ann')}"), (2, f"{notice}\nsecond text stands here"),
             (3, f"{signed.format(2, 'bob')}\n{notice}"), (4, "a b\n\nshort"), (5, "a b\n\nshort"), (6, None), (7, "")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert got == {1: (texts[0][1], 0), 2: ("second text stands here", 1), 3: ("", 2), 4: (texts[3][1], 0),
                   5: (texts[4][1], 0), 6: (None, 0), 7: ("", 0)}
    assert line_templates.drop_recurring_lines(table(spark, [])).collect() == []


def test_sentences_that_begin_alike_stay_unless_many_documents_have_them(spark):
    texts = [(1, "We went to the market and bought bread and cheese"), (2, "We went to the market but found all shops closed"),
             (3, "In the end nobody knew who had taken the key"), (4, "In the end we all saw who had taken the key")]
    often = [(100 + k, " ".join(["Read more about the story of", *(c * n for n in (3, 4, 5, 6))]))
             for k, c in enumerate("abcdefghijklmnopqrstuvwxyzäöüß")]
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(table(spark, texts + often)).collect()}
    assert [got[k] for k in range(1, 5)] == [0] * 4
    assert [got[100 + k] for k in range(30)] == [0] + [1] * 29


def test_quality_counts_and_verdict(spark):
    texts = [*ODD, *(prose("en", 100, k) for k in range(40)), "one two three four five six " * 4 + prose("en", 200, 99),
             "line a b\nline a b\n \n \nc", " | ".join(prose("en", 60, 7).split()), "### $$$ " + prose("en", 8, 3)]
    df = table(spark, list(enumerate(texts))).withColumns({c: F.lit("clash") for c in ("n_words", "marks_per_word", "l", "kept")})
    got = {r.doc_id: r for r in quality_rules.apply_rules(df).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        w = WORD.findall(t)
        runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often = Counter(runs)
        repeated = len({j for k, r in enumerate(runs) if often[r] > 1 for j in range(k, k + 5)})
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(map(t.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 10 or 100 * repeated > 20 * len(w))
    assert all(got[i].kept for i in range(len(ODD), len(ODD) + 40))
    assert not got[len(texts) - 2].kept and not got[0].kept


def test_mixture_reaches_targets(spark):
    df = table(spark, [(i, prose("en", 5 + i % 60, i)) for i in range(900)] + [(900, None)]).withColumn(
        "source", F.when(F.col("doc_id") < 600, "a").when(F.col("doc_id") < 650, "b").when(F.col("doc_id") < 890, "c"))
    rows = mixture.mix(df).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weight, left, full = {"a": 5, "b": 2, "c": 1, None: 5}, sum(size.values()), {}
    while True:  # share by weight, and share again what is above three times a source's size
        free = {s: w for s, w in weight.items() if s not in full}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * size[s] for s in free if share[s] > 3 * size[s]}
        if not over:
            break
        full |= over
        left -= sum(over.values())
    for s, want in (share | full).items():
        assert abs(target[s] - want) < 1e-6 * want
        assert abs(taken[s] - want) <= 64
    again = {(r.doc_id, r.copies) for r in mixture.mix(df.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixture.mix(table(spark, [])).collect() == []
