"""Finding secrets in texts, with a random forest that removes false positives.

A pattern finds everything that may be a secret: longer runs of letters, digits
and a few signs with at least one digit. Each finding gets features: its
length, how often neighbouring characters change their kind, how much of it is
made of common words, whether it is part of a path or address, and the words
next to it. A forest fitted on labelled findings tells secrets from card
numbers, addresses, file names and the like.

Results hold positions, never the secrets themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.llm.expressions import words
from aerogap.llm.storage import stored

# Begins only where a run begins, so that each run is read twice at most.
CANDIDATE = re.compile(r"(?<![\w+/=.@:-])(?=[A-Za-z_+/=.@:-]*[0-9])[\w+/=.@:-]{12,}", re.ASCII)
NAME = re.compile(r"[^=]*=+(?=[^=])")
ASSIGNED = re.compile(r"(?:^|[^a-z])(?:pass(?:word|wd)?|token|secret|api_?key|key|auth|credentials?)[\s\"':=]*$", re.I)
# User name and password before the host of an address.
LOGIN = re.compile(r"[A-Za-z][\w+.-]*://[^/:@]*:([^/@]+)@", re.ASCII)
# E-mail addresses and hosts, with or without a path, and numbers with dots. Encoded tokens have dots too, but do not
# end in a short lower-case word.
ADDRESS = re.compile(r"(?:[\w.+-]+@)?(?:[\w-]+\.)+[a-z]{2,6}\.?(?:[:/].*)?|[\d.:]+", re.ASCII)
PATH = re.compile(r"[.~]{0,2}/|.*\.[A-Za-z]\w{0,4}$")
AROUND = 40
# The forest is fitted on this many findings at most; the dictionary has this many words.
SAMPLE_FINDINGS, DICTIONARY = 20_000, 2_000
FEATURES = ("size", "changes", "digits", "uppercase", "covered", "path", "address", "assigned", "sentence")
FOUND = ("array<struct<begin:int,shape:string," + ",".join(f"{f}:double" for f in FEATURES) + ">>")


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


def shape(value: str) -> str:
    """The format of a finding: each run of one kind of character with its length."""
    runs = re.finditer(r"[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+", value)
    return "".join(f"{'9' if r[0][0].isdigit() else 'A' if r[0][0].isupper() else 'a' if r[0][0].islower() else r[0]}"
                   f"{len(r[0])}" for r in runs)


def value_span(text: str, begin: int, end: int) -> tuple[int, int]:
    """The value within a finding that has its name in it, as in ``db.password=...``, ``token:...`` or an address with a login."""
    if login := LOGIN.match(text, begin, end):
        return login.span(1)
    if name := NAME.match(text, begin, end):
        return name.end(), end
    colon = text.rfind(":", begin, end - 1) + 1
    return (colon if colon and ASSIGNED.search(text[max(begin, colon - AROUND):colon]) else begin), end


def describe(text: str, begin: int, end: int, dictionary: re.Pattern | None) -> dict[str, float]:
    """The features of one finding, from itself and up to AROUND characters on either side."""
    value, before, after = text[begin:end], text[max(0, begin - AROUND):begin], text[end:end + AROUND]
    kinds = [_kind(c) for c in value]
    covered = sum(len(m[0]) for m in dictionary.finditer(value.lower())) if dictionary else 0
    n = len(value)
    # Encoded keys have slashes too; a path has a leading slash, a file ending or common words.
    path = value.count("/") > 1 and (covered >= 0.4 * n or bool(PATH.match(value)))
    return {
        "size": n, "changes": sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        "digits": kinds.count(0) / n, "uppercase": kinds.count(1) / n, "covered": covered / n,
        "path": float(path or before.endswith(("/", "\\")) or ":/" in value),
        "address": float(bool(ADDRESS.fullmatch(value))),
        "assigned": float(bool(ASSIGNED.search(before)) or (before[-1:] == ":" and "://" in before and after[:1] == "@")),
        "sentence": float(before[-1:] == " " and after[:1] in (" ", ".", ","))}


def common_words(df: DataFrame, text: str = "text") -> Broadcast:
    """The DICTIONARY most frequent words of 3 to 12 letters in all texts; of equally frequent ones the first."""
    word = df.select(F.explode(words(F.lower(text))).alias("w")).filter(F.rlike("w", F.lit(r"^\p{L}{3,12}$")))
    top = word.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY).collect()
    return df.sparkSession.sparkContext.broadcast([r["w"] for r in top])


def candidates(text: Column | str, dictionary: Broadcast) -> Column:
    """An array with all findings of a text: where each begins, its shape and features."""
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common = re.compile("|".join(map(re.escape, sorted(dictionary.value, key=len, reverse=True)))) \
            if dictionary.value else None
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("shape", pa.string()), *((f, pa.float64()) for f in FEATURES)]))
        for texts in batches:
            yield pa.array([[{"begin": b, "shape": shape(t[b:e])} | describe(t, b, e, common)
                             for m in CANDIDATE.finditer(t) for b, e in [value_span(t, *m.span())]]
                            for t in (x.as_py() or "" for x in texts)], kind)

    return found(text)


def fit(labelled: DataFrame, label: str = "label", trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest fitted on up to about SAMPLE_FINDINGS findings with a label of 0 or 1; None without any."""
    known = labelled.filter(F.col(label).isNotNull())
    n = known.count()
    if not n:
        return None
    part = F.pmod(F.xxhash64(*FEATURES, "begin"), F.lit(1 << 30)) < min(1.0, SAMPLE_FINDINGS / n) * (1 << 30)
    rows = _assembled(known.filter(part).withColumn("label", F.col(label).cast("double")))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featuresCol="features",
                                  labelCol="label").fit(rows)


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def findings(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per finding: ``key``, ``begin`` (in characters, from 0), ``shape`` and features.

    Null and empty texts have none.
    """
    found = df.select(F.col(key), F.explode(candidates(text, common_words(df, text))).alias("f"))
    return stored(found.select(key, "f.*"), "secret-findings")


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``score``, the probability of a secret, and ``secret``; without a forest every finding counts."""
    if forest is None:
        return found.withColumns({"score": F.lit(1.0), "secret": F.lit(True)})
    scored = forest.transform(_assembled(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("secret"))


def label_by_format(found: DataFrame) -> DataFrame:
    """Labels for findings whose format leaves no doubt; the others get null.

    Access-key ids (AKIA and 16 signs) are secrets, and so is what is given to
    a password or token, if it has digits throughout or often changes between
    kinds of characters, whatever signs are in it. Numbers without letters,
    e-mail addresses, host names and paths are not; a path given to a password
    or token may be a key that looks like one.
    """
    access = F.rlike("shape", F.lit("^A[0-9]")) & (F.col("size") == 20) & (F.col("uppercase") + F.col("digits") == 1)
    mixed = (F.col("digits") > 0.2) | ((F.col("digits") > 0) & (F.col("changes") > 0.35))
    given = (F.col("assigned") == 1) & mixed & (F.col("size") >= 12) & (F.col("address") + F.col("path") == 0)
    harmless = (F.col("digits") == 1) | (F.col("address") == 1) | ((F.col("path") == 1) & (F.col("assigned") == 0))
    return found.withColumn("label", F.when(harmless, 0).when(access | given, 1))
