"""Quality rules whose limits follow from the corpus.

Each text gets counts and, from these, measures that are high in poor text. A
quantile sketch of every measure is kept per language and source; sketches of
parts merge into those of the whole. A text is kept if none of its measures
lies far above the middle half of its own language and source.

Everything is built-in expressions over columns; only counts are shuffled,
never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.llm.expressions import let, words
from aerogap.llm.storage import stored
from aerogap.llm.text import BLANKS

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?.,;:()[]{}\"'`~^+=/\\_@-"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_repeat_words")
MEASURES = ("marks_per_word", "chars_per_word", "repeat_share", "dup_lines_per_word")
# Quantile error of the sketches is about 0.4% at this size.
SKETCH_SIZE = 800


def without(text: Column, characters: str) -> Column:
    """The text's length in characters, not counting those given."""
    return F.length(F.translate(text, characters, ""))


def repeated_words(w: Column, n: int = WINDOW) -> Column:
    """Words that lie in a run of ``n`` words which the text has twice or more."""
    runs = F.when(F.size(w) <= n, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(n)))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(n), F.coalesce(p - F.get(places, k - 1), F.lit(n))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(F.sort_array(F.transform(F.filter(s, lambda x, k: F.coalesce(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
            F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])), covered))

    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with the text's counts, which replace columns of the same names; a null text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = let(words(body), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    return (df.withColumn("_found", found).select(
        *(c for c in df.columns if c != text and c not in COUNTS), F.col("_found.n").cast("long").alias("n_words"),
        without(body, BLANKS).cast("long").alias("word_chars"),
        (F.length(body) - without(body, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(body) - without(body, MARKS)).cast("long").alias("n_marks"),
        repeated_lines(body).cast("long").alias("n_dup_lines"),
        F.col("_found.repeated").cast("long").alias("n_repeat_words")))


def with_measures(counted: DataFrame) -> DataFrame:
    """Ratios of the counts; null for texts without words, which no sketch counts."""
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    return counted.withColumns({
        "marks_per_word": F.col("n_marks") / n, "chars_per_word": F.col("word_chars") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_lines_per_word": F.col("n_dup_lines") / n})


def limits(measured: DataFrame, reach: float, wider_rows: int) -> DataFrame:
    """The highest allowed value of each measure per language and source.

    It lies ``reach`` times the spread of the middle half above the upper
    quartile; the spread counts as a tenth of the median at least, or 0.05.
    A group's limit is blended with that of its language, whose sketch merges
    those of its sources, as if the language spoke for ``wider_rows`` rows.
    """
    groups = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES)), "quality-sketches")
    wider = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"all_{m}") for m in MEASURES))

    def upper(sketch: Column) -> Column:
        ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, let(
            F.kll_sketch_get_quantile_double(sketch, ranks), lambda q: F.get(q, F.lit(2)) + reach * F.greatest(
                F.get(q, F.lit(2)) - F.get(q, F.lit(0)), 0.1 * F.get(q, F.lit(1)), F.lit(0.05))))

    def limit(m: str) -> Column:
        own, every = upper(F.col(m)), upper(F.col(f"all_{m}"))
        return ((F.col("n") * F.coalesce(own, every) + wider_rows * every) / (F.col("n") + wider_rows)).alias(f"most_{m}")

    return groups.join(wider, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(limit(m) for m in MEASURES))


def apply_rules(df: DataFrame, text: str = "text", least_words: int = 10, most_repeated: float = 0.2,
                reach: float = 4.0, wider_rows: int = 50) -> DataFrame:
    """``df`` without its text, with counts, measures, limits, ``base_failed`` and ``kept``.

    ``df`` has the columns ``lang`` and ``source``; null is a value of its own.
    Texts of fewer than ``least_words`` words, or with more than the share
    ``most_repeated`` of words in repeated runs, fail whatever their source;
    that includes null and empty texts. Others are kept if every measure is
    within its limit.
    """
    measured = stored(with_measures(counts(df, text)), "quality-counts")
    most = stored(limits(measured, reach, wider_rows), "quality-limits")
    joined = measured.join(most, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 100 * most_repeated * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"most_{m}")
    return joined.drop("_lang", "_source").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
