"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words. Among all rates at which
its documents could be taken, those that reach the target and stay closest to
taking each document once have the form exp(lambda * size). Lambda solves a
convex problem with one unknown per source; its Newton steps need only sums
over documents, which are computed for all sources at once from counts of
documents per size. Rates are then rounded to whole copies such that each
source's total comes as near to its target as its documents allow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerogap.llm.storage import stored
from aerogap.llm.text import WORD

MOST_COPIES = 3
STEPS = 60
PARTS = 1024


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per source with its ``source_size``) with each source's ``target``.

    Sources by code point, null last, get the weights in turn. A target is at
    most ``most`` times the source's size; what is above goes to the others by
    weight. With weight w and ceiling c that gives min(c, w * level). If the
    sources with the lowest c / w are taken as full one after the other, the
    level rises as long as they are, and then falls; its peak is the answer.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)).cast("double")
    full = Window.orderBy(F.col("ceiling") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(1))
    known = sizes.withColumn("weight", weight).withColumn("ceiling", most * F.col("source_size"))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("ceiling").over(full), F.lit(0.0))
    known = known.withColumn("level", left / (F.sum("weight").over(every)
                                             - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    level = F.max("level").over(every)
    return known.withColumn("target", F.least("ceiling", F.coalesce(F.col("weight") * level, "ceiling"))
                            .cast("double")).drop("weight", "ceiling", "level")


def rate(size: Column, most: float = MOST_COPIES) -> Column:
    """How often a document is taken on average; needs its source's ``tilt``."""
    return F.exp(F.least(F.lit(math.log(most)), F.col("tilt") * size))


def tilts(counted: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the ``tilt`` that makes each source's rates reach its target.

    Newton steps on the logarithm of the total, kept between bounds that close
    in on the solution; a step outside them is replaced by their middle.
    """
    ratio = F.try_divide("target", "source_size")
    bound = F.when(ratio >= 1, math.log(MOST_COPIES)).otherwise(F.log(ratio)) / F.col("least_size")
    now = stored(wanted.withColumns({
        "low": F.coalesce(F.least(bound, F.lit(0.0)), F.lit(0.0)), "high": F.coalesce(F.greatest(bound, F.lit(0.0)), F.lit(0.0)),
        "tilt": F.coalesce(F.when(ratio >= MOST_COPIES, bound).otherwise(F.try_divide(
            F.log(ratio) * F.col("source_size"), "squares")), F.lit(0.0))}), "mix-tilts")
    columns, size = now.columns, F.col("size").cast("double")
    for _ in range(STEPS):
        free = size * F.col("tilt") < math.log(MOST_COPIES)
        sums = (counted.join(now, F.col("source").eqNullSafe(F.col("of"))).groupBy(*columns).agg(
            F.sum(F.col("n") * size * rate(size)).alias("total"),
            F.sum(F.when(free, F.col("n") * size * size * rate(size))).alias("slope")))
        far = F.log(F.try_divide("total", "target"))
        step = F.col("tilt") - F.try_divide(far * F.col("total"), "slope")
        low = F.when(far < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(far > 0, F.col("tilt")).otherwise(F.col("high"))
        done = F.coalesce(F.abs(far) < 1e-9, F.lit(True))
        after = stored(sums.select("*", done.alias("done"), low.alias("l"), high.alias("h"), step.alias("step")).select(
            *(c for c in columns if c not in ("low", "high", "tilt")), F.col("l").alias("low"), F.col("h").alias("high"),
            F.when(F.col("done"), F.col("tilt")).when(F.col("step").between(F.col("l"), F.col("h")), F.col("step"))
            .otherwise((F.col("l") + F.col("h")) / 2).alias("tilt"), "done"), "mix-tilts")
        now = after.select(*columns)
        if not after.filter("NOT done").head(1):
            break
    return now.withColumn("tilt", F.round("tilt", 12))


def mix(df: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Sizes are in words; a null text has none. The mix holds ``share`` times all
    words. A document is taken at most three times. Which documents are taken
    once more than others follows from hashes of ``key`` and text, so reruns
    agree, and rows that repeat both get the same number of copies. Documents
    without words are taken once.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    chance = F.pmod(F.xxhash64(key, text), F.lit(1 << 40)) / (1 << 40)
    sized = stored(df.select(F.col(source).alias("source"), size.alias("size"), chance.alias("chance")), "mix-sizes")
    counted = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-counts")
    total = F.sum(F.col("n") * F.col("size"))
    sources = counted.groupBy("source").agg(
        total.alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
        F.sum(F.col("n") * F.col("size").cast("double") * F.col("size")).alias("squares"))
    tilted = stored(tilts(counted, targets(sources, weights, share).withColumnRenamed("source", "of")), "mix-tilts")

    # Documents come by the ratio of their chance to the part of their rate
    # above a whole number, until the source's remaining words are filled.
    def place(chance: Column, size: Column) -> Column:
        part = rate(size) - F.floor(rate(size))
        return F.when(part > 0, chance / (chance + part))

    of = F.col("source").eqNullSafe(F.col("of"))
    rated = sized.join(tilted, of).withColumn("place", place(F.col("chance"), F.col("size"))) \
        .withColumn("part", F.floor(F.col("place") * PARTS))
    parts = rated.groupBy("of", "part").agg(
        F.sum(F.when(F.col("place").isNotNull(), F.col("size"))).alias("words"), F.first("target").alias("target"),
        F.sum(F.floor(rate(F.col("size"))) * F.col("size")).alias("whole"))
    parts = parts.withColumn("rest", F.col("target") - F.sum("whole").over(Window.partitionBy("of"))).withColumn(
        "before", F.sum("words").over(Window.partitionBy("of").orderBy("part")) - F.col("words"))
    last = (parts.filter("part IS NOT NULL AND before < rest").groupBy(F.col("of").alias("o"))
            .agg(F.max_by(F.struct("part", "before", "rest"), "part").alias("last")))
    filled = (rated.join(last, F.col("of").eqNullSafe(F.col("o")) & (F.col("part") == F.col("last.part")))
              .withColumn("until", F.col("last.before") + F.sum("size").over(Window.partitionBy("o").orderBy("place"))))
    miss = F.abs(F.col("until") - F.col("last.rest"))
    ends = filled.groupBy("o").agg(F.when(
        F.min(miss) < F.first("last.rest") - F.first("last.before"), F.min_by("place", F.struct(miss, "place")))
        .otherwise(F.first("last.part") / PARTS - 1e-12).alias("_end"))
    final = stored(tilted.join(ends, F.col("of").eqNullSafe(F.col("o")), "left")
                   .select(F.col("of").alias("_of"), F.col("source_size").alias("_source_size"),
                           F.col("target").alias("_target"), "tilt", "_end"), "mix-rates")
    extra = F.coalesce(place(chance, F.col("_size")) <= F.col("_end"), F.lit(False)).cast("int")
    added = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"),
             "copies": (F.floor(rate(F.col("_size")) + 1e-9) + extra).cast("int")}
    plain = [c for c in df.columns if c not in added]
    return (df.withColumn("_size", size).join(final, F.col(source).eqNullSafe(F.col("_of")))
            .select(*plain, *(v.alias(k) for k, v in added.items())))
