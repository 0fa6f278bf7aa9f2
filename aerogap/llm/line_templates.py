"""Removing lines that recur across documents, such as notices, menus and passages.

Lines are parsed as a tree of fixed depth, as for logs: by the number of their
tokens, then by their leading tokens. Tokens with a digit count as variable
fields. Of a longer line, a part of what follows the leading tokens may be
variable too, so that a line with a name or title in it still meets its
template: any quarter, or either half if the rest is long or many documents
have it. Ordinary sentences often begin or end alike, and one other document
with half of a short line says little. Templates that occur in several
documents are dropped from all but the first.

Everything is built-in expressions, aggregates and joins. Templates are only
ever summed up to their least and greatest document, so a line that a third of
all documents share needs no more room than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.llm.expressions import let, words
from aerogap.llm.storage import stored

LEADING = 3
LONG = 10
# Half of a line is enough if it has this many tokens with the leading ones, or is in this many documents.
TELLING, MANY = 20, 10
# A run of non-blank characters with a digit in it, found without going back.
FIELD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def templates(tokens: Column) -> Column:
    """The templates that a line belongs to: their hashes, and whether only ``MANY`` documents make them recur.

    A short line has one template. A longer one has one without each half of
    what follows the leading tokens and, while these have few tokens, one
    without each quarter.
    """
    n = F.size(tokens)
    rest = n - LEADING
    none = F.array().cast("array<struct<template:bigint,weak:boolean>>")

    def template(weak: Column, *parts: Column) -> Column:
        return F.struct(F.xxhash64(n, *parts).alias("template"), weak.alias("weak"))

    def without(k: int, parts: int) -> Column:
        begin, end = (F.floor(rest * i / parts).cast("int") + LEADING for i in (k, k + 1))
        return template((n - end + begin < TELLING) if parts == 2 else F.lit(False), F.lit(f"{k}/{parts}"),
                        F.slice(tokens, F.lit(1), begin), F.slice(tokens, end + 1, n))

    halves, quarters = (F.array(*(without(k, parts) for k in range(parts))) for parts in (2, 4))
    return F.when(n < LEADING, none).when(n < LONG, F.array(template(F.lit(False), tokens))).when(
        LEADING + F.floor(rest / 2) < TELLING, F.concat(halves, quarters)).otherwise(halves)


def recurring_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``body`` (a hash of the text) and ``lines``, the numbers of the lines to drop."""
    body = F.xxhash64(text)
    lines = df.select(F.struct(F.col(key).alias("key"), body.alias("body")).alias("doc"),
                      F.posexplode(F.split(text, "\n")).alias("line", "words"))
    tokens = words(F.when(F.rlike("words", F.lit("[0-9]")), F.regexp_replace("words", FIELD, "<*>")).otherwise(F.col("words")))
    found = stored(lines.select("doc", "line", F.inline(let(tokens, templates))), "line-templates")
    # Documents are counted by the bits that their hashes set, at most one each, however often they have the line.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("doc"), F.lit(64)).cast("int"))
    seen = found.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                         F.bool_and("weak").alias("weak"), F.bit_or(bit).alias("documents"))
    again = seen.filter(~F.col("first").eqNullSafe(F.col("last")) & (
        ~F.col("weak") | (F.bit_count("documents") >= MANY))).select("template", "first")
    drop = found.join(again, "template").filter(~F.col("doc").eqNullSafe(F.col("first")))
    return stored(drop.groupBy("doc").agg(F.collect_set("line").alias("lines")).select("doc.*", "lines"),
                  "line-drops")


def drop_recurring_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without lines whose template occurs in an earlier document, and ``n_dropped``.

    Documents are ordered by ``key``, null first, then by a hash of their text;
    rows that repeat both count as one document and keep the same lines. A line
    that one document repeats is kept if no earlier document has it. Lines of
    fewer than three tokens have no template and stay. A text without recurring
    lines stays as it is, also if null or empty; a text of which nothing is
    left becomes empty.
    """
    drops = recurring_lines(df, key, text).select(
        F.col("key").alias("_key"), F.col("body").alias("_body"), F.col("lines").alias("_lines"))
    rest = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines")), lambda i: F.get(lines, i)), "\n"))
    joined = df.join(drops, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_body")), "left")
    return joined.select(
        *(F.when(F.col("_lines").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text else F.col(c)
          for c in df.columns),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_dropped"))
