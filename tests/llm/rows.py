"""Small tables made up for the tests of the document operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, tokens string"
SYLLABLES = {"en": "th er on an in ing the and of wh sh ly", "fr": "eau oi ou é è ç le la que ment tion aux"}


def prose(lang: str, n: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "en",
          source: str | None = "a") -> DataFrame:
    """Documents with columns that clash with names the operators add."""
    rows = [(i, t, lang, source, len(t or ""), "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = ["", None, " ", "\n\n", "a", "it's 's !'s they'll", "  <|endoftext|> x", "x \t\n y  ", "日本語 テキスト é́", "😀 12½ ²",
       "a" * 5000, "don't've 'twas", "word " * 3000]
