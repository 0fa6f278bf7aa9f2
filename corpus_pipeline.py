"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns those that it keeps with the same columns; the last
adds token ids. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.llm import bpe, jaccard_join, languages, line_templates, mixture
from aerogap.llm.storage import short_batches, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of each document by its text; drop null texts and texts without a letter.

    The given languages only serve to learn from. Each half of the texts is
    parsed against samples of the other half, since a text that is in a sample
    itself would always get the language it came with. A language that the other
    half lacks is taken from the text's own half. If no language is more likely
    than all others together, the given one stays.
    """
    short_batches(spark)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    learned = [languages.learn(docs.filter(half == k)).value for k in (0, 1)]
    if not any(learned):
        return docs

    def named(k: int) -> DataFrame:
        samples = spark.sparkContext.broadcast(learned[k] | learned[1 - k])
        found = docs.filter(half == k).withColumn("_found", languages.identify("text", samples))
        return found.filter(F.col("_found.lang") != languages.UNKNOWN).withColumn("lang", F.when(
            F.col("_found.score") > 0.5, F.col("_found.lang")).otherwise(F.coalesce("lang", "_found.lang")))

    return named(0).unionByName(named(1)).select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    rest = line_templates.drop_recurring_lines(docs)
    rest = rest.filter((F.col("n_dropped") == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
    return rest.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(
        F.length("text"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of repeated rows."""
    short_batches(spark)
    kept = jaccard_join.near_copies(docs).filter("keep").select(docs.columns)
    repeated = docs.groupBy("doc_id", F.xxhash64("text")).count().filter("count > 1").head(1)
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents none to three times, so that each source reaches its share of words."""
    mixed = mixture.mix(docs).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids and their number; ``exact`` tells whether they decode to the text itself."""
    short_batches(spark)
    coded = docs.withColumn("p", bpe.checked("text", bpe.read_tokenizer(spark)))
    return coded.select("doc_id", "lang", "source", F.col("p.ids").alias("ids"), bpe.n_ids("p.ids").alias("n_tokens"),
                        "p.exact")


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_recurring_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
