"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every function takes the session and the folder with ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.llm import (
    bpe,
    hard_negatives,
    jaccard_join,
    languages,
    line_templates,
    mixture,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    token_store,
    vector_search,
    whitening,
)
from aerogap.llm.storage import short_batches
from aerogap.session import job_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out() -> Column:
    """True for the quarter of documents from which no model learns; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that recur from earlier ones: ``doc_id``, ``n_dropped``, ``text``."""
    return line_templates.drop_recurring_lines(documents(spark, root)).select("doc_id", "n_dropped", "text")


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of each document by rules that adapt to its language and source."""
    rows = quality_rules.apply_rules(documents(spark, root).drop("n_chars"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = documents(spark, root)
    samples = languages.learn(docs.filter(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), languages.identify("text", samples).alias("p"))
    return rows.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    rows = mixture.mix(documents(spark, root))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back: position, length and checksum of each document's ids."""
    path = f"{job_dir(spark, 'tokens')}/files"
    token_store.write_tokens(documents(spark, root), path, bpe.read_tokenizer(spark))
    rows = token_store.read_tokens(spark, path)
    return rows.select(F.col("key").alias("doc_id"), "start", "n_tokens", token_store.checksum("tokens").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    rows = documents(spark, root).select("doc_id", bpe.round_trip("text", bpe.read_tokenizer(spark)).alias("p"))
    return rows.select("doc_id", bpe.n_ids("p.ids").alias("n_tokens"), F.sha2("p.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("p.text").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth embedding."""
    return vector_search.top_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of each document, and its number of links."""
    return jaccard_join.near_copies(documents(spark, root)).select("doc_id", "class_id", "n_links")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Positions of secrets in all documents.

    The forest learns from findings whose format leaves no doubt.
    """
    found = secret_scan.findings(documents(spark, root))
    rows = secret_scan.judge(found, secret_scan.fit(secret_scan.label_by_format(found)))
    return rows.filter("secret").select("doc_id", "begin", F.col("size").cast("int").alias("size"), "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of each document, learned from the labels of three quarters of them."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality_model.fit(docs, labels.filter(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), quality_model.score("text", model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the eight leading components of their covariance, scaled to unit variance.

    Without any usable vector there are no rows.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", whitening.whole("embedding").alias("x"))
    model = whitening.fit(rows)
    if model is None:
        model, rows = whitening.NOTHING, rows.limit(0)
    explained = F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("component") - 1)
    scored = rows.select("vec_id", whitening.whiten("x", model).alias("w")).filter("w IS NOT NULL")
    return scored.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened")).withColumn(
        "component", F.col("place") + 1).select(
            "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            explained.cast("double").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding.

    Every seventh label is moved on by one, so that some near neighbours have another label.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A place for each document in one of 40 shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, root).select("doc_id", "text", F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.into_shards(rows, text, sharding.text_bytes("text") + 16, keep=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
