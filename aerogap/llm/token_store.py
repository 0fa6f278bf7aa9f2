"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in the order of their key, each with the list of its ids. Ids are
dictionary-encoded, positions delta-encoded. Row groups and pages are small
enough, and carry the index of their values, so that a reader gets the ids of
a few documents, or the lengths of all, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aerogap.llm.pretokens import PieceEncoder
from aerogap.llm.storage import stored
from aerogap.llm.text import slices
from aerogap.llm.worker import kept

LAYOUT = {
    "compression": "zstd", "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true", "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

def library_encoder(definition: str) -> PieceEncoder:
    """The tokenizers library, called once for each different piece of text."""
    def build() -> PieceEncoder:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths

        return PieceEncoder(encode, special)

    return kept("tokenizers", hash(definition), build)


def _encode(tokenizer: Broadcast, end_id: int | None) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, place = library_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], 4 << 20):
                ids, at = encoder.encode(texts)
                if end_id is not None:
                    ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
                n = len(texts)
                yield pa.record_batch({
                    "key": batch["key"].slice(done, n), "shard": pa.array(np.full(n, shard, np.int32)),
                    "place": pa.array(place + at[:-1]), "n_tokens": pa.array(np.diff(at)),
                    "tokens": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids, pa.int32()))})
                place, done = place + int(at[-1]), done + n

    return encode


def write_tokens(df: DataFrame, path: str, tokenizer: Broadcast, end_id: int | None = 0,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` and write the ids to ``path``, in the order of ``key``, null first.

    ``end_id`` follows each document. Null texts count as empty. Rows with the
    same key follow each other in the order of their texts.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (T.StructType().add("key", df.schema[key].dataType).add("shard", T.IntegerType())
              .add("place", T.LongType()).add("n_tokens", T.LongType()).add("tokens", T.ArrayType(T.IntegerType())))
    writer = (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
              .mapInArrow(_encode(tokenizer, end_id), schema).write)
    writer.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before), ``n_tokens`` and ``tokens`` of each document.

    Filters on ``key`` and unread columns are left to the files.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = stored(sizes.select(F.col("shard").alias("s"), (
        F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")), "token-shards")
    return rows.join(shards, F.col("shard") == F.col("s")).select(
        "key", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens")


def _checksums(lists: pa.Array) -> pa.Array:
    at = lists.offsets.to_numpy()
    raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)],
                    pa.int64())


def checksum(tokens: Column | str) -> Column:
    """The CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(_checksums, "bigint")(tokens)
