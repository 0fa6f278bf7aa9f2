"""Token ids against the tokenizers library, and round trips through text and files."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerogap.llm import bpe, token_store
from aerogap.llm.text import run_hashes
from tests.llm.rows import ODD, prose, table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_bpe_matches_library_and_decodes(spark, library):
    texts = [*ODD, *(prose(x, 300, k) for x in ("en", "fr") for k in range(5))]
    tokenizer = bpe.read_tokenizer(spark)
    df = table(spark, list(enumerate(texts)))
    rows = df.select("doc_id", bpe.encode("text", tokenizer).alias("ids"))
    both = df.select("doc_id", bpe.round_trip("text", tokenizer).alias("p")).select("doc_id", "p.*")
    assert set(both.collect()) == set(rows.select("*", bpe.decode("ids", tokenizer).alias("text")).collect())
    tested = df.select("doc_id", bpe.checked("text", tokenizer).alias("p")).select("doc_id", "p.*").collect()
    assert {(r.doc_id, r.ids, True) for r in both.collect()} == set(map(tuple, tested))
    got = {r[0]: r for r in rows.select("doc_id", "ids", bpe.n_ids("ids"), bpe.decode("ids", tokenizer)).collect()}
    for i, text in enumerate(texts):
        ids = _expected(library, text)
        assert np.frombuffer(got[i][1], "<u4").tolist() == ids
        assert got[i][2] == len(ids)
        assert got[i][3] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_pieces_whose_hashes_collide_get_their_own_ids(spark, library):
    bits = [bin(i).count("1") % 2 for i in range(2048)]  # such words collide under any polynomial hash modulo 2^64
    words = ["".join("ab"[b ^ x] for b in bits) for x in (0, 1)]
    codes = run_hashes(np.frombuffer("".join(words).encode(), np.uint8).astype(np.uint64), np.array([0, 2048]))
    assert codes[0] == codes[1]
    tokenizer = bpe.read_tokenizer(spark)
    for encoder in (bpe._shared(tokenizer)[1], token_store.library_encoder(tokenizer.value)):
        for texts in ([*words, "c", words[1]], [words[1]], [words[0]]):
            ids, at = encoder.encode(pa.array(texts))
            assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [_expected(library, t) for t in texts]


def test_token_files_keep_order_and_positions(spark, library, tmp_path):
    texts = list(enumerate([*ODD, *(prose("en", 50, k) for k in range(30))]))
    texts += [(3, "repeated key"), (None, "no key")]
    token_store.write_tokens(table(spark, texts).repartition(5), str(tmp_path / "t"), bpe.read_tokenizer(spark))
    rows = token_store.read_tokens(spark, str(tmp_path / "t"))
    got = rows.select("key", "start", "n_tokens", "tokens", token_store.checksum("tokens")).orderBy("start").collect()
    at = 0
    for (key, text), row in zip(sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), got, strict=True):
        ids = [*_expected(library, text), 0]
        assert list(row)[:4] == [key, at, len(ids), ids]
        assert row[4] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert [r[0] for r in rows.filter("key = 7").select("n_tokens").collect()] == [got[9][2]]


def test_empty_tables(spark, tmp_path):
    tokenizer, empty = bpe.read_tokenizer(spark), table(spark, [])
    assert empty.select(bpe.decode(bpe.encode("text", tokenizer), tokenizer)).collect() == []
    token_store.write_tokens(empty, str(tmp_path / "t"), tokenizer)
    assert token_store.read_tokens(spark, str(tmp_path / "t")).collect() == []


def test_packed_ids_are_little_endian(spark, library):
    row = table(spark, [(1, "the end")]).select(F.sha2(bpe.encode("text", bpe.read_tokenizer(spark)), 256)).head()
    assert row[0] == hashlib.sha256(np.array(_expected(library, "the end"), "<u4").tobytes()).hexdigest()
