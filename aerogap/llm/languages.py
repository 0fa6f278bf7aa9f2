"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton is built of a bounded sample of labelled
text. A document is then parsed against each language: from left to right into
the longest phrases that occur in the sample. The fewer phrases, the fewer
bits the language needs to describe the text; the language with the fewest
wins.

Texts are lower-cased UTF-8, with all signs but letters as one blank. They are
parsed in blocks that each start a new phrase, all blocks of a batch side by
side with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aerogap.llm.text import slices, utf8
from aerogap.llm.worker import kept

# The sample of each language: its bytes and the documents they may come from.
SAMPLE_BYTES, SAMPLE_DOCUMENTS = 1 << 15, 200
UNKNOWN = "und"
BLOCK = 512
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, with 0 for each run of other signs, and each text's begin."""
    data, at = utf8(pc.utf8_lower(texts))
    letter = _IS_LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.where(letter, data, 0)[kept].astype(np.uint8), np.concatenate([[0], np.cumsum(kept)])[at]


class SuffixAutomaton:
    """The minimal automaton of all substrings of a sample, as a table for cross-parsing.

    An entry holds twice the next state's place, plus 1 if the phrase ended
    before this sign; the next phrase then begins with the sign.
    """

    def __init__(self, sample: np.ndarray):
        following, link, length, last = [{}], [-1], [0], 0
        signs = np.unique(sample)
        self.code = np.full(256, len(signs), np.int32)
        self.code[signs] = np.arange(len(signs))
        for c in self.code[sample].tolist():
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in following[p]:
                following[p][c] = new
                p = link[p]
            if p >= 0:
                q = following[p][c]
                if length[q] != length[p] + 1:
                    split = len(following)
                    following.append(dict(following[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = split
                    while p >= 0 and following[p].get(c) == q:
                        following[p][c] = split
                        p = link[p]
                    q = split
                link[new] = q
            last = new
        width = len(signs) + 1
        following.append({})  # after a sign that the sample lacks: the next one begins a phrase
        root = np.full(width, (len(following) - 1) * width * 2, np.int32)
        for c, state in following[0].items():
            root[c] = state * width * 2
        table = np.tile(root + 1, (len(following), 1))
        table[0] = root
        for state, edges in enumerate(following):
            table[state, list(edges)] = [x * width * 2 for x in edges.values()]
        self.table = table.ravel().astype(np.int32)
        self.bits = np.log2(max(2, len(sample)))

    def phrases(self, columns: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Phrases of each block; ``columns`` has a row per place, ``active`` how many blocks reach it."""
        state = np.zeros(columns.shape[1], np.int32)
        count = np.ones(columns.shape[1], np.int32)
        for signs, n in zip(columns, active.tolist(), strict=True):
            now = self.table[state[:n] + self.code[signs[:n]]]
            count[:n] += now & 1
            state[:n] = now >> 1
        return count


class Languages:
    """Cross-parses texts against one sample per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        self.automata = [SuffixAutomaton(np.frombuffer(samples[x], np.uint8)) for x in self.names]

    def predict(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        if not self.names:
            names, scores = [UNKNOWN] * len(texts), [np.zeros(len(texts))]
        for some in slices(texts) if self.names else ():
            known = pc.fill_null(pc.match_substring_regex(some, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            bits = self._bits(some)
            best = bits.argmin(1)
            with np.errstate(under="ignore"):
                likely = 1 / np.exp2(np.maximum(-1000, bits.min(1, keepdims=True) - bits)).sum(1)
            names += [self.names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            scores.append(np.where(known, likely, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(
            np.concatenate(scores) if scores else [], pa.float64())], fields=[
                pa.field("lang", pa.string()), pa.field("score", pa.float64())])

    def _bits(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, at = letters(texts)
        blocks = -(-np.diff(at) // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        begin = at[owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        size = np.minimum(BLOCK, at[owner + 1] - begin)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        padded = np.concatenate([data, np.zeros(BLOCK, np.uint8)])
        columns = padded[begin[None, :] + np.arange(BLOCK)[:, None]]
        active = np.searchsorted(-size, -np.arange(BLOCK), side="left")
        return np.stack([np.bincount(owner, a.phrases(columns, active) * a.bits, len(texts))
                         for a in self.automata], axis=1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Broadcast:
    """A sample of text per language, shared with all tasks.

    Rows without language or text are left out. Of each language up to
    SAMPLE_DOCUMENTS different texts are taken by the order of their hashes,
    and of each an equal piece from a place that its hash chooses, SAMPLE_BYTES
    bytes in all. So no text stands for its language, however long it is.
    Without labelled text no language is known, and every text gets ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    if not counts:
        return labelled.sparkSession.sparkContext.broadcast({})
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * SAMPLE_DOCUMENTS / max(n, 1)))))
    # Half as much again as an equal share, since some texts are shorter than that.
    size = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (
        k, 3 * SAMPLE_BYTES // (2 * min(SAMPLE_DOCUMENTS, max(n, 1))))))[F.col("lang")]
    begin = F.pmod(F.xxhash64("text", "lang"), F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int") + 1
    picked = (rows.filter(place < share[F.col("lang")]).select("lang", F.xxhash64("text").alias("h"), F.substr(
        "text", begin, size).alias("text")).distinct().withColumn("nth", F.row_number().over(
            Window.partitionBy("lang").orderBy("h", "text")))
              .filter(F.col("nth") <= SAMPLE_DOCUMENTS).orderBy("lang", "nth").toArrow())
    samples = {}
    for name in sorted(counts):
        texts = picked.filter(pc.equal(picked["lang"], name))["text"].combine_chunks()
        samples[name] = letters(texts)[0][:SAMPLE_BYTES].tobytes()
    return labelled.sparkSession.sparkContext.broadcast({k: v for k, v in samples.items() if len(v)})


def identify(text: Column | str, samples: Broadcast) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    ``score`` is the probability of the language if each language's number of
    bits is taken as a code length. Null texts and those without a letter give
    ``und`` and 0; ties go to the first language by name.
    """
    @F.arrow_udf(RESULT)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = kept("languages", hash(tuple(samples.value.items())), lambda: Languages(samples.value))
        for texts in batches:
            yield found.predict(texts)

    return predicted(text)
