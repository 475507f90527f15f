"""Choosing the documents of a corpus that look most like a target set.

Word runs are hashed into buckets, and every bucket has a gain: the logarithm of how
much more frequent it is in the target than in the corpus.  A document's weight is the
mean gain of its runs, and a fixed Gumbel draw per document turns weights into a sample
without replacement whose probabilities follow them.

Weights are summed in bit slices.  A document's bucket counts are written as planes of
one bit per bucket, and so are the gains; a sum of products is then a sum of powers of
two, each times the number of common bits of two planes.  Everything stays an integer,
so weights do not depend on the order of words, rows or partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.ordering import in_order
from tickflow.llm.shared import fresh, stored

BUCKETS = 10_000
_WIDE = -(-BUCKETS // 64) * 64  #: bits of a plane, whole 64-bit numbers
#: Texts whose planes are held at a time.
_TEXTS = 256

_U32 = np.uint32
_ONES = _U32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ _U32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()
#: Words of up to so many bytes are hashed side by side, longer ones one by one.
_SHORT = 48


def _shift_tables() -> np.ndarray:
    """What each byte of a CRC register becomes after 0 to ``_SHORT`` zero bytes."""
    tables = np.empty((_SHORT + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_SHORT):
        tables[n + 1] = _CRC[tables[n] & 255] ^ (tables[n] >> 8)
    return tables


_SHIFT = _shift_tables()


def _word_crcs(found: tokens.Words, data: np.ndarray) -> np.ndarray:
    lengths = found.ends - found.starts
    state = np.full(len(lengths), _ONES, np.uint32)
    active = np.flatnonzero(lengths <= _SHORT)
    for i in range(_SHORT):
        active = active[lengths[active] > i]
        if not len(active):
            break
        now = state[active]
        state[active] = _CRC[(now ^ data[found.starts[active] + i]) & 255] ^ (now >> 8)
    out = ~state
    for i in np.flatnonzero(lengths > _SHORT):
        out[i] = zlib.crc32(data[found.starts[i] : found.ends[i]])
    return out


def run_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one and two words of every text, each run's text, and the words per text.

    A run's bucket is the CRC-32 of its words, lower-cased (A-Z) and joined by a space.
    """
    found = tokens.words(column, tokens.SIGNS)
    data = tokens.LOWER[found.data]
    text = np.repeat(np.arange(len(column)), np.diff(found.first))
    single = _word_crcs(found, data)
    left = np.flatnonzero(text[1:] == text[:-1])
    right = left + 1
    # After the first word and a space the register goes on through the second word. The
    # CRC is linear, so that is the second word's own CRC and the shifted difference.
    opened = _CRC[(~single[left] ^ _U32(0x20)) & 255] ^ (~single[left] >> 8)
    lengths = (found.ends - found.starts)[right]
    short, change = np.minimum(lengths, _SHORT), opened ^ _ONES
    pairs = single[right]
    for byte in range(4):
        pairs = pairs ^ _SHIFT[short, byte, (change >> _U32(8 * byte)) & 255]
    for i in np.flatnonzero(lengths > _SHORT):
        pairs[i] = zlib.crc32(data[found.starts[right[i]] : found.ends[right[i]]], int(~opened[i]))
    crcs = np.concatenate((single, pairs))
    return (crcs % _U32(BUCKETS)).astype(np.int64), np.concatenate((text, text[left])), np.diff(found.first)


def bucket_counts(df: DataFrame, text_column: str) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Each task sends one sum per bucket, so the driver gets ``BUCKETS`` rows at any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in tokens.parts(batch, text_column):
                total += np.bincount(run_buckets(part.column(text_column))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    sums = df.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target and corpus frequency, each count raised by one."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = ((t + 1) * (s.sum() + BUCKETS)) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def planes(keys: np.ndarray, values: np.ndarray, rows: int) -> list[np.ndarray]:
    """Bit planes of non-negative ``values`` at distinct bit places ``keys``, lowest bit first."""
    out = []
    while values.any():
        plane = np.zeros(rows * _WIDE, bool)
        plane[keys[(values & 1) == 1]] = True
        out.append(np.packbits(plane, bitorder="little").view(np.uint64).reshape(rows, -1))
        values = values >> 1
    return out


def gain_sums(buckets: np.ndarray, text: np.ndarray, texts: int, gains: tuple[list[np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """Sum of the gains of every text's runs, from common bits of count and gain planes."""
    keys, counts = np.unique(text * _WIDE + buckets, return_counts=True)
    total = np.zeros(texts, np.int64)
    for i, count_plane in enumerate(planes(keys, counts, texts)):
        for sign, gain_planes in zip((1, -1), gains):
            for j, gain_plane in enumerate(gain_planes):
                total += sign * (np.bitwise_count(count_plane & gain_plane).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def with_weights(docs: DataFrame, gains: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (word runs) and ``weight`` (their floored mean gain).

    Null, empty and wordless texts have no runs and weigh 0.  Existing columns of these
    names are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight")
    every = np.arange(BUCKETS)
    signed = planes(every, np.maximum(gains, 0), 1), planes(every, np.maximum(-gains, 0), 1)

    def weigh(column: pa.Array) -> np.ndarray:
        buckets, text, words = run_buckets(column)
        runs = words + np.maximum(words - 1, 0)
        order = np.argsort(text, kind="stable")
        buckets, text = buckets[order], text[order]
        sums = np.zeros(len(column), np.int64)
        for at in range(0, len(column), _TEXTS):
            to = min(at + _TEXTS, len(column))
            a, b = np.searchsorted(text, (at, to))
            sums[at:to] = gain_sums(buckets[a:b], text[a:b] - at, to - at, signed)
        return np.stack((words, runs, np.where(runs > 0, sums // np.maximum(runs, 1), 0)))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def measured(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [weigh(part.column("text")) for part in tokens.parts(batch, "text")]
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["n_words", "n_features", "weight"])

    held = fresh("measured", docs.columns)
    return docs.withColumn(held, measured(F.col(text_column))).select(*docs.columns, f"{held}.*")


def resample(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns the id column, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus
    the document's own draw) and ``rank``: 1, 2, ... in falling score order for those
    drawn, null for the others.  Equal scores go by id.  The draw depends on seed and id
    only: repeated ids share it, and a null id draws like an empty text.  An empty target
    makes rare runs gain most.  Empty tables give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    draw = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = with_weights(docs.select(id_column, text_column), gains, text_column).drop(text_column)
    scored = stored(scored.withColumn("score", F.col("weight") + draw), "scores")

    fit = F.col("n_words") >= least_words
    # Scores are whole thousandths within a narrow range, so the table of scores stays small.
    by_score = scored.where(fit).groupBy("score").count()
    wanted = percent * (by_score.agg(F.sum("count")).first()[0] or 0) // 100
    reached = by_score.select("score", F.sum("count").over(W.orderBy(F.desc("score"))).alias("reached"))
    least = reached.where(F.col("reached") >= max(wanted, 1)).agg(F.max("score")).first()[0]
    drawn = F.coalesce(fit & (F.col("score") >= F.lit(least)), F.lit(False))
    ranked = in_order(scored.where(drawn), [F.desc("score"), id_column], "rank")
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1)
    return ranked.withColumn("rank", rank).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
