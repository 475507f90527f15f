"""Find test passages in a training corpus, even with single words replaced.

A spaced seed looks at fixed positions of a run of words and ignores the others,
so a run still matches when a replaced word falls on an ignored position.  The
seeds of the test passages are joined with those of the corpus; around every hit
the passage and the text are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.shared import stored

#: ``#`` marks the word positions that a seed reads.
MASKS = ("####.####", "##.###.###", "#.##.##.###")
#: Words of the shortest passage that a mask fits; shorter ones are looked up whole.
SPACED = min(map(len, MASKS))
#: Bits of the filter of passage seeds: 16 for every seed, within 1 MB and 128 MB.
LEAST_BITS, MOST_BITS = 23, 30
_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _whole(lengths: Iterable[int]) -> tuple[str, ...]:
    """Masks that read every word of passages of these lengths."""
    return tuple("#" * n for n in lengths)


def _seeds(words: np.ndarray, masks: tuple[str, ...]) -> Iterator[np.ndarray]:
    """For each mask that fits, the seed hash at every start position."""
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, int(mask.replace("#", "1").replace(".", "0"), 2), np.uint64)
            for place, sign in enumerate(mask):
                if sign == "#":
                    total += words[place : n + place] * _FACTORS[place]
            yield total


def _cells(seeds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter bits of every seed."""
    return seeds >> np.uint64(64 - bits), (seeds * _FACTORS[-1]) >> np.uint64(64 - bits)


def _passage_words(passages: DataFrame, shortest: int) -> DataFrame:
    """The word hashes of every passage of at least ``shortest`` words, one row per ``passage``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in tokens.parts(b, "text")):
            found = tokens.words(batch.column("text"))
            long = np.flatnonzero(np.diff(found.first) >= shortest)
            words = [found.hashes[found.first[i] : found.first[i + 1]].tobytes() for i in long]
            yield pa.RecordBatch.from_arrays([batch.column("passage").take(pa.array(long)), pa.array(words, pa.binary())], ["passage", "passage_words"])

    return passages.select("passage", "text").dropDuplicates(["passage"]).mapInArrow(run, "passage long, passage_words binary")


def _passage_seeds(known: DataFrame) -> DataFrame:
    """``seed``, ``passage`` and ``at`` (word position) for each seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passage, text in zip(batch.column("passage").to_pylist(), batch.column("passage_words")):
                words = np.frombuffer(text.as_py(), np.uint64)
                for seeds in _seeds(words, MASKS if len(words) >= SPACED else _whole([len(words)])):
                    columns = [seeds.view(np.int64), np.full(len(seeds), passage), np.arange(len(seeds))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "passage", "at"])

    return known.mapInArrow(run, "seed long, passage long, at long")


def _filter(seeds: DataFrame, bits: int) -> np.ndarray:
    """The seeds' filter of ``2**bits`` bits; at most its distinct bytes reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.unique(np.concatenate(_cells(batch.column("seed").to_numpy().view(np.uint64), bits))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both >> 3), pa.array(np.int64(1) << (both & 7))], ["place", "bit"])

    out = np.zeros(1 << (bits - 3), np.uint8)
    for batch in seeds.select("seed").mapInArrow(run, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow().to_batches():
        out[batch.column("place").to_numpy()] = batch.column("bits").to_numpy()
    return out


def leaked_passages(
    docs: DataFrame,
    passages: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    passage_column: str = "text",
    least_words: int = 13,
    shortest_passage: int = 5,
) -> DataFrame:
    """Texts of ``docs`` that hold a passage, or ``least_words`` words of one in a row.

    Returns ``text_key`` (xxhash64 of the text), the item column, ``position`` (word
    of the text at which the shared stretch begins), ``shared_words`` (its length)
    and ``equal_words``.  A stretch may hold replaced words, at most one in four.

    Passages of fewer than nine words are found only as a whole and unchanged.  Those
    of fewer than ``shortest_passage`` words are common phrases and match nothing.

    Null and empty texts or passages match nothing.  Equal texts share one key, so
    repeated rows are found alike; so are repeated passages, under each of their items.
    """
    items = passages.select(F.col(item_column).alias("item"), F.col(passage_column).alias("text")).withColumn("passage", F.xxhash64("text"))
    known = stored(_passage_words(items, shortest_passage), "passage-words")
    seeds = stored(_passage_seeds(known), "passage-seeds")
    length = F.octet_length("passage_words") / 8
    short = known.where(length < SPACED).select(length.cast("int")).distinct().collect()  # fewer than SPACED rows
    masks = MASKS + _whole(sorted(n for (n,) in short))
    bits = min(MOST_BITS, max(LEAST_BITS, seeds.count().bit_length() + 4))
    held = docs.sparkSession.sparkContext.broadcast(_filter(seeds, bits))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        known = lambda cells: (table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1
        for batch in (part for b in batches for part in tokens.parts(b, "text", 1 << 19)):
            found = tokens.words(batch.column("text"))
            rows = []
            for seed in _seeds(found.hashes, masks):
                first, second = _cells(seed, bits)
                near = np.flatnonzero(known(first))
                rows.append(np.stack((near, seed[near].view(np.int64)), axis=1)[known(second[near]) > 0])
            hit = np.concatenate(rows) if rows else np.zeros((0, 2), np.int64)
            owner = np.searchsorted(found.first, hit[:, 0], side="right") - 1
            for row in np.unique(owner):
                a, b = found.first[row], found.first[row + 1]
                mine = hit[owner == row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").slice(row, 1), pa.array([found.hashes[a:b].tobytes()], pa.binary()), pa.array([mine[:, 0] - a], pa.list_(pa.int64())), pa.array([mine[:, 1]], pa.list_(pa.int64()))],
                    ["text_key", "words", "places", "seeds"],
                )

    texts = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    touched = stored(texts.mapInArrow(hits, "text_key long, words binary, places array<long>, seeds array<long>"), "seed-hits")
    spots = touched.select("text_key", F.explode(F.arrays_zip("places", "seeds")).alias("hit")).select("text_key", F.col("hit.places").alias("place"), F.col("hit.seeds").alias("seed"))
    lines = spots.join(seeds, "seed").select("text_key", "passage", (F.col("place") - F.col("at")).alias("shift")).distinct()
    texts_once = touched.groupBy("text_key").agg(F.first("words").alias("words"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _stretch(np.frombuffer(w, np.uint64), np.frombuffer(p, np.uint64), s, least_words)
                for w, p, s in zip(batch.column("words").to_pylist(), batch.column("passage_words").to_pylist(), batch.column("shift").to_pylist())
            ]
            keep = pa.array([f is not None for f in found], pa.bool_())
            numbers = np.array([f for f in found if f is not None], np.int64).reshape(-1, 3)
            kept = batch.select(["text_key", "passage"]).filter(keep)
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, numbers.T.copy())], ["text_key", "passage", "position", "shared_words", "equal_words"])

    schema = "text_key long, passage long, position long, shared_words long, equal_words long"
    laid = lines.join(known, "passage").join(texts_once, "text_key").select("text_key", "passage", "shift", "passage_words", "words")
    overlaps = laid.mapInArrow(verify, schema).join(items.select("passage", "item"), "passage")
    best = overlaps.groupBy("text_key", "item").agg(F.max(F.struct("equal_words", (-F.col("position")).alias("back"), "shared_words")).alias("best"))
    return best.select(
        "text_key", F.col("item").alias(item_column), (-F.col("best.back")).alias("position"), "best.shared_words", "best.equal_words"
    )


def _stretch(words: np.ndarray, passage: np.ndarray, shift: int, least_words: int) -> tuple[int, int, int] | None:
    """The best shared stretch of a text and a passage laid at ``shift``: start, length, equal words."""
    a, b = max(0, shift), min(len(words), shift + len(passage))
    equal = words[a:b] == passage[a - shift : b - shift]
    # Equal words gain one point and replaced ones lose three; the best run of points is the stretch, the longest among equals.
    points = np.concatenate(([0], np.cumsum(np.where(equal, 1, -3))))
    lowest = np.minimum.accumulate(points)
    starts = np.maximum.accumulate(np.where(np.append(True, lowest[1:] < lowest[:-1]), np.arange(len(points)), 0))
    ends = np.flatnonzero(points - lowest == (points - lowest).max())
    end = int(ends[(ends - starts[ends]).argmax()])
    start = int(starts[end])
    if end - start < (len(passage) if len(passage) < SPACED else min(least_words, 0.75 * len(passage))):
        return None
    return a + start, end - start, int(equal[start:end].sum())


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, one row per document and passage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    leaks = leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(leaks, "text_key").drop("text_key")
