"""Log-probabilities of texts under an n-gram model of the corpus itself.

The model is a weighted automaton.  Its states are runs of words counted in the
corpus; an arc reads the next word with a smoothed log-probability, and where a state
lacks that word, a failure arc leads at a price to the next shorter run.  A text is
read once from left to right, carrying the state and adding up the weights.

The model grows with the corpus and is never gathered in one place.  Texts are dealt
into blocks, every block lists the runs it holds, ranges of keys are summed over all
blocks, and each block gets back the counts of its own runs only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.shared import fold, stored

#: Longest run of words, the word read included.
ORDER = 2
#: Weight of the shorter run's distribution, in words.
PRIOR = 10.0
#: Chance of a word never seen while learning. All such words are one type.
UNKNOWN = 0.05
#: Bytes of text in one block.
BLOCK = 24 << 20
#: Words that the automaton reads of one text before it starts another piece of it beside the first.
STRETCH = 256
_END = np.uint64(0xE0D)


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of the texts one after the other, each text followed by one end, and where each begins."""
    found = tokens.words(batch.column("text"))
    begins = found.first + np.arange(len(found.first))
    out = np.full(begins[-1], _END, np.uint64)
    keep = np.ones(len(out), bool)
    keep[begins[1:] - 1] = False
    out[keep] = found.hashes
    return out, begins


def _by_order(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the runs of 1 to ``order`` words that end at each word. An end stands before every text."""
    runs = [words]
    while len(runs) < order:
        runs.append(tokens.mix(np.append(_END, runs[-1][:-1]) * np.uint64(0x9E3779B97F4A7C15) + words))
    return runs


def _counted(block: pa.Table, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length the distinct runs of a block in order, with their counts in texts to learn from."""
    found = [([], []) for _ in range(order)]
    for batch in (part for b in block.to_batches() for part in tokens.parts(b, "text")):
        words, begins = _read(batch)
        learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(begins))
        place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
        for length, ((keys, counts), runs) in enumerate(zip(found, _by_order(words, order)), 1):
            inside = place >= length - 2  # no run reaches back beyond the end before its text
            every, count = np.unique(runs[learn & inside], return_counts=True)
            unseen = np.unique(runs[~learn & inside])
            keys += [every, unseen]
            counts += [count, np.zeros(len(unseen), np.int64)]
    return [_summed(np.concatenate(k), np.concatenate(n)) for k, n in found]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts


def _packed(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second bytes and so on: sorted or small numbers compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _lists(ranges: int, order: int):
    """Function that lists a block's runs, one row per range of keys that holds any."""
    limits = lambda: np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)

    def run(block: pa.Table) -> pa.Table:
        runs = _counted(block, order)
        cuts = [np.concatenate(([0], np.searchsorted(keys, limits()), [len(keys)])) for keys, _ in runs]
        spans = np.flatnonzero(np.any([np.diff(at) > 0 for at in cuts], axis=0))
        out = {"block": pa.array([block.column("block")[0].as_py()] * len(spans), pa.int32()), "span": pa.array(spans.astype(np.int32))}
        for k, ((keys, counts), at) in enumerate(zip(runs, cuts)):
            out[f"keys{k}"] = pa.array([_packed(keys[at[i] : at[i + 1]]) for i in spans], pa.binary())
            out[f"counts{k}"] = pa.array([_packed(counts[at[i] : at[i + 1]].astype(np.int32)) for i in spans], pa.binary())
        return pa.table(out)

    return run, "block int, span int, " + ", ".join(f"keys{k} binary, counts{k} binary" for k in range(order))


def _sum_range(rows: pa.Table) -> pa.Table:
    """Replace the counts of one range of keys by their sums over all blocks."""
    out = {"block": rows.column("block"), "span": rows.column("span")}
    for k in range((rows.num_columns - 2) // 2):
        parts = [_unpacked(value.as_buffer(), np.uint64) for value in rows.column(f"keys{k}")]
        counts = np.concatenate([_unpacked(value.as_buffer(), np.int32) for value in rows.column(f"counts{k}")]).astype(np.int64)
        keys = np.concatenate(parts)
        every, total = _summed(keys, counts)
        sums = total[np.searchsorted(every, keys)]
        at = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        out[f"sums{k}"] = pa.array([_packed(sums[a:b]) for a, b in zip(at, at[1:])], pa.binary())
        if not k:  # distinct words learned, told to one block only
            out["distinct"] = pa.array([int((total > 0).sum())] + [0] * (len(parts) - 1), pa.int64())
    return pa.table(out)


class Counts(NamedTuple):
    """Runs of one length that occur in a block, and how often the whole corpus to learn from holds each."""

    keys: np.ndarray
    sums: np.ndarray

    def of(self, runs: np.ndarray) -> np.ndarray:
        return self.sums[np.searchsorted(self.keys, runs)]


class Automaton:
    """Weighted automaton with failure arcs, made of the runs of words that some texts hold.

    State 0 knows nothing of what was read.  Every other state is a learned run of fewer
    words than the order, the last ones read.  Arc ``arcs[i]`` = state * words + word leads
    to state ``target[i]`` and weighs ``weight[i]``.  A state without an arc for a word
    hands over to ``shorter[state]``, its run without the first word, at ``price[state]``;
    state 0 has an arc for every word.

    An arc for a run learned ``n`` times, from a state learned ``m`` times, stands for the
    chance ``(n + PRIOR * c) / (m + PRIOR)``, where ``c`` is the shorter run's chance.  At
    ``n`` = 0 this is ``PRIOR / (m + PRIOR)``, the price of failure, times ``c``.
    """

    def __init__(self, words: np.ndarray, begins: np.ndarray, counts: list[Counts], learned: int):
        self.begins, self.order = begins, len(counts)
        every, self.word = np.unique(words, return_inverse=True)
        self.seen = counts[0].of(every)
        free = max(UNKNOWN * learned, 1.0)
        chance = np.where(self.seen > 0, self.seen, free) / (learned + free)
        known = (self.seen > 0) & (self.order > 1)
        numbers = np.where(known, np.cumsum(known), 0)
        sizes, shorter = [np.zeros(1, np.int64), self.seen[known]], [np.zeros(1 + numbers.max(), np.int64)]
        arcs, weights, targets = [np.arange(len(every))], [np.log10(chance)], [numbers]
        self.start = int(numbers[np.searchsorted(every, _END)])
        state, chance, runs = numbers[self.word], chance[self.word], _by_order(words, self.order)
        for length in range(2, self.order + 1):
            before = np.append(0, state[:-1])
            before[begins[:-1]] = self.start if length == 2 else 0
            here = np.flatnonzero(before)
            arc, first, which = np.unique(before[here] * len(every) + self.word[here], return_index=True, return_inverse=True)
            first = here[first]
            n, m = counts[length - 1].of(runs[length - 1][first]), np.concatenate(sizes)[before[first]]
            likely, known = (n + PRIOR * chance[first]) / (m + PRIOR), n > 0
            target = state[first]
            if length < self.order:
                shorter.append(target[known])
                target = np.where(known, sum(map(len, sizes)) - 1 + np.cumsum(known), 0)
                sizes.append(n[known])
                state, chance = np.zeros_like(state), chance.copy()
                state[here], chance[here] = target[which], likely[which]
            arcs.append(arc[known])
            weights.append(np.log10(likely[known]))
            targets.append(target[known])
        self.shorter, self.price = np.concatenate(shorter), np.log10(PRIOR / (np.concatenate(sizes) + PRIOR))
        # States are numbered by length, so the arcs are in order already.
        self.arcs, self.weight, self.target = np.concatenate(arcs), np.concatenate(weights), np.concatenate(targets)

    def follow(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each of many states: the states it leads to, and what that weighs."""
        state, weight, going = state.copy(), np.zeros(len(word)), np.arange(len(word))
        while len(going):
            wanted = state[going] * len(self.seen) + word[going]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            there = self.arcs[arc] == wanted
            done, arc, going = going[there], arc[there], going[~there]
            weight[done] += self.weight[arc]
            state[done] = self.target[arc]
            weight[going] += self.price[state[going]]
            state[going] = self.shorter[state[going]]
        return state, weight

    def read(self) -> np.ndarray:
        """Weight of every text, read once from left to right.

        All texts advance together, one word at a time.  A long one is read in stretches
        side by side: a state never reaches back further than the order, so a stretch that
        starts that many words early, without weighing them, arrives in the right state.
        """
        lengths = np.diff(self.begins)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        skip = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        early = np.minimum(skip, self.order - 1)
        size = np.minimum(lengths[text] - skip, STRETCH) + early
        order = np.argsort(-size, kind="stable")
        text, size, early, at = text[order], size[order], early[order], (self.begins[text] + skip - early)[order]
        state, total = np.where(at == self.begins[text], self.start, 0), np.zeros(len(text))
        for step in range(size[0]):
            live = np.searchsorted(-size, -step)
            state, weight = self.follow(state[:live], self.word[at[:live] + step])
            total[:live] += np.where(early[:live] <= step, weight, 0.0)
        return np.bincount(text, total, len(lengths))


def _score_block(block: pa.Table, sums: pa.Table, learned: int, order: int) -> pa.Table:
    sums = sums.sort_by("span")
    totals = [np.concatenate([_unpacked(value.as_buffer(), np.int64) for value in sums.column(f"sums{k}")]) for k in range(order)]
    counts = [Counts(keys, total) for (keys, _), total in zip(_counted(block, order), totals)]
    new_words, parts = sum(sums.column("distinct").to_pylist()), []
    for batch in (part for b in block.to_batches() for part in tokens.parts(b, "text")):
        words, begins = _read(batch)
        automaton = Automaton(words, begins, counts, learned)
        add_up = lambda by_word: np.add.reduceat(by_word[automaton.word], begins[:-1])
        parts.append(
            pa.table(
                {
                    "id": batch.column("id"),
                    "n_tokens": np.diff(begins),
                    "n_known": add_up((automaton.seen > 0).astype(np.int64)),
                    "known_log": add_up(np.log10(automaton.seen + 1.0)),
                    "score": automaton.read(),
                    "new_words": np.where(np.arange(batch.num_rows) == 0, 0 if parts else new_words, 0),
                }
            )
        )
    return pa.concat_tables(parts)


def score_texts(docs: DataFrame, id_column: str, text_column: str, learn: Column, order: int = ORDER) -> DataFrame:
    """Score every text under a model learned from the rows where ``learn`` is true.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    while learning), ``train_tokens``, ``base_score`` (add-one word counts) and
    ``score`` (runs of up to ``order`` words), both log10 probabilities of the whole text.  Words never seen while
    learning are one type in both.

    A null text counts as empty: one token, the end.  Null and repeated ids are
    scored row by row.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size, learned = rows.agg(F.sum(F.octet_length("text")), F.sum(F.when(F.col("learn"), _token_count("text")))).first()
    size, learned = size or 0, learned or 0
    blocks = size // BLOCK + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    run, schema = _lists(2 * blocks, order)
    lists = dealt.groupBy("block").applyInArrow(run, schema)
    names = ", ".join(f"sums{k} binary" for k in range(order))
    sums = lists.groupBy("span").applyInArrow(_sum_range, f"block int, span int, {names}, distinct long")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, known_log double, score double, new_words long"
    score = lambda block, sums: _score_block(block, sums, learned, order)
    scored = stored(dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, schema), "text-scores")
    distinct = scored.agg(F.sum("new_words")).first()[0] or 0
    return scored.select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(learned).cast("long").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * F.log10(F.lit(float(learned + distinct + 1)))).alias("base_score"),
        "score",
    )


def _token_count(text: str) -> Column:
    """Words of a text and one end: places where white space turns into a word."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")) + 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from six sevenths of them; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, "doc_id", "text", fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
