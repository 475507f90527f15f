"""Operators on pairs of texts, against brute force over small made-up tables."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.conftest import ODD, prose
from tickflow.llm.components import connected_components
from tickflow.llm.decontamination import MASKS, leaked_passages
from tickflow.llm.near_duplicates import near_duplicates


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def edited(text: str, step: int) -> str:
    return " ".join("other" if i % step == step - 1 else w for i, w in enumerate(text.split()))


def jaccard(x: set, y: set) -> float:
    return len(x & y) / len(x | y) if x | y else 0.0


def test_near_duplicates_equal_brute_force(make_docs):
    texts = ODD[:6] + [t for s in range(10, 22) for t in (prose(s), edited(prose(s), 25), edited(prose(s), 9))]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(sets[i], sets[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = near_duplicates(make_docs(texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_rows_without_id_and_of_no_rows(make_docs):
    docs = make_docs([prose(1), prose(1)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [(r.component_id, r.kept) for r in near_duplicates(docs).collect()] == [(None, True)] * 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {100: 90}


def test_leaks_are_found_with_replaced_words(spark, make_docs):
    passage = prose(50, 30)
    passages = spark.createDataFrame([(7, passage), (8, None), (9, "too short")], "item_id long, text string")
    changed = passage.split()
    changed[6], changed[20] = "swapped", "too"
    docs = make_docs([*ODD, f"{prose(51)} {passage} {prose(52)}", f"{prose(53)}\n{' '.join(changed)}", prose(54)])
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    found = keys.join(leaked_passages(docs, passages), "text_key").collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in found} == {(len(ODD), 7, 30), (len(ODD) + 1, 7, 28)}


def test_short_and_very_long_passages_are_found(spark, make_docs):
    short, long = " ".join(prose(60).split()[:8]), prose(61, 20_000)
    passages = spark.createDataFrame([(1, short), (2, long), (3, short), (4, "four words are few")], "item_id long, text string")
    docs = make_docs([f"{prose(62)} {short} {prose(63)}", f"{prose(64)} {' '.join(short.split()[:7])} end", " ".join(long.split()[5000:5100]), "four words are few"])
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    found = keys.join(leaked_passages(docs, passages), "text_key").collect()
    assert {(r.doc_id, r.item_id, r.shared_words) for r in found} == {(0, 1, 8), (0, 3, 8), (2, 2, 100)}


def test_leaks_equal_brute_force(spark, make_docs):
    # Passages of many lengths, each put into one text with some words replaced.
    passages = [" ".join(prose(100 + n, 60).split()[:n]) for n in range(5, 45, 3)]
    texts = [f"{prose(200 + i)} {edited(p, step)} {prose(300 + i)}" for i, p in enumerate(passages) for step in (6, 11, 99)]

    def runs(text: str, passage: str) -> bool:
        """Whether a mask, or the whole passage if short, fits both somewhere and enough words around it are shared."""
        a, b = words(text), words(passage)
        for shift in range(1 - len(b), len(a)):
            equal = [0 <= i + shift < len(a) and a[i + shift] == w for i, w in enumerate(b)]
            if len(b) < 9:
                if all(equal):
                    return True
                continue
            if any(all(equal[i + j] for j, sign in enumerate(m) if sign == "#") for m in MASKS for i in range(len(b) - len(m) + 1)):
                most = max((sum(1 if e else -3 for e in equal[i:j]), j - i) for i in range(len(b)) for j in range(i + 1, len(b) + 1))
                if most[1] >= min(13, 0.75 * len(b)):
                    return True
        return False

    want = {(i, j) for i, t in enumerate(texts) for j, p in enumerate(passages) if runs(t, p)}
    docs = make_docs(texts)
    found = leaked_passages(docs, spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert len(want) >= 2 * len(passages)
