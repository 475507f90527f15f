"""Hash-tree manifests, resampling and licence scans against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD, prose
from tickflow.llm.licences import NAMES, NOTICES, document_licences, with_licences
from tickflow.llm.manifest import build_manifest, document_proofs, leaf_hash, prove
from tickflow.llm.ordering import in_order
from tickflow.llm.resampling import bucket_gains, resample, resampled_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_levels(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def way_up(levels, place):
    for level in levels[:-1]:
        other = place ^ 1
        yield (other < place, level[other] if other < len(level) else "")
        place //= 2


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 130, "b": 1, None: 5, "ä": 64}, {"a": 65, "b": 3}])
def test_proofs_equal_a_plain_hash_tree(spark, sizes):
    rows = [(g, i, f"{g}{i}") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows[::-1], "lang string, id long, text string")
    changed = F.when(F.col("id") % 3 == 1, F.lit("changed")).otherwise(F.col("text"))
    rows_hashed = df.select("lang", "id", leaf_hash("id", "text").alias("leaf"), leaf_hash("id", changed).alias("claimed"))
    got = {(r.lang, r.id): r for r in prove(*build_manifest(rows_hashed, "lang", "id")).collect()}
    value = lambda v: f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: hash_levels([sha(value(i), value(f"{g}{i}")) for i in range(sizes[g])]) for g in groups}
    top = hash_levels([trees[g][-1][0] for g in groups])
    assert len(got) == len(rows)
    for number, g in enumerate(groups):
        for i in range(sizes[g]):
            beside = [*way_up(trees[g], i), *way_up(top, number)]
            folded = sha(value(i), value("changed" if i % 3 == 1 else f"{g}{i}"))
            for before, other in beside:
                folded = sha(other, folded) if before else sha(folded, other)
            row = got[g, i]
            assert (row.leaf.hex(), row.subroot.hex(), row.root.hex()) == (trees[g][0][i], trees[g][-1][0], top[-1][0])
            assert row.proof_sha256.hex() == sha(*[other for _, other in beside])
            assert row.folded_root.hex() == folded and row.verified == (i % 3 != 1)


def test_a_row_hash_tells_null_from_text_and_where_values_end(spark):
    df = spark.createDataFrame([(None, "-"), ("-", None), ("a", "bc"), ("ab", "c"), ("é", "")], "x string, y string")
    hashes = [r[0].hex() for r in df.select(leaf_hash("x", "y")).collect()]
    assert len(set(hashes)) == 5 and hashes[4] == sha("2:é", "0:")


def test_positions_follow_the_order_and_repeated_rows_get_their_own(spark):
    df = spark.createDataFrame([(i % 3, "x", i % 7 == 0) for i in range(500)], "a long, position string, tie boolean").repartition(5)
    rows = in_order(df, [F.desc("a"), "tie"]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(500))
    assert [(-r.a, r.tie) for r in rows] == sorted((-r.a, r.tie) for r in rows)


def plain_sample(docs, target, percent):
    runs = lambda w: [zlib.crc32(x.encode()) % 10_000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    read = [(i, words(t)) for i, t in docs]
    s = Counter(b for _, w in read for b in runs(w))
    t = Counter(b for text in target for b in runs(words(text)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, w in read:
        found = runs(w)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha(f"7:{i}")[:8], 16)
        rows.append((i, len(w), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((-r[4], r[0]) for r in rows if r[1] >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(fit[: percent * len(fit) // 100])}
    return sorted((*r, rank.get(r[0]) or 0) for r in rows)


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_the_sample_equals_exact_sums(spark, make_docs, percent):
    texts = [*ODD, "x" * 90 + " y " + "é" * 60, "A a " * 30, *[prose(i, 15 + i) for i in range(20)]]
    docs = make_docs(texts).withColumn("tie", F.lit("kept out"))
    target = [prose(3), None, prose(4)]
    got = resample(docs, make_docs(target), percent=percent).select("doc_id", "n_words", "n_features", "weight", "score", F.coalesce("rank", F.lit(0))).collect()
    assert sorted(map(tuple, got)) == plain_sample(list(enumerate(texts)), target, percent)


def test_a_bucket_as_frequent_in_both_gains_nothing():
    counts = bucket_gains(*([np.arange(10_000)] * 2))
    assert not counts.any()


def test_licence_names_and_notices(make_docs):
    mit = "Copyright (c) 2020 Some Name\n" + NOTICES[0].text.replace("documentation files,", 'documentation files (the "Software"),')
    bsd = NOTICES[3].text.replace("the copyright holder", "the Acme Widget Company of the North")
    texts = [*ODD, mit, bsd, "word " * 9000 + NOTICES[0].text, "permission is hereby granted free of charge for substantial portions of the software", "CC BY-NC 4.0, cc by. MIT\nlicense mit license"]
    rows = {r.doc_id: r.licences for r in with_licences(make_docs(texts)).collect()}
    phrases = {tuple(p.split()): label for p, label in NAMES.items()}
    for i, text in enumerate(texts):
        w = words(text)
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p)
        assert rows[i].n_words == len(w) and sorted((n.word, n.label) for n in rows[i].names) == places
    n = len(ODD)
    assert [[(x.label, x.word) for x in rows[i].notices] for i in range(n, n + 4)] == [[("mit", 5)], [("bsd-3-clause", 21)], [("mit", 9000)], []]
    assert rows[n].notices[0].share == 1.0 and {x.label for x in rows[n + 4].notices} == {"cc-by-nc"}


@pytest.mark.parametrize("job", [document_proofs, resampled_documents, document_licences])
def test_empty_tables_give_no_rows(make_docs, tmp_path, job, spark):
    for name in ("documents", "benchmark"):
        make_docs([]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_registered_columns(make_docs, tmp_path, spark):
    for name in ("documents", "benchmark"):
        make_docs([*ODD, prose(1)]).write.parquet(f"{tmp_path}/{name}.parquet")
    proofs = {r.doc_id: r for r in document_proofs(spark, str(tmp_path)).collect()}
    assert [proofs[i].verified for i in range(8)] == [zlib.crc32(str(i).encode()) % 7 != 0 for i in range(8)]
    assert resampled_documents(spark, str(tmp_path)).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert document_licences(spark, str(tmp_path)).where("labels != '' OR score != 0 OR first_word IS NOT NULL").count() == 0
