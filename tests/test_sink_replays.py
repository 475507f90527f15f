"""A micro-batch that Spark runs again after a failure must leave one copy of its output."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from test_edge_cases import MESSAGES, captured_df, log_df
from tickflow.session import checkpoint_root
from tickflow.sources import tables
from tickflow.streaming import sinks


def work(spark, name):
    return f"{checkpoint_root(spark)}/replay-test-{name}-{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_batch_replay(spark):
    w = work(spark, "ingest")
    log = log_df(spark, MESSAGES)
    sink = sinks.IngestSink(captured_df(spark), f"{w}/ticks", f"{w}/quarantine")
    sink(log, 0)
    first = rows(tables.read_batches(spark, f"{w}/ticks"))
    sink(log, 0)
    assert rows(tables.read_batches(spark, f"{w}/ticks")) == first
    assert len(first) == 4
    assert tables.read_batches(spark, f"{w}/quarantine").count() == 9


def test_drawdown_batch_replay(spark):
    w = work(spark, "drawdown")
    log = log_df(spark, MESSAGES)
    sink = sinks.DrawdownSink(captured_df(spark), w)
    sink(log.where(F.col("offset") < 4), 0)
    sink(log.where(F.col("offset") >= 4), 1)
    once = rows(sink.read(spark))
    sink(log.where(F.col("offset") >= 4), 1)
    assert rows(sink.read(spark)) == once


def test_mirror_and_dedupe_batch_replay(spark):
    w = work(spark, "mirror")
    log = log_df(spark, MESSAGES)
    m = sinks.MirrorSink(captured_df(spark), w)
    d = sinks.DedupeSink(captured_df(spark), f"{w}/firsts")
    for sink in (m, d):
        sink(log.where(F.col("offset") < 3), 0)
        sink(log.where(F.col("offset") >= 3), 1)
    mirror_once, firsts_once = rows(m.read(spark)), rows(d.read(spark))
    for sink in (m, d):
        sink(log.where(F.col("offset") >= 3), 1)
    assert rows(m.read(spark)) == mirror_once
    assert rows(d.read(spark)) == firsts_once
    # The redelivered insert (offset 4) is a copy of offset 0 and is not appended again.
    assert [r.offset for r in d.read(spark).where(F.col("op") == "c").collect()] == [0]


def test_mirror_day_whose_rows_are_all_deleted(spark):
    from test_edge_cases import WRAPPED_TOPIC, change, image, wrapped

    w = work(spark, "mirror-deletes")
    first = log_df(spark, [(WRAPPED_TOPIC, wrapped(change("c", None, image(5), 1)))])
    second = log_df(spark, [(WRAPPED_TOPIC, wrapped(change("d", image(5), None, 2)))])
    sink = sinks.MirrorSink(captured_df(spark), w)
    sink(first, 0)
    assert sink.read(spark).count() == 1
    sink(second, 1)
    assert sink.read(spark).count() == 0
