"""Drawdown of any period, from summaries that late batches keep renewing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickflow.operators import drawdown
from tickflow.session import new_work_dir
from tickflow.sources import tables
from tickflow.streaming.summary_tree import DrawdownTree, cover

START = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def result(df):
    return {r.topic: r.max_drawdown for r in df.collect()}


def test_a_period_is_covered_once_by_few_spans():
    draw = random.Random(1)
    for _ in range(200):
        since, until = sorted(at(draw.uniform(0, 200_000)) for _ in range(2))
        spans = cover(since, until)
        assert [spans[0][1], *[s[2] for s in spans]] == [*[s[1] for s in spans], until] and spans[0][1] == since
        assert len(spans) <= 7
    assert cover(at(0), at(0)) == []


def test_any_period_equals_a_full_scan_after_late_batches(spark):
    draw = random.Random(7)
    rows = [(draw.choice("ab"), draw.choice([None, *range(1, 500)]), 1, at(draw.choice([draw.randrange(130_000), draw.randrange(300)])), i) for i in range(3000)]
    ticks = spark.createDataFrame(rows, "topic string, price int, volume int, datetime_created timestamp, seq long").withColumn("part", F.col("seq") % 3)
    store, tree = new_work_dir(spark, "tree-ticks"), DrawdownTree(new_work_dir(spark, "tree"))
    for batch_id in (0, 1, 2, 2):  # the last one runs again, as after a failure
        batch = ticks.where(F.col("part") == batch_id).drop("part")
        tables.append_ticks_batch(batch, store, batch_id)
        tree.update(tables.read_batches(spark, store), batch, batch_id)
    assert result(tree.max_drawdown(spark)) == result(drawdown.max_drawdown(ticks))
    stored = tables.read_batches(spark, store)
    periods = [(0, 130_000), (5, 25), (60, 120), (17_280, 61_920), (140_000, 150_000), (9, 9)]
    periods += [sorted(draw.uniform(0, 130_000) for _ in range(2)) for _ in range(6)]
    for low, high in periods:
        inside = ticks.where((F.col("datetime_created") >= F.lit(at(low))) & (F.col("datetime_created") < F.lit(at(high))))
        assert result(tree.max_drawdown_between(stored, at(low), at(high))) == result(drawdown.max_drawdown(inside)), (low, high)


def test_a_batch_renews_only_the_spans_above_its_ticks(spark):
    rows = [("a", i % 7, 1, at(60 * i), i) for i in range(2000)]
    ticks = tables.with_date(spark.createDataFrame(rows, "topic string, price int, volume int, datetime_created timestamp, seq long"))
    tree = DrawdownTree(new_work_dir(spark, "tree"))
    tree.update(ticks, ticks, 0)
    tree.update(ticks, ticks.where("seq IN (5, 6, 1000)"), 1)
    tree.update(ticks, ticks.limit(0), 2)
    renewed = [spark.read.parquet(f"{tree.path}/{unit}").where("ingest_batch > 0").count() for unit in ("hour", "day", "month")]
    assert renewed == [3, 2, 2]


def test_no_ticks_leave_readable_summaries(spark):
    ticks = tables.with_date(spark.createDataFrame([], "topic string, price int, volume int, datetime_created timestamp, seq long"))
    tree = DrawdownTree(new_work_dir(spark, "tree"))
    tree.update(ticks, ticks, 0)
    assert result(tree.max_drawdown(spark)) == {} == result(tree.max_drawdown_between(ticks, at(0), at(90_000)))
