"""Streaming bars with a lateness limit, and per-batch ratios, against a brute-force
replay: the same staged files processed one per micro-batch, with the watermark
rule applied by hand."""

from __future__ import annotations

import datetime as dt
import glob as globlib

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, to_pandas
from tickflow.operators import bars, cdc, drawdown
from tickflow.session import new_work_dir
from tickflow.sources import tables
from tickflow.streaming import queries, sinks

LATENESS = dt.timedelta(hours=1)
COLS = ["topic", "window_start", "window_end", "open_price", "close_price", "min_price", "max_price"]


@pytest.fixture(scope="module")
def replay(spark, sf_dir):
    work = new_work_dir(spark, "watermarks")
    log = tables.read_table(spark, sf_dir, "change_log")
    captured = tables.read_table(spark, sf_dir, "captured_tables")
    pattern = tables.stage_replay(log, f"{work}/source", 6).glob
    chunks = sorted(globlib.glob(pattern))
    return work, pattern, chunks, captured


def chunk_ticks(spark, path, captured):
    return cdc.to_ticks(cdc.decode_records(spark.read.parquet(path), captured, merge=False), "micro")


def kept_by_watermark(spark, chunks, captured):
    """Ticks a one-hour watermark keeps, and the watermark after the last batch.

    Batch k evicts windows ending at or before the watermark it starts with
    (the newest tick of earlier batches minus the lateness); late rows are
    filtered against the previous batch's watermark, one batch behind, so that
    chained stateful operators see the same rows.
    """
    kept, starts, watermark = None, [], None
    for k, path in enumerate(chunks):
        starts.append(watermark)
        late_bound = starts[k - 1] if k >= 1 else None
        t = chunk_ticks(spark, path, captured).withColumn("_end", F.window("datetime_created", "1 hour").end)
        keep = t if late_bound is None else t.where(F.col("_end") > F.lit(late_bound).cast("timestamp"))
        kept = keep if kept is None else kept.unionByName(keep)
        newest = t.agg(F.max("datetime_created")).first()[0]
        if newest is not None:
            candidate = newest - LATENESS
            watermark = candidate if watermark is None else max(watermark, candidate)
    return kept.drop("_end"), watermark


def test_late_and_final_bars_follow_the_watermark(spark, replay):
    work, pattern, chunks, captured = replay
    kept, watermark = kept_by_watermark(spark, chunks, captured)
    expected = bars.window_ohlc(kept, "1 hour", order=bars.RECORD_ORDER).select(*COLS)

    stream = tables.read_changes(spark, pattern, max_files_per_trigger=1)
    queries.run(queries.hourly_bars(stream, captured, f"{work}/late", f"{work}/cp-late", lateness="1 hour"))
    late = sinks.latest_revisions(spark, f"{work}/late", ["topic", "window_start"]).select(*COLS)
    assert_same_rows(to_pandas(late), to_pandas(expected))

    stream = tables.read_changes(spark, pattern, max_files_per_trigger=1)
    queries.run(queries.hourly_bars(stream, captured, f"{work}/final", f"{work}/cp-final", lateness="1 hour", final=True))
    final = spark.read.parquet(f"{work}/final").select(*COLS)
    closed = expected.where(F.col("window_end") <= F.lit(watermark).cast("timestamp"))
    assert_same_rows(to_pandas(final), to_pandas(closed))


def test_per_batch_ratio_is_each_file_alone(spark, replay):
    work, pattern, chunks, captured = replay
    stream = tables.read_changes(spark, pattern, max_files_per_trigger=1)
    queries.run(queries.per_batch_ratio(stream, captured, f"{work}/ratio", f"{work}/cp-ratio"))
    got = tables.read_batches(spark, f"{work}/ratio").select("batch_id", "topic", "ratio")
    expected = None
    for i, path in enumerate(chunks):
        r = drawdown.range_ratio(chunk_ticks(spark, path, captured)).select(
            F.lit(i).cast("long").alias("batch_id"), "topic", "ratio")
        expected = r if expected is None else expected.unionByName(r)
    assert_same_rows(to_pandas(got), to_pandas(expected))
