"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tickflow.functions import schemas as S
from tickflow.plans import batch
from tickflow.session import new_work_dir
from tickflow.sources import tables
from tickflow.streaming import sinks


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_drawdown_never_pairs_ticks(spark, sf_dir):
    for job in (batch.max_drawdown, batch.drawdown_with_dates, batch.max_drawdown_from_changes):
        p = plan(job(spark, sf_dir))
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_messages_are_parsed_once(spark, sf_dir):
    for job in (batch.decode_changes, batch.changes_to_ticks, batch.change_rejects):
        assert plan(job(spark, sf_dir)).count("from_json(") == 1


def test_bars_use_hash_aggregates(spark, sf_dir):
    for job in (batch.hourly_ohlc_utc, batch.window_open_close, batch.hourly_bars_with_drawdown):
        p = plan(job(spark, sf_dir))
        assert "SortAggregate" not in p and "HashAggregate" in p


def test_limit_per_hour_runs_before_and_after_the_shuffle(spark, sf_dir):
    p = plan(batch.first_ticks_per_hour(spark, sf_dir))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_time_bound_reaches_the_scan(spark, sf_dir):
    for job in (batch.read_ticks_since, batch.recent_range, batch.trailing_ticks):
        p = plan(job(spark, sf_dir))
        assert "GreaterThanOrEqual(datetime_created" in p


def test_pairs_are_an_equi_join(spark, sf_dir):
    p = plan(batch.drawdown_pairs(spark, sf_dir))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_a_log_is_laid_out_for_replay_without_holding_it_in_memory(spark, sf_dir, monkeypatch):
    log, out = spark.read.parquet(f"{sf_dir}/change_log.parquet"), f"{new_work_dir(spark, 'replay')}/source"
    held = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(log), name, lambda df, *a, **k: held.append(df) or df)
    tables.stage_replay(log, out, 4)
    folders = [spark.read.parquet(f"{out}/chunk-{i:05d}") for i in range(4)]
    spans = [f.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first() for f in folders]
    assert not held and sum(s[2] for s in spans) == log.count()
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_results_refreshed_after_a_batch_start_from_its_stored_ticks(spark, sf_dir):
    work, seen = new_work_dir(spark, "after"), []
    log, captured = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("change_log", "captured_tables"))
    sink = sinks.IngestSink(captured, f"{work}/ticks", f"{work}/rejects", after=lambda ticks, _: seen.append((plan(ticks), ticks.count(), ticks.columns)))
    for batch_id in range(2):
        sink(log.where(F.col("offset") % 2 == batch_id), batch_id)
    assert all("from_json" not in p and "InMemoryTableScan" not in p for p, _, _ in seen)
    assert sum(rows for _, rows, _ in seen) == batch.changes_to_ticks(spark, sf_dir).count() and seen[0][2] == S.RECORD_TICK.names
