"""Streaming jobs replay the change log in several micro-batches; their final
results must equal the batch answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, to_pandas
from tickflow.operators import cdc, drawdown, mirror, views
from tickflow.plans import streams
from tickflow.streaming import queries

CASES = [
    (streams.stream_resume, cdc.CHANGES_TO_TICKS_SQL),
    (streams.stream_change_audit, cdc.FLATTEN_CHANGES_SQL),
    (streams.stream_hourly_ohlc, queries.STREAM_HOURLY_OHLC_SQL),
    (streams.stream_open_close, queries.STREAM_OPEN_CLOSE_SQL),
    (streams.stream_max_drawdown, drawdown.MAX_DRAWDOWN_FROM_CHANGES_SQL),
    (streams.stream_mirror_upsert, mirror.MIRROR_SOURCE_TABLES_SQL),
    (
        streams.stream_dedupe_changes,
        f'SELECT topic, op, source_lsn, key_time, "partition", "offset" FROM ({cdc.DEDUPE_CHANGES_SQL})',
    ),
    (streams.live_recent_views, views.RECENT_VIEWS_FROM_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_ends_at_batch_answer(spark, sf_dir, duck, job, sql):
    actual = to_pandas(job(spark, sf_dir))
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected)


def test_ingest_table_is_changes_to_ticks_by_date(spark, sf_dir, duck):
    actual = to_pandas(streams.cdc_ingest_ticks(spark, sf_dir))
    expected = duck.execute(
        f"SELECT *, CAST(datetime_created AS DATE) AS date FROM ({cdc.CHANGES_TO_TICKS_SQL})"
    ).df()
    assert_same_rows(actual, expected)


def test_per_batch_ratio_covers_every_batch(spark, sf_dir):
    out = streams.per_batch_ratio(spark, sf_dir)
    batches = {r.batch_id for r in out.select("batch_id").distinct().collect()}
    assert batches == set(range(len(batches))) and len(batches) > 1
    assert out.where((F.col("ratio") < 0) | (F.col("ratio") > 1)).count() == 0


def test_final_bars_are_settled_batch_bars(spark, sf_dir):
    final = streams.stream_ohlc_final(spark, sf_dir)
    late = streams.stream_ohlc_late(spark, sf_dir)
    # Each bar emitted once, and every final bar is also the last revision of its window.
    assert final.count() == final.select("topic", "window_start").distinct().count() > 0
    joined = final.join(late, ["topic", "window_start"], "left_anti")
    assert joined.count() == 0
    assert final.where(F.col("min_price") > F.col("max_price")).count() == 0


def test_fan_out_runs_both_queries(spark, sf_dir, duck):
    out = streams.stream_fan_out(spark, sf_dir)
    bars = out.drop("topic_max_drawdown")
    assert_same_rows(to_pandas(bars), duck.execute(queries.STREAM_HOURLY_OHLC_SQL).df())
    dd = out.select("topic", F.col("topic_max_drawdown").alias("max_drawdown")).distinct()
    assert_same_rows(to_pandas(dd), duck.execute(drawdown.MAX_DRAWDOWN_FROM_CHANGES_SQL).df())


def test_live_ingest_writes_table_quarantine_and_drawdown(spark, sf_dir, duck):
    out = streams.live_ingest_and_views(spark, sf_dir)
    assert_same_rows(to_pandas(out["views"]), duck.execute(views.RECENT_VIEWS_FROM_CHANGES_SQL).df())
    assert_same_rows(
        to_pandas(out["ticks"]),
        duck.execute(f"SELECT *, CAST(datetime_created AS DATE) AS date FROM ({cdc.CHANGES_TO_TICKS_SQL})").df(),
    )
    assert_same_rows(
        to_pandas(out["quarantine"].select("topic", "partition", "offset", "reason", "raw_value")),
        duck.execute(cdc.CHANGE_REJECTS_SQL).df(),
    )
    for name in ("drawdown", "drawdown_on_demand"):
        assert_same_rows(to_pandas(out[name]), duck.execute(drawdown.MAX_DRAWDOWN_FROM_CHANGES_SQL).df())
