"""Jobs over the change log, compared with DuckDB statements of the decoding rules."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, to_pandas
from tickflow.operators import bars, cdc, drawdown, history, mirror, monitor, views
from tickflow.plans import batch

CASES = [
    (batch.decode_changes, cdc.DECODE_CHANGES_SQL),
    (batch.change_rejects, cdc.CHANGE_REJECTS_SQL),
    (batch.flatten_changes, cdc.FLATTEN_CHANGES_SQL),
    (batch.changes_with_after_image, cdc.CHANGES_WITH_AFTER_IMAGE_SQL),
    (batch.changes_to_ticks, cdc.CHANGES_TO_TICKS_SQL),
    (batch.changes_to_ticks_micro, cdc.CHANGES_TO_TICKS_MICRO_SQL),
    (batch.conform_changes_to_ticks, cdc.CONFORM_CHANGES_TO_TICKS_SQL),
    (batch.dedupe_changes, cdc.DEDUPE_CHANGES_SQL),
    (batch.cdc_hourly_ohlc, bars.CDC_HOURLY_OHLC_SQL),
    (batch.max_drawdown_from_changes, drawdown.MAX_DRAWDOWN_FROM_CHANGES_SQL),
    (batch.recent_views_from_changes, views.RECENT_VIEWS_FROM_CHANGES_SQL),
    (batch.mirror_source_tables, mirror.MIRROR_SOURCE_TABLES_SQL),
    (batch.change_op_counts, monitor.CHANGE_OP_COUNTS_SQL),
    (batch.capture_latency_by_hour, monitor.CAPTURE_LATENCY_BY_HOUR_SQL),
    (batch.late_arrival_report, monitor.LATE_ARRIVAL_REPORT_SQL),
    (batch.cdc_ingest_resume, monitor.CDC_INGEST_RESUME_SQL),
    (batch.consumer_lag, monitor.CONSUMER_LAG_SQL),
    (batch.snapshot_bootstrap, mirror.SNAPSHOT_BOOTSTRAP_SQL),
    (batch.diff_snapshots, mirror.DIFF_SNAPSHOTS_SQL),
    (batch.reconcile_log_with_snapshots, mirror.RECONCILE_LOG_WITH_SNAPSHOTS_SQL),
    (batch.row_version_history, history.ROW_VERSION_HISTORY_SQL),
    (batch.rebuild_mirror_from_snapshot, mirror.REBUILD_MIRROR_FROM_SNAPSHOT_SQL),
    (batch.row_columns_seen, cdc.ROW_COLUMNS_SEEN_SQL),
    (batch.bars_changed_by_corrections, history.BARS_CHANGED_BY_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_statement(spark, sf_dir, duck, job, sql):
    actual = to_pandas(job(spark, sf_dir))
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected, float_tol=1e-9)


def test_row_images_are_null_structs(spark, sf_dir, duck):
    actual = batch.change_row_images(spark, sf_dir)
    assert [f.name for f in actual.schema.fields] == ["topic", "partition", "offset", "before", "after"]
    rows = {(r.topic, r.partition, r.offset): r for r in actual.collect()}
    expected = duck.execute(cdc.CHANGE_ROW_IMAGES_SQL).fetchall()
    assert len(rows) == len(expected)
    for topic, part, off, before, after in expected:
        r = rows[(topic, part, off)]
        for got, want in ((r.before, before), (r.after, after)):
            if want is None:
                assert got is None
            else:
                assert (got.price, got.volume, got.datetime_created) == (
                    want["price"], want["volume"], want["datetime_created"])


def test_every_record_is_decoded_or_rejected(spark, sf_dir, duck):
    decoded = batch.decode_changes(spark, sf_dir).count()
    rejected = batch.change_rejects(spark, sf_dir).count()
    with_value = duck.execute(
        'SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_log WHERE value IS NOT NULL)'
    ).fetchall()[0][0]
    assert decoded + rejected == with_value


def test_approx_distinct_keys_within_bounds(spark, sf_dir, duck):
    got = {r.topic: (r.changes, r.distinct_rows) for r in batch.approx_distinct_keys_changed(spark, sf_dir).collect()}
    exact = duck.execute(
        f"SELECT topic, count(*), count(DISTINCT coalesce(after_dtc_us, before_dtc_us)) FROM ({cdc.CHANGES_SQL}) GROUP BY topic"
    ).fetchall()
    assert len(got) == len(exact)
    for topic, n, d in exact:
        changes, est = got[topic]
        assert changes == n
        if d < 100:
            assert est == d
        else:
            assert abs(est - d) <= 0.05 * d


def test_encoded_stored_ticks_decode_back_exactly(spark, sf_dir):
    from pyspark.sql import functions as F

    from tickflow.functions import schemas as S

    stored = spark.read.parquet(f"{sf_dir}/stored_ticks.parquet")
    enc = batch.encode_changes(spark, sf_dir).withColumn("offset", F.monotonically_increasing_id())
    log = enc.select(
        F.lit(b"{}").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    captured = spark.read.parquet(f"{sf_dir}/captured_tables.parquet").withColumn("envelope", F.lit("wrapped"))
    back = cdc.to_ticks(cdc.decode_records(log, captured), "micro").select(*[f.name for f in S.TICK.fields])
    assert back.count() == stored.count()
    assert back.exceptAll(stored.select(*[f.name for f in S.TICK.fields])).count() == 0
    assert stored.select(*[f.name for f in S.TICK.fields]).exceptAll(back).count() == 0


def test_resume_positions_as_kafka_starting_offsets(spark, sf_dir, duck):
    import json

    from tickflow.operators import monitor as mon

    offsets = spark.read.parquet(f"{sf_dir}/group_offsets.parquet")
    spec = json.loads(mon.starting_offsets_json(mon.resume_positions(offsets, "tick-ingest")))
    want = duck.execute("""
        SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset))
        FROM group_offsets WHERE group_id = 'tick-ingest' GROUP BY ALL
    """).fetchall()
    assert sum(len(v) for v in spec.values()) == len(want)
    for topic, part, start in want:
        assert spec[topic][str(part)] == start
