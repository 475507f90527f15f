"""Jobs on logs that leave nothing to write, and positions committed after a resumed read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickflow.operators import cdc, history, mirror, monitor
from tickflow.plans import batch, streams


@pytest.fixture
def without_ticks(spark, sf_dir, tmp_path):
    """The tables with tombstones only in the change log, all consumed by the ingest group."""
    for name in ("captured_tables", "group_offsets"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{sf_dir}/change_log.parquet").where("value IS NULL").limit(20)
    log.write.parquet(f"{tmp_path}/change_log.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        batch.cdc_ingest_resume,
        batch.mirror_source_tables,
        streams.cdc_ingest_ticks,
        streams.live_recent_views,
        streams.stream_change_audit,
        streams.stream_hourly_ohlc,
        streams.stream_ohlc_final,
        streams.stream_mirror_upsert,
        streams.stream_dedupe_changes,
        streams.stream_max_drawdown,
        streams.per_batch_ratio,
    ],
)
def test_a_log_without_ticks_gives_no_rows(spark, without_ticks, job):
    assert job(spark, without_ticks).count() == 0


def test_live_job_on_a_log_without_rejects(spark, sf_dir, tmp_path):
    captured = spark.read.parquet(f"{sf_dir}/captured_tables.parquet")
    captured.write.parquet(f"{tmp_path}/captured_tables.parquet")
    log = spark.read.parquet(f"{sf_dir}/change_log.parquet").limit(200)
    bad = cdc.reject_records(log, captured).select("topic", "partition", "offset")
    log.join(bad, ["topic", "partition", "offset"], "left_anti").select(log.columns).write.parquet(f"{tmp_path}/change_log.parquet")
    found = streams.live_ingest_and_views(spark, str(tmp_path))
    assert found["quarantine"].count() == 0
    assert found["ticks"].count() > 0


def test_commits_cover_records_that_leave_no_tick(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/change_log.parquet")
    commits = monitor.next_commits(log, "g").select("topic", "partition", F.col("committed_offset").alias("end_offset"))
    assert commits.exceptAll(monitor.end_offsets(log)).isEmpty()


def test_log_state_at_many_instants(spark):
    changes = spark.createDataFrame(
        [("t", 5, "c", 1, 1, 10, 1_000_000), ("t", 5, "u", 2, 2, 20, 150_500_000), ("t", 5, "d", None, None, 30, 290_000_000)],
        "topic string, key int, op string, after_price int, after_volume int, source_lsn long, source_ts_us long",
    ).withColumns({"after_dtc_us": F.lit(5).cast("long"), "before_dtc_us": F.lit(5).cast("long"), "key_us": F.lit(5).cast("long")})
    instants = spark.range(300).select(F.timestamp_seconds("id").alias("taken_at"))
    rows = mirror.log_state_at(changes, instants).select(F.unix_seconds("taken_at"), "price").collect()
    assert sorted(map(tuple, rows)) == [(t, 1 if t < 151 else 2) for t in range(1, 290)]


def test_past_states_come_from_version_history(spark, sf_dir):
    log, captured = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("change_log", "captured_tables"))
    changes = cdc.decode_records(log, captured, merge=False)
    versions = history.row_version_history(changes)
    at = F.lit("2024-03-08 00:00:00").cast("timestamp")
    now = versions.where("valid_to IS NULL").select("topic", "datetime_created", "price", "volume")
    assert now.exceptAll(mirror.mirror_source_tables(changes).select(now.columns)).isEmpty()
    instants = spark.range(1).select(at.alias("taken_at"))
    then = history.state_at(versions, at).select("topic", "datetime_created", "price", "volume")
    implied = mirror.log_state_at(changes, instants).select(then.columns)
    assert then.count() == implied.count() and then.exceptAll(implied).isEmpty()
