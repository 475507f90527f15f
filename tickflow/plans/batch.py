"""Named batch jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame with the
published columns.  Jobs pin the session zone to UTC, the zone of the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators import bars, cdc, drawdown, history, mirror, monitor, views, window_folds
from tickflow.session import new_work_dir, use_utc
from tickflow.sources import tables
from tickflow.streaming.summary_tree import DrawdownTree

# Default start of ``read_ticks_since``.
READ_SINCE = dt.datetime(2024, 2, 28, tzinfo=dt.timezone.utc)
FIRST_TICKS_N = 3
INGEST_GROUP = "tick-ingest"
# Full read that ``rebuild_mirror_from_snapshot`` starts from.
REBUILD_AT = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)

_TICK_COLUMNS = ["topic", "price", "volume", "datetime_created", "seq"]


def _stored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, "stored_ticks").select(*_TICK_COLUMNS)


def _log(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return (
        tables.read_table(spark, root, "change_log"),
        tables.read_table(spark, root, "captured_tables"),
    )


def _changes(spark: SparkSession, root: str) -> DataFrame:
    log, captured = _log(spark, root)
    return cdc.decode_records(log, captured)


def _change_ticks(spark: SparkSession, root: str, precision: str = "second", merge: bool = True) -> DataFrame:
    log, captured = _log(spark, root)
    return cdc.to_ticks(cdc.decode_records(log, captured, merge=merge), precision)


def _unmerged_changes(spark: SparkSession, root: str) -> DataFrame:
    """Decoded changes with record copies left in, for results copies cannot change."""
    log, captured = _log(spark, root)
    return cdc.decode_records(log, captured, merge=False)


# ------------------------------------------------------------------ bars


def hourly_ohlc_utc(spark: SparkSession, root: str) -> DataFrame:
    return bars.hourly_ohlc(_stored(spark, root), "UTC")


def hourly_ohlc_tehran(spark: SparkSession, root: str) -> DataFrame:
    return bars.hourly_ohlc(_stored(spark, root), "Asia/Tehran")


def daily_ohlc_utc(spark: SparkSession, root: str) -> DataFrame:
    return bars.daily_ohlc(_stored(spark, root))


def ohlc_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    return bars.ohlc_arrival(_stored(spark, root))


def window_range(spark: SparkSession, root: str) -> DataFrame:
    return bars.window_range(_stored(spark, root))


def window_open_close(spark: SparkSession, root: str) -> DataFrame:
    return bars.window_open_close(_stored(spark, root))


def join_bars(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return bars.join_bars(bars.window_range(ticks), bars.window_open_close(ticks))


def hourly_vwap(spark: SparkSession, root: str) -> DataFrame:
    return bars.hourly_vwap(_stored(spark, root))


def approx_hourly_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return bars.hourly_quantiles(_stored(spark, root))


def first_ticks_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return bars.first_ticks_per_hour(_stored(spark, root), FIRST_TICKS_N)


def map_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-window summary (open, close, ticks, VWAP) computed by a Python function
    over each window's time-sorted ticks."""
    return bars.map_windows(_stored(spark, root), bars.window_summary, bars.WINDOW_SUMMARY_SCHEMA)


def cdc_hourly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    ticks = _change_ticks(spark, root)
    return bars.ohlc(ticks, "hour", "Asia/Tehran", order=bars.RECORD_ORDER)


# -------------------------------------------------------------- drawdown


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.max_drawdown(_stored(spark, root))


def drawdown_with_dates(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return drawdown.with_all_series(drawdown.drawdown_with_dates(ticks), ticks)


def drawdown_pairs(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.drawdown_pairs(_stored(spark, root))


def relative_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.relative_drawdown(_stored(spark, root))


def max_relative_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.max_relative_drawdown(_stored(spark, root))


def daily_drawdown_summary(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.daily_summary(_stored(spark, root))


def hourly_bars_with_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.hourly_bars_with_drawdown(_stored(spark, root))


def range_ratio(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.range_ratio(_stored(spark, root))


def max_drawdown_from_changes(spark: SparkSession, root: str) -> DataFrame:
    return drawdown.max_drawdown(_change_ticks(spark, root, merge=False))


# ----------------------------------------------------------------- views


def read_ticks_since(spark: SparkSession, root: str, since: dt.datetime = READ_SINCE) -> DataFrame:
    use_utc(spark)
    ticks = tables.read_ticks(spark, f"{root.rstrip('/')}/stored_ticks.parquet", since=since)
    return ticks.select(*_TICK_COLUMNS).orderBy("topic", "datetime_created", "seq")


def trailing_ticks(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return views.trailing(ticks, views.latest_time(ticks))


def recent_range(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return views.recent_range(ticks, views.latest_time(ticks))


def recent_open(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return views.recent_open(ticks, views.latest_time(ticks))


def recent_close(spark: SparkSession, root: str) -> DataFrame:
    ticks = _stored(spark, root)
    return views.recent_close(ticks, views.latest_time(ticks))


def tick_local_times(spark: SparkSession, root: str) -> DataFrame:
    return views.tick_local_times(_stored(spark, root))


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the four live results as SQL views and reads them back by name."""
    ticks = _stored(spark, root)
    views.register_views(spark, ticks, views.latest_time(ticks))
    return spark.sql(views.LAST_HOUR_SQL)


def recent_views_from_changes(spark: SparkSession, root: str) -> DataFrame:
    ticks = _change_ticks(spark, root, merge=False)
    return views.recent_views(ticks, views.latest_time(ticks))


# ------------------------------------------------------------------- CDC


def decode_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.changes_view(_changes(spark, root))


def change_rejects(spark: SparkSession, root: str) -> DataFrame:
    log, captured = _log(spark, root)
    return cdc.reject_records(log, captured)


def change_row_images(spark: SparkSession, root: str) -> DataFrame:
    return cdc.row_images(_changes(spark, root))


def flatten_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.flatten_changes(_changes(spark, root))


def changes_with_after_image(spark: SparkSession, root: str) -> DataFrame:
    return cdc.with_after_image(_changes(spark, root)).select("topic", "partition", "offset", "op", "source_lsn")


def changes_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    return _change_ticks(spark, root, "second")


def changes_to_ticks_micro(spark: SparkSession, root: str) -> DataFrame:
    return _change_ticks(spark, root, "micro")


def conform_changes_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    log, captured = _log(spark, root)
    return cdc.to_ticks(cdc.merge_copies(cdc.decoded(cdc.classify_records_conformed(log, captured, False))), "second")


def encode_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.encode_changes(_stored(spark, root))


def dedupe_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.dedupe_changes(_changes(spark, root))


def row_columns_seen(spark: SparkSession, root: str) -> DataFrame:
    return cdc.row_columns_seen(*_log(spark, root))


# ------------------------------------------------------------ table state


def row_version_history(spark: SparkSession, root: str) -> DataFrame:
    return history.row_version_history(_unmerged_changes(spark, root))


def bars_changed_by_corrections(spark: SparkSession, root: str) -> DataFrame:
    return history.bars_changed_by_corrections(_unmerged_changes(spark, root))


def rebuild_mirror_from_snapshot(spark: SparkSession, root: str, at: dt.datetime = REBUILD_AT) -> DataFrame:
    """Rebuilds every captured table from the full read at ``at`` and the later log, writes
    the mirror under the checkpoint folder, and returns it as written."""
    log, captured = _log(spark, root)
    state = mirror.rebuild_from_snapshot(
        tables.read_table(spark, root, "table_snapshots"), cdc.decode_records(log, captured, merge=False), captured, at
    )
    out = new_work_dir(spark, "rebuilt-mirror")
    mirror.write_mirror(state, out)
    return spark.read.schema(state.schema).parquet(out).select("topic", "datetime_created", "price", "volume", "from_log")


def mirror_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the source tables, writes the mirror keyed by (topic, datetime_created)
    under the checkpoint folder, and returns it as written."""
    out = new_work_dir(spark, "mirror")
    state = mirror.mirror_source_tables(_unmerged_changes(spark, root))
    mirror.write_mirror(state, out)
    return spark.read.schema(state.schema).parquet(out).select("topic", "datetime_created", "price", "volume", "source_lsn")


def upsert_ticks_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merges the stored ticks by key and writes the merged tick table."""
    out = new_work_dir(spark, "ticks-by-key")
    merged = mirror.merge_ticks_by_key(_stored(spark, root))
    tables.append_ticks(merged, out)
    return spark.read.schema(merged.schema).parquet(out).select("topic", "datetime_created", "price", "volume", "seq")


def snapshot_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    snaps = tables.read_table(spark, root, "table_snapshots")
    captured = tables.read_table(spark, root, "captured_tables")
    return mirror.snapshot_bootstrap(snaps, captured)


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return mirror.diff_snapshots(tables.read_table(spark, root, "table_snapshots"))


def reconcile_log_with_snapshots(spark: SparkSession, root: str) -> DataFrame:
    changes = _unmerged_changes(spark, root)
    snaps = tables.read_table(spark, root, "table_snapshots")
    captured = tables.read_table(spark, root, "captured_tables")
    return mirror.reconcile(changes, snaps, captured)


# -------------------------------------------------------------- monitoring


def change_op_counts(spark: SparkSession, root: str) -> DataFrame:
    log, captured = _log(spark, root)
    parsed = cdc.classify_records(log, captured, distinct=False)
    return monitor.change_op_counts(cdc.merge_copies(monitor.record_kinds(parsed)))


def capture_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return monitor.capture_latency(_changes(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return monitor.late_arrivals(_changes(spark, root))


def approx_distinct_keys_changed(spark: SparkSession, root: str) -> DataFrame:
    return monitor.distinct_keys_changed(_changes(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    log = tables.read_table(spark, root, "change_log")
    offsets = tables.read_table(spark, root, "group_offsets")
    return monitor.consumer_lag(log, offsets)


def cdc_ingest_resume(spark: SparkSession, root: str, group: str = INGEST_GROUP) -> DataFrame:
    """Resumes a stopped consumer group: ticks from its committed positions on.

    Resolves each partition's start from the group's latest commit, writes the
    ticks it had not consumed to a tick table, then commits the new positions
    next to it.
    """
    log, captured = _log(spark, root)
    offsets = tables.read_table(spark, root, "group_offsets")
    records = monitor.after_positions(log, monitor.resume_positions(offsets, group))
    ticks = cdc.to_ticks(cdc.decode_records(records, captured), "second")
    out = new_work_dir(spark, "resume")
    tables.append_ticks(ticks, f"{out}/ticks")
    written = spark.read.schema(ticks.schema).parquet(f"{out}/ticks")
    monitor.next_commits(records, group).write.mode("append").parquet(f"{out}/commits")
    return written.select("topic", "partition", "offset", "price", "volume", "datetime_created", "seq")


def drawdown_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall per topic over the day, week and 30 days up to the newest tick.

    Builds the summaries of all hours, days and months once; each period then reads few of them.
    """
    ticks = tables.with_date(_stored(spark, root))
    tree = DrawdownTree(new_work_dir(spark, "drawdown-periods"))
    tree.update(ticks, ticks, 0)
    newest = tm.as_utc(ticks.agg(F.max("datetime_created")).first()[0]) or READ_SINCE
    until = newest + dt.timedelta(microseconds=1)
    periods = [tree.max_drawdown_between(ticks, newest - dt.timedelta(days=days), until).withColumn("days", F.lit(days)) for days in (1, 7, 30)]
    return reduce(DataFrame.unionByName, periods).select("topic", "days", "max_drawdown")


def longest_rises(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of rising ticks per topic and UTC hour."""
    return window_folds.longest_rises(_stored(spark, root))
