"""Named streaming jobs over a folder of Parquet tables.

Each job replays the folder's change log as a file stream (ranges of
broker time in order, one per micro-batch), runs its query until the replay is
drained, and returns what the query's sink holds at the end as a DataFrame.
Checkpoints, sinks and the replay live in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import schemas as S
from tickflow.operators import cdc, drawdown
from tickflow.session import new_work_dir, use_utc
from tickflow.sources import tables
from tickflow.streaming import queries, sinks

REPLAY_BATCHES = 8
RESUME_AFTER_BATCHES = 3

FINAL_BARS = "topic string, window_start timestamp, window_end timestamp, open_price int, close_price int, min_price int, max_price int"

_RECORD_TICK_COLUMNS = S.RECORD_TICK.names
_STORED_TICK = T.StructType([*S.RECORD_TICK.fields, T.StructField("date", T.DateType())])


def _replay(spark: SparkSession, root: str, name: str, batches: int = REPLAY_BATCHES):
    use_utc(spark)
    work = new_work_dir(spark, name)
    log = tables.read_table(spark, root, "change_log")
    captured = tables.read_table(spark, root, "captured_tables")
    return work, tables.stage_replay(log, f"{work}/source", batches), captured


def _stream(spark: SparkSession, replay: tables.Replay) -> DataFrame:
    return tables.read_changes(spark, replay.glob, max_files_per_trigger=replay.files_per_batch)


def cdc_ingest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Streams the whole log into the tick table; returns the table's final content."""
    work, replay, captured = _replay(spark, root, "ingest")
    q = queries.ingest(_stream(spark, replay), captured, f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoint")
    queries.run(q)
    return tables.read_batches(spark, f"{work}/ticks", _STORED_TICK).select(*_RECORD_TICK_COLUMNS, "date")


def stream_resume(spark: SparkSession, root: str) -> DataFrame:
    """Stops the ingest after a few micro-batches, restarts it from its checkpoint,
    and returns the final tick table."""
    work, replay, captured = _replay(spark, root, "resume")
    ticks, quarantine, checkpoint = f"{work}/ticks", f"{work}/quarantine", f"{work}/checkpoint"

    def start(on_batch):
        return queries.ingest(_stream(spark, replay), captured, ticks, quarantine, checkpoint, on_batch=on_batch)

    queries.ingest_until(start, RESUME_AFTER_BATCHES)
    queries.run(queries.ingest(_stream(spark, replay), captured, ticks, quarantine, checkpoint))
    return tables.read_batches(spark, ticks, _STORED_TICK).select(*_RECORD_TICK_COLUMNS)


def stream_change_audit(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "audit")
    queries.run(queries.audit(_stream(spark, replay), captured, f"{work}/audit", f"{work}/checkpoint"))
    return tables.read_batches(spark, f"{work}/audit")


def _bars(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    work, replay, captured = _replay(spark, root, name)
    out = f"{work}/bars"
    queries.run(queries.hourly_bars(_stream(spark, replay), captured, out, f"{work}/checkpoint", **kwargs))
    if kwargs.get("final"):
        return spark.read.schema(FINAL_BARS).parquet(out)  # holds no file before the first bar is final
    return sinks.latest_revisions(spark, out, ["topic", "window_start"])


def stream_hourly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root, "bars").select(
        "topic", "window_start", "window_end", "open_price", "close_price", "min_price", "max_price"
    )


def stream_open_close(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root, "open-close", open_close_only=True).select(
        "topic", "window_start", "window_end", "open_price", "close_price"
    )


def stream_ohlc_late(spark: SparkSession, root: str) -> DataFrame:
    """Bars with one hour of allowed lateness, revised while their window is open."""
    return _bars(spark, root, "bars-late", lateness=queries.LATENESS).select(
        "topic", "window_start", "window_end", "open_price", "close_price", "min_price", "max_price"
    )


def stream_ohlc_final(spark: SparkSession, root: str) -> DataFrame:
    """Bars emitted once each, after a one-hour watermark passes the window."""
    return _bars(spark, root, "bars-final", lateness=queries.LATENESS, final=True).select(
        "topic", "window_start", "window_end", "open_price", "close_price", "min_price", "max_price"
    )


def stream_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "drawdown")
    q, sink = queries.max_drawdown(_stream(spark, replay), captured, work, f"{work}/checkpoint")
    queries.run(q)
    return sink.read(spark).select("topic", "max_drawdown")


def stream_mirror_upsert(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "mirror")
    q, sink = queries.mirror_upsert(_stream(spark, replay), captured, work, f"{work}/checkpoint")
    queries.run(q)
    return sink.read(spark).select("topic", "datetime_created", "price", "volume", "source_lsn")


def stream_dedupe_changes(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "dedupe")
    q, sink = queries.dedupe(_stream(spark, replay), captured, f"{work}/firsts", f"{work}/checkpoint")
    queries.run(q)
    return sink.read(spark).select("topic", "op", "source_lsn", "key_time", "partition", "offset")


def per_batch_ratio(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "ratio")
    queries.run(queries.per_batch_ratio(_stream(spark, replay), captured, f"{work}/ratio", f"{work}/checkpoint"))
    return tables.read_batches(spark, f"{work}/ratio").select("batch_id", "topic", "ratio")


def live_recent_views(spark: SparkSession, root: str) -> DataFrame:
    work, replay, captured = _replay(spark, root, "live-views")
    q, views_sink, _ = queries.live_views(_stream(spark, replay), captured, work, f"{work}/checkpoint")
    queries.run(q)
    return views_sink.read(spark).select(
        "topic", "hour", "min_price", "max_price", "open_price", "open_time", "close_price", "close_time", "as_of"
    )


def live_ingest_and_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Runs ingest, last-hour views and drawdown summaries as one query.

    Returns the final views, the tick table written on the way, its
    quarantine, and the drawdown view as maintained after each batch and as
    read on demand from the tick table.
    """
    work, replay, captured = _replay(spark, root, "live")
    q, views_sink, dd_sink = queries.live_views(
        _stream(spark, replay), captured, work, f"{work}/checkpoint", with_drawdown=True
    )
    queries.run(q)
    ticks = tables.read_batches(spark, f"{work}/ticks", _STORED_TICK)
    rejects = cdc.reject_records(spark.createDataFrame([], S.CHANGE_LOG), captured).schema
    return {
        "views": views_sink.read(spark).select(
            "topic", "hour", "min_price", "max_price", "open_price", "open_time", "close_price", "close_time", "as_of"
        ),
        "ticks": ticks.select(*_RECORD_TICK_COLUMNS, "date"),
        "quarantine": tables.read_batches(spark, f"{work}/quarantine", rejects),
        "drawdown": dd_sink.read(spark).select("topic", "max_drawdown"),
        "drawdown_on_demand": drawdown.max_drawdown(ticks),
    }


def stream_live_ingest_and_views(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, last-hour views and drawdown summaries maintained by one query; returns the views."""
    return live_ingest_and_views(spark, root)["views"]


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars and all-history drawdown side by side on one replayed stream,
    each query with its own checkpoint; returns the bars with their topic's drawdown."""
    work, replay, captured = _replay(spark, root, "fan-out")
    bars_q = queries.hourly_bars(_stream(spark, replay), captured, f"{work}/bars", f"{work}/checkpoint-bars")
    dd_q, dd_sink = queries.max_drawdown(_stream(spark, replay), captured, f"{work}/drawdown", f"{work}/checkpoint-drawdown")
    for q in (bars_q, dd_q):
        queries.run(q)
    bars = sinks.latest_revisions(spark, f"{work}/bars", ["topic", "window_start"])
    dd = dd_sink.read(spark).select("topic", F.col("max_drawdown").alias("topic_max_drawdown"))
    return bars.join(dd, "topic", "left").select(
        "topic", "window_start", "window_end", "open_price", "close_price", "min_price", "max_price",
        "topic_max_drawdown",
    )


LIVE_READING_SQL = """
SELECT DATE '{day}' AS read_date, r.topic, r.hour, r.min_price, r.max_price, o.open_price, c.close_price, d.max_drawdown, r.as_of
FROM {db}.min_max_price_last_hour r
JOIN {db}.open_price_last_hour o ON o.topic = r.topic AND o.hour = r.hour
JOIN {db}.close_price_last_hour c ON c.topic = r.topic AND c.hour = r.hour
LEFT JOIN {db}.max_drawdown_view d ON d.topic = r.topic
"""


def live_results_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Stored history and arriving changes in one named tick table, with live results read by name.

    The query starts over the stored ticks and keeps running while the log arrives, one
    UTC date of broker time at a time.  After each date the results are read in SQL by
    name, as any user of the catalog would, and all readings are returned.
    """
    use_utc(spark)
    work = new_work_dir(spark, "live-by-name")
    database = f"live_{work[-12:]}"
    log, captured = tables.read_table(spark, root, "change_log"), tables.read_table(spark, root, "captured_tables")
    tables.create_tick_table(spark, f"{work}/ticks")
    stored = tables.read_table(spark, root, "stored_ticks").withColumns({"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("long")})
    tables.append_ticks(stored.select(*_RECORD_TICK_COLUMNS), f"{work}/ticks")
    arrived = F.to_date("timestamp")
    days = [r[0] for r in log.select(arrived).distinct().orderBy(arrived).collect()]
    query, _, _ = queries.live_views(
        tables.read_changes(spark, f"{work}/source/day=*"), captured, work, f"{work}/checkpoint", with_drawdown=True, available_now=False, database=database
    )
    try:
        for day in days:
            since, until = (F.lit(d).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
            log.where((F.col("timestamp") >= since) & (F.col("timestamp") < until)).write.parquet(f"{work}/source/day={day}")
            query.processAllAvailable()
            spark.sql(LIVE_READING_SQL.format(day=day, db=database)).write.mode("append").parquet(f"{work}/readings")
    finally:
        query.stop()
    return spark.read.parquet(f"{work}/readings")
