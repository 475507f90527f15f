"""Structured Streaming queries over the change log.

Each function takes a streaming DataFrame of change records (Kafka's
``key, value, topic, partition, offset, timestamp, timestampType``, or a file
replay of them) and starts one query with its own checkpoint.  Stateless
work (decoding, projection) happens in the stream; state that must survive
late or out-of-order records lives either in Spark's state store (window
aggregates) or in tables that an idempotent ``foreachBatch`` sink maintains.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import schemas as S
from tickflow.operators import bars, cdc
from tickflow.session import run_together
from tickflow.sources import tables
from tickflow.streaming import last_hour, sinks

WINDOW = "1 hour"
LATENESS = "1 hour"


def _start(writer, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Waits until a query started with an ``availableNow`` trigger has drained its source."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def stream_ticks(changes: DataFrame, captured: DataFrame, precision: str = "micro") -> DataFrame:
    """Ticks decoded inside the stream (no state)."""
    records = cdc.classify_records(changes, captured, distinct=False)
    return cdc.to_ticks(cdc.decoded(records), precision)


def ingest(
    changes: DataFrame,
    captured: DataFrame,
    tick_path: str,
    quarantine_path: str,
    checkpoint: str,
    after: Callable | None = None,
    on_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
    table: str | None = None,
    repeats_within: str | None = None,
) -> StreamingQuery:
    """Decodes the change stream into the date-partitioned tick table, quarantining rejects.

    With ``table`` the tick table can be read by that name in SQL all along.  A record
    listed twice is stored once within a micro-batch; with ``repeats_within`` (such as
    ``"2 hours"``) also across micro-batches that near in broker time.  The state store then
    holds the records of that span, and records that arrive later than it are dropped, so
    it must exceed how far partitions lag behind each other.
    """
    if repeats_within:
        changes = changes.withWatermark("timestamp", repeats_within).dropDuplicatesWithinWatermark(S.RECORD_KEY)
    tables.create_tick_table(changes.sparkSession, tick_path, table)
    sink = sinks.IngestSink(captured, tick_path, quarantine_path, after, table)

    def each(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    return _start(changes.writeStream.foreachBatch(each), checkpoint, available_now)


def ingest_until(start: Callable[[Callable[[int], None]], StreamingQuery], batches: int) -> None:
    """Runs an ingest query and stops it once ``batches`` micro-batches are written.

    The stop may land in the middle of the next batch; the checkpoint and the
    idempotent sink make the restart redo that batch exactly once.
    """
    done = threading.Event()
    query = start(lambda batch_id: done.set() if batch_id + 1 >= batches else None)
    while not done.wait(0.2):
        if not query.isActive:
            break
    query.stop()


def audit(changes: DataFrame, captured: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(changes.writeStream.foreachBatch(sinks.AuditSink(captured, path)), checkpoint, available_now)


def hourly_bars(
    changes: DataFrame,
    captured: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str | None = None,
    final: bool = False,
    open_close_only: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly bars per topic on one-hour UTC windows.

    Without ``lateness`` every tick revises its bar however late it is, and
    state is kept for every window.  With ``lateness`` a watermark drops ticks
    of windows that have closed and lets the state store evict them.  Update
    mode (the default) writes each revision to a revision log; ``final``
    (append mode, needs ``lateness``) writes each bar once when the watermark
    passes its window end.
    """
    ticks = stream_ticks(changes, captured, "micro")
    if lateness:
        ticks = ticks.withWatermark("datetime_created", lateness)
    if open_close_only:
        agg = bars.window_open_close(ticks, WINDOW, order=bars.RECORD_ORDER)
    else:
        agg = bars.window_ohlc(ticks, WINDOW, order=bars.RECORD_ORDER)
    if final:
        if not lateness:
            raise ValueError("final bars need a lateness limit")
        writer = agg.writeStream.outputMode("append").format("parquet").option("path", path)
    else:
        writer = agg.writeStream.outputMode("update").foreachBatch(sinks.RevisionSink(path))
    return _start(writer, checkpoint, available_now)


def max_drawdown(changes: DataFrame, captured: DataFrame, work: str, checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, sinks.DrawdownSink]:
    sink = sinks.DrawdownSink(captured, work)
    return _start(changes.writeStream.foreachBatch(sink), checkpoint, available_now), sink


def mirror_upsert(changes: DataFrame, captured: DataFrame, work: str, checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, sinks.MirrorSink]:
    sink = sinks.MirrorSink(captured, work)
    return _start(changes.writeStream.foreachBatch(sink), checkpoint, available_now), sink


def dedupe(changes: DataFrame, captured: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, sinks.DedupeSink]:
    sink = sinks.DedupeSink(captured, path)
    return _start(changes.writeStream.foreachBatch(sink), checkpoint, available_now), sink


def per_batch_ratio(changes: DataFrame, captured: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(changes.writeStream.foreachBatch(sinks.RatioSink(captured, path)), checkpoint, available_now)


def live_views(
    changes: DataFrame,
    captured: DataFrame,
    work: str,
    checkpoint: str,
    with_drawdown: bool = False,
    available_now: bool = True,
    database: str | None = None,
) -> tuple[StreamingQuery, sinks.LiveViewsSink, sinks.DrawdownSink | None]:
    """The deployed arrangement: ingest ticks, then refresh the last-hour views
    (and, optionally, the drawdown summaries) from the tick table after each batch.

    With ``database`` the tick table is named ``<database>.ticks``, the results are
    refreshed once for the ticks there already, and :func:`name_live_results` makes them
    readable by name for as long as the query runs and after.
    """
    spark, tick_path = changes.sparkSession, f"{work}/ticks"
    view_sink = sinks.LiveViewsSink(tick_path, f"{work}/views")
    dd_sink = None
    if with_drawdown:
        dd_sink = sinks.DrawdownSink(captured, f"{work}/drawdown", store_ticks=False)
        dd_sink.store = tick_path

    def after(ticks: DataFrame, batch_id: int) -> None:
        kept = [view_sink] if dd_sink is None else [view_sink, dd_sink]
        run_together(spark, *[partial(sink.refresh, ticks, batch_id) for sink in kept])

    table = f"{database}.ticks" if database else None
    if database:
        stored = tables.create_tick_table(spark, tick_path, table)
        if not tables.exists(spark, view_sink.result):
            after(stored, tables.APPENDED)
        name_live_results(spark, database, view_sink.result, dd_sink.result if dd_sink else None)
    query = ingest(changes, captured, tick_path, f"{work}/quarantine", checkpoint, after=after, available_now=available_now, table=table)
    return query, view_sink, dd_sink


def name_live_results(spark: SparkSession, database: str, views_path: str, drawdown_path: str | None) -> None:
    """Names the live results in the catalog; each read by name takes the newest version."""
    columns = {
        "min_max_price_last_hour": "topic, hour, min_price, max_price, as_of",
        "open_price_last_hour": "topic, hour, open_price, open_time AS datetime_created",
        "close_price_last_hour": "topic, hour, close_price, close_time AS datetime_created",
    }
    for name, wanted in columns.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {wanted} FROM ({sinks.latest_version_sql(views_path)})")
    if drawdown_path:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.max_drawdown_view AS SELECT topic, max_drawdown FROM ({sinks.latest_version_sql(drawdown_path)})")


def last_hour_by_clock(
    changes: DataFrame, captured: DataFrame, path: str, checkpoint: str, span_s: int = last_hour.SPAN_S, every: str = "10 seconds"
) -> StreamingQuery:
    """Keeps the last-hour results current by the wall clock, on an idle source too.

    Runs until stopped; :func:`last_hour.read_last_hour` reads what ``path`` holds.
    """
    ticks = stream_ticks(changes, captured, "second")
    writer = last_hour.last_hour(ticks, span_s).writeStream.outputMode("update").foreachBatch(sinks.RevisionSink(path))
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


# ------------------------------------------------ result statements (DuckDB)
# DuckDB statements of what the streaming bars hold once the whole log has
# been read with no lateness limit: every tick counts, however late.


def _stream_bars_sql() -> str:
    from tickflow.operators.cdc import CHANGES_TO_TICKS_MICRO_SQL

    order = 'datetime_created, seq, "partition", "offset"'
    return f"""
SELECT topic, date_trunc('hour', datetime_created) AS window_start,
       date_trunc('hour', datetime_created) + INTERVAL 1 HOUR AS window_end,
       first(price ORDER BY {order}) AS open_price, last(price ORDER BY {order}) AS close_price,
       min(price) AS min_price, max(price) AS max_price
FROM ({CHANGES_TO_TICKS_MICRO_SQL}) GROUP BY ALL
"""


STREAM_HOURLY_OHLC_SQL = _stream_bars_sql()
STREAM_OPEN_CLOSE_SQL = (
    f"SELECT topic, window_start, window_end, open_price, close_price FROM ({STREAM_HOURLY_OHLC_SQL})"
)
