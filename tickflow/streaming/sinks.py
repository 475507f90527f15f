"""Micro-batch sinks for ``foreachBatch``.

Every sink is idempotent per batch id: it writes only partitions tagged with
that id (dynamic partition overwrite) or recomputes a result from stored
data, so a micro-batch that Spark replays after a failure replaces its own
earlier output.  Together with the query checkpoint this gives exactly-once
results on top of an at-least-once ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import schemas as S
from tickflow.functions import times as tm
from tickflow.operators import cdc, drawdown, mirror, views
from tickflow.sources import tables
from tickflow.streaming.summary_tree import DrawdownTree
from tickflow.streaming.touched import EPOCH, latest_rows, on_touched_days, touched_span

VERSION = "result_version"


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a whole result as version ``batch_id`` (replaces that version only)."""
    tables.write_batch(df, path, batch_id, tag=VERSION)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a result written by :func:`write_version`."""
    return spark.sql(latest_version_sql(path)).drop(VERSION)


def latest_version_sql(path: str) -> str:
    """SQL of the newest version at ``path``; each run looks for newer ones."""
    return f"SELECT * FROM parquet.`{path}` WHERE {VERSION} = (SELECT max({VERSION}) FROM parquet.`{path}`)"


def latest_revisions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Collapses a revision log (rows tagged with ``ingest_batch``) to the newest row per key."""
    return latest_rows(spark.read.parquet(path), keys)


class RevisionSink:
    """Appends the rows an update-mode query emits, tagged with the batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, self.path, batch_id)


class IngestSink:
    """Decodes a batch of change records into the tick table and the quarantine.

    Records listed twice inside the batch are merged; ticks are appended by
    date, rejects are written with their reason.  ``after`` is called with
    the batch's ticks once both writes are done.  With ``table`` the catalog
    table of that name shows the new ticks too.
    """

    COLUMNS = [*S.RECORD_KEY, "is_tombstone", "reason", "after_price", "after_volume", "after_dtc_us", "source_lsn", "raw_value"]

    def __init__(self, captured: DataFrame, tick_path: str, quarantine_path: str, after=None, table: str | None = None):
        self.captured = captured
        self.tick_path = tick_path
        self.quarantine_path = quarantine_path
        self.after = after
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Only what is written goes through the merge and into memory.
        records = cdc.merge_copies(cdc.classify_records(batch, self.captured, distinct=False).select(*self.COLUMNS)).persist()
        try:
            ticks = cdc.to_ticks(cdc.decoded(records), "second")
            tables.append_ticks_batch(ticks, self.tick_path, batch_id, self.table)
            tables.write_batch(cdc.rejects(records), self.quarantine_path, batch_id)
        finally:
            records.unpersist()
        if self.after is not None:
            # Read back, so that what follows neither plans nor repeats the decoding.
            self.after(tables.read_batch(_spark(batch), self.tick_path, batch_id), batch_id)


class AuditSink:
    """Writes one flat audit row per decoded change of the batch."""

    def __init__(self, captured: DataFrame, path: str):
        self.captured = captured
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = cdc.decoded(cdc.classify_records(batch, self.captured))
        tables.write_batch(cdc.flatten_changes(changes), self.path, batch_id)


class DrawdownSink:
    """Keeps the all-history maximum drawdown per topic exact for any lateness.

    Each batch's ticks are stored by date, and a tree of summaries renews the hours,
    days and months that hold them, whatever their arrival order.  The months are then
    folded per topic and written as a new result version, so a batch costs the ticks of
    its own hours, the summaries next to them, and one row per topic and month.
    """

    def __init__(self, captured: DataFrame, work: str, store_ticks: bool = True):
        self.captured = captured
        self.store = f"{work}/ticks"
        self.summaries = DrawdownTree(f"{work}/summaries")
        self.result = f"{work}/max_drawdown"
        self.store_ticks = store_ticks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ticks = cdc.to_ticks(cdc.decoded(cdc.classify_records(batch, self.captured)), "second")
        if self.store_ticks:
            tables.append_ticks_batch(ticks, self.store, batch_id)
            ticks = tables.read_batch(_spark(batch), self.store, batch_id)
        self.refresh(ticks, batch_id)

    def refresh(self, ticks: DataFrame, batch_id: int) -> None:
        spark = _spark(ticks)
        self.summaries.update(tables.read_batches(spark, self.store), ticks, batch_id)
        write_version(self.summaries.max_drawdown(spark), self.result, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_latest_version(spark, self.result)


class LiveViewsSink:
    """Keeps the last-hour range, open and close current.

    Stores the batch's ticks, advances ``as_of`` to the newest tick seen so far
    (kept with the result), recomputes the views from the stored ticks of the
    look-back, and writes the whole result as a new version.
    """

    def __init__(self, tick_path: str, result_path: str, tz: str = tm.TEHRAN):
        self.tick_path = tick_path
        self.result = result_path
        self.tz = tz
        self._as_of = None
        self._as_of_loaded = False

    def _previous_as_of(self, spark: SparkSession):
        # Read once per run (after a restart it comes from the stored result),
        # then carried along; it only ever grows.
        if not self._as_of_loaded:
            if tables.exists(spark, self.result):
                self._as_of = tm.as_utc(read_latest_version(spark, self.result).agg(F.max("as_of")).first()[0])
            self._as_of_loaded = True
        return self._as_of

    def refresh(self, ticks: DataFrame, batch_id: int) -> None:
        spark = _spark(ticks)
        newest = tm.as_utc(ticks.agg(F.max("datetime_created")).first()[0])
        previous = self._previous_as_of(spark)
        seen = [t for t in (newest, previous) if t is not None]
        self._as_of = max(seen, default=None)
        as_of = self._as_of or dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)  # no tick yet, so no row either
        since = as_of - views.span_delta(views.LOOK_BACK)
        stored = tables.read_ticks(spark, self.tick_path, since=since)
        write_version(views.recent_views(stored, as_of, self.tz), self.result, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_latest_version(spark, self.result)


class RatioSink:
    """Range ratio of each micro-batch alone, recorded with the batch id."""

    def __init__(self, captured: DataFrame, path: str):
        self.captured = captured
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ticks = cdc.to_ticks(cdc.decoded(cdc.classify_records(batch, self.captured)), "second")
        ratio = drawdown.range_ratio(ticks).select(F.lit(int(batch_id)).cast("long").alias("batch_id"), "topic", "ratio")
        tables.write_batch(ratio, self.path, batch_id)


class MirrorSink:
    """Merges the change stream into a mirror of every source table.

    The winning change per key of each batch (deletes included) is appended to
    a change store partitioned by the key's day; the mirror partitions of the
    touched days are then rebuilt from the store, where the largest log
    position wins whatever the arrival order.  A deleted key keeps a delete
    marker in its day's partition, so a day whose rows were all deleted is
    still rewritten, and reads of the mirror leave deleted rows out.
    """

    def __init__(self, captured: DataFrame, work: str):
        self.captured = captured
        self.store = f"{work}/latest_changes"
        self.mirror = f"{work}/mirror"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = _spark(batch)
        changes = cdc.decoded(cdc.classify_records(batch, self.captured))
        latest = mirror.latest_changes(changes).withColumn(
            "key_date", tm.utc_date(tm.micros_to_instant("key_us"))
        ).persist()
        try:
            span = touched_span(latest, "key_date")
            tables.write_batch(latest, self.store, batch_id, ("key_date",))
            self._rebuild(on_touched_days(spark.read.parquet(self.store), latest, span or (EPOCH, EPOCH), "key_date"))
        finally:
            latest.unpersist()

    def _rebuild(self, changes: DataFrame) -> None:
        """Rewrites the mirror's partitions of the days that ``changes`` hold in full."""
        stored = (
            changes
            .select("topic", "key_us", "key_date", F.col("op_code").alias("_op"), F.col("price").alias("after_price"),
                    F.col("volume").alias("after_volume"), "source_lsn")
        )
        lsn = F.col("source_lsn")
        merged = stored.groupBy("topic", "key_us", "key_date").agg(
            F.max_by("_op", lsn).alias("op_code"),
            F.max_by("after_price", lsn).alias("price"),
            F.max_by("after_volume", lsn).alias("volume"),
            F.max(lsn).alias("source_lsn"),
        )
        state = merged.select(
            "topic",
            tm.micros_to_ntz("key_us").alias("datetime_created"),
            "price",
            "volume",
            "source_lsn",
            (F.col("op_code") == F.lit(mirror.OP_CODES["d"])).alias("deleted"),
            "key_date",
        )
        tables.ensure_schema(_spark(changes), self.mirror, state.schema, ("key_date",))
        state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_date").parquet(
            self.mirror
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.mirror).where(~F.col("deleted")).drop("key_date", "deleted")


class DedupeSink:
    """Appends each change once, at its first arrival.

    Inside a batch the copy with the smallest (partition, offset) is kept;
    across batches a change already recorded by an earlier batch is dropped
    (an anti-join against the first arrivals of the days the batch touched).
    """

    def __init__(self, captured: DataFrame, path: str):
        self.captured = captured
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = _spark(batch)
        changes = cdc.decoded(cdc.classify_records(batch, self.captured))
        firsts = (
            cdc.dedupe_changes(changes)
            .drop("copies")
            .withColumn("key_date", tm.utc_date(F.col("key_time").cast("timestamp")))
            .persist()
        )
        try:
            span = touched_span(firsts, "key_date")
            fresh = firsts
            if span and tables.exists(spark, self.path):
                earlier = (
                    on_touched_days(spark.read.parquet(self.path), firsts, span, "key_date")
                    .where(F.col(tables.INGEST_BATCH) < F.lit(int(batch_id)))
                    .select("topic", "op", "source_lsn", "key_time")
                )
                fresh = firsts.join(earlier, ["topic", "op", "source_lsn", "key_time"], "left_anti")
            tables.write_batch(fresh, self.path, batch_id, ("key_date",))
        finally:
            firsts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("key_date", tables.INGEST_BATCH)
