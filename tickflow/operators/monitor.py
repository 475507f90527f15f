"""Monitoring of capture: record kinds, delays, late ticks, key counts, consumer lag.

All figures are grouped aggregates over decoded records, so they run with a
map-side partial aggregate and shuffle one row per group and task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators.cdc import key_time_us

HLL_LG_K = 14  # sketch size 2^14: about 0.8% standard error, exact for small sets


KINDS = ("r", "c", "u", "d", "tombstones", "rejects")


def record_kinds(records: DataFrame) -> DataFrame:
    """Record identity, broker time and a small integer kind code per record."""
    kind = (
        F.when(F.col("is_tombstone"), F.lit(KINDS.index("tombstones")))
        .when(F.col("reason").isNotNull(), F.lit(KINDS.index("rejects")))
    )
    for op in ("r", "c", "u", "d"):
        kind = kind.when(F.col("op") == op, F.lit(KINDS.index(op)))
    return records.select("topic", "partition", "offset", "timestamp", kind.alias("kind"))


def change_op_counts(kinds: DataFrame) -> DataFrame:
    """Per topic and UTC hour of arrival: records by kind (law: records is their sum).

    ``kinds`` has one row per distinct record (see :func:`record_kinds`).
    """
    return kinds.groupBy("topic", tm.utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(KINDS)],
    )


def capture_latency(changes: DataFrame) -> DataFrame:
    """Delay from source commit to broker, per topic and UTC hour of commit (c, u, d)."""
    latency = F.unix_millis("timestamp") - F.col("source_ts_ms")
    return (
        changes.where(F.col("op").isin("c", "u", "d"))
        .select(
            "topic",
            tm.utc_hour(tm.micros_to_instant("source_ts_us")).alias("hour"),
            latency.alias("latency_ms"),
        )
        .groupBy("topic", "hour")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.max("latency_ms").alias("max_latency_ms"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )


def late_arrivals(changes: DataFrame, limit: str = "1 hour") -> DataFrame:
    """Ticks that reached the topic more than ``limit`` after their row time."""
    t = tm.micros_to_instant("after_dtc_us")
    delay_us = F.unix_micros("timestamp") - F.col("after_dtc_us")
    return (
        changes.where(F.col("after_dtc_us").isNotNull())
        .where(F.col("timestamp") > t + F.expr(f"INTERVAL {limit}"))
        .select(
            "topic",
            "partition",
            "offset",
            "op",
            t.alias("datetime_created"),
            F.col("timestamp").alias("broker_time"),
            F.floor(delay_us / F.lit(tm.MICROS_PER_SECOND)).cast("long").alias("delay_seconds"),
        )
    )


def distinct_keys_changed(changes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Changes per topic and an HLL estimate of the distinct source rows they touched.

    The sketch keeps exact coupons for small sets and a fixed-size register
    array beyond, and partial sketches merge across the shuffle.
    """
    return changes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key_time_us(changes), lg_k)).alias("distinct_rows"),
    )


# ----------------------------------------------------------- consumer positions


def latest_commits(offsets: DataFrame, groups: Sequence[str] | None = None) -> DataFrame:
    """Latest commit per (group, topic, partition): largest time, then largest offset."""
    if groups is not None:
        offsets = offsets.where(F.col("group_id").isin(*groups))
    order = F.struct("committed_at", "committed_offset")
    return (
        offsets.groupBy("group_id", "topic", "partition")
        .agg(F.max(order).alias("_c"))
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("_c.committed_offset").alias("committed"),
            F.col("_c.committed_at").alias("last_commit"),
        )
    )


def end_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition.

    Every group is reported against every partition of the log (a partition
    the group never committed counts from 0), so the result has one row per
    group and partition.
    """
    groups = offsets.select("group_id").distinct()
    grid = end_offsets(log).crossJoin(groups)
    latest = latest_commits(offsets)
    committed = F.coalesce(F.col("committed"), F.lit(0).cast("long"))
    return grid.join(latest, ["group_id", "topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        "end_offset",
        committed.alias("committed"),
        (F.col("end_offset") - committed).alias("lag"),
        "last_commit",
    )


def resume_positions(offsets: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes in each partition it committed: (topic, partition, start)."""
    return latest_commits(offsets, [group]).select("topic", "partition", F.col("committed").alias("start"))


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's resume position (0 without a commit)."""
    start = F.coalesce(F.col("start"), F.lit(0).cast("long"))
    return records.join(positions, ["topic", "partition"], "left").where(F.col("offset") >= start).drop("start")


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for the resume positions (one entry per partition)."""
    spec: dict[str, dict[str, int]] = {}
    for row in positions.toLocalIterator():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start"])
    return json.dumps(spec)


def next_commits(records: DataFrame, group: str) -> DataFrame:
    """New positions to commit once ``records`` are handled: one past the last one read per partition.

    Deletes, tombstones and rejects count too, although they leave no tick.
    """
    return records.groupBy("topic", "partition").agg(
        F.lit(group).alias("group_id"),
        (F.max("offset") + 1).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
    ).select("group_id", "topic", "partition", "committed_offset", "committed_at")


# ------------------------------------------------ result statements (DuckDB)

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY ALL),
latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed,
         max(committed_at) AS last_commit
  FROM group_offsets GROUP BY ALL
),
g AS (SELECT DISTINCT group_id FROM group_offsets)
SELECT g.group_id, e.topic, e."partition", e.end_offset,
       coalesce(l.committed, 0) AS committed,
       e.end_offset - coalesce(l.committed, 0) AS lag,
       l.last_commit AT TIME ZONE 'UTC' AS last_commit
FROM ends e CROSS JOIN g
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition"
"""


def _sql() -> dict[str, str]:
    from tickflow.operators.cdc import CHANGES_SQL, CHANGES_TO_TICKS_SQL, RECORDS_SQL

    return {
        "change_op_counts": f"""
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS records,
       count_if(coalesce(op = 'r', false)) AS r, count_if(coalesce(op = 'c', false)) AS c,
       count_if(coalesce(op = 'u', false)) AS u, count_if(coalesce(op = 'd', false)) AS d,
       count_if(is_tombstone) AS tombstones, count_if(reason IS NOT NULL) AS rejects
FROM ({RECORDS_SQL}) GROUP BY ALL
""",
        "capture_latency_by_hour": f"""
SELECT topic, date_trunc('hour', make_timestamp(source_ts_us)) AS hour, count(*) AS changes,
       max(epoch_ms("timestamp") - source_ts_ms) AS max_latency_ms,
       avg(epoch_ms("timestamp") - source_ts_ms) AS avg_latency_ms
FROM ({CHANGES_SQL}) WHERE op IN ('c', 'u', 'd') GROUP BY ALL
""",
        "late_arrival_report": f"""
SELECT topic, "partition", "offset", op, make_timestamp(after_dtc_us) AS datetime_created,
       "timestamp" AT TIME ZONE 'UTC' AS broker_time,
       floor((epoch_us("timestamp") - after_dtc_us) / 1000000)::BIGINT AS delay_seconds
FROM ({CHANGES_SQL})
WHERE after_dtc_us IS NOT NULL AND epoch_us("timestamp") > after_dtc_us + 3600000000
""",
        "cdc_ingest_resume": f"""
WITH pos AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
  FROM group_offsets WHERE group_id = 'tick-ingest' GROUP BY ALL
)
SELECT t.* FROM ({CHANGES_TO_TICKS_SQL}) t LEFT JOIN pos USING (topic, "partition")
WHERE t."offset" >= coalesce(pos.start, 0)
""",
    }


_STATEMENTS = _sql()
CHANGE_OP_COUNTS_SQL = _STATEMENTS["change_op_counts"]
CAPTURE_LATENCY_BY_HOUR_SQL = _STATEMENTS["capture_latency_by_hour"]
LATE_ARRIVAL_REPORT_SQL = _STATEMENTS["late_arrival_report"]
CDC_INGEST_RESUME_SQL = _STATEMENTS["cdc_ingest_resume"]
