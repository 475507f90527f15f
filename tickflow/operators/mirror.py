"""Source-table state: mirrors rebuilt from changes, merges by key, snapshot diffs.

A captured source table is keyed by its row time.  Replaying its changes by
key -- the change with the largest log position wins -- rebuilds the table;
comparing consecutive full reads derives the changes back.  Everything here is
one ``groupBy`` or one equi-join on the row key, so the work spreads by key
and a hot table is split across tasks like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators.cdc import key_time_us

# Integer codes of the change kinds; integers keep aggregation buffers
# fixed-width so the planner can use a hash aggregate.
OP_CODES = {"r": 0, "c": 1, "u": 2, "d": 3}


def op_code(op: Column | str = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    expr = None
    for name, code in OP_CODES.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None else expr.when(c == name, F.lit(code)))
    return expr


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per (topic, key time): the one with the largest ``source_lsn``.

    Returns topic, key_us, op_code, price, volume, source_lsn, including
    deletes so that an older change arriving later cannot resurrect a row.
    """
    lsn = F.col("source_lsn")
    return (
        changes.select(
            "topic",
            key_time_us(changes).alias("key_us"),
            op_code().alias("_op"),
            "after_price",
            "after_volume",
            "source_lsn",
        )
        .groupBy("topic", "key_us")
        .agg(
            F.max_by("_op", lsn).alias("op_code"),
            F.max_by("after_price", lsn).alias("price"),
            F.max_by("after_volume", lsn).alias("volume"),
            F.max(lsn).alias("source_lsn"),
        )
    )


def visible_rows(latest: DataFrame) -> DataFrame:
    """Rows of the mirror: keys whose winning change is not a delete."""
    return latest.where(F.col("op_code") != OP_CODES["d"]).select(
        "topic",
        tm.micros_to_ntz("key_us").alias("datetime_created"),
        "price",
        "volume",
        "source_lsn",
    )


def mirror_source_tables(changes: DataFrame) -> DataFrame:
    """Current content of every captured source table, rebuilt from its changes."""
    return visible_rows(latest_changes(changes))


def write_mirror(mirror: DataFrame, path: str) -> None:
    """Writes the mirror keyed by (topic, datetime_created): partitioned by topic,
    sorted by key inside the files."""
    (
        mirror.repartitionByRange("topic", "datetime_created")
        .sortWithinPartitions("topic", "datetime_created")
        .write.mode("overwrite")
        .partitionBy("topic")
        .parquet(path)
    )


# ---------------------------------------------------------- merge by key


def is_delete_leftover(ticks: DataFrame) -> Column:
    """Ticks stored from deletes: no prices, row time at the epoch."""
    return (
        (F.unix_micros("datetime_created") == F.lit(0)) & F.col("price").isNull() & F.col("volume").isNull()
    )


def merge_ticks_by_key(ticks: DataFrame) -> DataFrame:
    """Keeps, per (topic, datetime_created), only the tick with the largest ``seq``.

    ``ticks`` is the existing table unioned with incoming ticks; leftovers of
    deletes are dropped and exact repeats collapse to one row.
    """
    seq = F.col("seq")
    return (
        ticks.where(~is_delete_leftover(ticks))
        .groupBy("topic", "datetime_created")
        .agg(
            F.max_by("price", seq).alias("price"),
            F.max_by("volume", seq).alias("volume"),
            F.max(seq).alias("seq"),
        )
    )


# ----------------------------------------------------------- snapshots

SNAPSHOT_KEY = ["schema_name", "table_name", "datetime_created"]


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Full reads with rows read twice (overlapping split bounds) merged."""
    return snapshots.distinct()


def snapshot_bootstrap(snapshots: DataFrame, captured: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Rows that existed before capture began, as snapshot-read (``op = r``) changes.

    Uses the full read at ``at`` (default: the earliest); tables missing from
    the catalog of captured tables are left out.
    """
    if at is None:
        at = tm.as_utc(snapshots.agg(F.min("taken_at")).first()[0])
    rows = distinct_snapshot_rows(
        snapshots.where(F.col("taken_at") == F.lit(tm.utc_instant(at)).cast("timestamp")).select(
            *SNAPSHOT_KEY, "price", "volume"
        )
    )
    topics = captured.select("schema_name", "table_name", "topic")
    return rows.join(topics, ["schema_name", "table_name"], "inner").select(
        "topic", "datetime_created", F.lit("r").alias("op"), "price", "volume"
    )


def rebuild_from_snapshot(snapshots: DataFrame, changes: DataFrame, captured: DataFrame, at: dt.datetime) -> DataFrame:
    """Content of every captured table from the full read at ``at`` and the changes committed after it.

    For when the log before ``at`` is lost or broken.  Snapshot rows count as the oldest
    change of their key, so one aggregation by key picks what is left; ``from_log`` tells
    whether a change decided.  The order of arrival and repeated rows do not matter.
    """
    instant = F.lit(tm.utc_instant(at)).cast("timestamp")
    topics = captured.select("schema_name", "table_name", "topic")
    start = snapshots.where(F.col("taken_at") == instant).join(topics, ["schema_name", "table_name"]).select(
        "topic",
        F.unix_micros(F.col("datetime_created").cast("timestamp")).alias("key_us"),
        F.struct(F.lit(False).alias("from_log"), F.lit(None).cast("long").alias("lsn"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")).alias("order"),
        F.lit("r").alias("op"),
        "price",
        "volume",
    )
    later = changes.where(F.col("source_ts_us") > F.unix_micros(instant)).select(
        "topic",
        key_time_us(changes).alias("key_us"),
        F.struct(F.lit(True).alias("from_log"), F.col("source_lsn").alias("lsn"), "partition", "offset").alias("order"),
        "op",
        F.col("after_price").alias("price"),
        F.col("after_volume").alias("volume"),
    )
    last = start.unionByName(later).groupBy("topic", "key_us").agg(F.max_by(F.struct("op", "price", "volume", "order.from_log"), "order").alias("last"))
    return last.where(F.col("last.op") != "d").select(
        "topic", tm.micros_to_ntz("key_us").alias("datetime_created"), "last.price", "last.volume", "last.from_log"
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between consecutive full reads of each table.

    Each read is compared with the one before it; a key only in the newer is
    ``c``, only in the older ``d``, and ``u`` when price, volume or note differ
    (nulls equal to nulls).  ``taken_at`` is the newer instant.
    """
    rows = distinct_snapshot_rows(snapshots.select("taken_at", *SNAPSHOT_KEY, "price", "volume", "note"))
    instants = rows.select("taken_at").distinct()
    pairs = instants.withColumn("prev", F.lag("taken_at").over(Window.orderBy("taken_at"))).where(
        F.col("prev").isNotNull()
    )
    newer = rows.join(pairs.select("taken_at"), "taken_at").select(
        "taken_at",
        *SNAPSHOT_KEY,
        F.col("price").alias("after_price"),
        F.col("volume").alias("after_volume"),
        F.col("note").alias("after_note"),
        F.lit(True).alias("_in_new"),
    )
    older = rows.join(pairs.select(F.col("prev").alias("taken_at"), F.col("taken_at").alias("_newer")), "taken_at").select(
        F.col("_newer").alias("taken_at"),
        *SNAPSHOT_KEY,
        F.col("price").alias("before_price"),
        F.col("volume").alias("before_volume"),
        F.col("note").alias("before_note"),
        F.lit(True).alias("_in_old"),
    )
    both = newer.join(older, ["taken_at", *SNAPSHOT_KEY], "full_outer")
    changed = ~(
        F.col("before_price").eqNullSafe(F.col("after_price"))
        & F.col("before_volume").eqNullSafe(F.col("after_volume"))
        & F.col("before_note").eqNullSafe(F.col("after_note"))
    )
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(changed, F.lit("u"))
    )
    return both.withColumn("op", op).where(F.col("op").isNotNull()).select(
        "taken_at",
        *SNAPSHOT_KEY,
        "op",
        "before_price",
        "before_volume",
        "before_note",
        "after_price",
        "after_volume",
        "after_note",
    )


def log_state_at(changes: DataFrame, instants: DataFrame) -> DataFrame:
    """Mirror of the source tables as the log implies it at each ``taken_at`` of ``instants``.

    Each change counts from the first instant at or after its commit (snapshot
    reads from the first of all).  The winner per row key and instant is carried
    forward to the key's next change, so the plan is the same for any number of
    instants.  Keys whose winner is a delete, or without a change yet, give no row.
    """
    times = instants.agg(F.sort_array(F.collect_set("taken_at"))).scalar()
    committed = F.timestamp_micros("source_ts_us")
    earlier = F.size(F.filter("_times", lambda t: t < committed))
    dated = (
        changes.where(F.col("source_lsn").isNotNull())
        .withColumn("_times", times)
        .withColumn("_slot", F.when(F.col("op") == "r", F.lit(0)).when(F.col("source_ts_us").isNotNull(), earlier))
        .where(F.col("_slot") < F.size("_times"))
    )
    lsn = F.col("source_lsn")
    winners = (
        dated.select("topic", key_time_us(dated).alias("key_us"), "_slot", op_code().alias("_op"), "after_price", "after_volume", "source_lsn")
        .groupBy("topic", "key_us", "_slot")
        .agg(
            F.max(lsn).alias("lsn"),
            F.max_by("_op", lsn).alias("op_code"),
            F.max_by("after_price", lsn).alias("price"),
            F.max_by("after_volume", lsn).alias("volume"),
        )
    )
    by_key = Window.partitionBy("topic", "key_us").orderBy("_slot")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = winners.select(
        "topic",
        "key_us",
        "_slot",
        F.lead("_slot").over(by_key).alias("_next"),
        F.max(F.struct("lsn", "op_code", "price", "volume")).over(so_far).alias("_state"),
    ).where(F.col("_state.op_code") != OP_CODES["d"])
    until = F.coalesce("_next", F.size("_times"))
    return (
        state.withColumn("_times", times)
        .withColumn("taken_at", F.explode(F.slice("_times", F.col("_slot") + 1, until - F.col("_slot"))))
        .select("taken_at", "topic", tm.micros_to_ntz("key_us").alias("datetime_created"), "_state.price", "_state.volume")
    )


def reconcile(changes: DataFrame, snapshots: DataFrame, captured: DataFrame) -> DataFrame:
    """Every disagreement between the log-implied state and full reads of the tables.

    ``kind`` is ``only_in_log``, ``only_in_snapshot`` or ``different`` (price or
    volume differ, nulls equal to nulls).
    """
    log = log_state_at(changes, snapshots).select(
        "taken_at", "topic", "datetime_created", F.col("price").alias("log_price"), F.col("volume").alias("log_volume"),
        F.lit(True).alias("_in_log"),
    )
    topics = captured.select("schema_name", "table_name", "topic")
    snap = (
        distinct_snapshot_rows(snapshots.select("taken_at", *SNAPSHOT_KEY, "price", "volume"))
        .join(topics, ["schema_name", "table_name"], "inner")
        .select(
            "taken_at", "topic", "datetime_created", F.col("price").alias("snap_price"),
            F.col("volume").alias("snap_volume"), F.lit(True).alias("_in_snap"),
        )
    )
    both = log.join(snap, ["taken_at", "topic", "datetime_created"], "full_outer")
    same = F.col("log_price").eqNullSafe(F.col("snap_price")) & F.col("log_volume").eqNullSafe(F.col("snap_volume"))
    kind = (
        F.when(F.col("_in_snap").isNull(), F.lit("only_in_log"))
        .when(F.col("_in_log").isNull(), F.lit("only_in_snapshot"))
        .when(~same, F.lit("different"))
    )
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "taken_at", "topic", "datetime_created", "kind", "log_price", "log_volume", "snap_price", "snap_volume"
    )


# ------------------------------------------------ result statements (DuckDB)

UPSERT_TICKS_BY_KEY_SQL = """
SELECT topic, datetime_created AT TIME ZONE 'UTC' AS datetime_created,
       arg_max(struct_pack(p := price, v := volume), seq).p AS price,
       arg_max(struct_pack(p := price, v := volume), seq).v AS volume,
       max(seq) AS seq
FROM (
  SELECT * FROM stored_ticks
  WHERE NOT (datetime_created = TIMESTAMPTZ '1970-01-01 00:00:00+00' AND price IS NULL AND volume IS NULL)
)
GROUP BY ALL
"""

SNAPSHOT_BOOTSTRAP_SQL = """
SELECT DISTINCT c.topic, s.datetime_created, 'r' AS op, s.price, s.volume
FROM table_snapshots s
JOIN captured_tables c USING (schema_name, table_name)
WHERE s.taken_at = (SELECT min(taken_at) FROM table_snapshots)
"""

DIFF_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT taken_at, schema_name, table_name, datetime_created, price, volume, note FROM table_snapshots),
i AS (SELECT taken_at, lag(taken_at) OVER (ORDER BY taken_at) AS prev FROM (SELECT DISTINCT taken_at FROM s)),
n AS (SELECT s.* FROM s JOIN i USING (taken_at) WHERE i.prev IS NOT NULL),
o AS (SELECT i.taken_at AS newer, s.* EXCLUDE (taken_at) FROM s JOIN i ON s.taken_at = i.prev)
SELECT coalesce(n.taken_at, o.newer) AS taken_at,
       coalesce(n.schema_name, o.schema_name) AS schema_name,
       coalesce(n.table_name, o.table_name) AS table_name,
       coalesce(n.datetime_created, o.datetime_created) AS datetime_created,
       CASE WHEN o.newer IS NULL THEN 'c' WHEN n.taken_at IS NULL THEN 'd' ELSE 'u' END AS op,
       o.price AS before_price, o.volume AS before_volume, o.note AS before_note,
       n.price AS after_price, n.volume AS after_volume, n.note AS after_note
FROM n FULL OUTER JOIN o
  ON n.taken_at = o.newer AND n.schema_name = o.schema_name AND n.table_name = o.table_name
 AND n.datetime_created = o.datetime_created
WHERE o.newer IS NULL OR n.taken_at IS NULL
   OR n.price IS DISTINCT FROM o.price OR n.volume IS DISTINCT FROM o.volume OR n.note IS DISTINCT FROM o.note
"""


def _mirror_sql() -> str:
    from tickflow.operators.cdc import CHANGES_SQL

    return f"""
WITH w AS (
  SELECT topic, coalesce(after_dtc_us, before_dtc_us) AS k,
         arg_max({{'op': op, 'p': after_price, 'v': after_volume}}, source_lsn) AS x,
         max(source_lsn) AS source_lsn
  FROM ({CHANGES_SQL}) GROUP BY ALL
)
SELECT topic, make_timestamp(k) AS datetime_created, x.p AS price, x.v AS volume, source_lsn
FROM w WHERE x.op <> 'd'
"""


MIRROR_SOURCE_TABLES_SQL = _mirror_sql()


def _reconcile_sql() -> str:
    from tickflow.operators.cdc import CHANGES_SQL

    return f"""
WITH c AS ({CHANGES_SQL}),
t AS (SELECT DISTINCT taken_at FROM table_snapshots),
e AS (SELECT t.taken_at, c.* FROM c JOIN t ON c.op = 'r' OR c.source_ts_us <= epoch_us(t.taken_at)),
w AS (
  SELECT taken_at, topic, coalesce(after_dtc_us, before_dtc_us) AS k,
         arg_max({{'op': op, 'p': after_price, 'v': after_volume}}, source_lsn) AS x
  FROM e GROUP BY ALL
),
l AS (
  SELECT taken_at, topic, make_timestamp(k) AS datetime_created, x.p AS log_price, x.v AS log_volume
  FROM w WHERE x.op <> 'd'
),
s AS (
  SELECT DISTINCT s.taken_at, c.topic, s.datetime_created, s.price AS snap_price, s.volume AS snap_volume
  FROM table_snapshots s JOIN captured_tables c USING (schema_name, table_name)
)
SELECT coalesce(l.taken_at, s.taken_at) AT TIME ZONE 'UTC' AS taken_at,
       coalesce(l.topic, s.topic) AS topic,
       coalesce(l.datetime_created, s.datetime_created) AS datetime_created,
       CASE WHEN s.topic IS NULL THEN 'only_in_log' WHEN l.topic IS NULL THEN 'only_in_snapshot'
            ELSE 'different' END AS kind,
       l.log_price, l.log_volume, s.snap_price, s.snap_volume
FROM l FULL OUTER JOIN s
  ON l.taken_at = s.taken_at AND l.topic = s.topic AND l.datetime_created = s.datetime_created
WHERE l.topic IS NULL OR s.topic IS NULL
   OR l.log_price IS DISTINCT FROM s.snap_price OR l.log_volume IS DISTINCT FROM s.snap_volume
"""


RECONCILE_LOG_WITH_SNAPSHOTS_SQL = _reconcile_sql()


def _rebuild_sql() -> str:
    from tickflow.operators.cdc import CHANGES_SQL

    return f"""
WITH s AS (
  SELECT DISTINCT c.topic, s.datetime_created, s.price, s.volume
  FROM table_snapshots s JOIN captured_tables c USING (schema_name, table_name)
  WHERE s.taken_at = TIMESTAMPTZ '2024-03-08 00:00:00+00'
),
l AS (
  SELECT topic, make_timestamp(coalesce(after_dtc_us, before_dtc_us)) AS datetime_created, op, after_price, after_volume
  FROM ({CHANGES_SQL}) WHERE source_ts_us > epoch_us(TIMESTAMPTZ '2024-03-08 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY topic, coalesce(after_dtc_us, before_dtc_us) ORDER BY source_lsn DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT topic, datetime_created, CASE WHEN l.op IS NULL THEN s.price ELSE after_price END AS price,
       CASE WHEN l.op IS NULL THEN s.volume ELSE after_volume END AS volume, l.op IS NOT NULL AS from_log
FROM s FULL OUTER JOIN l USING (topic, datetime_created) WHERE l.op IS DISTINCT FROM 'd'
"""


REBUILD_MIRROR_FROM_SNAPSHOT_SQL = _rebuild_sql()
