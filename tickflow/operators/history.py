"""What a captured table held over time, and what later changes corrected.

Version history gives every state of a source row the span it was valid for, so any
past state is a filter.  Corrections compare bars over all stored ticks, which keep
superseded and deleted prices, with bars over the rows that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators.cdc import CHANGES_SQL, CHANGES_TO_TICKS_MICRO_SQL, DEDUPE_CHANGES_SQL, key_time_us
from tickflow.operators.mirror import MIRROR_SOURCE_TABLES_SQL

RECORD_POSITION = ("source_lsn", "partition", "offset")


def row_version_history(changes: DataFrame) -> DataFrame:
    """One row per version of a source row, with the span it was valid for.

    Every insert, update or snapshot read opens a version, and the row's next change
    ends it.  ``valid_from`` is null for rows that existed before capture began, and
    ``valid_to`` for those still there.  Redelivered copies of a change count once.

    One shuffle by source row serves both the merge of copies and the ordering, and a
    source row has few changes, so no task waits on a busy table.
    """
    values = F.struct("after_price", "after_volume", "source_ts_us")
    first = F.struct("partition", "offset")
    merged = (
        changes.select("topic", key_time_us(changes).alias("key_us"), "op", *RECORD_POSITION, "after_price", "after_volume", "source_ts_us")
        .repartition("topic", "key_us")
        .groupBy("topic", "key_us", "op", "source_lsn")
        .agg(F.min_by(values, first).alias("values"), F.min(first).alias("first"))
    )
    in_order = Window.partitionBy("topic", "key_us").orderBy("source_lsn", "first")
    opens = F.col("op") != "d"
    return (
        merged.withColumn("version", F.sum(F.when(opens, 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_us", F.lead("values.source_ts_us").over(in_order))
        .where(opens)
        .select(
            "topic",
            tm.micros_to_ntz("key_us").alias("datetime_created"),
            F.col("version").cast("long").alias("version"),
            "op",
            F.col("values.after_price").alias("price"),
            F.col("values.after_volume").alias("volume"),
            F.when(F.col("op") != "r", tm.micros_to_instant("values.source_ts_us")).alias("valid_from"),
            tm.micros_to_instant("next_us").alias("valid_to"),
        )
    )


def state_at(versions: DataFrame, instant: Column) -> DataFrame:
    """Rows of the source tables as they were at an instant, from their version history."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= instant)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


def bars_changed_by_corrections(changes: DataFrame) -> DataFrame:
    """Hourly bars that differ between all stored ticks and the rows that are left.

    A source row's ticks share its key time, so they are first folded into one row: its
    earliest, latest, lowest and highest stored price, and the price it has now, if it is
    still there.  Both bars of a window then come from one aggregation over these rows,
    which takes superseded prices back without joining ticks to rows.
    """
    position, price = F.struct(*RECORD_POSITION), F.col("after_price")
    stored = F.col("after_dtc_us").isNotNull()
    ordered = F.when(stored, position)
    rows = (
        changes.select("topic", key_time_us(changes).alias("key_us"), "after_dtc_us", "op", "after_price", *RECORD_POSITION)
        .groupBy("topic", "key_us")
        .agg(
            F.min_by(price, ordered).alias("first"),
            F.max_by(price, ordered).alias("last"),
            F.min(F.when(stored, price)).alias("low"),
            F.max(F.when(stored, price)).alias("high"),
            F.count(F.when(stored, 1)).alias("ticks"),
            F.max_by(F.struct("op", price.alias("price")), F.col("source_lsn")).alias("now"),
        )
        .where("ticks > 0")
    )
    left = F.col("now.op") != "d"
    now, at = F.when(left, F.col("now.price")), F.col("key_us")
    bars = rows.groupBy("topic", tm.utc_hour(tm.micros_to_instant("key_us")).alias("window_start")).agg(
        F.min_by("first", at).alias("old_open"),
        F.max_by("last", at).alias("old_close"),
        F.min("low").alias("old_min"),
        F.max("high").alias("old_max"),
        F.min_by(now, F.when(left, at)).alias("new_open"),
        F.max_by(now, F.when(left, at)).alias("new_close"),
        F.min(now).alias("new_min"),
        F.max(now).alias("new_max"),
        F.count(F.when(left, 1)).alias("rows_left"),
    )
    differs = F.col("rows_left") == 0
    for price in ("open", "close", "min", "max"):
        differs = differs | ~F.col(f"old_{price}").eqNullSafe(F.col(f"new_{price}"))
    return bars.where(differs)


# ------------------------------------------------ result statements (DuckDB)

ROW_VERSION_HISTORY_SQL = f"""
WITH c AS (
  SELECT topic, coalesce(after_dtc_us, before_dtc_us) AS k, op, source_lsn, "partition", "offset", after_price, after_volume, source_ts_us
  FROM ({CHANGES_SQL}) SEMI JOIN ({DEDUPE_CHANGES_SQL}) USING (topic, "partition", "offset")
),
v AS (
  SELECT *, lead(source_ts_us) OVER w AS next_us, count(*) FILTER (op <> 'd') OVER w AS version
  FROM c WINDOW w AS (PARTITION BY topic, k ORDER BY source_lsn, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT topic, make_timestamp(k) AS datetime_created, version, op, after_price AS price, after_volume AS volume,
       CASE WHEN op <> 'r' THEN make_timestamp(source_ts_us) END AS valid_from, make_timestamp(next_us) AS valid_to
FROM v WHERE op <> 'd'
"""


_POSITION = 'datetime_created, seq, "partition", "offset"'

BARS_CHANGED_BY_CORRECTIONS_SQL = f"""
WITH o AS (
  SELECT topic, date_trunc('hour', datetime_created) AS window_start,
         first(price ORDER BY {_POSITION}) AS old_open, last(price ORDER BY {_POSITION}) AS old_close,
         min(price) AS old_min, max(price) AS old_max
  FROM ({CHANGES_TO_TICKS_MICRO_SQL}) GROUP BY ALL
),
n AS (
  SELECT topic, date_trunc('hour', datetime_created) AS window_start,
         first(price ORDER BY datetime_created) AS new_open, last(price ORDER BY datetime_created) AS new_close,
         min(price) AS new_min, max(price) AS new_max, count(*) AS rows_left
  FROM ({MIRROR_SOURCE_TABLES_SQL}) GROUP BY ALL
)
SELECT topic, window_start, old_open, old_close, old_min, old_max, new_open, new_close, new_min, new_max,
       coalesce(rows_left, 0) AS rows_left
FROM o LEFT JOIN n USING (topic, window_start)
WHERE rows_left IS NULL OR old_open IS DISTINCT FROM new_open OR old_close IS DISTINCT FROM new_close
   OR old_min IS DISTINCT FROM new_min OR old_max IS DISTINCT FROM new_max
"""
