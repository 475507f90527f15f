"""Last-hour views: range, open and close per clock hour of the recent ticks.

The look-back keeps ticks with ``datetime_created >= as_of - span`` (bound
included, no upper bound) *before* bucketing, so the oldest hour is usually
partial and its open is the first tick after the cut-off.  ``as_of`` is an
explicit instant so results repeat; :func:`latest_time` gives the usual
choice, the newest tick.  Passing it as a literal lets the filter reach the
Parquet scan (row-group statistics and, on a date-partitioned table, partition
pruning).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators.bars import RECORD_ORDER, TIME_ORDER

LOOK_BACK = "1 hour"


def latest_time(ticks: DataFrame) -> dt.datetime | None:
    """Newest ``datetime_created`` as a driver-side value (one scalar)."""
    return tm.as_utc(ticks.agg(F.max("datetime_created")).first()[0])


def _as_of_col(as_of: dt.datetime | Column | None) -> Column:
    """The look-back's reference instant; ``None`` means the current time."""
    if as_of is None:
        return F.current_timestamp()
    return as_of if isinstance(as_of, Column) else F.lit(tm.utc_instant(as_of)).cast("timestamp")


def trailing(ticks: DataFrame, as_of: dt.datetime | Column | None = None, span: str = LOOK_BACK) -> DataFrame:
    """Ticks at or after ``as_of - span`` (``as_of`` defaults to the current time; a
    naive ``datetime`` is UTC)."""
    bound = _as_of_col(as_of) - F.expr(f"INTERVAL {span}")
    out = ticks.where(F.col("datetime_created") >= bound)
    if "date" in ticks.columns and isinstance(as_of, dt.datetime):
        lower = tm.utc_instant(as_of) - span_delta(span)
        out = out.where(F.col("date") >= F.lit(lower.date()))
    return out


def span_delta(span: str) -> dt.timedelta:
    """``"1 hour"`` as a ``timedelta``."""
    n, unit = span.split()
    unit = unit.rstrip("s").lower()
    return dt.timedelta(**{f"{unit}s": int(n)})


def recent_range(ticks: DataFrame, as_of, tz: str = tm.TEHRAN, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Lowest and highest price per series and local clock hour of the look-back."""
    return (
        trailing(ticks, as_of)
        .groupBy(*by, tm.local_hour_start("datetime_created", tz).alias("hour"))
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )


def _edge(ticks: DataFrame, as_of, tz: str, by: Sequence[str], last: bool, order: Sequence[str]) -> DataFrame:
    o = F.struct(*order)
    pick = F.max_by if last else F.min_by
    name = "close_price" if last else "open_price"
    return (
        trailing(ticks, as_of)
        .groupBy(*by, tm.local_hour_start("datetime_created", tz).alias("hour"))
        .agg(pick(F.struct("price", "datetime_created"), o).alias("_e"))
        .select(*by, "hour", F.col("_e.price").alias(name), F.col("_e.datetime_created").alias("datetime_created"))
    )


def recent_open(ticks: DataFrame, as_of, tz: str = tm.TEHRAN, by: Sequence[str] = ("topic",)) -> DataFrame:
    """First tick per series and local hour of the look-back, with its time."""
    return _edge(ticks, as_of, tz, by, last=False, order=TIME_ORDER)


def recent_close(ticks: DataFrame, as_of, tz: str = tm.TEHRAN, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Last tick per series and local hour of the look-back, with its time."""
    return _edge(ticks, as_of, tz, by, last=True, order=TIME_ORDER)


def recent_views(
    ticks: DataFrame,
    as_of,
    tz: str = tm.TEHRAN,
    by: Sequence[str] = ("topic",),
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Range, open and close of the look-back in one aggregation, with ``as_of`` on every row."""
    o = F.struct(*order)
    edge = F.struct("price", "datetime_created")
    return (
        trailing(ticks, as_of)
        .groupBy(*by, tm.local_hour_start("datetime_created", tz).alias("hour"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min_by(edge, o).alias("_o"),
            F.max_by(edge, o).alias("_c"),
        )
        .select(
            *by,
            "hour",
            "min_price",
            "max_price",
            F.col("_o.price").alias("open_price"),
            F.col("_o.datetime_created").alias("open_time"),
            F.col("_c.price").alias("close_price"),
            F.col("_c.datetime_created").alias("close_time"),
            _as_of_col(as_of).alias("as_of"),
        )
    )


def tick_local_times(ticks: DataFrame, tz: str = tm.TEHRAN) -> DataFrame:
    """Each tick's UTC hour, local hour (as an instant) and local wall-clock time."""
    return ticks.select(
        "topic",
        "seq",
        "datetime_created",
        tm.utc_hour("datetime_created").alias("utc_hour"),
        tm.local_hour_start("datetime_created", tz).alias("tehran_hour"),
        tm.local_time("datetime_created", tz).alias("tehran_local"),
    )


VIEW_NAMES = ("min_max_price_last_hour", "open_price_last_hour", "close_price_last_hour", "max_drawdown_view")


def register_views(spark: SparkSession, ticks: DataFrame, as_of, tz: str = tm.TEHRAN) -> dict[str, DataFrame]:
    """Registers the four live results as temporary views and returns them by name.

    The views are lazy: each SQL read recomputes from ``ticks``.
    """
    from tickflow.operators import drawdown

    views = {
        "min_max_price_last_hour": recent_range(ticks, as_of, tz),
        "open_price_last_hour": recent_open(ticks, as_of, tz),
        "close_price_last_hour": recent_close(ticks, as_of, tz),
        "max_drawdown_view": drawdown.max_drawdown(ticks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


LAST_HOUR_SQL = """
SELECT r.topic, r.hour, r.min_price, r.max_price,
       o.open_price, o.datetime_created AS open_time,
       c.close_price, c.datetime_created AS close_time,
       d.max_drawdown
FROM min_max_price_last_hour r
JOIN open_price_last_hour o ON o.topic = r.topic AND o.hour = r.hour
JOIN close_price_last_hour c ON c.topic = r.topic AND c.hour = r.hour
LEFT JOIN max_drawdown_view d ON d.topic = r.topic
"""


# ------------------------------------------------ result statements (DuckDB)
# DuckDB statements for the last-hour views over stored_ticks.

_TEHRAN_HOUR = (
    "date_trunc('hour', (datetime_created AT TIME ZONE 'UTC') + INTERVAL 210 MINUTE) - INTERVAL 210 MINUTE"
)
_RECENT = "(SELECT * FROM stored_ticks WHERE datetime_created >= (SELECT max(datetime_created) FROM stored_ticks) - INTERVAL 1 HOUR)"

TRAILING_TICKS_SQL = f"""
SELECT topic, price, volume, datetime_created AT TIME ZONE 'UTC' AS datetime_created, seq FROM {_RECENT}
"""

RECENT_RANGE_SQL = f"""
SELECT topic, {_TEHRAN_HOUR} AS hour, min(price) AS min_price, max(price) AS max_price
FROM {_RECENT} GROUP BY ALL
"""

RECENT_OPEN_SQL = f"""
SELECT topic, {_TEHRAN_HOUR} AS hour,
       first(price ORDER BY datetime_created, seq) AS open_price,
       first(datetime_created AT TIME ZONE 'UTC' ORDER BY datetime_created, seq) AS datetime_created
FROM {_RECENT} GROUP BY ALL
"""

RECENT_CLOSE_SQL = f"""
SELECT topic, {_TEHRAN_HOUR} AS hour,
       last(price ORDER BY datetime_created, seq) AS close_price,
       last(datetime_created AT TIME ZONE 'UTC' ORDER BY datetime_created, seq) AS datetime_created
FROM {_RECENT} GROUP BY ALL
"""

TICK_LOCAL_TIMES_SQL = f"""
SELECT topic, seq, datetime_created AT TIME ZONE 'UTC' AS datetime_created,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS utc_hour,
       {_TEHRAN_HOUR} AS tehran_hour,
       (datetime_created AT TIME ZONE 'UTC') + INTERVAL 210 MINUTE AS tehran_local
FROM stored_ticks
"""

READ_TICKS_SINCE_SQL = """
SELECT topic, price, volume, datetime_created AT TIME ZONE 'UTC' AS datetime_created, seq
FROM stored_ticks
WHERE datetime_created >= TIMESTAMPTZ '2024-02-28 00:00:00+00'
ORDER BY topic, datetime_created, seq
"""


def _recent_views_from_changes_sql() -> str:
    from tickflow.operators.cdc import CHANGES_TO_TICKS_SQL

    order = 'datetime_created, seq, "partition", "offset"'
    hour = "date_trunc('hour', datetime_created + INTERVAL 210 MINUTE) - INTERVAL 210 MINUTE"
    return f"""
WITH t AS ({CHANGES_TO_TICKS_SQL}),
a AS (SELECT max(datetime_created) AS as_of FROM t),
r AS (SELECT t.* FROM t, a WHERE t.datetime_created >= a.as_of - INTERVAL 1 HOUR)
SELECT topic, {hour} AS hour, min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY {order}) AS open_price, first(datetime_created ORDER BY {order}) AS open_time,
       last(price ORDER BY {order}) AS close_price, last(datetime_created ORDER BY {order}) AS close_time,
       (SELECT as_of FROM a) AS as_of
FROM r GROUP BY ALL
"""


RECENT_VIEWS_FROM_CHANGES_SQL = _recent_views_from_changes_sql()


def _live_results_sql() -> str:
    from tickflow.operators.cdc import CHANGES_TO_TICKS_SQL

    order = 'datetime_created, seq, "partition", "offset"'
    hour = "date_trunc('hour', datetime_created + INTERVAL 210 MINUTE) - INTERVAL 210 MINUTE"
    return f"""
WITH l AS (SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM change_log),
t AS (
  SELECT DATE '1970-01-01' AS day, topic, price, datetime_created AT TIME ZONE 'UTC' AS datetime_created, seq, -1 AS "partition", -1 AS "offset"
  FROM stored_ticks
  UNION ALL
  SELECT day, topic, price, datetime_created, seq, "partition", "offset" FROM ({CHANGES_TO_TICKS_SQL}) JOIN l USING (topic, "partition", "offset")
),
s AS (SELECT read_date, t.* FROM (SELECT DISTINCT day AS read_date FROM l) JOIN t ON day <= read_date),
a AS (SELECT read_date, max(datetime_created) AS as_of FROM s GROUP BY ALL),
i AS (SELECT read_date, topic, datetime_created, max(price)::BIGINT AS hi, min(price)::BIGINT AS lo FROM s WHERE price IS NOT NULL GROUP BY ALL),
p AS (
  SELECT *, max(hi) OVER (PARTITION BY read_date, topic ORDER BY datetime_created ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM i
),
m AS (SELECT read_date, topic, max(peak - lo) AS max_drawdown FROM p GROUP BY ALL),
h AS (
  SELECT read_date, topic, {hour} AS hour, min(price) AS min_price, max(price) AS max_price,
         first(price ORDER BY {order}) AS open_price, last(price ORDER BY {order}) AS close_price, any_value(as_of) AS as_of
  FROM s JOIN a USING (read_date) WHERE datetime_created >= as_of - INTERVAL 1 HOUR GROUP BY ALL
)
SELECT read_date, topic, hour, min_price, max_price, open_price, close_price, max_drawdown, as_of
FROM h LEFT JOIN m USING (read_date, topic)
"""


LIVE_RESULTS_BY_NAME_SQL = _live_results_sql()
