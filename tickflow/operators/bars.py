"""Open, high, low and close bars.

A bar is one aggregation: the open and close are the prices of the first and
last tick in a total order (``min_by``/``max_by`` keep a null price, as a bar's
edge tick may have one), and the range skips nulls.  All four prices come
from the same ``groupBy`` so each bar costs one shuffle with a map-side
partial aggregate, on batch and streaming inputs alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import times as tm

TIME_ORDER = ("datetime_created", "seq")
# Record order used for ticks decoded from the change log: the record
# identity breaks the remaining ties between redelivered copies.
RECORD_ORDER = ("datetime_created", "seq", "partition", "offset")


def _order(order: Sequence[str]) -> Column:
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def bar_columns(order: Sequence[str] = TIME_ORDER, ticks: bool = True) -> list[Column]:
    """Aggregate expressions of a bar, in the published column order."""
    o = _order(order)
    cols = [
        F.min_by("price", o).alias("open_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.max_by("price", o).alias("close_price"),
    ]
    if ticks:
        cols.append(F.count(F.lit(1)).alias("ticks"))
    return cols


def _bars(df: DataFrame, keys: Sequence[str], order: Sequence[str], ticks: bool = True) -> DataFrame:
    """Open, high, low, close (and tick count) per group.

    For a two-part order such as (time, seq) the bar is built in two hash
    aggregations: first per group and instant, ordering by the second part,
    then per group, ordering by the instant.  Both keep fixed-width buffers,
    so both run as hash aggregates with map-side combining, which is faster
    than one sort-based aggregate over a struct ordering.  Longer orders use
    the struct ordering directly.
    """
    if len(order) != 2:
        return df.groupBy(*keys).agg(*bar_columns(order, ticks))
    first, second = order
    names = [str(k) for k in keys]
    per_instant = df.groupBy(*names, first).agg(
        F.min_by("price", F.col(second)).alias("_o"),
        F.max_by("price", F.col(second)).alias("_c"),
        F.max("price").alias("_hi"),
        F.min("price").alias("_lo"),
        F.count(F.lit(1)).alias("_n"),
    )
    cols = [
        F.min_by("_o", F.col(first)).alias("open_price"),
        F.max("_hi").alias("max_price"),
        F.min("_lo").alias("min_price"),
        F.max_by("_c", F.col(first)).alias("close_price"),
    ]
    if ticks:
        cols.append(F.sum("_n").alias("ticks"))
    return per_instant.groupBy(*names).agg(*cols)


def ohlc(
    ticks: DataFrame,
    bucket: str = "hour",
    tz: str = "UTC",
    by: Sequence[str] = ("topic",),
    order: Sequence[str] = TIME_ORDER,
    name: str | None = None,
) -> DataFrame:
    """Bars per series and clock bucket ('minute', 'hour' on the ``tz`` clock, or 'day').

    Hours without ticks give no row.  ``order`` chooses which tick opens and
    closes a bar: time order by default, or ``("seq",)`` for arrival order.
    """
    if bucket == "hour":
        b = tm.local_hour_start("datetime_created", tz)
    elif bucket == "day":
        if tz.upper() != "UTC":
            raise ValueError("day bars are on the UTC calendar")
        b = tm.utc_date("datetime_created")
    else:
        b = tm.floor_to("datetime_created", bucket)
    name = name or bucket
    return _bars(ticks.withColumn(name, b), [*by, name], order)


def hourly_ohlc(ticks: DataFrame, tz: str = "UTC", by: Sequence[str] = ("topic",)) -> DataFrame:
    return ohlc(ticks, "hour", tz, by)


def ohlc_arrival(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Hourly UTC bars whose open and close follow arrival order (``seq``)."""
    return ohlc(ticks, "hour", "UTC", by, order=("seq",))


def daily_ohlc(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    return ohlc(ticks, "day", "UTC", by)


def _window(size: str, start: str | None = None) -> Column:
    return F.window("datetime_created", size, startTime=start) if start else F.window("datetime_created", size)


def _unwrap_window(df: DataFrame, rest: Sequence[str]) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("window", *rest)],
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def window_range(ticks: DataFrame, size: str = "1 hour", by: Sequence[str] = ("topic",)) -> DataFrame:
    """Lowest and highest price per series in tumbling windows."""
    agg = ticks.groupBy(*by, _window(size)).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    return _unwrap_window(agg, ["min_price", "max_price"])


def window_open_close(
    ticks: DataFrame, size: str = "1 hour", by: Sequence[str] = ("topic",), order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """First and last price by event time per series in tumbling windows."""
    if ticks.isStreaming or len(order) != 2:
        o = _order(order)
        agg = ticks.groupBy(*by, _window(size)).agg(
            F.min_by("price", o).alias("open_price"), F.max_by("price", o).alias("close_price")
        )
        return _unwrap_window(agg, ["open_price", "close_price"])
    bars = _bars(ticks.withColumn("window", _window(size)), [*by, "window"], order, ticks=False)
    return _unwrap_window(bars.select(*by, "window", "open_price", "close_price"), ["open_price", "close_price"])


def window_ohlc(
    ticks: DataFrame, size: str = "1 hour", by: Sequence[str] = ("topic",), order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """The whole bar per tumbling window in one aggregation (works on streams)."""
    o = _order(order)
    agg = ticks.groupBy(*by, _window(size)).agg(
        F.min_by("price", o).alias("open_price"),
        F.max_by("price", o).alias("close_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return _unwrap_window(agg, ["open_price", "close_price", "min_price", "max_price"])


def join_bars(ranges: DataFrame, endpoints: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Inner match of window ranges with window open/close on (series, window)."""
    keys = [*by, "window_start"]
    return ranges.join(endpoints.drop("window_end"), keys, "inner").select(
        *by, "window_start", "window_end", "open_price", "close_price", "min_price", "max_price"
    )


# --------------------------------------------------------------------- VWAP


def hourly_vwap(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Volume-weighted average price and traded volume per series and UTC hour.

    A tick trades when both its price and volume are present.  ``vwap`` is
    ``sum(price * volume) / sum(volume)`` over traded ticks, in double
    precision (null when no volume traded); ``volume`` and ``trades`` are
    exact.  One hash aggregate with map-side combine.
    """
    traded = F.col("price").isNotNull() & F.col("volume").isNotNull()
    vol = F.when(traded, F.col("volume").cast("long"))
    notional = F.when(traded, F.col("price").cast("double") * F.col("volume").cast("double"))
    return (
        ticks.groupBy(*by, tm.utc_hour("datetime_created").alias("hour"))
        .agg(
            F.count_if(traded).alias("trades"),
            F.sum(vol).alias("volume"),
            F.sum(notional).alias("_notional"),
        )
        .select(
            *by,
            "hour",
            "trades",
            "volume",
            F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume")).alias("vwap"),
        )
    )


# ---------------------------------------------------------------- quantiles

QUANTILE_ACCURACY = 1000  # rank error at most n / 1000


def hourly_quantiles(
    ticks: DataFrame, by: Sequence[str] = ("topic",), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of price per series and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across the shuffle, so it is cheap at any scale; the value it
    returns is a price that occurs in the hour.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        ticks.where(F.col("price").isNotNull())
        .groupBy(*by, tm.utc_hour("datetime_created").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*by, "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ------------------------------------------------------------- limit per key


def limit_by(df: DataFrame, n: int, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows per key; the planner runs a group limit before and after the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def first_ticks_per_hour(ticks: DataFrame, n: int = 3, by: Sequence[str] = ("topic",)) -> DataFrame:
    hourly = ticks.withColumn("hour", tm.utc_hour("datetime_created"))
    return limit_by(hourly, n, [*by, "hour"], list(TIME_ORDER)).select(
        *by, "hour", F.col("rank").cast("int").alias("rank"), "price", "volume", "datetime_created", "seq"
    )


# --------------------------------------------------------- per-window mapping


def map_windows(
    ticks: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    size: str = "1 hour",
    by: Sequence[str] = ("topic",),
) -> DataFrame:
    """Runs ``fn`` on each window's ticks, sorted by (datetime_created, seq).

    ``fn`` receives a pandas frame with the series keys, ``window_start``,
    ``window_end`` and the tick columns, and returns rows of ``schema``.

    Ticks are hash-partitioned on (series, window) and sorted inside each
    partition, so every window arrives as one contiguous run of Arrow batches;
    ``mapInPandas`` converts whole batches and calls ``fn`` once per window.
    A window must fit one worker's memory; this is the escape hatch for logic
    the built-in aggregates cannot express.
    """
    keys = [*by, "window_start"]
    w = F.window("datetime_created", size)
    staged = ticks.select(
        *by, w.start.alias("window_start"), w.end.alias("window_end"), "price", "volume", "datetime_created", "seq"
    )
    # The work per row is Python, not bytes: a fixed partition count keeps
    # adaptive execution from coalescing a small shuffle into one task.
    parts = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged.repartition(parts, *keys).sortWithinPartitions(*keys, "datetime_created", "seq")

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            # The last window of a batch may continue in the next one.
            last = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1).to_numpy()
            carry = pdf[last]
            done = pdf[~last]
            if len(done):
                out = [fn(g.reset_index(drop=True)) for _, g in done.groupby(keys, sort=False)]
                yield pd.concat(out, ignore_index=True)
        if carry is not None and len(carry):
            yield fn(carry.reset_index(drop=True))

    _ship_by_value(fn)
    return ordered.mapInPandas(run, schema)


def _ship_by_value(fn: Callable) -> None:
    """Lets Python workers run this package's own functions without having it installed."""
    from pyspark import cloudpickle

    if (getattr(fn, "__module__", "") or "").split(".")[0] == "tickflow":
        import tickflow

        cloudpickle.register_pickle_by_value(tickflow)


def window_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per-window open, close, tick count and volume-weighted average price."""
    price = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
    volume = pdf["volume"].to_numpy(dtype="float64", na_value=np.nan)
    traded = ~(np.isnan(price) | np.isnan(volume))
    weight = volume[traded].sum()
    vwap = float((price[traded] * volume[traded]).sum() / weight) if weight else None

    def edge(x: float) -> int | None:
        return None if np.isnan(x) else int(x)

    return pd.DataFrame(
        {
            "topic": [pdf["topic"].iat[0]],
            "window_start": [pdf["window_start"].iat[0]],
            "window_end": [pdf["window_end"].iat[0]],
            "open_price": [edge(price[0])],
            "close_price": [edge(price[-1])],
            "ticks": [len(pdf)],
            "vwap": [vwap],
        }
    )


WINDOW_SUMMARY_SCHEMA = (
    "topic string, window_start timestamp, window_end timestamp, open_price int, close_price int, "
    "ticks long, vwap double"
)


# ------------------------------------------------ result statements (DuckDB)
# DuckDB statements over the same tables that state what the bar jobs return;
# the test suite compares the jobs with them.

HOURLY_OHLC_UTC_SQL = """
SELECT topic,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
       first(price ORDER BY datetime_created, seq) AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       last(price ORDER BY datetime_created, seq) AS close_price,
       count(*) AS ticks
FROM stored_ticks
GROUP BY ALL
"""

HOURLY_OHLC_TEHRAN_SQL = """
SELECT topic,
       date_trunc('hour', (datetime_created AT TIME ZONE 'UTC') + INTERVAL 210 MINUTE)
         - INTERVAL 210 MINUTE AS hour,
       first(price ORDER BY datetime_created, seq) AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       last(price ORDER BY datetime_created, seq) AS close_price,
       count(*) AS ticks
FROM stored_ticks
GROUP BY ALL
"""

OHLC_ARRIVAL_ORDER_SQL = """
SELECT topic,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
       first(price ORDER BY seq) AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       last(price ORDER BY seq) AS close_price,
       count(*) AS ticks
FROM stored_ticks
GROUP BY ALL
"""

DAILY_OHLC_UTC_SQL = """
SELECT topic,
       CAST(datetime_created AT TIME ZONE 'UTC' AS DATE) AS day,
       first(price ORDER BY datetime_created, seq) AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       last(price ORDER BY datetime_created, seq) AS close_price,
       count(*) AS ticks
FROM stored_ticks
GROUP BY ALL
"""

WINDOW_RANGE_SQL = """
SELECT topic,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       min(price) AS min_price,
       max(price) AS max_price
FROM stored_ticks
GROUP BY ALL
"""

WINDOW_OPEN_CLOSE_SQL = """
SELECT topic,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       first(price ORDER BY datetime_created, seq) AS open_price,
       last(price ORDER BY datetime_created, seq) AS close_price
FROM stored_ticks
GROUP BY ALL
"""

JOIN_BARS_SQL = """
SELECT topic,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', datetime_created AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       first(price ORDER BY datetime_created, seq) AS open_price,
       last(price ORDER BY datetime_created, seq) AS close_price,
       min(price) AS min_price,
       max(price) AS max_price
FROM stored_ticks
GROUP BY ALL
"""

HOURLY_VWAP_SQL = """
SELECT topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
       count_if(coalesce(price IS NOT NULL AND volume IS NOT NULL, false)) AS trades,
       sum(CASE WHEN price IS NOT NULL AND volume IS NOT NULL THEN volume::BIGINT END) AS volume,
       CASE WHEN sum(CASE WHEN price IS NOT NULL AND volume IS NOT NULL THEN volume::BIGINT END) <> 0
            THEN sum(CASE WHEN price IS NOT NULL AND volume IS NOT NULL THEN price::DOUBLE * volume::DOUBLE END)
                 / sum(CASE WHEN price IS NOT NULL AND volume IS NOT NULL THEN volume::BIGINT END) END AS vwap
FROM stored_ticks
GROUP BY ALL
"""

FIRST_TICKS_PER_HOUR_SQL = """
SELECT topic, hour, rank, price, volume, datetime_created, seq
FROM (
  SELECT topic,
         date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
         CAST(row_number() OVER (PARTITION BY topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC')
                                 ORDER BY datetime_created, seq) AS INTEGER) AS rank,
         price, volume, datetime_created AT TIME ZONE 'UTC' AS datetime_created, seq
  FROM stored_ticks
)
WHERE rank <= 3
"""


def _cdc_hourly_ohlc_sql() -> str:
    from tickflow.operators.cdc import CHANGES_TO_TICKS_SQL

    return f"""
SELECT topic,
       date_trunc('hour', datetime_created + INTERVAL 210 MINUTE) - INTERVAL 210 MINUTE AS hour,
       first(price ORDER BY datetime_created, seq, "partition", "offset") AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       last(price ORDER BY datetime_created, seq, "partition", "offset") AS close_price,
       count(*) AS ticks
FROM ({CHANGES_TO_TICKS_SQL})
GROUP BY ALL
"""


CDC_HOURLY_OHLC_SQL = _cdc_hourly_ohlc_sql()
