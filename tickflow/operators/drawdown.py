"""Drawdown: the largest fall from an earlier price to a later one.

The definition pairs every tick with every strictly later tick of its series,
which is quadratic.  The jobs here compute the same maximum in two levels:

1. group ticks by series and instant into ``hi``/``lo`` (ticks of one instant
   never pair, so this keeps the strict order);
2. inside each clock bucket (an hour by default, so at most 3,600 instants
   at second precision) take ``max(hi of earlier instants) - lo`` with a
   window, and reduce the bucket to ``(hi, lo, mdd)``;
3. fold the bucket summaries of each series in time order:
   ``max(greatest(mdd, max(hi of earlier buckets) - lo))``.

Adjacent spans A and B merge as ``greatest(A.mdd, B.mdd, A.hi - B.lo)``;
the merge is associative, so summaries can be built per hour, rolled up per
day, and folded per series, and a stream can recompute only the buckets a
batch touched.  No step shuffles more than one row per instant, and no task
holds more than one bucket of instants or one series' bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import times as tm

BUCKET = "hour"


def _price() -> Column:
    return F.col("price").cast("long")


def instant_extremes(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Highest and lowest price per series and instant; nulls skipped (an instant
    with only null prices keeps a row with null extremes)."""
    return ticks.groupBy(*by, "datetime_created").agg(
        F.max(_price()).alias("hi"), F.min(_price()).alias("lo")
    )


def _earlier(by: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def bucket_summaries(ticks: DataFrame, by: Sequence[str] = ("topic",), bucket: str = BUCKET) -> DataFrame:
    """``(hi, lo, mdd)`` per series and bucket; ``mdd`` is the bucket's own drawdown."""
    points = instant_extremes(ticks, by).withColumn("bucket", tm.floor_to("datetime_created", bucket))
    prev_hi = F.max("hi").over(_earlier([*by, "bucket"], "datetime_created"))
    return (
        points.withColumn("d", prev_hi - F.col("lo"))
        .groupBy(*by, "bucket")
        .agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.max("d").alias("mdd"))
    )


def fold_summaries(summaries: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Folds consecutive summaries of each group into one ``(hi, lo, mdd)``."""
    incoming = F.max("hi").over(_earlier(by, order))
    return (
        summaries.withColumn("cand", F.greatest(F.col("mdd"), incoming - F.col("lo")))
        .groupBy(*by)
        .agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.max("cand").alias("mdd"))
    )


def max_drawdown(ticks: DataFrame, by: Sequence[str] = ("topic",), bucket: str = BUCKET) -> DataFrame:
    """Largest earlier-minus-later price per series over all history.

    Not clamped: a rising series gives a negative value, and a series without
    a pair of instants with prices gives null.
    """
    folded = fold_summaries(bucket_summaries(ticks, by, bucket), list(by), "bucket")
    return folded.select(*by, F.col("mdd").alias("max_drawdown"))


def max_drawdown_of_summaries(summaries: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    folded = fold_summaries(summaries, list(by), "bucket")
    return folded.select(*by, F.col("mdd").alias("max_drawdown"))


def daily_summary(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Per series and UTC day: highest, lowest and the day's own drawdown.

    Built by folding the day's hourly summaries; folding consecutive days
    again gives the all-history drawdown.
    """
    hours = bucket_summaries(ticks, by, "hour").withColumn("day", tm.utc_date("bucket"))
    folded = fold_summaries(hours, [*by, "day"], "bucket")
    return folded.select(
        *by,
        "day",
        F.col("hi").cast("int").alias("hi"),
        F.col("lo").cast("int").alias("lo"),
        F.col("mdd").alias("max_drawdown"),
    )


def hourly_bars_with_drawdown(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """UTC hourly bars plus each hour's own drawdown, from one per-instant aggregate.

    The per-instant rows carry both the bar's pieces (first and last price by
    ``seq``, extremes, count) and the drawdown's (``hi``/``lo``); one window
    over each (series, hour) and one aggregation finish both.
    """
    hour = tm.utc_hour("datetime_created")
    seq = F.col("seq")
    inst = (
        ticks.withColumn("hour", hour)
        .groupBy(*by, "hour", "datetime_created")
        .agg(
            F.min_by("price", seq).alias("_o"),
            F.max_by("price", seq).alias("_c"),
            F.max(_price()).alias("hi"),
            F.min(_price()).alias("lo"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    prev_hi = F.max("hi").over(_earlier([*by, "hour"], "datetime_created"))
    t = F.col("datetime_created")
    return (
        inst.withColumn("d", prev_hi - F.col("lo"))
        .groupBy(*by, "hour")
        .agg(
            F.min_by("_o", t).alias("open_price"),
            F.max("hi").cast("int").alias("max_price"),
            F.min("lo").cast("int").alias("min_price"),
            F.max_by("_c", t).alias("close_price"),
            F.sum("_n").alias("ticks"),
            F.max("d").alias("max_drawdown"),
        )
    )


# ------------------------------------------------------------- with dates


def _first_time_of_max(value: str, time: str) -> Column:
    """Ordering that makes ``min_by`` pick the earliest time of the largest value."""
    return F.when(F.col(value).isNotNull(), F.struct((-F.col(value)).alias("v"), F.col(time).alias("t")))


def drawdown_with_dates(ticks: DataFrame, by: Sequence[str] = ("topic",), bucket: str = BUCKET) -> DataFrame:
    """Largest drawdown per series with the pair of instants that makes it.

    Of the pairs that attain the maximum, the one with the earliest peak time
    and then the earliest trough time is reported, with both prices.
    """
    points = (
        instant_extremes(ticks, by)
        .where(F.col("hi").isNotNull())
        .withColumn("bucket", tm.floor_to("datetime_created", bucket))
    )
    w = _earlier([*by, "bucket"], "datetime_created")
    peak = F.max("hi").over(w)
    peak_time = F.min_by("datetime_created", _first_time_of_max("hi", "datetime_created")).over(w)
    points = points.withColumn("peak", peak).withColumn("peak_time", peak_time)
    inside = F.when(
        F.col("peak").isNotNull(),
        F.struct(
            (F.col("lo") - F.col("peak")).alias("neg_d"),
            F.col("peak_time").alias("h"),
            F.col("datetime_created").alias("l"),
            F.col("peak").alias("hp"),
            F.col("lo").alias("lp"),
        ),
    )
    lo_order = F.struct(F.col("lo"), F.col("datetime_created"))
    summaries = points.groupBy(*by, "bucket").agg(
        F.max("hi").alias("hi"),
        F.min_by("datetime_created", _first_time_of_max("hi", "datetime_created")).alias("hi_time"),
        F.min("lo").alias("lo"),
        F.min_by("datetime_created", lo_order).alias("lo_time"),
        F.min(inside).alias("inside"),
    )
    ws = _earlier(by, "bucket")
    inc = F.max("hi").over(ws)
    inc_time = F.min_by("hi_time", _first_time_of_max("hi", "hi_time")).over(ws)
    staged = summaries.withColumn("inc", inc).withColumn("inc_time", inc_time)
    across = F.when(
        F.col("inc").isNotNull(),
        F.struct(
            (F.col("lo") - F.col("inc")).alias("neg_d"),
            F.col("inc_time").alias("h"),
            F.col("lo_time").alias("l"),
            F.col("inc").alias("hp"),
            F.col("lo").alias("lp"),
        ),
    )
    best = staged.groupBy(*by).agg(F.min(F.least(F.col("inside"), across)).alias("b"))
    b = F.col("b")
    return best.select(
        *by,
        (-b.getField("neg_d")).alias("max_drawdown"),
        b.getField("h").alias("highdate"),
        b.getField("l").alias("lowdate"),
        b.getField("hp").cast("int").alias("high_price"),
        b.getField("lp").cast("int").alias("low_price"),
    )


def with_all_series(result: DataFrame, ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Adds a null row for series of ``ticks`` that are missing from ``result``."""
    series = ticks.select(*by).distinct()
    return series.join(result, list(by), "left")


# ------------------------------------------------------------------ pairs


def drawdown_pairs(ticks: DataFrame, slice_unit: str = "minute", by: Sequence[str] = ("topic",)) -> DataFrame:
    """Every strictly ordered pair of ticks within each series and clock slice.

    The output is quadratic in the ticks of a slice, so the slice bounds it; the
    pairing is an equi-join on (series, slice) with the time order as a join
    condition, which adaptive execution splits when one slice is skewed.
    """
    s = tm.floor_to("datetime_created", slice_unit)
    high = ticks.select(
        *by,
        s.alias("_slice"),
        F.col("datetime_created").alias("highdate"),
        F.col("seq").alias("high_seq"),
        F.col("price").alias("high_price"),
    )
    low = ticks.select(
        *by,
        s.alias("_slice"),
        F.col("datetime_created").alias("lowdate"),
        F.col("seq").alias("low_seq"),
        F.col("price").alias("low_price"),
    )
    cond = [high[c] == low[c] for c in [*by, "_slice"]] + [high["highdate"] < low["lowdate"]]
    return high.join(low, cond, "inner").select(
        *[high[c] for c in by],
        "highdate",
        "high_seq",
        "high_price",
        "lowdate",
        "low_seq",
        "low_price",
        (F.col("high_price").cast("long") - F.col("low_price").cast("long")).alias("drawdown"),
    )


# ------------------------------------------------------------- relative


def relative_drawdown(ticks: DataFrame, by: Sequence[str] = ("topic",), bucket: str = "minute") -> DataFrame:
    """Each tick's fall below its series' running peak, as a fraction of the peak.

    The running peak is split in two: a running maximum inside each
    (series, minute) bucket, and the peak carried in from earlier buckets,
    computed over one summary row per bucket and joined back on the bucket
    key the ticks are already partitioned by.
    """
    b = tm.floor_to("datetime_created", bucket)
    staged = ticks.select(*by, "datetime_created", "seq", "price", b.alias("_b"))
    carried = (
        staged.groupBy(*by, "_b")
        .agg(F.max("price").alias("_bhi"))
        .withColumn("_inc", F.max("_bhi").over(_earlier(by, "_b")))
        .select(*by, "_b", "_inc")
    )
    w = Window.partitionBy(*by, "_b").orderBy("datetime_created", "seq").rowsBetween(Window.unboundedPreceding, 0)
    running = staged.withColumn("_run", F.max("price").over(w))
    peak = F.greatest(F.col("_run"), F.col("_inc"))
    joined = running.join(carried, [*by, "_b"], "left").withColumn("peak", peak)
    ratio = F.when(
        F.col("price").isNotNull() & (F.col("peak") > 0),
        (F.col("peak").cast("double") - F.col("price").cast("double")) / F.col("peak").cast("double"),
    )
    return joined.select(*by, "datetime_created", "seq", "price", "peak", ratio.alias("drawdown"))


def max_relative_drawdown(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    return relative_drawdown(ticks, by).groupBy(*by).agg(F.max("drawdown").alias("max_drawdown"))


def range_ratio(ticks: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """``(M - m) / M`` of the highest and lowest price, ignoring order; null when ``M <= 0``."""
    hi = F.max("price").cast("double")
    lo = F.min("price").cast("double")
    return ticks.groupBy(*by).agg(F.when(hi > 0, (hi - lo) / hi).alias("ratio"))


# ------------------------------------------------ result statements (DuckDB)
# DuckDB statements that state the drawdown results by their definitions
# (quadratic where the definition is); the tests compare the jobs with them.

MAX_DRAWDOWN_SQL = """
WITH s AS (
  SELECT topic, datetime_created AS t, max(price)::BIGINT AS hi, min(price)::BIGINT AS lo
  FROM stored_ticks GROUP BY ALL
),
d AS (
  SELECT topic, max(hi) OVER (PARTITION BY topic ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lo AS dd
  FROM s
)
SELECT topic, max(dd) AS max_drawdown FROM d GROUP BY topic
"""

DRAWDOWN_BY_PERIOD_SQL = """
WITH s AS (
  SELECT days, topic, datetime_created AS t, max(price)::BIGINT AS hi, min(price)::BIGINT AS lo
  FROM stored_ticks, (VALUES (1), (7), (30)) AS periods(days)
  WHERE datetime_created >= (SELECT max(datetime_created) FROM stored_ticks) - to_hours(24 * days)
  GROUP BY ALL
),
d AS (
  SELECT days, topic, max(hi) OVER (PARTITION BY days, topic ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lo AS dd
  FROM s
)
SELECT topic, days, max(dd) AS max_drawdown FROM d GROUP BY ALL
"""

RANGE_RATIO_SQL = """
SELECT topic,
       CASE WHEN max(price) > 0 THEN (max(price)::DOUBLE - min(price)::DOUBLE) / max(price)::DOUBLE END AS ratio
FROM stored_ticks GROUP BY topic
"""

RELATIVE_DRAWDOWN_SQL = """
WITH r AS (
  SELECT topic, datetime_created AT TIME ZONE 'UTC' AS datetime_created, seq, price,
         max(price) OVER (PARTITION BY topic ORDER BY datetime_created, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM stored_ticks
)
SELECT topic, datetime_created, seq, price, peak,
       CASE WHEN price IS NOT NULL AND peak > 0 THEN (peak::DOUBLE - price::DOUBLE) / peak::DOUBLE END AS drawdown
FROM r
"""

MAX_RELATIVE_DRAWDOWN_SQL = f"""
SELECT topic, max(drawdown) AS max_drawdown FROM ({RELATIVE_DRAWDOWN_SQL}) GROUP BY topic
"""

DAILY_DRAWDOWN_SUMMARY_SQL = """
WITH s AS (
  SELECT topic, CAST(datetime_created AT TIME ZONE 'UTC' AS DATE) AS day, datetime_created AS t,
         max(price)::BIGINT AS hi, min(price)::BIGINT AS lo
  FROM stored_ticks GROUP BY ALL
),
d AS (
  SELECT topic, day, hi, lo,
         max(hi) OVER (PARTITION BY topic, day ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lo AS dd
  FROM s
)
SELECT topic, day, max(hi)::INTEGER AS hi, min(lo)::INTEGER AS lo, max(dd) AS max_drawdown
FROM d GROUP BY topic, day
"""

HOURLY_BARS_WITH_DRAWDOWN_SQL = """
WITH s AS (
  SELECT topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour, datetime_created AS t,
         max(price)::BIGINT AS hi, min(price)::BIGINT AS lo
  FROM stored_ticks GROUP BY ALL
),
d AS (
  SELECT topic, hour,
         max(hi) OVER (PARTITION BY topic, hour ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lo AS dd
  FROM s
),
m AS (SELECT topic, hour, max(dd) AS max_drawdown FROM d GROUP BY ALL),
b AS (
  SELECT topic,
         date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
         first(price ORDER BY datetime_created, seq) AS open_price,
         max(price) AS max_price,
         min(price) AS min_price,
         last(price ORDER BY datetime_created, seq) AS close_price,
         count(*) AS ticks
  FROM stored_ticks GROUP BY ALL
)
SELECT b.*, m.max_drawdown FROM b JOIN m USING (topic, hour)
"""

DRAWDOWN_WITH_DATES_SQL = """
WITH s AS (
  SELECT topic, datetime_created AT TIME ZONE 'UTC' AS t, max(price)::BIGINT AS hi, min(price)::BIGINT AS lo
  FROM stored_ticks WHERE price IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.topic, a.t AS highdate, b.t AS lowdate, a.hi AS high_price, b.lo AS low_price, a.hi - b.lo AS dd
  FROM s a JOIN s b ON a.topic = b.topic AND a.t < b.t
),
best AS (
  SELECT topic, arg_min(struct_pack(dd := dd, highdate := highdate, lowdate := lowdate,
                                    high_price := high_price, low_price := low_price),
                        (-dd, highdate, lowdate)) AS p
  FROM pairs GROUP BY topic
)
SELECT t.topic, p.dd AS max_drawdown, p.highdate, p.lowdate,
       p.high_price::INTEGER AS high_price, p.low_price::INTEGER AS low_price
FROM (SELECT DISTINCT topic FROM stored_ticks) t LEFT JOIN best USING (topic)
"""

DRAWDOWN_PAIRS_SQL = """
WITH t AS (
  SELECT topic, date_trunc('minute', datetime_created AT TIME ZONE 'UTC') AS m,
         datetime_created AT TIME ZONE 'UTC' AS dt, seq, price
  FROM stored_ticks
)
SELECT a.topic, a.dt AS highdate, a.seq AS high_seq, a.price AS high_price,
       b.dt AS lowdate, b.seq AS low_seq, b.price AS low_price,
       a.price::BIGINT - b.price::BIGINT AS drawdown
FROM t a JOIN t b ON a.topic = b.topic AND a.m = b.m AND a.dt < b.dt
"""


def _max_drawdown_from_changes_sql() -> str:
    from tickflow.operators.cdc import CHANGES_TO_TICKS_SQL

    return MAX_DRAWDOWN_SQL.replace("FROM stored_ticks", f"FROM ({CHANGES_TO_TICKS_SQL})")


MAX_DRAWDOWN_FROM_CHANGES_SQL = _max_drawdown_from_changes_sql()
