"""A caller's own summary of each window's ticks, for windows of any size.

``bars.map_windows`` hands a whole window to one function, so a window must fit one
worker.  Here the caller says how to summarise a stretch of ticks and how to merge the
summaries of two adjacent stretches.  A busy window is then split over many tasks, and
none holds more than one Arrow batch of ticks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.bars import _ship_by_value

_ORDER = ["datetime_created", "seq", "price"]


class WindowFold(NamedTuple):
    """How to summarise a window in stretches; summaries are numbers, texts, tuples, lists or dicts."""

    of: Callable[[pd.DataFrame], Any]  #: summary of some ticks in a row, in order of time
    merge: Callable[[Any, Any], Any]  #: summary of two adjacent stretches, the earlier one first
    finish: Callable[[Any], tuple]  #: the window's result


def fold_windows(ticks: DataFrame, fold: WindowFold, result: str, size: str = "1 hour", by: Sequence[str] = ("topic",)) -> DataFrame:
    """One row per series and window: its keys, ``window_start``, ``window_end`` and the columns of ``result``.

    Ticks are dealt out by ranges of (series, window, time), which cut a busy window into
    several; each task returns one small summary per window, and these are merged in
    order.  ``merge`` must not depend on where a window is cut.  Rows without a time
    belong to no window; rows alike in time and ``seq`` come in order of price.
    """
    keys = [*by, "window_start", "window_end"]
    window = F.window("datetime_created", size)
    staged = ticks.where("datetime_created IS NOT NULL").select(*by, window.start.alias("window_start"), window.end.alias("window_end"), "price", "volume", "datetime_created", "seq")
    types = {f.name: f.dataType for f in staged.schema.fields}
    parts = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = staged.repartitionByRange(parts, *keys, *_ORDER).sortWithinPartitions(*keys, *_ORDER)
    of, merge, finish = fold

    def merged(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Merge the summaries of neighbours with the same keys; rows are (keys, place in time, summary)."""
        held = None
        for key, place, summary in rows:
            if held and held[0] == key:
                held = key, held[1], merge(held[2], summary)
            else:
                if held:
                    yield held
                held = key, place, summary
        if held:
            yield held

    def plain(values: Sequence) -> tuple:
        return tuple(None if pd.isna(v) else v for v in values)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretches = (
            (plain(key), plain(g[_ORDER].iloc[0]), of(g.reset_index(drop=True)))
            for pdf in batches
            for key, g in pdf.groupby(keys, sort=False, dropna=False)
        )
        for key, place, summary in merged(stretches):
            yield pd.DataFrame([(*key, *place, pickle.dumps(summary))], columns=[*keys, *_ORDER, "summary"])

    def conclude(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretches = ((plain(row[: len(keys)]), None, pickle.loads(row[-1])) for pdf in batches for row in pdf.itertuples(index=False, name=None))
        for key, _, summary in merged(stretches):
            yield pd.DataFrame([(*key, *finish(summary))], columns=names)

    held = T.StructType([T.StructField(c, types[c]) for c in (*keys, *_ORDER)]).add("summary", "binary")
    schema = T.StructType([T.StructField(c, types[c]) for c in keys] + T.StructType.fromDDL(result).fields)
    names = schema.names
    for function in fold:
        _ship_by_value(function)
    summaries = dealt.mapInPandas(summarise, held)
    return summaries.repartition(parts, *keys).sortWithinPartitions(*keys, *_ORDER).mapInPandas(conclude, schema)


# ------------------------------------------------------- longest rising run


class Rises(NamedTuple):
    """Rises from one tick to the next in a stretch of ticks."""

    first: int
    last: int
    ticks: int
    head: int  #: rises in a row from the first tick on
    tail: int  #: rises in a row up to the last tick
    longest: int


def rises_of(ticks: pd.DataFrame) -> tuple:
    price = ticks["price"].to_numpy()
    falls = np.flatnonzero(price[1:] <= price[:-1])
    runs = np.diff(np.concatenate(([-1], falls, [len(price) - 1]))) - 1
    return tuple(Rises(int(price[0]), int(price[-1]), len(price), int(runs[0]), int(runs[-1]), int(runs.max())))


def merge_rises(a: tuple, b: tuple) -> tuple:
    a, b = Rises(*a), Rises(*b)
    across = a.tail + 1 + b.head if a.last < b.first else 0
    head = across if across and a.head == a.ticks - 1 else a.head
    tail = across if across and b.tail == b.ticks - 1 else b.tail
    return tuple(Rises(a.first, b.last, a.ticks + b.ticks, head, tail, max(a.longest, b.longest, across)))


LONGEST_RISE = WindowFold(rises_of, merge_rises, lambda rises: (Rises(*rises).longest, Rises(*rises).ticks))


def longest_rises(ticks: DataFrame, size: str = "1 hour", by: Sequence[str] = ("topic",)) -> DataFrame:
    """How often in a row the price rose from one tick to the next, at most, per series and window.

    Ticks without a price are passed over; ``priced_ticks`` counts the others.
    """
    return fold_windows(ticks.where("price IS NOT NULL"), LONGEST_RISE, "longest_rise long, priced_ticks long", size, by)


LONGEST_RISES_SQL = """
WITH steps AS (
  SELECT topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS window_start, datetime_created, seq, price,
         coalesce(price > lag(price) OVER (PARTITION BY topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC')
                                           ORDER BY datetime_created, seq, price), false) AS rose
  FROM stored_ticks WHERE price IS NOT NULL
),
runs AS (
  SELECT *, count_if(NOT rose) OVER (PARTITION BY topic, window_start ORDER BY datetime_created, seq, price
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM steps
),
lengths AS (SELECT topic, window_start, run, count(*) AS ticks FROM runs GROUP BY ALL)
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       max(ticks) - 1 AS longest_rise, sum(ticks)::BIGINT AS priced_ticks
FROM lengths GROUP BY ALL
"""
