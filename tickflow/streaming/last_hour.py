"""The last hour by the wall clock: ticks leave it even while no new ones arrive.

A stateful processor holds, per topic, one small summary for each second of the look-back
and a timer for the moment when the oldest second leaves it.  A topic's state is bounded
by the seconds of the look-back, however busy the topic is.  The timer fires on an idle
stream too, so a view empties an hour after the last tick and not with the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickflow.functions import times as tm
from tickflow.sources import tables

SPAN_S = 3600
RESULT = "topic string, hour timestamp, min_price int, max_price int, open_price int, close_price int, as_of timestamp"
_SECOND = "first int, first_seq long, last int, last_seq long, low int, high int"


class LastHour(StatefulProcessor):
    """Range, open and close per local clock hour of the last ``span_s`` seconds of one topic."""

    def __init__(self, span_s: int, tz: str):
        self.span_s, self.tz = span_s, tz

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seconds = handle.getMapState("seconds", "second long", _SECOND)

    def _wake(self, at_ms: int) -> None:
        """One timer per topic, so that each batch reports a topic once."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(at_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            ordered = frame.assign(second=frame["datetime_created"].astype("datetime64[s]").astype("int64")).sort_values("seq")
            for second, ticks in ordered.groupby("second"):
                price = lambda value: None if pd.isna(value) else int(value)
                first, last = ticks.iloc[0], ticks.iloc[-1]
                new = (price(first["price"]), int(first["seq"]), price(last["price"]), int(last["seq"]), price(ticks["price"].min()), price(ticks["price"].max()))
                if self.seconds.containsKey((int(second),)):
                    new = _merged(tuple(self.seconds.getValue((int(second),))), new)
                self.seconds.updateValue((int(second),), new)
        self._wake(timerValues.getCurrentProcessingTimeInMs())
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        bound = now_ms / 1000 - self.span_s
        held = {k[0]: tuple(v) for k, v in self.seconds.iterator()}
        for second in [s for s in held if s < bound]:
            self.seconds.removeKey((second,))
            del held[second]
        hours: dict[int, list[tuple]] = {}
        for second in sorted(held):
            local = datetime.fromtimestamp(second, ZoneInfo(self.tz))
            hours.setdefault(second - local.minute * 60 - local.second, []).append(held[second])
        least = lambda pick, values: pick((v for v in values if v is not None), default=None)
        found = [(h, least(min, [v[4] for v in s]), least(max, [v[5] for v in s]), s[0][0], s[-1][2]) for h, s in hours.items()]
        # A topic that has just emptied says so with a row without an hour.
        out = pd.DataFrame(found or [(None,) * 5], columns=["hour", "min_price", "max_price", "open_price", "close_price"])
        out["hour"] = pd.to_datetime(out["hour"], unit="s")
        prices = ["min_price", "max_price", "open_price", "close_price"]
        out[prices] = out[prices].astype("Int32")
        out.insert(0, "topic", key[0])
        out["as_of"] = pd.Timestamp(now_ms, unit="ms")
        if held:
            self._wake((min(held) + self.span_s) * 1000 + 1)
        yield out

    def close(self) -> None:
        pass


def _merged(a: tuple, b: tuple) -> tuple:
    """Summary of one second from two parts: first and last by log position, nulls kept; extremes without them."""
    first, last = min(a, b, key=lambda v: v[1]), max(a, b, key=lambda v: v[3])
    low, high = ([v for v in (a[i], b[i]) if v is not None] for i in (4, 5))
    return first[0], first[1], last[2], last[3], min(low, default=None), max(high, default=None)


def last_hour(ticks: DataFrame, span_s: int = SPAN_S, tz: str = tm.TEHRAN) -> DataFrame:
    """A stream of each topic's last-hour results, renewed when ticks arrive and when they expire.

    ``ticks`` is a stream with ``topic, price, datetime_created, seq``.  A topic's newest
    rows replace its earlier ones.  Needs the RocksDB state store, which this sets for
    the session's next queries.
    """
    ticks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = ticks.select("topic", "price", "datetime_created", "seq").groupBy("topic")
    return rows.transformWithStateInPandas(LastHour(span_s, tz), RESULT, "Update", "ProcessingTime")


def read_last_hour(spark: SparkSession, path: str) -> DataFrame:
    """What the last hour holds now, from the revisions a query has written to ``path``."""
    revisions = spark.read.parquet(path)
    newest = revisions.groupBy("topic").agg(F.max(tables.INGEST_BATCH).alias(tables.INGEST_BATCH))
    return revisions.join(newest, ["topic", tables.INGEST_BATCH]).where("hour IS NOT NULL").drop(tables.INGEST_BATCH)
