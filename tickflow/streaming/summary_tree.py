"""Drawdown over any period, from summaries of hours, days and months that stay current.

A summary holds a span's highest and lowest price and its own drawdown; summaries of
adjacent spans merge into that of both (see ``tickflow.operators.drawdown``).  Days are
merged from their hours and months from their days, so a batch of ticks renews its own
hours and what lies above them.  A period is answered from the few largest spans that
fill it, and from ticks only in the hours it cuts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import times as tm
from tickflow.operators import drawdown
from tickflow.sources import tables
from tickflow.streaming.touched import EPOCH, latest_rows

#: Spans from small to large, what each is made of, and the span of one folder (``date``) of its table.
LEVELS = (("hour", "tick", "day"), ("day", "hour", "month"), ("month", "day", "year"))
FOLDERS = {"tick": "day"} | {unit: folder for unit, _, folder in LEVELS}


def _start(t: Column | str, unit: str) -> Column:
    """Start of the UTC hour, day, month or year that holds an instant."""
    if unit in tm.BUCKET_MICROS:
        return tm.floor_to(t, unit)
    return tm.micros_to_instant(F.unix_date(F.trunc(tm.utc_date(t), unit)) * F.lit(tm.MICROS_PER_DAY))


def _floor(t: dt.datetime, unit: str) -> dt.datetime:
    t = t.replace(minute=0, second=0, microsecond=0)
    return t if unit == "hour" else t.replace(hour=0) if unit == "day" else t.replace(hour=0, day=1)


def _ceiling(t: dt.datetime, unit: str) -> dt.datetime:
    start = _floor(t, unit)
    return start if start == t else _floor(start + {"hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1), "month": dt.timedelta(days=31)}[unit], unit)


def cover(since: dt.datetime, until: dt.datetime, units: tuple[str, ...] = ("month", "day", "hour")) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """The period from ``since`` to before ``until`` as runs of whole months, days and hours, in order.

    What is left at its ends has the unit ``tick``.  There are seven runs at most.
    """
    if since >= until:
        return []
    if not units:
        return [("tick", since, until)]
    first, last = _ceiling(since, units[0]), _floor(until, units[0])
    if first >= last:
        return cover(since, until, units[1:])
    return [*cover(since, first, units[1:]), (units[0], first, last), *cover(last, until, units[1:])]


class DrawdownTree:
    """Summaries per topic of every hour, day and month, in one table each under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def update(self, ticks: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Renew the spans that hold a tick of ``batch``.

        ``ticks`` are all ticks with their ``date``, those of the batch included, so late
        ones land in the right hour.  Reads the touched hours' ticks, the touched days'
        hours and the touched months' days.  Running a batch again changes nothing.
        """
        spark = ticks.sparkSession
        touched = batch.select("topic", tm.utc_hour("datetime_created").alias("bucket")).distinct().persist()
        try:
            first, last = touched.agg(F.min("bucket").alias("first"), F.max("bucket").alias("last")).select(*[
                F.struct(*[tm.utc_date(_start(end, FOLDERS[below])).alias(unit) for unit, below, _ in LEVELS]) for end in ("first", "last")
            ]).first()
            for unit, below, folder in LEVELS:
                if first[unit] is None and tables.exists(spark, f"{self.path}/{unit}"):
                    continue
                within = F.col("date").between(first[unit] or EPOCH, last[unit] or EPOCH)
                spans = touched.select("topic", _start("bucket", unit).alias("span")).distinct().withColumn("date", tm.utc_date(_start("span", FOLDERS[below])))
                source = ticks.withColumn("bucket", tm.utc_hour("datetime_created")) if below == "tick" else self._summaries(spark, below)
                rows = source.where(within).withColumn("span", _start("bucket", unit)).join(spans.where(within), ["date", "topic", "span"], "left_semi")
                if below == "tick":
                    fresh = drawdown.bucket_summaries(rows)
                else:
                    fresh = drawdown.fold_summaries(latest_rows(rows, ["topic", "bucket"]), ["topic", "span"], "bucket").withColumnRenamed("span", "bucket")
                tables.write_batch(fresh.withColumn("date", tm.utc_date(_start("bucket", folder))), f"{self.path}/{unit}", batch_id, ("date",))
        finally:
            touched.unpersist()

    def _summaries(self, spark: SparkSession, unit: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{unit}")

    def max_drawdown(self, spark: SparkSession) -> DataFrame:
        """Largest fall per topic over all history, from one row per topic and month."""
        return drawdown.max_drawdown_of_summaries(latest_rows(self._summaries(spark, "month").drop("date"), ["topic", "bucket"]))

    def max_drawdown_between(self, ticks: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
        """Largest fall per topic among the ticks from ``since`` to before ``until``.

        Naive times are on the UTC clock.  ``ticks``, with their ``date``, are only read
        in the hours that the period cuts.  Topics without a tick in the period have no row.
        """
        parts = []
        for unit, first, last in cover(tm.utc_instant(since), tm.utc_instant(until)) or [("tick", tm.utc_instant(since), tm.utc_instant(since))]:
            low, high = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
            if unit == "tick":
                inside = (F.col("datetime_created") >= low) & (F.col("datetime_created") < high) & F.col("date").between(first.date(), last.date())
                parts.append(drawdown.bucket_summaries(ticks.where(inside)))
            else:
                folders = F.col("date").between(tm.utc_date(_start(low, FOLDERS[unit])), tm.utc_date(high))
                rows = self._summaries(ticks.sparkSession, unit).where(folders & (F.col("bucket") >= low) & (F.col("bucket") < high))
                parts.append(latest_rows(rows.drop("date"), ["topic", "bucket"]))
        return drawdown.max_drawdown_of_summaries(reduce(DataFrame.unionByName, parts))
