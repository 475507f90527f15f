"""What a micro-batch touched, and the newest rows of tables that grow by one revision a batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources import tables

EPOCH = dt.date(1970, 1, 1)


def touched_span(df: DataFrame, column: str = "date") -> tuple[dt.date, dt.date] | None:
    """First and last day a micro-batch touched, or None if it has no day."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return None if low is None else (low, high)


def on_touched_days(table: DataFrame, touched: DataFrame, span: tuple[dt.date, dt.date], column: str = "date") -> DataFrame:
    """Rows of ``table`` on the days that ``touched`` holds.

    The days stay a DataFrame, however many they are; the span and the semi-join
    both prune the partitions read.
    """
    within = F.col(column).between(*span)
    return table.where(within).join(touched.where(within).select(column).distinct(), column, "left_semi")


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key of a log whose rows carry ``ingest_batch``."""
    values = [c for c in log.columns if c not in (*keys, tables.INGEST_BATCH)]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(tables.INGEST_BATCH)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )
