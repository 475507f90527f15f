"""Positions of rows in one global order, without sorting in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickflow.llm.shared import fresh, stored

#: Bits that ``monotonically_increasing_id`` leaves for the place within a partition.
_PLACE_BITS = 33


def in_order(df: DataFrame, order: list[Column | str], position_column: str = "position") -> DataFrame:
    """Add each row's position, from 0, in the order of the given columns.

    Rows are dealt to partitions by range and sorted there, so a position is the rows
    of earlier partitions plus the place within its own.  Rows equal in all order
    columns take neighbouring positions in any order and may share out over several
    partitions.  ``df`` is evaluated twice, so pass a stored table.  An existing column
    named ``position_column`` is replaced.
    """
    df = df.drop(position_column)
    tie, key = fresh("tie", df.columns), fresh("row_key", df.columns)
    part, start = fresh("part", df.columns), fresh("part_start", df.columns)
    tied = df.withColumn(tie, F.rand(1))
    dealt = tied.repartitionByRange(*order, tie).sortWithinPartitions(*order, tie).drop(tie)
    # The table is written once, so the places hold whatever executors are lost later.
    placed = stored(dealt.withColumn(key, F.monotonically_increasing_id()), "ordered").withColumn(part, F.shiftright(key, _PLACE_BITS))
    counts = placed.groupBy(part).agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(W.orderBy(part).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(part, before.alias(start))  # one row per shuffle partition
    place = F.col(key).bitwiseAND((1 << _PLACE_BITS) - 1)
    return placed.join(F.broadcast(starts), part).withColumn(position_column, F.col(start) + place).drop(part, start, key)
