"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a rerun.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_column: Column | str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text; null ids count as empty text."""
    ids = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(ids.cast("string"), F.lit(""))) % divisor


def spread(df: DataFrame, rows_per_task: int) -> int:
    """Number of partitions that hold about ``rows_per_task`` rows each, at least the session's own number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows_per_task))


def fresh(name: str, taken: list[str]) -> str:
    """A column name that does not clash with those taken."""
    return name if name.lower() not in {t.lower() for t in taken} else f"{name}_{uuid.uuid4().hex[:8]}"
