"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers, a keyed permutation shuffles the numbers, and the shuffled
number gives shard and slot by division.  The permutation is a Feistel network on a
grid slightly larger than the table; numbers that fall outside are sent through it
again (cycle walking) until they land inside.  Any row's place can be computed from
its number alone, and the same table always gives the same shards.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Hash buckets that rows are numbered in; only their counts are put in one order.
BUCKETS = 4096
ROUNDS = 6


def numbered(df: DataFrame, id_column: str, ties: list[str]) -> DataFrame:
    """Add ``row_number``: 0 to n-1 over all rows, whatever their partitions.

    Rows are numbered by a hash bucket of their id and within it by id, then by the
    columns in ``ties``.  Rows equal in all of these are interchangeable.
    """
    placed = df.withColumn("bucket", F.pmod(F.xxhash64(id_column), F.lit(BUCKETS)))
    counts = placed.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("bucket", before.alias("start"))  # at most BUCKETS rows
    inside = F.row_number().over(W.partitionBy("bucket").orderBy(id_column, *ties))
    return placed.withColumn("inside", inside).join(F.broadcast(starts), "bucket").withColumn("row_number", F.col("start") + F.col("inside") - 1).drop("bucket", "inside", "start")


def shuffled(number: Column, rows: int, seed: int) -> Column:
    """The place of each number from 0 to ``rows`` - 1 under a keyed permutation of that range."""
    wide = isqrt(max(rows - 1, 0)) + 1
    high = max(1, ceil(rows / wide))
    spare = wide * high - rows

    def once(x: Column) -> Column:
        # The grid position (left, right) is a struct, so that no step is written out twice.
        state = F.struct(F.pmod(x, F.lit(wide)).alias("left"), F.floor(x / wide).cast("long").alias("right"))
        turns = F.array(*[F.lit(seed * ROUNDS + r) for r in range(ROUNDS)])

        def turn(s: Column, key: Column) -> Column:
            even = F.struct(F.pmod(s["left"] + F.pmod(F.xxhash64(s["right"], key), F.lit(wide)), F.lit(wide)).alias("left"), s["right"].alias("right"))
            odd = F.struct(s["left"].alias("left"), F.pmod(s["right"] + F.pmod(F.xxhash64(s["left"], key), F.lit(high)), F.lit(high)).alias("right"))
            return F.when(key % 2 == 0, even).otherwise(odd)

        return F.aggregate(turns, state, turn, lambda s: s["left"] + s["right"] * wide)

    # A walk leaves the range at most ``spare`` times in a row. On a large table the spare
    # part is so thin that 16 further steps fail with a probability below 1e-16.
    steps = F.sequence(F.lit(0), F.lit(min(spare, 16)))
    return F.aggregate(steps, F.struct(number.cast("long").alias("x"), F.lit(False).alias("done")), lambda s, _: F.when(s["done"], s).otherwise(_landed(once(s["x"]), rows)), lambda s: s["x"])


def _landed(x: Column, rows: int) -> Column:
    return F.transform(F.array(x), lambda y: F.struct(y.alias("x"), (y < rows).alias("done")))[0]


def into_shards(df: DataFrame, id_column: str, shards: int, ties: list[str], seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... without gaps in each shard).

    Shard sizes differ by one row at most, whatever the ids, groups or partitions.
    Null and repeated ids are numbered like others; ``ties`` orders rows that share
    an id.  An empty table stays empty.  Columns of ``df`` named ``shard``, ``slot``,
    ``row_number``, ``bucket``, ``inside`` or ``start`` are replaced.
    """
    df = df.drop("shard", "slot", "row_number", "bucket", "inside", "start")
    place = shuffled(F.col("row_number"), df.count(), seed)
    return (
        numbered(df, id_column, ties)
        .withColumn("row_number", place)
        .withColumn("shard", F.pmod("row_number", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("row_number") / shards).cast("long"))
        .drop("row_number")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in sixteen shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return into_shards(docs, "doc_id", 16, ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
