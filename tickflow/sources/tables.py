"""Tables of the tick model: the change log, the tick table and its quarantine.

The tick table is a Parquet dataset partitioned by the UTC ``date`` of each tick
and by ``ingest_batch``, sorted by (topic, time) inside its files so time
predicates prune row groups, and append-only: updates add ticks, duplicates are
kept.  A streaming writer overwrites exactly the partitions of its micro-batch, so
a replayed one replaces its own earlier output instead of doubling it; rows
appended otherwise carry the batch ``APPENDED``.  The same folder can be read by
path and, once registered, by name in SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import schemas as S
from tickflow.functions import times as tm
from tickflow.session import table_path

INGEST_BATCH = "ingest_batch"
#: Batch of rows that no stream wrote.
APPENDED = -1
TICK_TABLE = T.StructType([*S.RECORD_TICK.fields, T.StructField("date", T.DateType()), T.StructField(INGEST_BATCH, T.LongType())])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


# ------------------------------------------------------------- tick table


def create_tick_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Creates the tick table at ``path`` if absent and returns it.

    An existing table is left as it is.  With ``name`` (``db.table``) the namespace and
    a table over ``path`` are also registered in the session catalog if absent, with the
    partitions there are.  Writers that are told the name add theirs; after writes by
    path alone call ``spark.catalog.recoverPartitions(name)``.
    """
    ensure_schema(spark, path, TICK_TABLE, ("date", INGEST_BATCH))
    if name:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TICK_TABLE.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (date, {INGEST_BATCH}) LOCATION '{path}'")
        spark.catalog.recoverPartitions(name)
    return read_ticks(spark, path)


_SEEN: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset with a schema exists at ``path`` (remembered once seen: writers only add data)."""
    if path not in _SEEN:
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            return False
        _SEEN.add(path)
    return True


def ensure_schema(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Writes a file without rows if nothing is at ``path``, so that a result that stays empty can be read back."""
    if exists(spark, path):
        return
    # Partition columns take their type from the folder names, so these must look like one.
    folder = "/".join(f"{c}={'1970-01-01' if schema[c].dataType == T.DateType() else APPENDED}" for c in partition_by)
    columns = T.StructType([f for f in schema.fields if f.name not in partition_by])
    spark.createDataFrame([], columns).write.mode("append").parquet(f"{path}/{folder}")


def add_partitions(spark: SparkSession, name: str, days: DataFrame, batch_id: int) -> None:
    """Tells the catalog of the partitions that a batch wrote: one per day in ``days``."""
    dates = [r["date"] for r in days.select("date").distinct().collect()]
    if dates:
        parts = " ".join(f"PARTITION (date = DATE '{d}', {INGEST_BATCH} = {batch_id})" for d in dates)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(name)


def read_ticks(
    spark: SparkSession,
    path: str,
    since: dt.datetime | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scans the tick table, optionally from ``since`` on (a naive ``since`` is UTC).

    The time bound is applied to the stored column (row-group pruning) and, when
    the table is date-partitioned, to ``date`` as well (partition pruning).
    """
    df = read_batches(spark, path, schema)
    if since is not None:
        since = tm.utc_instant(since)
        df = df.where(F.col("datetime_created") >= F.lit(since).cast("timestamp"))
        if "date" in df.columns:
            df = df.where(F.col("date") >= F.lit(since.date()))
    return df


def with_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("date", tm.utc_date("datetime_created"))


def append_ticks(ticks: DataFrame, path: str, name: str | None = None) -> None:
    """Appends ticks, time-ordered within files, and registers new days under ``name`` if given."""
    dated = with_date(ticks).withColumn(INGEST_BATCH, F.lit(APPENDED).cast("long"))
    ordered = dated.repartitionByRange("date", "topic", "datetime_created").sortWithinPartitions("date", "topic", "datetime_created", "seq")
    ordered.write.mode("append").partitionBy("date", INGEST_BATCH).parquet(path)
    if name:
        add_partitions(ticks.sparkSession, name, dated, APPENDED)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (), tag: str = INGEST_BATCH) -> None:
    """Writes one micro-batch idempotently.

    Rows are tagged with the batch and only the partitions present in it are
    overwritten, so running the same batch again leaves one copy.
    """
    tagged = df.withColumn(tag, F.lit(int(batch_id)).cast("long"))
    ensure_schema(df.sparkSession, path, tagged.schema, (*partition_by, tag))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, tag)
        .parquet(path)
    )


def append_ticks_batch(ticks: DataFrame, path: str, batch_id: int, name: str | None = None) -> None:
    """Idempotent append of one micro-batch of ticks, partitioned by date.

    Ticks are dealt out by date first, so that a day is written by few tasks, more for a busy one.
    """
    dated = with_date(ticks)
    staged = dated.hint("rebalance", "date").sortWithinPartitions("date", "topic", "datetime_created", "seq")
    write_batch(staged, path, batch_id, ("date",))
    if name:
        add_partitions(ticks.sparkSession, name, dated, batch_id)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a table written by :func:`write_batch`, without the batch tag."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.drop(INGEST_BATCH) if INGEST_BATCH in df.columns else df


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The ticks that one micro-batch stored in the tick table, without their date and batch."""
    return spark.read.schema(TICK_TABLE).parquet(path).where(F.col(INGEST_BATCH) == F.lit(int(batch_id))).drop("date", INGEST_BATCH)


# ------------------------------------------------------------- change log


def scan_changes(spark: SparkSession, source: str | dict[str, str]) -> DataFrame:
    """Bounded read of the change log.

    ``source`` is a Parquet path holding the log as a stream source hands it
    over, or a dict of Kafka options (``kafka.bootstrap.servers``,
    ``subscribe``/``subscribePattern``, ``startingOffsets``...).
    """
    if isinstance(source, dict):
        return _kafka(lambda: spark.read.format("kafka").options(**source).load())
    return spark.read.schema(S.CHANGE_LOG).parquet(source)


KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"


def _kafka(load):
    try:
        return load()
    except AnalysisException as err:
        if "kafka" in str(err).lower():
            raise RuntimeError(
                f"the Kafka source needs {KAFKA_PACKAGE}:<Spark version> on the classpath "
                "(spark.jars.packages or --packages)"
            ) from err
        raise


def read_changes(
    spark: SparkSession,
    source: str | dict[str, str],
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Subscribes to the change log as a stream.

    With a dict of Kafka options the broker is read directly (start from
    ``startingOffsets``, "earliest" by default).  A path is read as a folder of
    Parquet files with the log's columns, oldest files first.
    """
    if isinstance(source, dict):
        opts = {"startingOffsets": "earliest", **source}
        return _kafka(lambda: spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(S.CHANGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


class Replay(NamedTuple):
    """Where a staged log lies, and how many files make up one micro-batch."""

    glob: str
    files_per_batch: int


#: Records in a replay file; larger ranges are written and parsed by several tasks.
ROWS_PER_FILE = 200_000


def stage_replay(log: DataFrame, out_dir: str, batches: int = 8) -> Replay:
    """Lays a bounded log out as ``batches`` folders of Parquet in broker-time order.

    Each folder holds one contiguous range of broker time (equal times stay
    together, so a record listed twice lands in one micro-batch), and folders
    are written oldest first so a file stream replays them in that order.

    The log is scanned once per folder, not held in memory: its messages are many times
    larger there than in Parquet, and a scan skips row groups outside its time range.
    """
    at = F.col("timestamp")
    rows = log.count()
    cuts = sorted({int(c) for c in log.select(F.unix_micros(at).alias("_us")).approxQuantile(
        "_us", [i / batches for i in range(1, batches)], 0.001)})
    files = -(-rows // (batches * ROWS_PER_FILE)) or 1
    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (at >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (at < F.timestamp_micros(F.lit(hi)))
        log.where(cond).repartition(files).write.mode("overwrite").parquet(f"{out_dir}/chunk-{i:05d}")
    return Replay(f"{out_dir}/chunk-*", files)


# ------------------------------------------------------------- snapshots


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str = "datetime_created",
    lower=None,
    upper=None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full read of one source table over JDBC, split into ``partitions`` ranges of ``split_by``.

    Returns the table's rows as snapshot-read changes (``op = 'r'``).  Range
    splits may overlap at their bounds, so merge repeated rows before use.
    """
    props = dict(properties or {})
    if lower is not None and upper is not None:
        df = spark.read.jdbc(
            url, table, column=split_by, lowerBound=lower, upperBound=upper, numPartitions=partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select("datetime_created", "price", "volume", F.lit("r").alias("op"))


def read_snapshots(captured: DataFrame, read: Callable[[str], DataFrame]) -> DataFrame:
    """Full read of every table in the catalog of captured tables, with each row's topic.

    ``read`` loads one table by its name ``schema.table``, for instance
    ``lambda table: read_snapshot(spark, url, table)``.  The reads are one plan, so
    Spark runs them side by side.  An empty catalog gives a ``ValueError``.
    """
    listed = captured.select("topic", F.concat_ws(".", "schema_name", "table_name").alias("table")).distinct().orderBy("topic").collect()
    if not listed:
        raise ValueError("the catalog lists no captured table")
    return reduce(DataFrame.unionByName, [read(r["table"]).withColumn("topic", F.lit(r["topic"])) for r in listed])
