"""Session settings the jobs rely on, and where they keep durable working data.

All times in the tick model are UTC, and conversions between ``TIMESTAMP`` and
``TIMESTAMP_NTZ`` read the session zone, so jobs pin it to UTC.  Streaming
checkpoints, sinks and lineage-cutting copies live under the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint directory) where one
    is set, and otherwise a folder in the session's warehouse, which every executor
    can reach as well.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Runs jobs that don't need each other's results side by side, and waits for all of them.

    The jobs of a micro-batch are small, so one alone leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in started:
        job.result()
