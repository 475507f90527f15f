"""Streams that stay open: expiry on an idle source, and records listed in two micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import time

from tickflow.functions import schemas as S
from tickflow.session import new_work_dir
from tickflow.sources import tables
from tickflow.streaming import last_hour, queries


def records(spark, ticks):
    """Change records made up for these tests, one insert for each (offset, time, price)."""
    rows = []
    for offset, at, price in ticks:
        image = {"price": price, "volume": 1, "datetime_created": int(at.timestamp() * 1_000_000)}
        message = {"before": None, "after": image, "source": {"lsn": offset}, "op": "c"}
        rows.append((b"{}", json.dumps(message).encode(), "t", 0, offset, at, 0))
    return spark.createDataFrame(rows, S.CHANGE_LOG).coalesce(1)


def test_the_last_hour_empties_while_nothing_arrives(spark):
    work = new_work_dir(spark, "idle")
    captured = spark.createDataFrame([("t", "bare")], "topic string, envelope string")
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    records(spark, [(0, now - dt.timedelta(hours=3), 9), (1, now, 5), (2, now, None), (3, now + dt.timedelta(seconds=1), 7)]).write.parquet(f"{work}/source")
    query = queries.last_hour_by_clock(tables.read_changes(spark, f"{work}/source"), captured, f"{work}/hour", f"{work}/checkpoint", span_s=45, every="1 second")
    try:
        end = time.time() + 150
        while time.time() < end and not (tables.exists(spark, f"{work}/hour") and spark.read.parquet(f"{work}/hour").where("hour IS NULL").count()):
            time.sleep(2)
    finally:
        query.stop()
    held = spark.read.parquet(f"{work}/hour").where("hour IS NOT NULL").orderBy("ingest_batch", "hour").collect()
    assert min(r.min_price for r in held) == 5 and max(r.max_price for r in held) == 7
    assert held[0].open_price == 5 and last_hour.read_last_hour(spark, f"{work}/hour").count() == 0


def test_a_record_listed_in_two_batches_is_stored_once(spark):
    work = new_work_dir(spark, "repeats")
    captured = spark.createDataFrame([("t", "bare")], "topic string, envelope string")
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for first in (0, 2):  # offsets 2 and 3 are in both files
        records(spark, [(i, at + dt.timedelta(minutes=i), i) for i in range(first, first + 4)]).write.mode("append").parquet(f"{work}/source")
    stored = {}
    for name, within in (("plain", None), ("once", "1 hour")):
        stream = tables.read_changes(spark, f"{work}/source", max_files_per_trigger=1)
        queries.run(queries.ingest(stream, captured, f"{work}/{name}", f"{work}/{name}-rejects", f"{work}/{name}-checkpoint", repeats_within=within))
        stored[name] = sorted(r.offset for r in tables.read_ticks(spark, f"{work}/{name}").collect())
    assert stored == {"plain": [0, 1, 2, 2, 3, 3, 4, 5], "once": [0, 1, 2, 3, 4, 5]}
