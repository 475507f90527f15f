"""The tick table and the live results, read by path and by name while ticks arrive."""

from __future__ import annotations

import uuid

from conftest import assert_same_rows, to_pandas
from tickflow.functions import schemas as S
from tickflow.operators import views
from tickflow.plans import streams
from tickflow.session import new_work_dir
from tickflow.sources import tables
from tickflow.streaming import sinks


def test_live_results_by_name(spark, sf_dir, duck):
    assert_same_rows(to_pandas(streams.live_results_by_name(spark, sf_dir)), duck.execute(views.LIVE_RESULTS_BY_NAME_SQL).df())


def test_streamed_and_appended_ticks_are_one_table(spark, sf_dir):
    work, name = new_work_dir(spark, "one-table"), f"test_{uuid.uuid4().hex[:8]}.ticks"
    captured = spark.read.parquet(f"{sf_dir}/captured_tables.parquet")
    log = spark.read.parquet(f"{sf_dir}/change_log.parquet").orderBy("timestamp").limit(400)
    tables.create_tick_table(spark, f"{work}/ticks", name)
    assert spark.table(name).count() == 0
    sink = sinks.IngestSink(captured, f"{work}/ticks", f"{work}/rejects", table=name)
    for _ in range(2):  # a replayed batch leaves one copy
        sink(log, 0)
    streamed = spark.table(name).count()
    tables.append_ticks(tables.read_ticks(spark, f"{work}/ticks").select(*S.RECORD_TICK.names).limit(50), f"{work}/ticks", name)
    assert streamed > 300 and spark.table(name).count() == tables.read_ticks(spark, f"{work}/ticks").count() == streamed + 50


def test_every_captured_table_is_loaded_with_its_topic(spark, sf_dir):
    captured = spark.read.parquet(f"{sf_dir}/captured_tables.parquet")
    loaded = tables.read_snapshots(captured, lambda table: spark.range(1).selectExpr(f"'{table}' AS source"))
    pairs = {(r.topic, r.source) for r in loaded.collect()}
    assert pairs == {(r.topic, f"{r.schema_name}.{r.table_name}") for r in captured.collect()}
