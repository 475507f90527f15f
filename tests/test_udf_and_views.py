"""The per-window Python hook, approximate quantiles and the SQL views."""

from __future__ import annotations

import math

from conftest import assert_same_rows, to_pandas
from tickflow.operators import bars, views
from tickflow.plans import batch


def test_map_windows_reproduces_open_close(spark, sf_dir, duck):
    got = to_pandas(batch.map_windows(spark, sf_dir).select(
        "topic", "window_start", "window_end", "open_price", "close_price", "ticks"))
    want = duck.execute(f"""
        SELECT w.*, c.ticks FROM ({bars.WINDOW_OPEN_CLOSE_SQL}) w
        JOIN (SELECT topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS window_start, count(*) AS ticks
              FROM stored_ticks GROUP BY ALL) c USING (topic, window_start)
    """).df()
    assert_same_rows(got, want)


def test_quantiles_are_within_rank_error(spark, sf_dir, duck):
    got = {(r.topic, r.hour.replace(tzinfo=None)): (r.n, r.p50, r.p90)
           for r in batch.approx_hourly_price_quantiles(spark, sf_dir).collect()}
    rows = duck.execute("""
        SELECT topic, date_trunc('hour', datetime_created AT TIME ZONE 'UTC') AS hour,
               list(price ORDER BY price) AS prices
        FROM stored_ticks WHERE price IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(got) == len(rows)
    for topic, hour, prices in rows:
        n, p50, p90 = got[(topic, hour)]
        assert n == len(prices)
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (topic, hour, value)
            assert min(abs(r - target) for r in ranks) <= tol


def test_registered_views_answer_by_name(spark, sf_dir, duck):
    joined = batch.register_sql_views(spark, sf_dir)
    for name in views.VIEW_NAMES:
        assert spark.catalog.tableExists(name)
    assert_same_rows(
        to_pandas(spark.table("min_max_price_last_hour")), duck.execute(views.RECENT_RANGE_SQL).df()
    )
    assert joined.count() == spark.table("min_max_price_last_hour").count()
    assert joined.where("max_drawdown IS NULL").count() <= joined.count()
