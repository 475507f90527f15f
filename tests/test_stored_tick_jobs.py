"""Jobs over the stored tick table, compared with DuckDB statements of their results."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, to_pandas
from tickflow.operators import bars, drawdown, mirror, views, window_folds
from tickflow.plans import batch

CASES = [
    (batch.hourly_ohlc_utc, bars.HOURLY_OHLC_UTC_SQL),
    (batch.hourly_ohlc_tehran, bars.HOURLY_OHLC_TEHRAN_SQL),
    (batch.daily_ohlc_utc, bars.DAILY_OHLC_UTC_SQL),
    (batch.ohlc_arrival_order, bars.OHLC_ARRIVAL_ORDER_SQL),
    (batch.window_range, bars.WINDOW_RANGE_SQL),
    (batch.window_open_close, bars.WINDOW_OPEN_CLOSE_SQL),
    (batch.join_bars, bars.JOIN_BARS_SQL),
    (batch.first_ticks_per_hour, bars.FIRST_TICKS_PER_HOUR_SQL),
    (batch.hourly_vwap, bars.HOURLY_VWAP_SQL),
    (batch.longest_rises, window_folds.LONGEST_RISES_SQL),
    (batch.max_drawdown, drawdown.MAX_DRAWDOWN_SQL),
    (batch.range_ratio, drawdown.RANGE_RATIO_SQL),
    (batch.relative_drawdown, drawdown.RELATIVE_DRAWDOWN_SQL),
    (batch.max_relative_drawdown, drawdown.MAX_RELATIVE_DRAWDOWN_SQL),
    (batch.daily_drawdown_summary, drawdown.DAILY_DRAWDOWN_SUMMARY_SQL),
    (batch.hourly_bars_with_drawdown, drawdown.HOURLY_BARS_WITH_DRAWDOWN_SQL),
    (batch.drawdown_with_dates, drawdown.DRAWDOWN_WITH_DATES_SQL),
    (batch.drawdown_by_period, drawdown.DRAWDOWN_BY_PERIOD_SQL),
    (batch.drawdown_pairs, drawdown.DRAWDOWN_PAIRS_SQL),
    (batch.trailing_ticks, views.TRAILING_TICKS_SQL),
    (batch.recent_range, views.RECENT_RANGE_SQL),
    (batch.recent_open, views.RECENT_OPEN_SQL),
    (batch.recent_close, views.RECENT_CLOSE_SQL),
    (batch.tick_local_times, views.TICK_LOCAL_TIMES_SQL),
    (batch.read_ticks_since, views.READ_TICKS_SINCE_SQL),
    (batch.upsert_ticks_by_key, mirror.UPSERT_TICKS_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_statement(spark, sf_dir, duck, job, sql):
    actual = to_pandas(job(spark, sf_dir))
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected)


def test_read_ticks_since_is_ordered(spark, sf_dir):
    rows = batch.read_ticks_since(spark, sf_dir).select("topic", "datetime_created", "seq").collect()
    keys = [(r.topic, r.datetime_created, r.seq) for r in rows]
    assert keys == sorted(keys)
