"""Summaries of windows that are cut into stretches give what whole windows give."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from tickflow.operators.window_folds import Rises, longest_rises, merge_rises, rises_of


def plain(prices: list[int]) -> int:
    best = run = 0
    for a, b in zip(prices, prices[1:]):
        run = run + 1 if b > a else 0
        best = max(best, run)
    return best


def test_merging_any_stretches_equals_the_whole():
    draw = random.Random(5)
    for _ in range(300):
        prices = [draw.randrange(6) + i // 3 for i in range(draw.randint(2, 20))]
        cuts = sorted({0, len(prices), *(draw.randrange(1, len(prices)) for _ in range(3))})
        parts = [rises_of(pd.DataFrame({"price": prices[a:b]})) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i : i + 2] = [merge_rises(parts[i], parts[i + 1])]
        assert parts[0] == rises_of(pd.DataFrame({"price": prices})) and Rises(*parts[0]).longest == plain(prices)


def test_one_busy_window_is_split_and_still_right(spark):
    draw, start = random.Random(6), dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    busy = [("busy", draw.choice([None, *range(90)]) if i % 5000 > 40 else i, 1, start + dt.timedelta(milliseconds=100 * i), i) for i in range(30_000)]
    rows = [*busy, ("calm", 3, 1, start, 1), ("calm", 4, 1, start, 2), (None, 7, 1, start, 1), ("none", None, 1, start, 1), ("none", 1, 1, None, 1)]
    ticks = spark.createDataFrame(rows, "topic string, price int, volume int, datetime_created timestamp, seq long")
    got = {r.topic: (r.longest_rise, r.priced_ticks) for r in longest_rises(ticks).collect()}
    prices = [r[1] for r in busy if r[1] is not None]
    assert got == {"busy": (plain(prices), len(prices)), "calm": (1, 2), None: (0, 1)}
    assert longest_rises(ticks.limit(0)).count() == 0
