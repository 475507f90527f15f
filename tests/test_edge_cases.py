"""Small hand-built inputs for hour boundaries, ties, nulls, drawdown and message decoding."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tickflow.functions import schemas as S
from tickflow.operators import bars, cdc, drawdown, mirror, views

UTC = dt.timezone.utc
DAY0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
TOPIC = "capture1.desk_test.holding"


def ticks_df(spark, rows, topic=TOPIC):
    """rows: (seq, instant, price) with the instant already cut to the second."""
    data = [(topic, p, 1, t, s) for s, t, p in rows]
    return spark.createDataFrame(data, S.TICK)


def at(h, m, s, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


def cut(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=0)


# Hour boundaries, ties and nulls: stored at whole seconds.
BOUNDARY_TICKS = [
    (1, cut(at(9, 59, 59, 900000)), 500),
    (2, cut(at(10, 0, 0)), 100),
    (3, cut(at(10, 29, 59, 999999)), 120),
    (4, cut(at(10, 30, 0, 100000)), 90),
    (5, cut(at(10, 30, 0, 900000)), 130),
    (6, cut(at(10, 45, 0)), None),
    (7, cut(at(11, 40, 0)), 80),
]


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def test_recent_views_on_tehran_hours(spark):
    t = ticks_df(spark, BOUNDARY_TICKS)
    got = views.recent_views(t, at(11, 0, 0), order=bars.TIME_ORDER).orderBy("hour").collect()
    rows = [(naive(r.hour).time(), r.open_price, r.max_price, r.min_price, r.close_price) for r in got]
    assert rows == [
        (dt.time(9, 30), 100, 120, 100, 120),
        (dt.time(10, 30), 90, 130, 90, None),
        (dt.time(11, 30), 80, 80, 80, 80),
    ]
    rng = {naive(r.hour).time(): (r.min_price, r.max_price) for r in views.recent_range(t, at(11, 0, 0)).collect()}
    assert rng[dt.time(10, 30)] == (90, 130)
    opens = {naive(r.hour).time(): r.open_price for r in views.recent_open(t, at(11, 0, 0)).collect()}
    closes = {naive(r.hour).time(): r.close_price for r in views.recent_close(t, at(11, 0, 0)).collect()}
    assert opens == {dt.time(9, 30): 100, dt.time(10, 30): 90, dt.time(11, 30): 80}
    assert closes == {dt.time(9, 30): 120, dt.time(10, 30): None, dt.time(11, 30): 80}


def test_all_history_bars_on_utc_hours(spark):
    got = bars.hourly_ohlc(ticks_df(spark, BOUNDARY_TICKS), "UTC").orderBy("hour").collect()
    rows = [(naive(r.hour).time(), r.open_price, r.max_price, r.min_price, r.close_price, r.ticks) for r in got]
    assert rows == [
        (dt.time(9, 0), 500, 500, 500, 500, 1),
        (dt.time(10, 0), 100, 130, 90, None, 5),
        (dt.time(11, 0), 80, 80, 80, 80, 1),
    ]


def test_tehran_hour_starts_half_past(spark):
    t = ticks_df(spark, [(1, at(10, 29, 59), 1), (2, at(10, 30, 0), 2)])
    got = sorted(naive(r.tehran_hour).time() for r in views.tick_local_times(t).collect())
    assert got == [dt.time(9, 30), dt.time(10, 30)]
    local = [r.tehran_local for r in views.tick_local_times(t).orderBy("seq").collect()]
    assert local == [dt.datetime(2024, 1, 1, 14, 0, 0) - dt.timedelta(seconds=1), dt.datetime(2024, 1, 1, 14, 0, 0)]


# Drawdown cases: ticks as price@second, in seq order.
DRAWDOWN_CASES = [
    ("one tick", [(100, 0)], None, 0.0, 0.0),
    ("seed rows spread out", [(1000, 0), (1005, 1), (1015, 2), (1025, 3)], -5, 0.024390, 0.0),
    ("seed rows one second", [(1000, 0), (1005, 0), (1015, 0), (1025, 0)], None, 0.024390, 0.0),
    ("trough before the top", [(100, 0), (120, 1), (90, 2), (130, 3), (110, 4)], 30, 0.307692, 0.25),
    ("fall within a second", [(200, 0), (50, 0), (190, 1)], 10, 0.75, 0.75),
    ("across days", [(100, 0), (150, 86399), (140, 86400), (60, 172800)], 90, 0.6, 0.6),
    ("null price", [(100, 0), (None, 1), (70, 2)], 30, 0.3, 0.3),
    ("zero peak", [(0, 0), (0, 1)], 0, None, None),
    ("beyond 32 bits", [(2147483647, 0), (-1, 1)], 2147483648, 1.0, 1.0),
]


def series(spark, prices):
    return ticks_df(spark, [(i + 1, DAY0 + dt.timedelta(seconds=s), p) for i, (p, s) in enumerate(prices)])


@pytest.mark.parametrize("name,prices,mdd,ratio,rel", DRAWDOWN_CASES, ids=[c[0] for c in DRAWDOWN_CASES])
def test_drawdown_cases(spark, name, prices, mdd, ratio, rel):
    t = series(spark, prices)
    assert drawdown.max_drawdown(t).first().max_drawdown == mdd
    got_ratio = drawdown.range_ratio(t).first().ratio
    got_rel = drawdown.max_relative_drawdown(t).first().max_drawdown
    for got, want in ((got_ratio, ratio), (got_rel, rel)):
        if want is None:
            assert got is None
        else:
            assert round(got, 6) == pytest.approx(want, abs=1e-6)
    dated = drawdown.drawdown_with_dates(t).collect()
    assert (dated[0].max_drawdown if dated else None) == mdd


def test_empty_series_gives_no_rows(spark):
    empty = spark.createDataFrame([], S.TICK)
    assert drawdown.max_drawdown(empty).count() == 0
    assert drawdown.range_ratio(empty).count() == 0


def brute_force(prices):
    """Largest earlier-minus-later over strictly ordered seconds, with the tie rule on dates."""
    best = None
    for i, (pa, sa) in enumerate(prices):
        for pb, sb in prices:
            if pa is None or pb is None or not sa < sb:
                continue
            cand = (pa - pb, -sa, -sb, pa, pb)
            if best is None or cand > best:
                best = cand
    return best


@pytest.mark.parametrize("seed", range(6))
def test_drawdown_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    prices = []
    for _ in range(rnd.randint(2, 60)):
        s = rnd.choice([rnd.randint(0, 7200), rnd.randint(0, 3 * 86400)])
        prices.append((rnd.choice([None, *range(1, 40)]), s))
    t = series(spark, prices)
    want = brute_force(prices)
    got = drawdown.drawdown_with_dates(t, bucket="hour").collect()
    plain = drawdown.max_drawdown(t, bucket="hour").first().max_drawdown
    if want is None:
        assert plain is None and (not got or got[0].max_drawdown is None)
        return
    r = got[0]
    assert plain == want[0] == r.max_drawdown
    assert naive(r.highdate) == naive(DAY0 + dt.timedelta(seconds=-want[1]))
    assert naive(r.lowdate) == naive(DAY0 + dt.timedelta(seconds=-want[2]))
    assert (r.high_price, r.low_price) == (want[3], want[4])
    # Daily summaries fold into the all-history value.
    days = drawdown.daily_summary(t).orderBy("day").collect()
    folded, hi = None, None
    for d in days:
        cands = [c for c in (folded, d.max_drawdown, (hi - d.lo) if hi is not None and d.lo is not None else None)
                 if c is not None]
        folded = max(cands) if cands else None
        hi = max(h for h in (hi, d.hi) if h is not None) if (hi is not None or d.hi is not None) else None
    assert folded == want[0]


@pytest.mark.parametrize("seed", range(4))
def test_relative_drawdown_matches_running_peak(spark, seed):
    rnd = random.Random(100 + seed)
    prices = [(rnd.choice([None, *range(-2, 50)]), rnd.randint(0, 4000)) for _ in range(rnd.randint(1, 80))]
    t = series(spark, prices)
    got = {r.seq: (r.peak, r.drawdown) for r in drawdown.relative_drawdown(t).collect()}
    order = sorted(range(len(prices)), key=lambda i: (prices[i][1], i + 1))
    peak = None
    for i in order:
        p = prices[i][0]
        if p is not None:
            peak = p if peak is None else max(peak, p)
        want_dd = (peak - p) / peak if p is not None and peak is not None and peak > 0 else None
        g_peak, g_dd = got[i + 1]
        assert g_peak == peak
        assert (g_dd is None and want_dd is None) or g_dd == pytest.approx(want_dd)


# ----------------------------------------------------------------- messages

WRAPPED_TOPIC = "capture1.desk_test.holding"
BARE_TOPIC = "capture1.desk_test.bare"
T0 = 1704103200250000  # 2024-01-01 10:00:00.25 UTC in microseconds


def wrapped(payload):
    return json.dumps({"schema": {}, "payload": payload}, separators=(",", ":")).encode()


def change(op, before, after, lsn):
    return {"before": before, "after": after, "source": {"lsn": lsn, "ts_ms": 1, "ts_us": 1000}, "op": op}


def image(price, volume=100, t=T0):
    return {"price": price, "volume": volume, "datetime_created": t}


def log_df(spark, messages):
    rows = [
        (b"{}", value, topic, 0, off, dt.datetime(2024, 1, 1, 12, tzinfo=UTC), 0)
        for off, (topic, value) in enumerate(messages)
    ]
    return spark.createDataFrame(rows, S.CHANGE_LOG)


def captured_df(spark):
    cols = "topic string, server_name string, db_name string, schema_name string, table_name string, key_column string, envelope string"
    return spark.createDataFrame(
        [
            (WRAPPED_TOPIC, "capture1", "ledger", "desk_test", "holding", "datetime_created", "wrapped"),
            (BARE_TOPIC, "capture1", "ledger", "desk_test", "bare", "datetime_created", "bare"),
        ],
        cols,
    )


# Messages made up for the test, one per rule.
MESSAGES = [
    (WRAPPED_TOPIC, wrapped(change("c", None, image(1000), 1))),  # 0 insert
    (WRAPPED_TOPIC, wrapped(change("u", image(1000), image(1001), 2))),  # 1 update
    (WRAPPED_TOPIC, wrapped(change("d", image(1001), None, 3))),  # 2 delete
    (WRAPPED_TOPIC, None),  # 3 tombstone
    (WRAPPED_TOPIC, wrapped(change("c", None, image(1000), 1))),  # 4 redelivered insert
    (WRAPPED_TOPIC, wrapped(change("c", None, image(1000), 1))[:-7]),  # 5 broken JSON
    (WRAPPED_TOPIC, wrapped(change("c", None, image("x"), 4))),  # 6 price "x"
    (WRAPPED_TOPIC, json.dumps(change("c", None, image(5), 5)).encode()),  # 7 bare in wrapped topic
    (WRAPPED_TOPIC, b'{"payload":{"op":"c","after":{"price":1,"volume":2,"datetime_created":1}},"x":"\xff"}'),  # 8
    (WRAPPED_TOPIC, wrapped(change("c", None, image(7, 12.5), 6))),  # 9 fractional volume
    (WRAPPED_TOPIC, wrapped(change("c", None, image(7, -2.5), 7))),  # 10 negative half
    (BARE_TOPIC, json.dumps(change("r", None, image(9), 8)).encode()),  # 11 bare in bare topic
    (WRAPPED_TOPIC, wrapped(change("x", None, image(9), 9))),  # 12 unknown op
    (WRAPPED_TOPIC, wrapped(change("c", None, {"price": 1, "volume": 1}, 10))),  # 13 no key time
    (WRAPPED_TOPIC, wrapped(change("c", None, image(3000000000), 11))),  # 14 beyond INT
]


def test_message_rules(spark):
    log = log_df(spark, MESSAGES)
    log = log.unionByName(log.where(F.col("offset") == 0))  # a record listed twice
    recs = {r.offset: r for r in cdc.classify_records(log, captured_df(spark)).collect()}
    assert len(recs) == len(MESSAGES)
    reasons = {o: r.reason for o, r in recs.items()}
    assert reasons == {
        0: None, 1: None, 2: None, 3: None, 4: None, 5: "bad_json", 6: "bad_type", 7: "no_op", 8: "not_utf8",
        9: "bad_type", 10: "bad_type", 11: None, 12: "no_op", 13: "bad_type", 14: "bad_type",
    }
    assert recs[3].is_tombstone
    ticks = {r.offset: r for r in cdc.to_ticks(cdc.decoded(cdc.classify_records(log, captured_df(spark)))).collect()}
    assert sorted(ticks) == [0, 1, 4, 11]
    assert naive(ticks[0].datetime_created) == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert (ticks[1].price, ticks[1].seq) == (1001, 2)
    micro = {r.offset: r for r in cdc.to_ticks(cdc.decoded(cdc.classify_records(log, captured_df(spark))), "micro").collect()}
    assert naive(micro[0].datetime_created) == dt.datetime(2024, 1, 1, 10, 0, 0, 250000)


def test_conformed_rounding(spark):
    log = log_df(spark, MESSAGES)
    conformed = cdc.classify_records_conformed(log, captured_df(spark))
    recs = {r.offset: r for r in conformed.collect()}
    assert recs[9].reason is None and recs[9].after_volume == 13
    assert recs[10].reason is None and recs[10].after_volume == -3
    assert recs[6].reason == "bad_type" and recs[14].reason == "bad_type"


def test_encoded_ticks_decode_back(spark):
    rows = [
        (TOPIC, 5, 7, dt.datetime(2024, 2, 1, 3, 4, 5, tzinfo=UTC), 11),
        (TOPIC, None, None, dt.datetime(1970, 1, 1, tzinfo=UTC), 12),
        (TOPIC, -3, None, dt.datetime(2039, 12, 31, 23, 59, 59, tzinfo=UTC), 9_000_000_000_000_000),
        (TOPIC, 2147483647, -2147483648, dt.datetime(2004, 6, 1, 0, 0, 1, tzinfo=UTC), 0),
    ]
    t = spark.createDataFrame(rows, S.TICK)
    enc = cdc.encode_changes(t).withColumn("i", F.monotonically_increasing_id())
    log = enc.select(
        F.lit(b"{}").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.col("i").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = cdc.to_ticks(cdc.decoded(cdc.classify_records(log, captured_df(spark))), "micro")
    got = sorted((r.topic, str(r.price), str(r.volume), naive(r.datetime_created), r.seq) for r in back.collect())
    want = sorted((r.topic, str(r.price), str(r.volume), naive(r.datetime_created), r.seq) for r in t.collect())
    assert got == want


def test_mirror_latest_change_wins(spark):
    msgs = [
        (WRAPPED_TOPIC, wrapped(change("u", image(1), image(3), 30))),
        (WRAPPED_TOPIC, wrapped(change("c", None, image(1), 10))),
        (WRAPPED_TOPIC, wrapped(change("d", image(2, t=T0 + 1), None, 40))),
        (WRAPPED_TOPIC, wrapped(change("c", None, image(2, t=T0 + 1), 20))),
    ]
    changes = cdc.decoded(cdc.classify_records(log_df(spark, msgs), captured_df(spark)))
    rows = mirror.mirror_source_tables(changes).collect()
    assert [(r.price, r.source_lsn) for r in rows] == [(3, 30)]


def test_limit_by_keeps_first_n(spark):
    t = ticks_df(spark, [(s, at(10, 0, s % 5), s) for s in range(1, 10)])
    got = bars.first_ticks_per_hour(t, 3).orderBy("rank").collect()
    assert [(r.rank, r.seq) for r in got] == [(1, 5), (2, 1), (3, 6)]


def test_conform_ticks_rounds_and_fills_time(spark):
    rows = spark.createDataFrame(
        [(TOPIC, 12.5, -2.5, None, 1), (TOPIC, 7.49, 3.0, dt.datetime(2024, 1, 1, tzinfo=UTC), 2)],
        "topic string, price double, volume double, datetime_created timestamp, seq long",
    )
    default = F.lit(dt.datetime(2024, 5, 5, tzinfo=UTC)).cast("timestamp")
    got = {r.seq: r for r in cdc.conform_ticks(rows, default).collect()}
    assert (got[1].price, got[1].volume, naive(got[1].datetime_created)) == (13, -3, dt.datetime(2024, 5, 5))
    assert (got[2].price, got[2].volume) == (7, 3)


def test_tick_table_is_created_once_and_registered(spark, tmp_path):
    from tickflow.sources import tables

    path = str(tmp_path / "ticks")
    tables.create_tick_table(spark, path, name="tickflow_test.ticks")
    t = ticks_df(spark, BOUNDARY_TICKS).withColumn("partition", F.lit(0)).withColumn("offset", F.col("seq"))
    tables.append_ticks(t.select(*[f.name for f in S.RECORD_TICK.fields]), path)
    tables.create_tick_table(spark, path, name="tickflow_test.ticks")
    assert tables.read_ticks(spark, path).count() == len(BOUNDARY_TICKS)
    spark.catalog.recoverPartitions("tickflow_test.ticks")
    assert spark.table("tickflow_test.ticks").count() == len(BOUNDARY_TICKS)
    since = tables.read_ticks(spark, path, since=at(10, 30, 0))
    assert since.count() == 4


def test_trailing_defaults_to_now(spark):
    t = ticks_df(spark, BOUNDARY_TICKS)
    assert views.trailing(t).count() == 0


def test_local_hours_keep_a_repeated_autumn_hour(spark):
    from tickflow.functions import times as tm

    # 2024-11-03 in New York: 01:00-02:00 local happens twice (05:00 and 06:00 UTC).
    instants = [dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC), dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    ny = [naive(r.h) for r in df.select(tm.local_hour_start("t", "America/New_York").alias("h")).orderBy("h").collect()]
    assert ny == [dt.datetime(2024, 11, 3, 5, 0), dt.datetime(2024, 11, 3, 6, 0)]
    # A zone 5:45 ahead of UTC starts its hours at a quarter past.
    ktm = df.select(tm.local_hour_start("t", "Asia/Kathmandu").alias("h")).orderBy("h").collect()
    assert [naive(r.h) for r in ktm] == [dt.datetime(2024, 11, 3, 5, 15), dt.datetime(2024, 11, 3, 6, 15)]


def test_kafka_source_without_its_package_says_what_is_missing(spark):
    from tickflow.sources import tables

    opts = {"kafka.bootstrap.servers": "localhost:9", "subscribe": "capture1.desk_test.holding"}
    try:
        tables.scan_changes(spark, opts)
    except RuntimeError as err:
        assert "spark-sql-kafka" in str(err)
        with pytest.raises(RuntimeError, match="spark-sql-kafka"):
            tables.read_changes(spark, opts)
    else:
        pytest.skip("Kafka connector installed")
