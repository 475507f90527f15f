"""What counts as one valid change message."""

from __future__ import annotations

import datetime as dt

from tickflow.functions import schemas as S
from tickflow.operators import cdc

GOOD = '{"before":null,"after":{"price":5,"volume":1,"datetime_created":1709251200000000},"source":{"lsn":7,"txId":1},"op":"c","ts_ms":1}'
#: Messages made up for this test, with the reason each must be set aside (None: valid).
MESSAGES = [
    (GOOD, None),
    (GOOD + " trailing", "bad_json"),
    (GOOD + GOOD, "bad_json"),
    (GOOD + "," + GOOD, "bad_json"),
    (GOOD + "}", "bad_json"),
    (GOOD.replace('"', "'"), "bad_json"),
    ("[1]", "bad_json"),
    ("", "bad_json"),
    (GOOD.replace('"txId":1', '"txId":"many"').replace('"ts_ms":1', '"ts_ms":"late"'), None),
    (GOOD.replace('"price":5', '"price":"x"'), "bad_type"),
    (GOOD.replace('"op":"c"', '"op":"z"'), "no_op"),
    (GOOD + '],"end":1} and more', "bad_json"),
    (GOOD.replace('{"lsn":7,"txId":1}', '"none"'), None),
    (GOOD.replace('"op":"c"', '"op":"c","transaction":[1]'), None),
    (GOOD.replace('{"lsn":7,"txId":1}', '"none"').replace('"price":5', '"price":5.5'), "bad_type"),
    (GOOD.replace('"before":null', '"before":7'), "bad_type"),
]


def test_reasons(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [(b"{}", m.encode(), "known", 0, i, at, 0) for i, (m, _) in enumerate(MESSAGES)] + [(b"{}", GOOD.encode(), "unlisted", 0, 99, at, 0)]
    captured = spark.createDataFrame([("known", "bare")], "topic string, envelope string")
    found = {r.offset: r.reason for r in cdc.parse_records(spark.createDataFrame(rows, S.CHANGE_LOG), captured).collect()}
    assert found == {i: reason for i, (_, reason) in enumerate(MESSAGES)} | {99: "no_op"}
