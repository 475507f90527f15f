"""Fixed schemas of the change feed and of the tick table.

The change messages follow the capture connector's JSON envelope: row images
``before``/``after``, a ``source`` block, an optional ``transaction`` block,
``op`` and processing times.  A *wrapped* message nests that envelope under
``payload`` next to a ``schema`` part; a *bare* message is the envelope alone.
The schema each message carries is ignored: decoding uses these fixed types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# Row image of a captured source table: price, volume and the key time
# (epoch microseconds on the wire).
IMAGE = T.StructType(
    [
        T.StructField("price", T.IntegerType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("datetime_created", T.LongType()),
    ]
)

# Same image with the numbers read as doubles, used where fractional values
# are rounded instead of rejected.
IMAGE_LENIENT = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("datetime_created", T.LongType()),
    ]
)

# Connector source block, fields in message order.
SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)

TRANSACTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("total_order", T.LongType()),
        T.StructField("data_collection_order", T.LongType()),
    ]
)


def envelope(image: T.StructType = IMAGE) -> T.StructType:
    """The change envelope (the payload of a wrapped message)."""
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", SOURCE),
            T.StructField("transaction", TRANSACTION),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("ts_us", T.LongType()),
            T.StructField("ts_ns", T.LongType()),
        ]
    )


def bare_message(image: T.StructType = IMAGE) -> T.StructType:
    """Schema of a bare message, with the corrupt-record column."""
    return T.StructType(list(envelope(image).fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def wrapped_message(image: T.StructType = IMAGE) -> T.StructType:
    """Schema of a wrapped message, with the corrupt-record column."""
    return T.StructType(
        [
            T.StructField("payload", envelope(image)),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )


ENVELOPES = ("wrapped", "bare")
OPS = ("r", "c", "u", "d")

# Rows of the change log as a stream source hands them over.
CHANGE_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One price tick; topic is the series key.
TICK = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("datetime_created", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

# A tick with the identity of the change record that produced it.
RECORD_TICK = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("datetime_created", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]
