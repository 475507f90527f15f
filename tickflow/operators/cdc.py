"""Change-data-capture decoding: change records in, typed changes and ticks out.

A change record is one row of the change log as a stream source hands it over
(``key, value, topic, partition, offset, timestamp, timestampType``).  Its
value is the connector's JSON envelope, nested under ``payload`` when the
topic is *wrapped* and at top level when it is *bare*; the catalog of captured
tables says which.

Decoding is a single ``from_json`` per record with a fixed schema that covers
both layouts, so batch and streaming plans parse each message once and stay
inside whole-stage codegen.  Records that cannot be decoded are set aside with
a reason instead of failing the job:

* ``not_utf8``  -- the value bytes are not valid UTF-8;
* ``bad_json``  -- the value is not one JSON object;
* ``no_op``     -- under the topic's layout, ``op`` is missing or not r/c/u/d
  (this catches a bare message in a wrapped topic);
* ``bad_type``  -- a field of a present row image is not of its type, e.g. a
  price of ``"x"`` or ``12.5``, or the image lacks its key time.  Only row
  images are judged: mistyped metadata reads as null.

Tombstones (null values) are neither changes nor rejects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import schemas as S
from tickflow.functions import times as tm

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

_IMAGE_FIELDS = ("price", "volume", "datetime_created")
_ENVELOPE_FIELDS = ("before", "after", "source", "transaction", "op", "ts_ms", "ts_us", "ts_ns")


def _any_layout(image: T.StructType) -> T.StructType:
    """One schema that reads both layouts: ``payload`` for wrapped messages and
    the envelope fields at top level for bare ones."""
    env = S.envelope(image)
    return T.StructType(
        [T.StructField("payload", env)] + list(env.fields) + [T.StructField(S.CORRUPT_COLUMN, T.StringType())]
    )


def with_envelope(log: DataFrame, captured: DataFrame) -> DataFrame:
    """Attaches each record's declared envelope from the catalog of captured tables.

    The catalog has one row per source table, so the planner broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    return log.join(captured.select("topic", "envelope"), "topic", "left")


def _metadata_as_text(kind: T.DataType, name: str = "") -> T.DataType:
    """The same fields with every number outside the row images as text, so that a mistyped one rejects nothing."""
    if isinstance(kind, T.StructType) and name not in ("before", "after"):
        return T.StructType([T.StructField(f.name, _metadata_as_text(f.dataType, f.name)) for f in kind.fields])
    return T.StringType() if isinstance(kind, T.LongType) else kind


def _typed(column: Column, kind: T.DataType) -> Column:
    """Metadata read as text in its own type; null where it does not fit."""
    if isinstance(kind, T.StructType):
        return F.when(column.isNotNull(), F.struct(*[_typed(column.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]))
    return column.try_cast(kind)


def _image_fits(image: Column, kind: T.StructType | T.VariantType) -> Column:
    """Whether a row image, read as a variant, is absent, null, or an object whose fields have their types."""
    field = lambda name: F.try_variant_get(image, f"$.{name}", "variant")
    named = lambda value: F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    numbers = F.lit(True)
    for name in ("price", "volume"):
        found = named(field(name))
        whole = (found == "BIGINT") & F.try_variant_get(image, f"$.{name}", "int").isNotNull()
        if kind == S.IMAGE_LENIENT:
            whole = found.rlike("^(BIGINT|DOUBLE|DECIMAL)")
        numbers = numbers & ((found == "VOID") | whole)
    shape = named(image)
    return (shape == "VOID") | (shape.startswith("OBJECT") & numbers & (named(field("datetime_created")) == "BIGINT"))


def parse_records(log: DataFrame, captured: DataFrame, image: T.StructType | T.VariantType = S.IMAGE) -> DataFrame:
    """Parses every record once and classifies it.

    Returns one row per input row (copies of a record are not merged here; see
    :func:`classify_records`) with the record identity, broker time, the
    envelope fields flattened, ``is_tombstone`` and ``reason``.  With a variant
    as ``image``, row images keep every field a message has.
    """
    text = F.col("value").cast("string")
    # The parser stops after the first object. As the only item of a list that more
    # fields follow, a message is one JSON object or the whole does not parse. No
    # message knows the last field's name, so none can end the frame by itself.
    end = f"end_{uuid.uuid4().hex}"
    framed = F.concat(F.lit('{"m":['), text, F.lit(f'],"{end}":1}}'))
    layout = T.StructType([f for f in _any_layout(image).fields if f.name != S.CORRUPT_COLUMN])
    frame = T.StructType(
        [T.StructField("m", T.ArrayType(_metadata_as_text(layout))), T.StructField(end, T.IntegerType()), T.StructField(S.CORRUPT_COLUMN, T.StringType())]
    )
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": S.CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    staged = with_envelope(log, captured).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "envelope",
        F.col("value"),
        text.alias("_text"),
        F.from_json(framed, frame, opts).alias("_j"),
    )
    # Filters on the classification would otherwise be pushed below this
    # projection and inline the parse a second time; a generator output is
    # opaque to predicate pushdown, so each message is parsed exactly once.
    staged = staged.select(F.inline(F.array(F.struct(*staged.columns))))
    j = F.get(F.col("_j.m"), 0)
    single = F.coalesce((F.size("_j.m") == 1) & j.isNotNull() & (F.col("_j")[end] == 1), F.lit(False))
    types = {f.name: f.dataType for f in S.envelope(image).fields}
    wrapped = F.col("envelope") == F.lit("wrapped")

    def field(name: str) -> Column:
        read = F.when(wrapped, j.getField("payload").getField(name)).otherwise(j.getField(name))
        return read if name in ("before", "after", "op") else _typed(read, types[name])

    env = staged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "envelope",
        "value",
        "_text",
        (~single).alias("_unparsed"),
        F.col("_j").getField(S.CORRUPT_COLUMN).alias("_corrupt"),
        *[field(n).alias(n) for n in _ENVELOPE_FIELDS],
    )

    if isinstance(image, T.VariantType):
        mistyped = ~(_image_fits(F.col("before"), image) & _image_fits(F.col("after"), image))
    else:
        incomplete = [F.col(img).isNotNull() & F.col(img).getField("datetime_created").isNull() for img in ("before", "after")]
        # Of the few records the parser flags, those whose row images fit are kept. They
        # are read again for that, inside a branch that other records do not enter.
        again = F.try_parse_json("_text")
        images = [F.try_variant_get(again, F.when(wrapped, F.lit(f"$.payload.{img}")).otherwise(F.lit(f"$.{img}")), "variant") for img in ("before", "after")]
        flagged = F.when(F.col("_corrupt").isNotNull(), ~(_image_fits(images[0], image) & _image_fits(images[1], image)))
        mistyped = incomplete[0] | incomplete[1] | F.coalesce(flagged, F.lit(False))

    reason = (
        F.when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(F.col("_text")), F.lit("not_utf8"))
        .when(F.col("_unparsed"), F.lit("bad_json"))
        .when(F.col("envelope").isNull() | F.col("op").isNull() | ~F.col("op").isin(*S.OPS), F.lit("no_op"))
        .when(mistyped, F.lit("bad_type"))
    )
    return env.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias("is_tombstone"),
        reason.alias("reason"),
        *[F.col(n) for n in _ENVELOPE_FIELDS],
        F.col("value").alias("raw_value"),
    )


def _flat_columns(df: DataFrame, reason: Column) -> DataFrame:
    """Narrow, flat projection of parsed records; ``raw_value`` is kept for rejects only."""
    src = F.col("source")
    txn = F.col("transaction")
    cols = [
        "topic",
        "partition",
        "offset",
        "timestamp",
        "is_tombstone",
        reason.alias("reason"),
        F.col("op"),
    ]
    for img in ("before", "after"):
        for f in _IMAGE_FIELDS:
            name = f"{img}_{f}" if f != "datetime_created" else f"{img}_dtc_us"
            cols.append(F.col(img).getField(f).alias(name))
    cols += [src.getField(f.name).alias(f"source_{f.name}") for f in S.SOURCE.fields]
    cols += [txn.getField(f.name).alias(f"txn_{f.name}") for f in S.TRANSACTION.fields]
    cols += [F.col("ts_ms"), F.col("ts_us"), F.col("ts_ns")]
    cols.append(F.when(reason.isNotNull(), F.col("raw_value")).alias("raw_value"))
    return df.select(*cols)


def classify_records(
    log: DataFrame, captured: DataFrame, distinct: bool = True, image: T.StructType = S.IMAGE
) -> DataFrame:
    """Every record of the log, decoded and classified, one row per distinct record.

    A record listed twice in the log (same topic, partition and offset) is the
    same record with the same bytes, so its copies decode alike and
    :func:`merge_copies` keeps one per identity, shuffling decoded columns
    rather than raw message bytes.  Streams pass ``distinct=False`` and merge
    copies per micro-batch.
    """
    parsed = parse_records(log, captured, image)
    flat = _flat_columns(parsed, F.col("reason"))
    return merge_copies(flat) if distinct else flat


def merge_copies(records: DataFrame) -> DataFrame:
    """One row per record identity.

    A hash aggregate on (topic, partition, offset): copies collapse map-side
    before the shuffle, so even a record repeated very many times costs one
    row per map task, and the shuffle spreads a hot topic across tasks by
    offset.
    """
    return records.dropDuplicates(S.RECORD_KEY)


def decoded(records: DataFrame) -> DataFrame:
    """Records that decoded into a change."""
    return records.where(~F.col("is_tombstone") & F.col("reason").isNull())


def rejects(records: DataFrame) -> DataFrame:
    """Records set aside, with their reason and raw bytes."""
    return records.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "raw_value"
    )


def decode_records(
    log: DataFrame, captured: DataFrame, image: T.StructType = S.IMAGE, merge: bool = True
) -> DataFrame:
    """Decoded changes of a bounded log, one row per distinct record.

    The filter runs before copies are merged (copies decode alike), so the
    merge shuffles only decoded records and only the columns a query reads.
    Consumers whose result a repeated identical record cannot change (largest
    log position wins, extremes, first and last by record order) pass
    ``merge=False`` and skip that shuffle.
    """
    changes = decoded(_flat_columns(parse_records(log, captured, image), F.col("reason")))
    return merge_copies(changes) if merge else changes


def reject_records(log: DataFrame, captured: DataFrame) -> DataFrame:
    """Rejected records of a bounded log, one row per distinct record."""
    return merge_copies(rejects(_flat_columns(parse_records(log, captured), F.col("reason"))))


def decode_changes(log: DataFrame, captured: DataFrame) -> DataFrame:
    """Typed envelope fields of every decoded change, one row per distinct record."""
    return changes_view(decode_records(log, captured))


def changes_view(changes: DataFrame) -> DataFrame:
    """Public column layout of decoded changes (times as ``TIMESTAMP_NTZ``)."""
    return changes.select(
        "topic",
        "partition",
        "offset",
        "op",
        "before_price",
        "before_volume",
        tm.micros_to_ntz("before_dtc_us").alias("before_datetime_created"),
        "after_price",
        "after_volume",
        tm.micros_to_ntz("after_dtc_us").alias("after_datetime_created"),
        "source_lsn",
        "source_ts_us",
        "ts_ms",
    )


def row_images(changes: DataFrame) -> DataFrame:
    """Only the old and new row images; an absent image is a null struct."""

    def image(prefix: str) -> Column:
        dtc = F.col(f"{prefix}_dtc_us")
        return F.when(
            dtc.isNotNull(),
            F.struct(
                F.col(f"{prefix}_price").alias("price"),
                F.col(f"{prefix}_volume").alias("volume"),
                tm.micros_to_ntz(dtc).alias("datetime_created"),
            ),
        ).alias(prefix)

    return changes.select("topic", "partition", "offset", image("before"), image("after"))


def flatten_changes(changes: DataFrame) -> DataFrame:
    """One flat audit row per change with every envelope field as its own column."""
    cols = ["topic", "partition", "offset"]
    for img in ("before", "after"):
        cols += [
            F.col(f"{img}_price"),
            F.col(f"{img}_volume"),
            tm.micros_to_instant(f"{img}_dtc_us").alias(f"{img}_datetime_created"),
        ]
    cols += [F.col(f"source_{f.name}").alias(f.name) for f in S.SOURCE.fields]
    cols += [F.col(f"txn_{f.name}").alias(f.name) for f in S.TRANSACTION.fields]
    cols += [
        "op",
        F.col("ts_ms").alias("operation_ts_ms"),
        F.col("ts_us").alias("operation_ts_us"),
        F.col("ts_ns").alias("operation_ts_ns"),
    ]
    return changes.select(*cols)


def with_after_image(changes: DataFrame) -> DataFrame:
    """Changes that carry a new row: inserts, updates and snapshot reads."""
    return changes.where(F.col("after_dtc_us").isNotNull())


def to_ticks(changes: DataFrame, precision: str = "second") -> DataFrame:
    """One tick per change with a new row image.

    ``precision="second"`` cuts the row time to whole seconds as the stored
    tick table does; ``"micro"`` keeps it.  ``seq`` is the source log position,
    which orders ticks of one table within a second.
    """
    t = tm.micros_to_instant("after_dtc_us")
    if precision == "second":
        t = tm.cut_to_second(t)
    elif precision != "micro":
        raise ValueError(f"precision must be 'second' or 'micro', not {precision!r}")
    return with_after_image(changes).select(
        "topic",
        "partition",
        "offset",
        F.col("after_price").alias("price"),
        F.col("after_volume").alias("volume"),
        t.alias("datetime_created"),
        F.col("source_lsn").alias("seq"),
    )


def key_time_us(changes: DataFrame) -> Column:
    """Key of a change's source row: the new image's time, or the old one for deletes."""
    return F.coalesce(F.col("after_dtc_us"), F.col("before_dtc_us"))


# ---------------------------------------------------------------- conforming


def _round_half_away(x: Column) -> Column:
    return F.round(x, 0)


def classify_records_conformed(log: DataFrame, captured: DataFrame, distinct: bool = True) -> DataFrame:
    """As :func:`classify_records`, but fractional prices and volumes are rounded
    to the nearest integer (halves away from zero) instead of rejected.

    Values that are not numbers still reject the record, as do values outside
    the INT range after rounding.
    """
    parsed = parse_records(log, captured, S.IMAGE_LENIENT)

    def in_range(x: Column) -> Column:
        r = _round_half_away(x)
        return x.isNull() | ((r >= F.lit(INT_MIN)) & (r <= F.lit(INT_MAX)))

    def ok_image(img: str) -> Column:
        c = F.col(img)
        return c.isNull() | (in_range(c.getField("price")) & in_range(c.getField("volume")))

    reason = F.when(
        F.col("reason").isNull() & ~F.col("is_tombstone") & ~(ok_image("before") & ok_image("after")),
        F.lit("bad_type"),
    ).otherwise(F.col("reason"))

    def conformed(img: str) -> Column:
        c = F.col(img)
        return F.when(
            c.isNotNull(),
            F.struct(
                _round_half_away(c.getField("price")).cast("int").alias("price"),
                _round_half_away(c.getField("volume")).cast("int").alias("volume"),
                c.getField("datetime_created").alias("datetime_created"),
            ),
        )

    staged = parsed.select(
        *[c for c in parsed.columns if c not in ("before", "after", "reason")],
        reason.alias("reason"),
        F.when(reason.isNull(), conformed("before")).alias("before"),
        F.when(reason.isNull(), conformed("after")).alias("after"),
    )
    flat = _flat_columns(staged, F.col("reason"))
    return merge_copies(flat) if distinct else flat


def conform_ticks(rows: DataFrame, default_time: Column | None = None) -> DataFrame:
    """Conforms raw tick rows to the tick types the source table enforces.

    Fractional prices and volumes are rounded to the nearest integer, halves
    away from zero (a bare cast would truncate), and a missing row time takes
    ``default_time`` (the current time by default), as the source's column
    default does.
    """
    fill = default_time if default_time is not None else F.current_timestamp()
    return rows.withColumns(
        {
            "price": _round_half_away(F.col("price").cast("double")).cast("int"),
            "volume": _round_half_away(F.col("volume").cast("double")).cast("int"),
            "datetime_created": F.coalesce(F.col("datetime_created").cast("timestamp"), fill),
        }
    )


# ------------------------------------------------------------------ encoding


def encode_changes(ticks: DataFrame) -> DataFrame:
    """Serializes ticks as wrapped insert messages that :func:`parse_records` reads back.

    Nulls are written as JSON nulls; the row time travels as epoch microseconds.
    """
    payload = F.struct(
        F.lit(None).cast(S.IMAGE).alias("before"),
        F.struct(
            F.col("price").alias("price"),
            F.col("volume").alias("volume"),
            F.unix_micros("datetime_created").alias("datetime_created"),
        ).alias("after"),
        F.struct(F.col("seq").alias("lsn")).alias("source"),
        F.lit("c").alias("op"),
    )
    message = F.struct(F.create_map().alias("schema"), payload.alias("payload"))
    return ticks.select(
        "topic",
        "seq",
        F.to_json(message, {"ignoreNullFields": "false"}).alias("value"),
    )


# --------------------------------------------------------------- schema drift


def row_columns_seen(log: DataFrame, captured: DataFrame) -> DataFrame:
    """Columns that the row images of each topic carry, since when and until when.

    Images are read as variants, so columns that no schema declares are seen too, and
    each message is still parsed once.  A column counts where a field of its name is
    present, even as null, and once per record, however often the log lists the record.
    """
    names = lambda img: F.coalesce(F.map_keys(F.try_variant_get(F.col(img), "$", "map<string,variant>")), F.array().cast("array<string>"))
    records = decoded(parse_records(log, captured, T.VariantType())).select(
        *S.RECORD_KEY, "timestamp", F.array_union(names("before"), names("after")).alias("names")
    )
    return (
        merge_copies(records)
        .select("topic", "timestamp", F.explode("names").alias("column_name"))
        .groupBy("topic", "column_name")
        .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


# -------------------------------------------------------------- deduplication


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """Merges redelivered copies of one change.

    A change is identified by (topic, op, source_lsn, key time); of its copies
    the record with the smallest (partition, offset) is kept and ``copies``
    counts the distinct records merged.
    """
    first = F.min(F.struct("partition", "offset"))
    return (
        changes.select(
            "topic", "op", "source_lsn", key_time_us(changes).alias("key_us"), "partition", "offset"
        )
        .groupBy("topic", "op", "source_lsn", "key_us")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "topic",
            "op",
            "source_lsn",
            tm.micros_to_ntz("key_us").alias("key_time"),
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            "copies",
        )
    )


# ------------------------------------------------ result statements (DuckDB)
# DuckDB statements of the decoding rules over the change log, written from
# the rules rather than from the Spark plan; the tests compare the jobs with
# them.  RECORDS_SQL yields one row per distinct record with its reason.


def _int_ok(path: str, lo: str, hi: str) -> str:
    t = f"json_type(e, '{path}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(e ->> '{path}' AS HUGEINT) BETWEEN {lo} AND {hi}))"
    )


def _num_ok(path: str, lenient: bool) -> str:
    if not lenient:
        return _int_ok(path, "-2147483648", "2147483647")
    t = f"json_type(e, '{path}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"AND round(TRY_CAST(e ->> '{path}' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))"
    )


def _image_ok(img: str, lenient: bool = False) -> str:
    t = f"json_type(e, '$.{img}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'OBJECT' "
        f"AND {_num_ok(f'$.{img}.price', lenient)} "
        f"AND {_num_ok(f'$.{img}.volume', lenient)} "
        f"AND json_type(e, '$.{img}.datetime_created') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(e ->> '$.{img}.datetime_created' AS HUGEINT) <= 9223372036854775807))"
    )


def _image_cols(img: str, lenient: bool = False) -> str:
    def num(f: str) -> str:
        if lenient:
            return f"round(TRY_CAST(e ->> '$.{img}.{f}' AS DOUBLE))::INTEGER AS {img}_{f}"
        return f"TRY_CAST(e ->> '$.{img}.{f}' AS INTEGER) AS {img}_{f}"

    return (
        f"{num('price')}, {num('volume')}, "
        f"TRY_CAST(e ->> '$.{img}.datetime_created' AS BIGINT) AS {img}_dtc_us"
    )


_SOURCE_COLS = ", ".join(
    f"TRY_CAST(e ->> '$.source.{f.name}' AS {'BIGINT' if f.dataType.typeName() == 'long' else 'VARCHAR'}) AS source_{f.name}"
    for f in S.SOURCE.fields
)

def records_sql(lenient: bool = False) -> str:
    """One row per distinct record with its reason; ``lenient`` rounds fractional numbers."""
    return f"""
WITH rec AS (
  SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp", l.value, c.envelope
  FROM change_log l LEFT JOIN captured_tables c USING (topic)
),
txt AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM rec),
obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s::JSON) = 'OBJECT' ELSE false END AS is_obj
  FROM txt
),
env AS (
  SELECT *, CASE WHEN is_obj THEN
              CASE WHEN envelope = 'wrapped' THEN s::JSON -> '$.payload' ELSE s::JSON END
            END AS e
  FROM obj
),
cls AS (
  SELECT *,
    CASE WHEN value IS NULL THEN NULL
         WHEN s IS NULL THEN 'not_utf8'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN envelope IS NULL THEN 'unknown_topic'
         WHEN (e ->> '$.op') IS NULL OR (e ->> '$.op') NOT IN ('r', 'c', 'u', 'd') THEN 'no_op'
         WHEN NOT ({_image_ok('before', lenient)} AND {_image_ok('after', lenient)}) THEN 'bad_type'
    END AS reason
  FROM env
)
SELECT topic, "partition", "offset", "timestamp", value IS NULL AS is_tombstone, reason,
       CASE WHEN reason IS NULL THEN e ->> '$.op' END AS op,
       {_image_cols('before', lenient)}, {_image_cols('after', lenient)},
       {_SOURCE_COLS},
       e ->> '$.transaction.id' AS txn_id,
       TRY_CAST(e ->> '$.transaction.total_order' AS BIGINT) AS txn_total_order,
       TRY_CAST(e ->> '$.transaction.data_collection_order' AS BIGINT) AS txn_data_collection_order,
       TRY_CAST(e ->> '$.ts_ms' AS BIGINT) AS ts_ms, TRY_CAST(e ->> '$.ts_us' AS BIGINT) AS ts_us, TRY_CAST(e ->> '$.ts_ns' AS BIGINT) AS ts_ns,
       CASE WHEN reason IS NOT NULL THEN value END AS raw_value
FROM cls
"""


RECORDS_SQL = records_sql()
CHANGES_SQL = f"SELECT * FROM ({RECORDS_SQL}) WHERE NOT is_tombstone AND reason IS NULL"
CONFORMED_CHANGES_SQL = f"SELECT * FROM ({records_sql(True)}) WHERE NOT is_tombstone AND reason IS NULL"

DECODE_CHANGES_SQL = f"""
SELECT topic, "partition", "offset", op, before_price, before_volume,
       make_timestamp(before_dtc_us) AS before_datetime_created,
       after_price, after_volume, make_timestamp(after_dtc_us) AS after_datetime_created,
       source_lsn, source_ts_us, ts_ms
FROM ({CHANGES_SQL})
"""

CHANGE_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", reason, raw_value FROM ({RECORDS_SQL}) WHERE reason IS NOT NULL
"""

CHANGE_ROW_IMAGES_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN before_dtc_us IS NOT NULL THEN {{'price': before_price, 'volume': before_volume,
            'datetime_created': make_timestamp(before_dtc_us)}} END AS before,
       CASE WHEN after_dtc_us IS NOT NULL THEN {{'price': after_price, 'volume': after_volume,
            'datetime_created': make_timestamp(after_dtc_us)}} END AS after
FROM ({CHANGES_SQL})
"""

FLATTEN_CHANGES_SQL = f"""
SELECT topic, "partition", "offset",
       before_price, before_volume, make_timestamp(before_dtc_us) AS before_datetime_created,
       after_price, after_volume, make_timestamp(after_dtc_us) AS after_datetime_created,
       {", ".join(f"source_{f.name} AS {f.name}" for f in S.SOURCE.fields)},
       txn_id AS id, txn_total_order AS total_order, txn_data_collection_order AS data_collection_order,
       op, ts_ms AS operation_ts_ms, ts_us AS operation_ts_us, ts_ns AS operation_ts_ns
FROM ({CHANGES_SQL})
"""

CHANGES_WITH_AFTER_IMAGE_SQL = f"""
SELECT topic, "partition", "offset", op, source_lsn FROM ({CHANGES_SQL}) WHERE after_dtc_us IS NOT NULL
"""

CHANGES_TO_TICKS_MICRO_SQL = f"""
SELECT topic, "partition", "offset", after_price AS price, after_volume AS volume,
       make_timestamp(after_dtc_us) AS datetime_created, source_lsn AS seq
FROM ({CHANGES_SQL}) WHERE after_dtc_us IS NOT NULL
"""

def _ticks_sql(changes_sql: str) -> str:
    return f"""
SELECT topic, "partition", "offset", after_price AS price, after_volume AS volume,
       make_timestamp(after_dtc_us - ((after_dtc_us % 1000000) + 1000000) % 1000000) AS datetime_created,
       source_lsn AS seq
FROM ({changes_sql}) WHERE after_dtc_us IS NOT NULL
"""


CHANGES_TO_TICKS_SQL = _ticks_sql(CHANGES_SQL)
CONFORM_CHANGES_TO_TICKS_SQL = _ticks_sql(CONFORMED_CHANGES_SQL)

DEDUPE_CHANGES_SQL = f"""
SELECT topic, op, source_lsn, make_timestamp(coalesce(after_dtc_us, before_dtc_us)) AS key_time,
       min(po)['partition'] AS "partition",
       min(po)['offset'] AS "offset",
       count(*) AS copies
FROM (SELECT *, {{'partition': "partition", 'offset': "offset"}} AS po FROM ({CHANGES_SQL}))
GROUP BY topic, op, source_lsn, coalesce(after_dtc_us, before_dtc_us)
"""

ROW_COLUMNS_SEEN_SQL = f"""
WITH e AS (
  SELECT DISTINCT topic, "partition", "offset", l."timestamp" AS seen,
         CASE WHEN envelope = 'wrapped' THEN decode(l.value)::JSON -> '$.payload' ELSE decode(l.value)::JSON END AS e
  FROM change_log l JOIN captured_tables USING (topic) SEMI JOIN ({CHANGES_SQL}) USING (topic, "partition", "offset")
),
n AS (SELECT topic, seen, unnest(list_distinct(coalesce(json_keys(e -> '$.before'), []) || coalesce(json_keys(e -> '$.after'), []))) AS column_name FROM e)
SELECT topic, column_name, count(*) AS records, min(seen) AT TIME ZONE 'UTC' AS first_seen, max(seen) AT TIME ZONE 'UTC' AS last_seen
FROM n GROUP BY ALL
"""
