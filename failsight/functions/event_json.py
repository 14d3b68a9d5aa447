"""JSON codec for network events on the event topic.

Reading rules for one record ``value``:

* It must be one JSON object; text after the closing brace is ignored.
  Single quotes, arrays, ``null``, bare scalars and empty text are not objects.
* Keys are case-sensitive and a repeated key takes its last value.
* The five text fields take a JSON string as is, and a number, boolean,
  object or array as its compact JSON text (``123``, ``true``, ``{"a":1}``).
* ``timestamp`` must be a JSON number and ``port`` a JSON integer, else null.

Parsing runs inside the JVM with ``from_json``; an all-text parse decides
whether the record is an object and yields the text fields, and a VARIANT
parse of the two numeric fields keeps each one's JSON type, so a bad
``port`` never hides a good ``timestamp`` and a repeated key is judged by
its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failsight.functions.once import evaluate_once
from failsight.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS

CORRUPT = "_corrupt_record"

_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in EVENT_FIELDS] + [T.StructField(CORRUPT, T.StringType())])
# The numeric fields are read as VARIANT so their JSON type is known and a
# repeated key keeps its last value even when that value is not a number.
_NUMBER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.VariantType()),
    T.StructField("port", T.VariantType()),
    T.StructField(CORRUPT, T.StringType()),
])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Why a record cannot be used by the detector, in the order they are checked.
REASONS = ["null_value", "not_json_object", "missing_source_ip", "missing_event_type", "bad_timestamp"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_number(field: Column) -> Column:
    """A VARIANT field as a double when it is a JSON number, else null."""
    kind = F.schema_of_variant(field)
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(field, "$", "double"))


def _event_fields(value: Column, text: Column, nums: Column) -> list[Column]:
    is_object = value.isNotNull() & text.isNotNull() & text[CORRUPT].isNull()
    ts = F.when(is_object, json_number(nums["timestamp"]))
    port = F.when(is_object & (F.schema_of_variant(nums["port"]) == "BIGINT"),
                  F.try_variant_get(nums["port"], "$", "int"))
    fields = {n: F.when(is_object, text[n]) for n in EVENT_TEXT_FIELDS}
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~is_object, F.lit("not_json_object"))
              .when(fields["source_ip"].isNull(), F.lit("missing_source_ip"))
              .when(fields["event_type"].isNull(), F.lit("missing_event_type"))
              .when(ts.isNull(), F.lit("bad_timestamp")))
    return [F.coalesce(is_object, F.lit(False)).alias("is_object"), ts.alias("timestamp"),
            *[fields[n].alias(n) for n in EVENT_TEXT_FIELDS],
            port.alias("port"), reason.alias("reason")]


def parse_event(value="value") -> Column:
    """Parse an event record into a struct.

    Fields: ``is_object`` (boolean), the seven event fields typed as in
    :data:`failsight.schemas.EVENT_SCHEMA`, and ``reason``: the first reason
    the detector cannot use the record, null when it can. To filter on the
    result, prefer :func:`with_parsed_event`, which parses each record once.
    """
    value = _c(value)
    return F.struct(*_event_fields(value, F.from_json(value, _TEXT_SCHEMA, _JSON_OPTIONS),
                                   F.from_json(value, _NUMBER_SCHEMA, _JSON_OPTIONS)))


def with_parsed_event(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus the parsed event columns of :func:`parse_event`, with each
    record parsed exactly once however the columns are filtered later."""
    parsed = evaluate_once(df, _text=F.from_json(F.col(value), _TEXT_SCHEMA, _JSON_OPTIONS),
                           _nums=F.from_json(F.col(value), _NUMBER_SCHEMA, _JSON_OPTIONS))
    return parsed.select(*[F.col(c) for c in df.columns],
                         *_event_fields(F.col(value), F.col("_text"), F.col("_nums")))


def encode_event(timestamp="timestamp", source_ip="source_ip", dest_ip="dest_ip", user="user",
                 event_type="event_type", protocol="protocol", port="port") -> Column:
    """Serialise the seven event fields as one JSON object in producer order.

    A null column is written as JSON ``null``. ``timestamp`` is written as a
    JSON number that parses back to exactly the stored double (Java's
    shortest round-trip form, which may use an exponent).
    """
    cols = [_c(timestamp), _c(source_ip), _c(dest_ip), _c(user), _c(event_type), _c(protocol), _c(port)]
    return F.to_json(F.struct(*[c.alias(n) for c, n in zip(cols, EVENT_FIELDS)]),
                     {"ignoreNullFields": "false"})


def json_string_field(value="value", name: str = "protocol") -> Column:
    """Top-level field ``name`` of a JSON object when it is a JSON string,
    else null (missing, null, or a number, boolean, object or array)."""
    field = F.from_json(_c(value), T.StructType([T.StructField(name, T.VariantType())]),
                        {"allowSingleQuotes": "false"})[name]
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))
