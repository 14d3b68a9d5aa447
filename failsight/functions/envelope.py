"""Self-describing JSON envelopes for alerts.

An alert travels on the alert topic as ``{"schema": {...}, "payload": {...}}``:
the schema object lists each payload field as ``{type, [optional], field}``
with types ``string``, ``int32`` or ``int64``. Decoding checks every payload
against the schema it carries, which is what lets a sink create and widen
the alert table from the messages alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failsight.functions.once import evaluate_once
from failsight.schemas import ALERT_FIELDS

_CORRUPT = "_corrupt_record"

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("schema", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("optional", T.BooleanType()),
            T.StructField("field", T.StringType()),
        ]))),
    ])),
    T.StructField("payload", T.MapType(T.StringType(), T.VariantType())),
    T.StructField(_CORRUPT, T.StringType()),
])

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

_SPARK_TYPE = {"string": "string", "int32": "int", "int64": "bigint"}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields_json(names: list[str]) -> str:
    specs = []
    for name, type_name, optional in ALERT_FIELDS:
        if name in names:
            opt = ',"optional":true' if optional else ""
            specs.append(f'{{"type":"{type_name}"{opt},"field":"{name}"}}')
    return '{"type":"struct","fields":[' + ",".join(specs) + "]}"


def encode_alert(alert_id="alert_id", alert="alert", source_ip="source_ip", fail_count="fail_count",
                 window_start="window_start", window_end="window_end", severity="severity") -> Column:
    """Envelope text for one alert.

    The four base fields are always present. ``window_start`` and
    ``window_end`` are added (optional int64) when ``window_start`` is not
    null, and ``severity`` (optional int32) when it is not null; the payload
    carries exactly the listed fields, in the same order.
    """
    cols = {
        "alert_id": _c(alert_id).cast("string"), "alert": _c(alert).cast("string"),
        "source_ip": _c(source_ip).cast("string"), "fail_count": _c(fail_count).cast("int"),
    }
    has_window = window_start is not None
    has_sev = severity is not None
    if has_window:
        cols["window_start"] = _c(window_start).cast("long")
        cols["window_end"] = _c(window_end).cast("long")
    if has_sev:
        cols["severity"] = _c(severity).cast("int")
    opts = {"ignoreNullFields": "false"}
    out = None
    for with_window in ([True, False] if has_window else [False]):
        for with_sev in ([True, False] if has_sev else [False]):
            names = ["alert_id", "alert", "source_ip", "fail_count"]
            names += ["window_start", "window_end"] if with_window else []
            names += ["severity"] if with_sev else []
            text = F.concat(F.lit('{"schema":' + _fields_json(names) + ',"payload":'),
                            F.to_json(F.struct(*[cols[n].alias(n) for n in names]), opts), F.lit("}"))
            cond = F.lit(True)
            if has_window:
                cond = cond & (cols["window_start"].isNotNull() if with_window else cols["window_start"].isNull())
            if has_sev:
                cond = cond & (cols["severity"].isNotNull() if with_sev else cols["severity"].isNull())
            out = F.when(cond, text) if out is None else out.when(cond, text)
    return out


def last_wins(payload: Column) -> Column:
    """The payload map with one entry per key, a repeated key keeping its
    last value (JSON objects may repeat a key; the parsed map keeps all)."""
    entries = F.map_entries(payload)

    def repeated_later(e: Column, i: Column) -> Column:
        # slice() is 1-based: entries after position i start at i + 2.
        return F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])

    return F.map_from_entries(F.filter(entries, lambda e, i: ~repeated_later(e, i)))


def payload_entry(payload: Column, key: Column) -> Column:
    """The value for ``key`` in a payload map made by :func:`last_wins`."""
    return F.try_element_at(payload, key)


def payload_value(payload: Column, name: str, type_name: str) -> Column:
    """Value of field ``name`` in a decoded payload map when its JSON type
    fits envelope type ``type_name``; null otherwise (no coercion)."""
    v = payload_entry(payload, F.lit(name))
    return F.when(_type_ok(v, F.lit(type_name)), F.try_variant_get(v, "$", _SPARK_TYPE[type_name]))


def _type_ok(value: Column, type_name: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(type_name == "string", kind == "STRING")
            .when(type_name == "int32", (kind == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull())
            .when(type_name == "int64", kind == "BIGINT")
            .otherwise(F.lit(False)))


def parse_envelope(value="value") -> Column:
    """The envelope parsed to ``schema``, ``payload`` (field -> VARIANT) and a
    corrupt-record marker; input for :func:`decode_envelope`."""
    return F.from_json(_c(value), ENVELOPE_SCHEMA, _OPTIONS)


def decode_alert(value="value") -> Column:
    """Decode an envelope text into the struct of :func:`decode_envelope`.

    For whole DataFrames prefer :func:`with_decoded_alert`, which parses each
    record once before the per-field checks.
    """
    return decode_envelope(parse_envelope(value), _c(value))


def with_decoded_alert(df: DataFrame, value: str = "value", out: str = "d") -> DataFrame:
    """``df`` plus column ``out``, the decoded envelope of column ``value``.

    The JSON is parsed once per record into a plain column; the per-field
    checks (array lambdas, evaluated row by row) then read that column
    instead of re-parsing the text for every field.
    """
    parsed = evaluate_once(df, _envelope=parse_envelope(value))
    deduped = evaluate_once(parsed, _payload=last_wins(F.col("_envelope.payload")))
    return deduped.select(*[F.col(c) for c in df.columns],
                          decode_envelope(F.col("_envelope"), F.col(value), F.col("_payload")).alias(out))


def decode_envelope(env: Column, value: Column, payload: Column | None = None) -> Column:
    """Decode a parsed envelope into a struct of ``accepted`` plus the alert columns.

    A message is accepted when it is a JSON object whose ``schema`` has type
    ``struct`` and a ``fields`` array, it has a ``payload`` object, every
    field not marked optional is present, not null and of its declared type,
    and every optional field is null, absent or of its type. Rejected
    messages have null alert columns; ``reason`` says why. ``payload`` is
    the payload after :func:`last_wins`, when already computed.
    """
    payload = last_wins(env["payload"]) if payload is None else payload
    fields = env["schema"]["fields"]
    is_object = value.isNotNull() & env.isNotNull() & env[_CORRUPT].isNull()

    def field_ok(f: Column) -> Column:
        v = payload_entry(payload, f["field"])
        present = v.isNotNull() & (F.schema_of_variant(v) != "VOID")
        optional = F.coalesce(f["optional"], F.lit(False))
        return F.when(optional, ~present | _type_ok(v, f["type"])).otherwise(
            present & F.coalesce(_type_ok(v, f["type"]), F.lit(False)))

    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json_object"))
              .when(env["schema"].isNull() & payload.isNull(), F.lit("no_envelope"))
              .when(env["schema"].isNull() | fields.isNull()
                    | ~F.coalesce(env["schema"]["type"] == "struct", F.lit(False)), F.lit("bad_schema"))
              .when(payload.isNull(), F.lit("no_payload"))
              .when(~F.coalesce(F.forall(fields, field_ok), F.lit(False)), F.lit("field_mismatch")))
    accepted = reason.isNull()

    def get(name: str, type_name: str) -> Column:
        return F.when(accepted, payload_value(payload, name, type_name)).alias(name)

    signature = F.array_join(F.transform(fields, lambda f: F.concat(
        f["field"], F.lit(":"), f["type"], F.when(F.coalesce(f["optional"], F.lit(False)), "?").otherwise(""))), ",")
    return F.struct(accepted.alias("accepted"), reason.alias("reason"),
                    *[get(n, t) for n, t, _ in ALERT_FIELDS],
                    F.when(F.coalesce(is_object, F.lit(False)) & fields.isNotNull(), signature).alias("signature"),
                    F.when(F.coalesce(is_object, F.lit(False)), F.size(fields)).alias("n_fields"),
                    F.when(accepted, fields).alias("declared"),
                    F.when(accepted, payload).alias("payload"))
