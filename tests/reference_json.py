"""Plain-Python readers of the event and envelope rules, used as brute-force
references in tests."""

from __future__ import annotations

import json

_DECODER = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
TEXT = ["source_ip", "dest_ip", "user", "event_type", "protocol"]


def first_object(value):
    """The JSON object at the start of ``value`` (trailing text ignored), or None."""
    if value is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(value.lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _is_int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def parse_event(value):
    """(reason, fields) for one event record; fields is None for non-objects."""
    if value is None:
        return "null_value", None
    obj = first_object(value)
    if obj is None:
        return "not_json_object", None
    ts = obj.get("timestamp")
    ts = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    port = obj.get("port")
    fields = {"timestamp": ts, "port": port if _is_int(port, 32) else None}
    for n in TEXT:
        fields[n] = _text(obj.get(n))
    if fields["source_ip"] is None:
        return "missing_source_ip", fields
    if fields["event_type"] is None:
        return "missing_event_type", fields
    if ts is None:
        return "bad_timestamp", fields
    return None, fields


def _type_ok(v, t):
    if t == "string":
        return isinstance(v, str)
    if t == "int32":
        return _is_int(v, 32)
    if t == "int64":
        return _is_int(v, 64)
    return False


ALERT_TYPES = {"alert_id": "string", "alert": "string", "source_ip": "string", "fail_count": "int32",
               "window_start": "int64", "window_end": "int64", "severity": "int32"}


def decode_envelope(value):
    """(accepted, payload values) for one alert-topic record."""
    obj = first_object(value)
    if obj is None:
        return False, None
    schema, payload = obj.get("schema"), obj.get("payload")
    if not isinstance(schema, dict) or schema.get("type") != "struct" or not isinstance(payload, dict):
        return False, None
    fields = schema.get("fields")
    if not isinstance(fields, list):
        return False, None
    for f in fields:
        name, t, opt = f.get("field"), f.get("type"), f.get("optional") is True
        v = payload.get(name)
        if v is None:
            if not opt:
                return False, None
        elif not _type_ok(v, t):
            return False, None
    out = {}
    for n, t in ALERT_TYPES.items():
        v = payload.get(n)
        out[n] = v if v is not None and _type_ok(v, t) else None
    return True, out


def signature(value):
    obj = first_object(value)
    if obj is None or not isinstance(obj.get("schema"), dict) or not isinstance(obj["schema"].get("fields"), list):
        return None
    fs = obj["schema"]["fields"]
    return ",".join(f"{f.get('field')}:{f.get('type')}" + ("?" if f.get("optional") is True else "") for f in fs), len(fs)
