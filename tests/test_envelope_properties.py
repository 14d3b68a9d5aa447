"""The envelope decoder against the plain-Python reader on random messages."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from failsight.functions.envelope import with_decoded_alert
from tests import reference_json as ref

NAMES = ["alert_id", "alert", "source_ip", "fail_count", "window_start", "window_end", "severity", "other"]
TYPES = ["string", "int32", "int64", "boolean"]
VALUES = st.one_of(st.text(max_size=4), st.integers(-2**40, 2**40), st.integers(-5, 5), st.booleans(), st.none(),
                   st.just(3.0), st.just(2**70))


@st.composite
def message(draw):
    fields = draw(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(TYPES),
                                     st.sampled_from([None, True, False])), max_size=6))
    specs = []
    for name, type_name, optional in fields:
        spec = {"type": type_name, "field": name}
        if optional is not None:
            spec["optional"] = optional
        specs.append(spec)
    payload = draw(st.lists(st.tuples(st.sampled_from(NAMES), VALUES), max_size=7))
    body = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in payload)
    schema_type = draw(st.sampled_from(["struct", "struct", "struct", "map"]))
    envelope = '{"schema": ' + json.dumps({"type": schema_type, "fields": specs}) + ', "payload": {' + body + "}}"
    return draw(st.sampled_from([envelope, envelope, envelope, "{" + body + "}", envelope[:-2]]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(message(), min_size=1, max_size=30))
def test_decoder_matches_reader(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.d for r in with_decoded_alert(df).select("i", "d").collect()}
    for i, value in enumerate(values):
        ok, vals = ref.decode_envelope(value)
        assert got[i].accepted == ok, value
        if ok:
            for n in ref.ALERT_TYPES:
                assert got[i][n] == vals[n], (value, n)
