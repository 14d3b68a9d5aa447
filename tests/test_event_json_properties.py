"""The event parser against the plain-Python reader on random records."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from failsight.functions.event_json import parse_event
from tests import reference_json as ref

KEYS = ["timestamp", "source_ip", "dest_ip", "user", "event_type", "protocol", "port", "SOURCE_IP", "extra"]
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)
SCALAR = st.one_of(TEXT, st.integers(-2**40, 2**40), st.booleans(), st.none(),
                   st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: round(x, 3)))
VALUE = st.one_of(SCALAR, st.lists(st.one_of(TEXT, st.integers(0, 9)), max_size=2),
                  st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2))


@st.composite
def record(draw):
    pairs = draw(st.lists(st.tuples(st.sampled_from(KEYS), VALUE), max_size=8))
    # Text fields never carry floats here: number formatting of floats inside
    # text differs between JSON writers and is not part of the rules.
    pairs = [(k, v) for k, v in pairs if not (isinstance(v, float) and k not in ("timestamp", "port"))]
    body = ", ".join(f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=draw(st.booleans()))}" for k, v in pairs)
    text = "{" + body + "}" + draw(st.sampled_from(["", " trailing", "}"]))
    return draw(st.sampled_from([text, text, text, text[:-3], "[" + body + "]", "null"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(record(), min_size=1, max_size=40))
def test_parser_matches_reader(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.e for r in df.select("i", parse_event("value").alias("e")).collect()}
    for i, value in enumerate(values):
        reason, fields = ref.parse_event(value)
        e = got[i]
        assert e.reason == reason, value
        assert e.is_object == (fields is not None), value
        if fields is not None:
            for n in ["timestamp", "port", *ref.TEXT]:
                want, have = fields[n], e[n]
                nested = ("[", "{")
                if isinstance(want, str) and want.startswith(nested) and isinstance(have, str) and have.startswith(nested):
                    # Nested values: same JSON value; escaping style is free.
                    want, have = json.loads(want), json.loads(have)
                assert have == want, (value, n, e[n], fields[n])
