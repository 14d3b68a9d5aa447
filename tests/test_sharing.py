"""Pseudonyms keep what they promise."""

from __future__ import annotations

import hmac
import re
from hashlib import sha256
from time import monotonic

import pytest
from pyspark.sql import functions as F

from failsight.functions.addresses import IPV4_PATTERN
from failsight.functions.pseudonyms import hmac_sha256, with_address_pseudonyms
from failsight.plans.sharing import pseudonymised_event_export

IPV4 = re.compile(IPV4_PATTERN.replace(r"\z", r"\Z"))


def test_hmac(spark):
    texts = ["", "a", "é\n", "x" * 500, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for secret in ("k", "ü" * 32):
        want = [t if t is None else hmac.new(secret.encode(), t.encode(), sha256).hexdigest() for t in texts]
        assert [r[0] for r in df.select(hmac_sha256(secret, F.col("t"))).collect()] == want


def test_numbers_are_permuted(spark):
    rows = [(f"10.{a}.{b}.7",) for a in range(256) for b in (0, 9, 255)] + [(f"{a}.0.0.{a}",) for a in range(256)]
    df = spark.createDataFrame([(*r, *r) for r in rows], "ip string, hidden string")
    found = {tuple(map(int, r.ip.split("."))): tuple(map(int, r.hidden.split(".")))
             for r in with_address_pseudonyms(df, "secret", "hidden").collect()}
    for n in range(1, 5):
        pairs = {(k[:n], v[:n]) for k, v in found.items()}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
    assert sum(k == v for k, v in found.items()) <= len(found) / 100
    assert {v[1] for k, v in found.items() if k[0] == 10} == set(range(256))


def test_many_addresses_take_seconds(spark):
    def hide(rows):
        ips = spark.range(0, rows, 1, 1).select(F.concat_ws(".", F.lit("10"), *(F.shiftright("id", n) % 256 for n in (16, 8, 0))).alias("ip"))
        start = monotonic()
        assert with_address_pseudonyms(ips.withColumn("to", F.col("ip")), "secret", "ip", "to").where("ip = to").count() == rows
        return monotonic() - start

    hide(10)
    assert hide(100_000) < 20


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_export(spark, request, tables):
    folder = request.getfixturevalue(tables)
    events = {r.record_offset: r for r in spark.read.parquet(f"{folder}/net_events.parquet").collect()}
    found = pseudonymised_event_export(spark, folder, "one secret").collect()
    assert sorted(r.record_offset for r in found) == sorted(events)
    addresses, names = set(), set()
    for r in found:
        old = events[r.record_offset]
        addresses |= {(old.source_ip, r.source_ip), (old.dest_ip, r.dest_ip)}
        names.add((old.user, r.user))
        assert (r.arrival_ts, r.event_type, r.protocol, r.port) == (old.arrival_ts, old.event_type, old.protocol, old.port)
    for pairs in (addresses, names):
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) for a, b in pairs)
        assert sum(a == b for a, b in pairs if a) <= len(pairs) / 100
    assert all(bool(IPV4.match(a)) == bool(IPV4.match(b)) for a, b in addresses if a is not None)
    again = {r.record_offset: r for r in pseudonymised_event_export(spark, folder, "one secret").collect()}
    assert all(again[r.record_offset] == r for r in found)
    other = {r.record_offset: r for r in pseudonymised_event_export(spark, folder).collect()}
    assert sum(other[r.record_offset].user == r.user for r in found if r.user) == 0


def test_long_secrets_are_refused(spark):
    with pytest.raises(ValueError, match="64 bytes"):
        hmac_sha256("x" * 65, F.lit("a"))
