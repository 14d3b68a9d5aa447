from __future__ import annotations

import duckdb
import pytest

from failsight.streaming import alert_sink
from tests import reference_json as ref

COLUMNS = ["alert_id", "alert", "source_ip", "fail_count", "window_start", "window_end", "severity"]


def _expected_table(tables_dir):
    con = duckdb.connect()
    stored = {r[0]: tuple(r) for r in con.sql(f"SELECT {', '.join(COLUMNS)} FROM '{tables_dir}/alerts_security.parquet'").fetchall()}
    want = dict(stored)
    msgs = con.sql(f"SELECT record_offset, value FROM '{tables_dir}/alert_messages.parquet' ORDER BY 1").fetchall()
    for off, value in msgs:
        ok, vals = ref.decode_envelope(value)
        if ok and vals["alert_id"] not in want:
            want[vals["alert_id"]] = tuple(vals[c] for c in COLUMNS)
    return stored, want


def test_sink_inserts_first_delivery_of_new_ids(spark, sf001):
    stored, want = _expected_table(sf001)
    got = {r.alert_id: tuple(r[c] for c in COLUMNS) for r in alert_sink.sink_alerts_to_table(spark, sf001).collect()}
    assert got == want
    assert len(want) > len(stored)


def test_sink_on_odd_tables(spark, odd):
    _, want = _expected_table(odd)
    got = alert_sink.sink_alerts_to_table(spark, odd).collect()
    assert {r.alert_id: tuple(r[c] for c in COLUMNS) for r in got} == want


def test_replayed_batch_adds_nothing_and_new_field_widens(spark, tmp_path):
    # Made-up alert envelopes for the test.
    def env(aid, count, extra=""):
        fields = ('{"type":"string","field":"alert_id"},{"type":"string","field":"alert"},'
                  '{"type":"string","field":"source_ip"},{"type":"int32","field":"fail_count"}')
        payload = f'"alert_id":"{aid}","alert":"Brute Force","source_ip":"192.0.2.1","fail_count":{count}'
        if extra:
            fields += ',{"type":"int32","optional":true,"field":"severity"}'
            payload += f',"severity":{extra}'
        return '{"schema":{"type":"struct","fields":[' + fields + ']},"payload":{' + payload + '}}'

    table = alert_sink.CatalogAlertTable(spark, "sink_test_table", str(tmp_path / "table"))
    quarantine = str(tmp_path / "quarantine")
    write = alert_sink.sink_batch(table, quarantine)
    schema = "record_offset bigint, topic string, arrival_ts timestamp, value string"
    batch1 = spark.createDataFrame([(1, "alerts.security", None, env("a", 3)),
                                    (2, "alerts.security", None, env("b", 4))], schema)
    write(batch1, 0)
    assert table.exists() and table.read().count() == 2
    write(batch1, 0)
    assert table.read().count() == 2
    strict = alert_sink.sink_batch(table, quarantine, on_conflict="fail")
    with pytest.raises(ValueError, match="already stored"):
        strict(batch1, 0)
    batch3 = spark.createDataFrame([(3, "alerts.security", None, env("c", 5, extra="4")),
                                    (4, "alerts.security", None, '{"alert_id":"d","fail_count":3}')], schema)
    write(batch3, 1)
    rows = {r.alert_id: r for r in table.read().collect()}
    assert set(rows) == {"a", "b", "c"} and "severity" in table.columns()
    assert rows["c"].severity == 4 and rows["a"].severity is None
    q = spark.read.parquet(quarantine).collect()
    assert [(r.record_offset, r.routed_topic) for r in q] == [(4, "public.alerts.security")]


def test_odd_fields_and_missing_ids_do_not_stop_the_sink(spark, tmp_path):
    # Made-up alert envelopes for the test.
    def env(aid, field, kind, value):
        names = {"alert_id": "string", "alert": "string", "source_ip": "string", "fail_count": "int32", field: kind}
        fields = ",".join(f'{{"type":"{t}","optional":{str(n == field).lower()},"field":"{n}"}}' for n, t in names.items())
        payload = f'"alert_id":{aid},"alert":"Brute Force","source_ip":"192.0.2.1","fail_count":3,"{field}":{value}'
        return '{"schema":{"type":"struct","fields":[' + fields + ']},"payload":{' + payload + '}}'

    values = [env('"a"', "geo-ip", "string", '"NL"'), env('"b"', "level", "int32", 4), env('"c"', "Level", "string", '"high"'),
              env("null", "level", "int32", 5)]
    batch = spark.createDataFrame(list(enumerate(values)), "record_offset long, value string")
    table = alert_sink.CatalogAlertTable(spark, "sink_odd_fields", str(tmp_path / "table"))
    write = alert_sink.sink_batch(table, str(tmp_path / "quarantine"))
    write(batch, 0)
    write(batch, 1)
    rows = {r.alert_id: r for r in table.read().collect()}
    assert len(rows) == table.read().count() == 3
    assert rows["a"]["geo-ip"] == "NL"
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_fields_that_differ_in_letter_case_only(spark, tmp_path):
    # Made-up envelopes: a later producer spells a known field otherwise.
    def env(aid, name):
        fields = [("string", "alert_id"), ("string", "alert"), ("string", "source_ip"), ("int32", "fail_count"), ("int32", name)]
        declared = ",".join(f'{{"type":"{t}","optional":{str(n == name).lower()},"field":"{n}"}}' for t, n in fields)
        return (f'{{"schema":{{"type":"struct","fields":[{declared}]}},"payload":{{"alert_id":"{aid}","alert":"Brute Force",'
                f'"source_ip":"192.0.2.1","fail_count":3,"{name}":4}}}}')

    table = alert_sink.CatalogAlertTable(spark, "letter_case_table", str(tmp_path / "table"))
    write = alert_sink.sink_batch(table, str(tmp_path / "quarantine"))
    for n, name in enumerate(("Severity", "severity", "Severity", "Zone", "zone")):
        write(spark.createDataFrame([(n, env(str(n), name))], "record_offset bigint, value string"), n)
    assert table.columns() == ["alert_id", "alert", "source_ip", "fail_count", "severity", "Zone"]
    assert [r.severity for r in table.read().orderBy("alert_id").collect()] == [None, 4, None, None, None]


def test_rejects_of_several_partitions_are_kept(spark, tmp_path):
    table = alert_sink.CatalogAlertTable(spark, "partitions_table", str(tmp_path / "table"))
    write = alert_sink.sink_batch(table, str(tmp_path / "quarantine"))
    for n in (0, 1, 1):
        write(spark.createDataFrame([(7, n, "no envelope")], "record_offset bigint, partition int, value string"), n)
    assert sorted(r.partition for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [0, 1]
