"""Handing the event archive to others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from failsight.functions.pseudonyms import name_pseudonym, with_address_pseudonyms
from failsight.operators.records import distinct_records
from failsight.plans.common import archive


def pseudonymised_event_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The event archive, each record once, with addresses and account names replaced by pseudonyms.

    Networks and repeat offenders stay recognisable: equal values have equal
    pseudonyms, in both address columns, and IPv4 addresses that share their
    first one, two or three numbers still do. Exports with the same ``secret``
    (at most 64 bytes) can be joined. Without one, a new secret is drawn and
    forgotten, so nobody can link the export to another. The secret is part of
    the query's plan: keep plans and event logs of such a run as safe as the archive.
    """
    key = secret if secret is not None else secrets.token_hex(32)
    events = archive(spark, tables_dir)
    records = distinct_records(events, [c for c in events.columns if c != "record_offset"])
    return (with_address_pseudonyms(records, key, "source_ip", "dest_ip")
            .withColumn("user", name_pseudonym(key, "user")).select(events.columns))
