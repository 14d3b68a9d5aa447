"""The alert sink: alert topic to the keyed alert table.

Each micro-batch of alert-topic records is decoded against the schema each
envelope carries. Rejected messages go to a quarantine folder with the
reason and the routed topic name; accepted ones widen the table when they
declare new optional fields, and the first delivery of every alert id not
yet stored is inserted. The checkpoint keeps the consumer position, and the
insert skips stored ids, so replaying a micro-batch adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.plans.alert_topic import decoded_alert_messages
from failsight.plans.common import alert_table
from failsight.schemas import ALERT_FIELDS
from failsight.session import prepare, run_folder
from failsight.sources import tables
from failsight.sources.alert_store import CatalogAlertTable, declared_fields, with_declared_columns
from failsight.sources.tables import nothing_stored
from failsight.streaming.runner import job_paths, run_available

# Topic routing of the sink: the whole topic name is rewritten by the regex
# and replacement below, and the table name is fixed.
ROUTE_PATTERN = ".*"
ROUTE_REPLACEMENT = "public.$0"
ALERT_TABLE_NAME = "alerts_security"


def route_topic(topic) -> Column:
    """Routed topic name: ``ROUTE_PATTERN`` must match the whole name."""
    col = F.col(topic) if isinstance(topic, str) else topic
    replacement = ROUTE_REPLACEMENT.replace("$0", "$1")
    return F.when(col.rlike(f"^(?:{ROUTE_PATTERN})$"),
                  F.regexp_replace(col, f"^({ROUTE_PATTERN})$", replacement)).otherwise(col)


def _with_record_columns(batch: DataFrame) -> DataFrame:
    cols = batch.columns
    out = batch
    if "partition" not in cols:
        out = out.withColumn("partition", F.lit(0))
    if "record_offset" not in cols:
        out = out.withColumn("record_offset", F.xxhash64("value"))
    if "arrival_ts" not in cols:
        out = out.withColumn("arrival_ts", F.current_timestamp())
    if "topic" not in cols:
        out = out.withColumn("topic", F.lit("alerts.security"))
    return out


def sink_batch(table: CatalogAlertTable, quarantine: str, on_conflict: str = "skip"):
    """``foreachBatch`` function writing one micro-batch into ``table``;
    ``on_conflict`` as in :meth:`CatalogAlertTable.insert_new`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = _with_record_columns(batch)
        decoded = decoded_alert_messages(records, keep=("topic", "partition", "value")).persist()
        try:
            nameless = F.when(F.col("alert_id").isNull(), "no alert_id")
            rejects = decoded.where(~F.col("accepted") | F.col("alert_id").isNull()).select(
                "partition", "record_offset", "arrival_ts", F.coalesce("reason", nameless).alias("reason"), route_topic("topic").alias("routed_topic"), "value")
            try:
                # Offsets repeat from partition to partition.
                seen = spark.read.parquet(quarantine).select("partition", "record_offset")
                rejects = rejects.join(seen, ["partition", "record_offset"], "left_anti")
            except AnalysisException as error:
                if not nothing_stored(error):
                    raise
            rejects.write.mode("append").parquet(quarantine)
            fields = declared_fields(decoded)
            if not table.exists():
                base = [(n, t) for n, t, _ in ALERT_FIELDS[:4]]
                table.create(base)
            table.add_columns(fields)
            accepted = with_declared_columns(decoded.where(F.col("accepted")), fields)
            names = [c for c in table.columns() if c in accepted.columns]
            first = (accepted.groupBy("alert_id")
                     .agg(F.min_by(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in names if c != "alert_id"]), "record_offset")
                          .alias("r"))
                     .select("alert_id", "r.*"))
            table.insert_new(first, on_conflict)
        finally:
            decoded.unpersist()

    return write


def run_alert_sink(messages: DataFrame, table: CatalogAlertTable, checkpoint: str, quarantine: str,
                   bounded: bool = True, on_conflict: str = "skip"):
    """Consume the alert-topic stream ``messages`` into ``table``."""
    writer = (messages.writeStream.foreachBatch(sink_batch(table, quarantine, on_conflict))
              .option("checkpointLocation", checkpoint))
    if bounded:
        return run_available(writer)
    return writer.start()


def table_in(spark: SparkSession, folder: str) -> tuple[CatalogAlertTable, bool]:
    """The alert table whose files lie under ``folder``, and whether an earlier run had made it."""
    name = f"{ALERT_TABLE_NAME}_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex[:12]}"
    table = CatalogAlertTable(spark, name, f"{folder}/table")
    found = table.restore()
    if not found:
        table.create([(n, t) for n, t, _ in ALERT_FIELDS])
    return table, found


def table_from_snapshot(spark: SparkSession, tables_dir: str, job: str, folder: str | None = None) -> CatalogAlertTable:
    """A catalog table in ``folder`` (default: a fresh one) that starts with the stored alerts of ``tables_dir``."""
    table, found = table_in(spark, folder or run_folder(spark, job))
    if found:
        return table
    snapshot = alert_table(spark, tables_dir)
    snapshot.select(*table.columns()).write.insertInto(table.name)
    return table


def sink_alerts_to_table(spark: SparkSession, tables_dir: str, table: CatalogAlertTable | None = None,
                         folder: str | None = None) -> DataFrame:
    """Consume the alert topic into the keyed alert table and return the
    table afterwards. Without ``table``, the stored alerts of
    ``tables_dir`` are loaded into a new table first.

    ``folder`` holds the consumer position, rejected messages and that table:
    given the folder of an earlier run, only messages that came since are read."""
    prepare(spark)
    paths = job_paths(spark, "sink_alerts_to_table", folder)
    target = table or table_from_snapshot(spark, tables_dir, "sink_alerts_to_table", paths.root)
    messages = tables.read_table_stream(spark, tables_dir, tables.ALERT_TOPIC)
    run_alert_sink(messages, target, paths.checkpoint("sink"), paths.output("quarantine"))
    return target.read().select(*[n for n, _, _ in ALERT_FIELDS])
