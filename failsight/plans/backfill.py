"""Backfilling the stored alert table from the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.operators import detect
from failsight.plans.detection import detect_brute_force_history
from failsight.schemas import ALERT_FIELDS
from failsight.session import prepare, run_folder
from failsight.sources.alert_store import CatalogAlertTable
from failsight.streaming.alert_sink import table_from_snapshot


def merge_detected_alerts(table: CatalogAlertTable, detected: DataFrame, label: str = detect.LABEL) -> None:
    """Upsert ``detected`` alerts (window_start, window_end, source_ip,
    fail_count, alert_id) into ``table``.

    A stored row with the same address and window start (never one without
    a window) keeps its id, label and severity and takes the detected count
    and window end; other stored rows are unchanged; unmatched detections
    are added. The merged rows are written as a new version folder under the
    shared checkpoint root and the table is pointed at it, so the table is
    updated in place for its readers while no file is deleted and the write
    never reads the files it replaces. Rerunning with the same detections
    changes nothing.
    """
    spark = table.spark
    stored = table.read()
    cols = stored.columns
    det = detected.select(F.col("source_ip").alias("d_ip"), F.col("window_start").alias("d_ws"),
                          F.col("window_end").alias("d_we"), F.col("fail_count").alias("d_fc"))
    matched = (stored.join(det, (F.col("source_ip") == F.col("d_ip")) & (F.col("window_start") == F.col("d_ws")),
                           "left")
               .withColumn("fail_count", F.when(F.col("d_ip").isNotNull(), F.col("d_fc")).otherwise(F.col("fail_count")))
               .withColumn("window_end", F.when(F.col("d_ip").isNotNull(), F.col("d_we")).otherwise(F.col("window_end")))
               .select(*cols))
    keys = stored.where(F.col("window_start").isNotNull()).select("source_ip", "window_start").distinct()
    added = detected.join(keys, ["source_ip", "window_start"], "left_anti").withColumn("alert", F.lit(label))
    added = added.select(*[(F.col(c) if c in added.columns else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
                           for c in cols])
    version = f"{run_folder(spark, f'table_versions/{table.name}')}/data"
    matched.unionByName(added).write.parquet(version)
    table.set_location(version)


def backfill_alerts_from_archive(spark: SparkSession, tables_dir: str, table: CatalogAlertTable | None = None,
                                 threshold: int = detect.THRESHOLD) -> DataFrame:
    """Run the rule over the event archive and upsert its alerts into the
    stored table; returns the table afterwards. Without ``table``, the stored
    alerts of ``tables_dir`` are loaded into a new table first."""
    prepare(spark)
    target = table or table_from_snapshot(spark, tables_dir, "backfill")
    merge_detected_alerts(target, detect_brute_force_history(spark, tables_dir, threshold=threshold))
    return target.read().select(*[n for n, _, _ in ALERT_FIELDS])
