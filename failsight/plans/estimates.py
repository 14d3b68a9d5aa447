"""Approximate counts, heavy hitters and reproducible samples of the archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.random import uniform
from failsight.functions.times import epoch_date, epoch_hour, window_start
from failsight.operators.records import archive_is_unique, distinct_records, failures
from failsight.plans.common import archive
from failsight.plans.traffic_reports import ARCHIVE_COLUMNS

# HyperLogLog++ relative standard deviation. At 2% about 95% of large
# estimates fall within 4% of the exact count, and small counts are
# near-exact (linear counting); each sketch is 4,096 registers (about 3 KB),
# a quarter of the size at 1%, which matters with many small groups.
HLL_RSD = 0.02


def approx_distinct_sources_hourly(spark: SparkSession, tables_dir: str, rsd: float = HLL_RSD) -> DataFrame:
    """Per UTC hour and event type: exact records and an estimate of the
    distinct source addresses (HyperLogLog++ sketches merged across
    partitions, a few kilobytes per group)."""
    recs = distinct_records(archive(spark, tables_dir), ["timestamp", "event_type", "source_ip"],
                            F.col("timestamp").isNotNull() & F.col("event_type").isNotNull())
    return (recs.groupBy(epoch_hour("timestamp").alias("hour_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("source_ip", rsd).alias("approx_sources")))


def approx_distinct_targets_per_attacker(spark: SparkSession, tables_dir: str, rsd: float = HLL_RSD) -> DataFrame:
    """Per source address with failed logins: exact failures and estimated
    distinct target hosts and account names (HyperLogLog++)."""
    fails = failures(archive(spark, tables_dir), ["source_ip", "dest_ip", "user"], need=("source_ip",))
    return (fails.groupBy("source_ip")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.approx_count_distinct("dest_ip", rsd).alias("approx_targets"),
                 F.approx_count_distinct("user", rsd).alias("approx_users")))


def approx_window_count_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: the number of (address, 60 s window) pairs with failures
    and approximate 50th, 90th and 99th percentiles of their failure counts
    (rank error about 1/``accuracy``), plus the exact maximum."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    windows = (fails.groupBy(window_start("timestamp").alias("ws"), "source_ip")
               .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (windows.groupBy(epoch_date("ws").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"), F.max("n").alias("max"))
            .select("event_date", "windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max"))


# Reference SQL (DuckDB): addresses with at least 1% of all failed logins.
HEAVY_HITTERS_SQL = """
WITH f AS (SELECT DISTINCT ON (record_offset) * FROM net_events
           WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL),
c AS (SELECT source_ip, count(*) AS est_failures FROM f GROUP BY 1)
SELECT source_ip, est_failures, est_failures / (SELECT count(*) FROM f) AS share
FROM c WHERE est_failures >= 0.01 * (SELECT count(*) FROM f)
"""


def frequent_values(rows: DataFrame, column: str, phi: float, error: float) -> DataFrame:
    """Values of ``column`` in at least ``phi`` of ``rows``: ``column``, ``estimate`` and the number of all ``rows``.

    One pass with a frequent-items sketch, whose size depends on ``error``
    alone: tasks send a sketch each, however many values there are. Estimates
    are off by at most ``error`` of all rows and never too low, so no frequent
    value is missing and none below ``phi - error`` gets in.
    """
    if not 0 < error < phi:
        raise ValueError("error must be positive and less than phi")
    # A sketch of m counters is off by 3.5 / m of the rows at most.
    counters, most = math.ceil(3.5 / error), math.ceil(1 / (phi - error))
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(counters))
    found = rows.agg(top.alias("top"), F.count("*").alias("rows")).select(F.inline("top"), "rows")
    return found.select(F.col("item").alias(column), F.col("count").alias("estimate"), "rows").where(F.col("estimate") >= phi * F.col("rows"))


def heavy_hitter_sources(spark: SparkSession, tables_dir: str, phi: float = 0.01, error: float = 0.001) -> DataFrame:
    """Source addresses sending at least ``phi`` of all failed logins, with
    their failures and share, estimated to within ``error`` of all failures."""
    fails = failures(archive(spark, tables_dir), ["source_ip"], need=("source_ip",))
    return frequent_values(fails, "source_ip", phi, error).select(
        "source_ip", F.col("estimate").alias("est_failures"), (F.col("estimate") / F.col("rows")).alias("share"))


def sampled_event_profile(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of archive records: each record is
    kept when a hash of ``seed`` and its ``record_offset`` falls below
    ``fraction``, so every event type keeps about ``fraction`` of its
    records and the sample does not depend on partitioning.

    Copies of a record share the offset and so the decision; the sample is
    taken before dropping copies, which shrinks that shuffle by ``fraction``.
    """
    kept = archive(spark, tables_dir).where(uniform(seed, "record_offset") < F.lit(fraction)).select(*ARCHIVE_COLUMNS)
    return kept if archive_is_unique(kept) else kept.distinct()
