"""Health of the traffic producer's scheduled runs (``dag_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.times import seconds_between
from failsight.operators.sequences import previous_in_order
from failsight.plans.common import table
from failsight.sources import tables

# Reference SQL (DuckDB): daily run health per state.
GENERATOR_RUN_AUDIT_SQL = """
SELECT CAST(logical_ts AS DATE) AS run_date, state, count(*) AS runs,
       count(*) FILTER (WHERE external_trigger) AS manual, count(*) FILTER (WHERE try_number > 1) AS retried,
       avg((epoch_us(start_ts) - epoch_us(logical_ts)) / 1e6) AS mean_start_delay_s,
       avg((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS mean_duration_s
FROM dag_runs GROUP BY 1, 2
"""


def generator_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the scheduled time and run state: runs, manual runs,
    retried runs, mean start delay and mean duration in seconds."""
    runs = table(spark, tables_dir, tables.SCHEDULER_RUNS)
    return (runs.groupBy(F.to_date("logical_ts").alias("run_date"), "state")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("external_trigger")).alias("manual"),
                 F.count_if(F.col("try_number") > 1).alias("retried"),
                 F.avg(seconds_between("start_ts", "logical_ts")).alias("mean_start_delay_s"),
                 F.avg(seconds_between("end_ts", "start_ts")).alias("mean_duration_s")))


# Reference SQL (DuckDB): gaps in the 10-second schedule.
MISSED_SCHEDULE_SLOTS_SQL = """
WITH t AS (SELECT DISTINCT logical_ts FROM dag_runs WHERE NOT external_trigger),
g AS (SELECT lag(logical_ts) OVER (ORDER BY logical_ts) AS prev, logical_ts FROM t)
SELECT prev + INTERVAL 10 SECOND AS gap_start, logical_ts AS gap_end,
       CAST(floor((epoch_us(logical_ts) - epoch_us(prev)) / 10000000) AS BIGINT) - 1 AS missed_slots
FROM g WHERE prev IS NOT NULL AND epoch_us(logical_ts) - epoch_us(prev) > 10000000
"""


def missed_schedule_slots(spark: SparkSession, tables_dir: str, period_s: int = 10) -> DataFrame:
    """Stretches of the ``period_s`` schedule with no scheduled run: each
    pair of consecutive distinct scheduled times more than one period apart.

    Consecutive times are found per day and stitched across day edges
    (:func:`failsight.operators.sequences.previous_in_order`), so no single
    task has to order the whole history.
    """
    runs = table(spark, tables_dir, tables.SCHEDULER_RUNS).where(~F.col("external_trigger"))
    slots = runs.select(F.unix_micros("logical_ts").alias("t")).distinct()
    with_prev = previous_in_order(slots, "t", keys=[], bucket=86_400_000_000)
    gap = F.col("t") - F.col("prev")
    period = period_s * 1_000_000
    return (with_prev.where(F.col("prev").isNotNull() & (gap > period))
            .select(F.timestamp_micros(F.col("prev") + F.lit(period)).alias("gap_start"),
                    F.timestamp_micros("t").alias("gap_end"),
                    (F.floor(gap / F.lit(period)) - 1).cast("long").alias("missed_slots")))
