"""Stopping the detector at given positions of its topic, and going on from its checkpoint.

A stream over stored records reads whatever is there. To stop at a position,
its topic is two streams in one: the records before the stop, and the rest. The
first run has the rest still empty; the second one opens it. Both run the same
query on the same checkpoint and adds to the same counts, so windows that were
open at the stop go on, and no record is copied.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.plans.common import table
from failsight.schemas import TABLE_SCHEMAS
from failsight.session import prepare
from failsight.sources import tables
from failsight.sources.tables import nothing_stored
from failsight.streaming.detector import COUNTS_SCHEMA, current_alerts, detect_stream, total_counts
from failsight.streaming.runner import StreamPaths, job_paths

GROUP = "detector-group"
WINDOWS_SCHEMA = "window_start long, source_ip string, read_before int"


def first_positions(commits: DataFrame, group_id: str, topic: str) -> dict[int, int]:
    """The next offset to read in each partition at the group's first commit there (ties: the lower offset)."""
    own = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    first = own.groupBy("partition").agg(F.min(F.struct("commit_ts", "committed_offset"))["committed_offset"].alias("position"))
    return {r.partition: r.position for r in first.collect()}  # a row for each partition of one topic


def is_before(positions: Mapping[int, int]) -> Column:
    """Whether a record lies before its partition's position; never in a partition without one."""
    if not positions:
        return F.lit(False)
    known = F.create_map(*(F.lit(n) for pair in positions.items() for n in pair))
    return F.coalesce(F.col("record_offset") < F.try_element_at(known, F.col("partition")), F.lit(False))


def topic_in_two_parts(spark: SparkSession, tables_dir: str, positions: Mapping[int, int], paths: StreamPaths,
                       go_on: bool) -> DataFrame:
    """The event topic as a stream that ends at ``positions`` or, with ``go_on``, goes on behind them."""
    before = is_before(positions)
    first = tables.read_table_stream(spark, tables_dir, tables.EVENT_TOPIC).where(before)
    if go_on:
        rest = tables.read_table_stream(spark, tables_dir, tables.EVENT_TOPIC)
    else:
        # A pattern without a match: even an empty file would date the stream, which then passes over older ones.
        rest = spark.readStream.schema(TABLE_SCHEMAS[tables.EVENT_TOPIC]).parquet(paths.output("not_yet*"))
    return first.unionByName(rest.where(~before))


def windows_so_far(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``window_start``, ``source_ip`` and the failures so far of all windows that the detector has counted."""
    counts = total_counts(spark.read.schema(COUNTS_SCHEMA).parquet(paths.output("counts")))
    return counts.select("window_start", "source_ip", F.col("fail_count").cast("int").alias("read_before"))


def detector_restart(spark: SparkSession, tables_dir: str, folder: str | None = None, group_id: str = GROUP) -> DataFrame:
    """Stop the live detector at its group's first committed position and resume it from the same checkpoint.

    Returns the alerts of both runs, each published once, with ``fail_count``
    (all failures of the window) and ``read_before`` (those that the first run
    had read). Apart from that and the ids, they are the alerts of a detector
    that never stopped. ``folder`` holds the checkpoint; given that of an
    earlier call, only records that came since are read.
    """
    prepare(spark)
    paths = job_paths(spark, "detector_restart", folder)
    positions = first_positions(table(spark, tables_dir, tables.OFFSET_COMMITS), group_id, "network.logs")
    carried = paths.output("carried")
    try:
        spark.read.parquet(carried)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        detect_stream(spark, topic_in_two_parts(spark, tables_dir, positions, paths, go_on=False), paths)
        windows_so_far(spark, paths).write.mode("append").parquet(carried)
    detect_stream(spark, topic_in_two_parts(spark, tables_dir, positions, paths, go_on=True), paths)
    before = spark.read.schema(WINDOWS_SCHEMA).parquet(carried)
    return current_alerts(spark, paths).join(before, ["window_start", "source_ip"], "left").select(
        "window_start", "window_end", "source_ip", "fail_count", F.coalesce("read_before", F.lit(0)).alias("read_before"), "alert_id")
