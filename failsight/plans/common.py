"""Shared inputs for the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failsight.session import prepare
from failsight.sources import tables


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table after pinning the session to UTC."""
    prepare(spark)
    return tables.read_table(spark, tables_dir, name)


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event archive (``net_events``)."""
    return table(spark, tables_dir, tables.EVENT_ARCHIVE)


def event_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the event topic (``log_records``) as a consumer reads them."""
    return table(spark, tables_dir, tables.EVENT_TOPIC)


def alert_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the alert topic (``alert_messages``)."""
    return table(spark, tables_dir, tables.ALERT_TOPIC)


def alert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored alert table (``alerts_security``)."""
    return table(spark, tables_dir, tables.ALERT_TABLE)
