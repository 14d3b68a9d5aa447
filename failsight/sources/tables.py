"""Reading the stored tables.

Every table lives as Parquet under one folder, one file or folder per table
name (``<folder>/<name>.parquet``). Readers return lazy DataFrames, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from failsight.schemas import TABLE_SCHEMAS

EVENT_ARCHIVE = "net_events"
EVENT_TOPIC = "log_records"
ALERT_TOPIC = "alert_messages"
ALERT_TABLE = "alerts_security"
SCHEDULER_RUNS = "dag_runs"
OFFSET_COMMITS = "offset_commits"
SERVICE_PORTS = "service_ports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Passing the schema skips footer inference across files and keeps the
    column types stable (timestamps are instants, not local times).
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def nothing_stored(error: AnalysisException) -> bool:
    """Whether reading a folder failed because it is missing or empty."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly landed Parquet files.

    This is the offline stand-in for a topic subscription: files landed under
    the table's path arrive as micro-batches, and the checkpoint remembers
    which files were read. The path is given as a glob so a table stored as
    a single file streams as well as a folder of files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
