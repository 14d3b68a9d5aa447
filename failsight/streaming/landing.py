"""Continuous landing of the event topic into the typed event table.

The stream writes the same layout as the batch landing job
(``kind=event|quarantine/event_date=...``) through a Parquet file sink. The
checkpoint records which topic records were read and the sink's commit log
which files belong to the table, so every record lands exactly once across
restarts without comparing against what is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from failsight.plans.event_topic import landing_rows
from failsight.streaming.runner import run_available


def land_stream(records: DataFrame, folder: str, checkpoint: str, bounded: bool = False,
                trigger_seconds: int = 60) -> StreamingQuery:
    """Land the event-topic stream ``records`` under ``folder``. With
    ``bounded=True`` it processes what is available and stops; otherwise it
    runs every ``trigger_seconds``."""
    writer = (landing_rows(records).writeStream.format("parquet").outputMode("append")
              .partitionBy("kind", "event_date").option("checkpointLocation", checkpoint))
    if bounded:
        return run_available(writer, folder)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start(folder)
