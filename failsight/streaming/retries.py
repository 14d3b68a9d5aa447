"""Dropping producer retries from the event stream.

A record is a retry when an earlier record (lower offset) of the same topic
partition carries exactly the same value text and arrived at most
``window_s`` seconds before it. Within a partition arrival time rises with
the offset, so the earlier record to compare with is the previous one with
the same text.

The stream is keyed by (partition, hash bucket of the text). Each key's
state holds the texts seen within the last ``window_s`` seconds and when
they last arrived; a micro-batch's rows for the key are checked in one
vectorised pandas step. Entries older than the key's latest arrival minus the
window can no longer match and are dropped, so state stays bounded by the
traffic of one window. There is no watermark: a partition that lags behind the
others loses nothing.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from failsight.session import prepare
from failsight.sources import tables
from failsight.streaming.runner import job_paths, run_available

# Ship this module's functions to Python workers by value, so executors
# need no copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


OUTPUT_SCHEMA = "record_offset long, arrival_ts timestamp, value string"
STATE_SCHEMA = "texts array<string>, last_us array<long>"


def _drop_retries(window_us: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        recent: dict[str, int] = {}
        if state.exists:
            texts, last = state.get
            recent = dict(zip(texts, last))
        frames = [b for b in batches if len(b)]
        if frames:
            rows = pd.concat(frames, ignore_index=True).sort_values("record_offset", kind="stable")
            t = rows["arrival_ts"].astype("datetime64[us]").astype("int64")
            prev = t.groupby(rows["value"]).shift(1)
            first = prev.isna()
            prev = prev.where(~first, rows["value"].map(recent))
            retry = prev.notna() & ((t - prev) <= window_us)
            latest = t.groupby(rows["value"]).max()
            recent.update({v: int(x) for v, x in latest.items()})
            yield rows.loc[~retry.to_numpy(), ["record_offset", "arrival_ts", "value"]]
        oldest = max(recent.values(), default=0) - window_us
        recent = {v: x for v, x in recent.items() if x >= oldest}
        state.update((list(recent.keys()), list(recent.values())))

    return step


def drop_retries(records: DataFrame, window_s: int = 600, buckets: int = 64) -> DataFrame:
    """Records of the stream ``records`` that are not producer retries."""
    keyed = (records.where(F.col("value").isNotNull())
             .select("record_offset", "partition", "arrival_ts", "value",
                     F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket")))
    return keyed.groupBy("partition", "bucket").applyInPandasWithState(
        _drop_retries(window_s * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def stream_payload_dedup(spark: SparkSession, tables_dir: str, window_s: int = 600,
                         folder: str | None = None) -> DataFrame:
    """Stream the event topic without producer retries into a Parquet folder
    (exactly once, checkpointed) and return the kept records. With the
    ``folder`` of an earlier run, the job goes on where that ended."""
    prepare(spark)
    paths = job_paths(spark, "stream_payload_dedup", folder)
    out = paths.output("deduplicated")
    records = tables.read_table_stream(spark, tables_dir, tables.EVENT_TOPIC)
    writer = (drop_retries(records, window_s).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint("dedup")))
    run_available(writer, out)
    return spark.read.parquet(out)
