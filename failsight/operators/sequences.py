"""Ordered operators that stay parallel under key skew.

Questions such as "the previous failure from this address" or "failures from
this address up to time t" are per-key orderings. A plain window partitioned
by the key sends a hot attacker's whole history to one task. These operators
instead order rows inside (key, time bucket) partitions and stitch bucket
edges with one small summary row per (key, bucket): the bucket summary window
holds at most one row per bucket of history, however many events a key has.

All ``order`` columns are numeric (epoch seconds or microseconds); ``bucket``
is in the same unit. Key columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: str, bucket: float) -> Column:
    return F.floor(F.col(order) / F.lit(bucket)).cast("long")


def previous_in_order(df: DataFrame, order: str, keys: Sequence[str], bucket: float,
                      tiebreak: Sequence[str] = (), out: str = "prev") -> DataFrame:
    """Add ``out``: the ``order`` value of the previous row with the same keys
    (rows ordered by ``order`` then ``tiebreak``), null for the first row."""
    keys = list(keys)
    rows = df.withColumn("_b", _bucket(order, bucket))
    within = Window.partitionBy(*keys, "_b").orderBy(F.col(order), *[F.col(c) for c in tiebreak])
    rows = rows.withColumn("_prev_in", F.lag(order).over(within))
    summary = rows.groupBy(*keys, "_b").agg(F.max(order).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b", F.lag("_bmax").over(across).alias("_prev_b"))
    return (rows.join(summary, [*keys, "_b"])
            .withColumn(out, F.coalesce(F.col("_prev_in"), F.col("_prev_b")))
            .drop("_b", "_prev_in", "_prev_b"))


def latest_marked(df: DataFrame, order: str, keys: Sequence[str], bucket: float, mark: str,
                  tiebreak: Sequence[str] = (), out: str = "marked_at") -> DataFrame:
    """Add ``out``: the ``order`` value of the latest row at or before this one
    (same keys) whose boolean ``mark`` is true."""
    keys = list(keys)
    rows = df.withColumn("_b", _bucket(order, bucket))
    marked = F.when(F.col(mark), F.col(order))
    within = (Window.partitionBy(*keys, "_b").orderBy(F.col(order), *[F.col(c) for c in tiebreak])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_m_in", F.max(marked).over(within))
    summary = rows.groupBy(*keys, "_b").agg(F.max(marked).alias("_bm"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_b", F.max("_bm").over(before).alias("_m_before"))
    return (rows.join(summary, [*keys, "_b"])
            .withColumn(out, F.coalesce(F.col("_m_in"), F.col("_m_before")))
            .drop("_b", "_m_in", "_m_before"))


def running_max_before(df: DataFrame, order: str, value: str, keys: Sequence[str], bucket: float,
                       tiebreak: Sequence[str] = (), out: str = "max_before", fanout: int = 3600,
                       levels: int = 2) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows with the same
    keys (ordered by ``order`` then ``tiebreak``), null for the first row.

    Without keys the order is global; the per-bucket summaries are then
    stitched the same way in groups of ``fanout`` buckets (``levels`` deep),
    so the only window without a partition key holds one row per
    ``fanout`` buckets.
    """
    keys = list(keys)
    b, inside, bm, before = (f"_b{levels}", f"_in{levels}", f"_bm{levels}", f"_before{levels}")
    rows = df.withColumn(b, _bucket(order, bucket))
    within = (Window.partitionBy(*keys, b).orderBy(F.col(order), *[F.col(c) for c in tiebreak])
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn(inside, F.max(value).over(within))
    summary = rows.groupBy(*keys, b).agg(F.max(value).alias(bm))
    if not keys and levels > 1:
        summary = running_max_before(summary, b, bm, [], fanout, out=before, fanout=fanout,
                                     levels=levels - 1).select(b, before)
    else:
        prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.select(*keys, b, F.max(bm).over(prior).alias(before))
    return (rows.join(summary, [*keys, b])
            .withColumn(out, F.greatest(F.col(inside), F.col(before)))
            .drop(b, inside, before))


def count_in_range(events: DataFrame, probes: DataFrame, order: str, keys: Sequence[str], bucket: float,
                   probe_id: str, low: str, high: str, out: str = "count") -> DataFrame:
    """For each probe row (``keys``, ``probe_id``, ``low``, ``high``), the
    number of event rows with the same keys and ``low <= order <= high``.

    Both ends are placed in one ordered pass with the events: a low end
    sorts before events at its time and a high end after them, and the
    count is the running count at the high end minus that at the low end.
    """
    keys = list(keys)
    id_type = probes.schema[probe_id].dataType
    ev = events.select(*keys, F.col(order), F.lit(None).cast(id_type).alias(probe_id),
                       F.lit(1).alias("_w"), F.lit(1).alias("_k"))
    lo = probes.select(*keys, F.col(low).alias(order), probe_id, F.lit(0).alias("_w"), F.lit(0).alias("_k"))
    hi = probes.select(*keys, F.col(high).alias(order), probe_id, F.lit(0).alias("_w"), F.lit(2).alias("_k"))
    rows = ev.unionByName(lo).unionByName(hi).withColumn("_b", _bucket(order, bucket))
    within = (Window.partitionBy(*keys, "_b").orderBy(F.col(order), F.col("_k"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_c_in", F.sum("_w").over(within))
    summary = rows.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_b", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_c_before"))
    ends = (rows.where(F.col("_k") != 1).join(summary, [*keys, "_b"])
            .select(probe_id, "_k", (F.col("_c_in") + F.col("_c_before")).alias("_c")))
    return (ends.groupBy(probe_id)
            .agg((F.max(F.when(F.col("_k") == 2, F.col("_c"))) - F.max(F.when(F.col("_k") == 0, F.col("_c"))))
                 .cast("long").alias(out)))


def count_covering(intervals: DataFrame, probes: DataFrame, order: str, keys: Sequence[str], bucket: float,
                   probe_id: Sequence[str], low: str, high: str, out: str = "count") -> DataFrame:
    """For each probe row (``keys``, ``probe_id``, ``order``), the number of
    intervals with the same keys and ``low <= order < high``.

    Opening an interval counts 1 and closing it -1, so the running sum at a
    probe is the number of open ones; no probe meets an interval.
    """
    keys, probe_id = list(keys), list(probe_id)
    nothing = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_id]
    edge = lambda at, weight: intervals.select(*keys, F.col(at).alias(order), *nothing, F.lit(weight).alias("_w"), F.lit(0).alias("_k"))
    rows = (edge(low, 1).unionByName(edge(high, -1))
            .unionByName(probes.select(*keys, order, *probe_id, F.lit(0).alias("_w"), F.lit(1).alias("_k")))
            .withColumn("_b", _bucket(order, bucket)))
    within = (Window.partitionBy(*keys, "_b").orderBy(order, "_k")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = rows.withColumn("_in", F.sum("_w").over(within)).where("_k = 1")
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = (rows.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bw"))
               .select(*keys, "_b", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_before")))
    return inside.join(summary, [*keys, "_b"]).select(*keys, *probe_id, (F.col("_in") + F.col("_before")).alias(out))
