"""Campaign grouping, behaviour clusters and a failure-volume baseline."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.times import epoch_date, window_start
from failsight.operators.components import connected_components
from failsight.operators.records import FAILED, distinct_records, failures
from failsight.plans.common import archive
from failsight.session import checkpoint_root, run_folder

# Reference SQL (DuckDB): the distinct (address, account, day) links that
# campaigns are built from.
CAMPAIGN_LINKS_SQL = """
SELECT DISTINCT source_ip, "user", CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS day
FROM (SELECT DISTINCT ON (record_offset) * FROM net_events
      WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND "user" IS NOT NULL AND timestamp IS NOT NULL)
"""


def campaign_labels(links: DataFrame) -> DataFrame:
    """Connected components of addresses linked through shared groups.

    ``links`` has columns ``source_ip`` and ``group`` (one row per distinct
    pair). Each address is linked to the least one of each of its groups, so
    there are no more links than rows, however large a group is.
    """
    path = f"{run_folder(links.sparkSession, 'campaigns')}/links"
    links.write.parquet(path)
    stored = links.sparkSession.read.parquet(path)
    least = stored.groupBy("group").agg(F.min("source_ip").alias("b"))
    pairs = stored.join(least, "group").select(F.col("source_ip").alias("a"), "b")
    return connected_components(pairs).select(F.col("node").alias("source_ip"), F.col("component").alias("label"))


def attack_campaign_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacking addresses grouped into campaigns: two addresses are linked
    when both fail logins on the same account name on the same UTC day, and
    a campaign is a connected group. ``campaign_id`` is the least address
    (binary order) in the campaign."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user"],
                     need=("source_ip", "user", "timestamp"))
    links = fails.select("source_ip", F.struct("user", epoch_date("timestamp").alias("day")).alias("group")).distinct()
    labels = campaign_labels(links)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_size"))
    return labels.join(size, "label").select("source_ip", F.col("label").alias("campaign_id"), "campaign_size")


FEATURES = ["log_events", "failure_share", "log_targets", "protocols"]


def ip_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7,
                         outlier_sigmas: float = 3.0, max_iter: int = 10) -> DataFrame:
    """Cluster source addresses by traffic profile and flag unusual senders.

    Profile per address: log event volume, share of failed logins, log
    distinct targets and distinct protocols, standardised and clustered
    with k-means (Spark ML, distributed). ``distance`` is the distance to
    the address's cluster centre; ``is_outlier`` marks distances more than
    ``outlier_sigmas`` standard deviations above its cluster's mean.
    """
    recs = distinct_records(archive(spark, tables_dir), ["source_ip", "event_type", "dest_ip", "protocol"],
                            F.col("source_ip").isNotNull())
    prof = (recs.groupBy("source_ip")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == FAILED).alias("failures"),
                 F.count_distinct("dest_ip").alias("targets"), F.count_distinct("protocol").alias("protocols")))
    prof = prof.select("source_ip", "events", "failures", "targets", "protocols",
                       F.log1p("events").alias("log_events"),
                       (F.col("failures") / F.col("events")).alias("failure_share"),
                       F.log1p("targets").alias("log_targets"))
    # The profile feeds several passes (scaling, k-means initialisation and
    # iterations, scoring); checkpointing it to the shared folder computes
    # the per-address aggregation once and cuts the lineage.
    checkpoint_root(spark)
    prof = prof.checkpoint()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        prof.withColumn("protocols", F.col("protocols").cast("double")))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.limit(k).count()
    # Seeded random initialisation: one pass instead of the several that
    # k-means|| takes, which is enough for k of a handful on standardised
    # features.
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, initMode="random", featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    assigned = model.transform(scaled).withColumn("f", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    scored = assigned.join(F.broadcast(centres), "cluster").withColumn("distance", dist)
    # One row per cluster, k at most, so it can be broadcast: a small aggregate joined back, instead of
    # a window that would put every address of a cluster in one task.
    spread = scored.groupBy("cluster").agg(
        (F.avg("distance") + F.lit(outlier_sigmas) * F.coalesce(F.stddev_pop("distance"), F.lit(0.0)))
        .alias("outlier_above"))
    return scored.join(F.broadcast(spread), "cluster").select(
        "source_ip", F.col("cluster").cast("int").alias("cluster"), "events", "failures",
        F.col("failure_share"), "targets", F.col("protocols").cast("long").alias("protocols"), "distance",
        (F.col("distance") > F.col("outlier_above")).alias("is_outlier"))


def failure_surge_model(spark: SparkSession, tables_dir: str, z_threshold: float = 3.0,
                        min_history: int = 2) -> DataFrame:
    """Hourly failed-login volume against the normal volume for the same
    weekday and hour of day.

    Every hour between the first and last failure is present (hours without
    failures count zero). ``expected`` and ``stddev`` come from the other
    weeks' same weekday and hour (leave-one-out), ``z_score`` measures the
    excess, and ``is_surge`` flags hours at least ``z_threshold`` standard
    deviations above normal with at least ``min_history`` other weeks.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp"], need=("timestamp",))
    hourly = fails.groupBy(window_start("timestamp", 3600).alias("hs")).agg(F.count(F.lit(1)).alias("failures"))
    span = hourly.agg(F.min("hs").alias("lo"), F.max("hs").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.lit(3600).cast("long"))).alias("hs"))
    full = hours.join(hourly, "hs", "left").select("hs", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
    ts = F.timestamp_seconds("hs")
    slots = full.select("hs", "failures", F.dayofweek(ts).alias("weekday"), F.hour(ts).alias("hour_of_day"))
    same_slot = Window.partitionBy("weekday", "hour_of_day")
    n = F.count(F.lit(1)).over(same_slot) - 1
    s1 = F.sum("failures").over(same_slot) - F.col("failures")
    s2 = F.sum(F.col("failures") * F.col("failures")).over(same_slot) - F.col("failures") * F.col("failures")
    stats = slots.select("hs", "failures", "weekday", "hour_of_day", n.alias("n"), s1.alias("s1"), s2.alias("s2"))
    mean = F.when(F.col("n") > 0, F.col("s1") / F.col("n"))
    var = F.when(F.col("n") > 0, F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0)))
    out = stats.select(F.timestamp_seconds("hs").alias("hour_start"), "weekday", "hour_of_day", "failures",
                       mean.alias("expected"), F.sqrt(var).alias("stddev"), F.col("n").alias("history"))
    z = F.when(F.col("stddev") > 0, (F.col("failures") - F.col("expected")) / F.col("stddev"))
    return out.withColumn("z_score", z).withColumn(
        "is_surge", F.coalesce((F.col("history") >= min_history) & (F.col("z_score") >= z_threshold), F.lit(False)))
