"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failsight.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Alternates large-star and small-star steps (Kiveris et al., 2014): every
    node hands the smallest neighbour it knows to its other neighbours, until
    each component is a star around its smallest node. The number of rounds
    grows with the logarithm of a chain's length, and no step gathers a node's
    neighbours in one place. Links from a node to itself make it a component;
    links with a null end are ignored.
    """
    spark = links.sparkSession
    folder, step = run_folder(spark, "components"), 0

    def stored(frame: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = stored(known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
