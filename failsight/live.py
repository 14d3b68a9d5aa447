"""Watch a Kafka event topic, raise brute-force alerts and store them, until stopped.

    spark-submit --packages <spark-sql-kafka> failsight/live.py broker:9092 network.logs /shared/failsight

The folder holds checkpoints, published alerts and the alert table. Started
again with the same folder, the job goes on where it was stopped. A first run
can take over from another consumer group: ``--commits`` names a Parquet table of
committed positions (``group_id``, ``topic``, ``partition``, ``committed_offset``,
``commit_ts``), ``--group`` the group.
"""

from __future__ import annotations

import argparse

from failsight.plans.event_topic import latest_positions
from failsight.session import build_session
from failsight.sources.alert_store import CatalogAlertTable
from failsight.sources.topics import Topic, committed_offsets, read_topic_stream
from failsight.streaming.end_to_end import start_pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="failsight.live", description=__doc__.split("\n")[0])
    parser.add_argument("servers", help="Kafka bootstrap servers")
    parser.add_argument("topic", help="event topic")
    parser.add_argument("folder", help="shared folder of this job")
    parser.add_argument("--alert-topic", help="Kafka topic that alerts are sent to as well")
    parser.add_argument("--table", default="alerts_security", help="catalog name of the alert table")
    parser.add_argument("--clock", default="event", choices=["event", "arrival", "processing"])
    parser.add_argument("--starting-offsets", default="earliest",
                        help="where a first run starts: earliest, latest or Kafka's JSON of offsets")
    parser.add_argument("--commits", help="table of committed positions to start from")
    parser.add_argument("--group", default="detector-group", help="whose positions to take")
    parser.add_argument("--partitions", type=int, default=1, help="partitions of the event topic, if --commits is given")
    args = parser.parse_args(argv)
    spark = build_session()
    offsets = args.starting_offsets
    if args.commits:
        offsets = committed_offsets(latest_positions(spark.read.parquet(args.commits), args.group), args.topic, args.partitions)
    records = read_topic_stream(spark, Topic(args.servers, args.topic), offsets)
    target = Topic(args.servers, args.alert_topic) if args.alert_topic else None
    start_pipeline(spark, records, CatalogAlertTable(spark, args.table, f"{args.folder}/table"), args.folder, target, args.clock)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
