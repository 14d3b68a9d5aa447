"""Synthetic network traffic, generated by Spark from the producer's runs.

Each successful scheduler run produces ten slots. In a slot the producer
may first plant one failed login (probability 0.5) from a small pool of
attacker addresses, then emits one normal event. The pool starts with one
address per run and, before each planted failure, gains one more with
probability 0.3 while it holds fewer than three.

All randomness is a hash of (seed, run, slot, draw name), so output is the
same under any partitioning, and a run's pool size is a capped count over
its ten slots computed inside each row - the generator is a shuffle-free
projection over the run table, and :func:`traffic_stream` runs the same
expressions on a rate source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.event_json import encode_event
from failsight.functions.random import choice, ipv4, uniform, weighted_choice
from failsight.plans.common import table
from failsight.session import run_folder
from failsight.sources import tables
from failsight.sources.topics import Topic, as_records, publish

SLOTS_PER_RUN = 10

# Protocol to standard port, as the producer's lookup table lists them.
PROTOCOL_PORTS = {
    "FTP": 21, "SSH": 22, "SMTP": 25, "DNS": 53, "HTTP": 80, "HTTPS": 443,
    "MYSQL": 3306, "RDP": 3389, "POSTGRESQL": 5432, "MONGODB": 27017,
}
# Protocols drawn for planted failures and for normal traffic.
ATTACK_PROTOCOLS = ["SSH", "FTP", "RDP"]
NORMAL_PROTOCOLS = ["SSH", "HTTP", "HTTPS", "RDP", "FTP", "SMTP"]
# Normal event types and their weights.
NORMAL_TYPES = ["LOGIN_SUCCESS", "PORT_SCAN", "CONNECTION"]
NORMAL_WEIGHTS = [0.7, 0.2, 0.1]

# Syllables for invented account names.
_SYLLABLES = ["ka", "lo", "mi", "ra", "ten", "vor", "din", "sun", "ba", "qui", "el", "ho", "ma", "lu", "no", "ti"]


def port_of(protocol) -> F.Column:
    """Standard port of ``protocol``; null for a protocol not in the list."""
    pairs = []
    for name, port in PROTOCOL_PORTS.items():
        pairs += [F.lit(name), F.lit(port)]
    col = F.col(protocol) if isinstance(protocol, str) else protocol
    return F.try_element_at(F.create_map(*pairs), col)


def _user(seed: int, *parts) -> F.Column:
    a = choice(uniform(seed, *parts, F.lit("u1")), _SYLLABLES)
    b = choice(uniform(seed, *parts, F.lit("u2")), _SYLLABLES)
    n = F.floor(uniform(seed, *parts, F.lit("u3")) * 100).cast("int")
    return F.concat(a, b, F.when(n < 50, n.cast("string")).otherwise(F.lit("")))


def run_slots(runs: DataFrame, seed: int, attack_p: float = 0.5, grow_p: float = 0.3, cap: int = 3) -> DataFrame:
    """One row per (run, slot) with the slot's ``attack`` decision and the
    pool size after it.

    The pool size is a capped count of growth draws over the run's slots up
    to this one, recomputed from the hash draws inside the row (ten slots
    at most), so no window or shuffle is needed and the same expression
    works on a stream.
    """
    slots = runs.select("run_id", "start_ts", "end_ts",
                        F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_RUN - 1))).alias("slot"))

    def attack_at(slot) -> F.Column:
        return uniform(seed, "run_id", slot, F.lit("attack")) < F.lit(attack_p)

    def grows_at(slot) -> F.Column:
        return attack_at(slot) & (uniform(seed, "run_id", slot, F.lit("grow")) < F.lit(grow_p))

    grown = F.size(F.filter(F.sequence(F.lit(0), F.col("slot")), grows_at))
    return slots.select("run_id", "start_ts", "end_ts", F.col("slot").cast("int").alias("slot"),
                        attack_at(F.col("slot")).alias("attack"),
                        F.least(F.lit(cap), F.lit(1) + grown).cast("int").alias("pool_size"))


def successful_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, tables.SCHEDULER_RUNS).where(F.col("state") == "success")


def attacker_pool_growth(spark: SparkSession, tables_dir: str, seed: int = 42, attack_p: float = 0.5,
                         grow_p: float = 0.3, cap: int = 3) -> DataFrame:
    """Per successful run and slot 0-9: whether the slot planted a failure
    and the attacker pool size after it."""
    return run_slots(successful_runs(spark, tables_dir), seed, attack_p, grow_p, cap).select(
        "run_id", "slot", "attack", "pool_size")


def generated_events(runs: DataFrame, seed: int, attack_p: float = 0.5, grow_p: float = 0.3,
                     cap: int = 3) -> DataFrame:
    """The events the producer makes for ``runs`` (with ``run_id``,
    ``start_ts``, ``end_ts``): planted failures and normal traffic."""
    slots = run_slots(runs, seed, attack_p, grow_p, cap)
    start = F.unix_micros("start_ts") / 1e6
    span = F.coalesce(F.unix_micros("end_ts") / 1e6 - start, F.lit(0.0))

    def at(offset: int) -> F.Column:
        # Slot s spans [s/10, (s+1)/10) of the run; the failure takes the
        # first half and the normal event the second.
        frac = (F.col("slot") * 2 + offset + uniform(seed, "run_id", "slot", F.lit(f"t{offset}"))) / 20.0
        return start + span * frac

    member = F.least(F.floor(uniform(seed, "run_id", "slot", F.lit("pick")) * F.col("pool_size")),
                     F.col("pool_size") - 1).cast("int")
    attack_proto = choice(uniform(seed, "run_id", "slot", F.lit("aproto")), ATTACK_PROTOCOLS)
    attacks = slots.where("attack").select(
        "run_id", "slot", F.lit(0).alias("seq"), at(0).alias("timestamp"),
        ipv4(seed, "run_id", member, F.lit("pool"), first_octet=10).alias("source_ip"),
        ipv4(seed, "run_id", "slot", F.lit("adst")).alias("dest_ip"),
        _user(seed, "run_id", "slot", F.lit("auser")).alias("user"),
        F.lit("LOGIN_FAILED").alias("event_type"), attack_proto.alias("protocol"))
    normal_proto = choice(uniform(seed, "run_id", "slot", F.lit("nproto")), NORMAL_PROTOCOLS)
    normal_type = weighted_choice(uniform(seed, "run_id", "slot", F.lit("type")), NORMAL_TYPES, NORMAL_WEIGHTS)
    normal = slots.select(
        "run_id", "slot", F.lit(1).alias("seq"), at(1).alias("timestamp"),
        ipv4(seed, "run_id", "slot", F.lit("nsrc")).alias("source_ip"),
        ipv4(seed, "run_id", "slot", F.lit("ndst")).alias("dest_ip"),
        _user(seed, "run_id", "slot", F.lit("nuser")).alias("user"),
        normal_type.alias("event_type"), normal_proto.alias("protocol"))
    return (attacks.unionByName(normal)
            .select("run_id", "slot", "seq", "timestamp", "source_ip", "dest_ip", "user", "event_type", "protocol",
                    port_of("protocol").cast("int").alias("port")))


def generate_network_traffic(spark: SparkSession, tables_dir: str, seed: int = 42, attack_p: float = 0.5,
                             grow_p: float = 0.3, cap: int = 3, target: Topic | str | None = None) -> DataFrame:
    """Generate the producer's events for every successful run and publish
    them as event-topic JSON with key ``network.logs`` to ``target`` (a
    Kafka topic or a topic folder; default a fresh folder under the
    checkpoint root). Returns the generated events."""
    events = generated_events(successful_runs(spark, tables_dir), seed, attack_p, grow_p, cap)
    dest = target or run_folder(spark, "generated_traffic")
    publish(as_records(events.select(encode_event().alias("value")), key="network.logs"), dest)
    return events.select("run_id", "timestamp", "source_ip", "dest_ip", "user", "event_type", "protocol", "port")


def traffic_stream(spark: SparkSession, seed: int = 42, runs_per_second: int = 1, attack_p: float = 0.5,
                   grow_p: float = 0.3, cap: int = 3) -> DataFrame:
    """A live stream of generated traffic: one producer run per rate-source
    row, stamped with the row's time, each run spanning one second."""
    runs = (spark.readStream.format("rate").option("rowsPerSecond", str(runs_per_second)).load()
            .select(F.concat(F.lit("stream__"), F.col("value").cast("string")).alias("run_id"),
                    F.col("timestamp").alias("start_ts"),
                    (F.col("timestamp") + F.expr("INTERVAL 1 SECOND")).alias("end_ts")))
    return generated_events(runs, seed, attack_p, grow_p, cap)
