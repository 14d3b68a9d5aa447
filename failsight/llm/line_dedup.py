"""Lines that repeat across a corpus, exactly or with a few letters changed.

A line is cut into one segment more than it may have edits, so two similar
lines have a segment in common, and with at most ``n`` edits before the
``n``-th one it lies at almost the same place in both. Counted from the nearer
end of the line there are few such places. So lines are joined on hashes of
segments and of the substrings that can match them, and only those pairs are
compared letter by letter. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failsight.functions.once import evaluate_once
from failsight.operators.joins import bounded_broadcast
from failsight.session import run_folder

#: Rows (line names, or documents' line numbers) that are broadcast rather than shuffled with the texts.
BROADCAST = 300_000
#: Letters whose counts tell unlike lines apart, eight for each number that holds them.
COUNTED = "eantiosr", "ldhucmpg", "bfvyqkwj"
#: Unless told otherwise, a line may have one edit for so many letters, up to ``MOST``: keys grow with their square.
LETTERS_PER_EDIT, MOST = 30, 3
#: Lines that are too short for edits count as repeats if they are equal and have so many words. Fewer say nothing.
SHORT_WORDS = 3


def allowed_edits(length: Column, edits: int | None) -> Column:
    """How many edits a line may have: ``edits``, or more the longer it is."""
    if edits is not None:
        return F.lit(edits)
    return F.greatest(F.lit(1), F.least(F.lit(MOST), F.floor(length / LETTERS_PER_EDIT).cast("int")))


def _places(edits: int, moved: bool) -> Column:
    """Each segment's number, its distance from the nearer end in segments (negative from the end), and its shifts."""
    found = []
    for n in range(edits + 1):
        most = min(n, edits - n) if moved else 0
        found += [(n, n if 2 * n <= edits else n - edits - 1, shift) for shift in range(-most, most + 1)]
    return F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(("number", "segments", "shift"), f, strict=True))) for f in found))


def _cut(length: Column, edits: int | None) -> Column:
    """Allowed edits and segment size of a line of ``length``; lines of about one length share them."""
    limit = allowed_edits(length, edits)
    shortest = length - length % F.greatest(4 * limit, F.lit(1))
    return F.struct(limit.alias("limit"), shortest.alias("shortest"), F.floor(shortest / (limit + 1)).cast("int").alias("size"))


def _keys(cut: Column, edits: int | None, moved: bool) -> Column:
    """Hashes of the segments that ``cut`` makes, as they stand in ``line`` of ``length``."""
    places = F.lit(None)
    for n in range(1, MOST + 1) if edits is None else [edits]:
        places = F.when(cut["limit"] == n, _places(n, moved)).otherwise(places)
    start = lambda p: F.when(p["segments"] < 0, F.col("length")).otherwise(0) + p["segments"] * cut["size"] + p["shift"] + 1
    return F.transform(places, lambda p: F.xxhash64(F.substring("line", start(p), cut["size"]), p["number"], cut["shortest"], cut["limit"]))


def with_keys(lines: DataFrame, edits: int | None) -> DataFrame:
    """``lines`` with hashes of their ``segments``, and ``probes``: of all that may equal one of a similar line that isn't longer."""
    # Within a lambda, whatever isn't a column would be computed for each element.
    sized = evaluate_once(lines, length=F.length("line"))
    length = F.col("length")
    shorter = length - allowed_edits(length - allowed_edits(length, edits), edits)
    cut = evaluate_once(sized, own=_cut(length, edits), shorter=_cut(shorter, edits))
    own, other = (_keys(F.col(c), edits, moved=True) for c in ("own", "shorter"))
    probes = F.when(F.col("own") == F.col("shorter"), own).otherwise(F.concat(own, other))
    return cut.select(*lines.columns, _keys(F.col("own"), edits, moved=False).alias("segments"), probes.alias("probes"))


def letter_counts(line: Column) -> Column:
    """How often the line holds each letter of ``COUNTED``, in 8 bits each; larger counts than 15 start anew at 0.

    A count sets bits from the right up to 8, then clears them from the right,
    so two counts differ in as many bits as they are steps apart.
    """
    def packed(letters: str) -> Column:
        counts = [(F.length(line) - F.length(F.replace(line, F.lit(c), F.lit("")))) % 16 for c in letters]
        bits = [F.shiftright(F.call_function("shiftleft", F.lit(255), c), 8).bitwiseAND(255).cast("long") for c in counts]
        return sum((F.shiftleft(b, 8 * n) for n, b in enumerate(bits[1:], 1)), bits[0])
    return F.struct(*(packed(letters).alias(f"l{n}") for n, letters in enumerate(COUNTED)))


def counts_allow(one: str, two: str, edits: Column) -> Column:
    """Whether lines with these ``letter_counts`` can be within ``edits`` edits; each changes two counts by one at most."""
    apart = (F.bit_count(F.col(f"{one}.l{n}").bitwiseXOR(F.col(f"{two}.l{n}"))) for n in range(len(COUNTED)))
    return sum(apart, F.lit(0)) <= 2 * edits


def document() -> Column:
    """Names a row by its ``doc_id`` and text, as ids may be missing or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def lines_of(docs: DataFrame, least: int) -> DataFrame:
    """Every line of at least ``least`` characters or ``SHORT_WORDS`` words, without the spaces around it: ``doc``, ``place``, ``line``."""
    lines = docs.select(document().alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    plain = evaluate_once(lines.withColumnRenamed("line", "written"), line=F.lower(F.trim("written")))
    return plain.drop("written").where((F.length("line") >= least) | (F.size(F.split("line", r"\s+")) >= SHORT_WORDS))


def texts_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (``line``, ``first``: where it stands) with the ``text`` there, as ``lines_of`` gives it."""
    by_document = places.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("line", "first")).alias("wanted"))
    # Each document that holds wanted lines is cut once.
    cut = evaluate_once(docs.select(document().alias("doc"), "text").join(bounded_broadcast(by_document, BROADCAST), "doc"),
                        lines=F.split("text", "\n"))
    found = F.transform("wanted", lambda w: F.struct(w["line"].alias("line"), w["first"].alias("first"),
                                                     F.lower(F.trim(F.get("lines", w["first"]["place"]))).alias("text")))
    return cut.select(F.inline(found)).dropDuplicates(["line"])


def later_lines(pairs: DataFrame, texts: DataFrame, edits: int | None) -> DataFrame:
    """``line``: the later line of each of ``pairs`` (``a``, ``b``) that is within the allowed edits."""
    one, two = (texts.select(*(F.col(c).alias(f"{c}_{side}") for c in ("line", "first", "text"))) for side in "ab")
    limit = allowed_edits(F.least(F.length("text_a"), F.length("text_b")), edits)
    return (pairs.join(one, F.col("a") == F.col("line_a")).join(two, F.col("b") == F.col("line_b"))
            .where(F.levenshtein("text_a", "text_b", MOST if edits is None else edits).between(0, limit))
            .select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct())


def repeated_lines(docs: DataFrame, edits: int | None = None, least: int = 30) -> DataFrame:
    """``doc`` (see ``document``) and ``places`` (sorted line numbers from 0) of all lines that an earlier line repeats.

    A line goes if any earlier one is like it. So each is first compared with
    only the earliest line of each of its keys: of a thousand near copies, that
    settles nearly all. Keys with more lines are joined in full only for pairs
    whose later line is still open, and whose letters are nearly the same.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # 96 bits and the length name a line without carrying its text.
    name = F.struct(F.length("line").alias("n"), F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
    # Short lines get no keys, so they only meet their equals.
    keys = (F.when(F.length("line") >= least, F.col(c)).alias(c) for c in ("segments", "probes"))
    seen = stored(with_keys(lines_of(docs, least), edits).select("doc", "place", name.alias("name"), *keys), "lines")
    distinct = stored(seen.groupBy("name").agg(F.min(F.struct("doc", "place")).alias("first"),
                                               *(F.first(c).alias(c) for c in ("segments", "probes")))
                      .withColumn("line", F.monotonically_increasing_id())
                      .withColumn("id", F.coalesce("first.doc.doc_id", F.lit(-1 << 63))), "distinct")

    index = distinct.select(F.explode("segments").alias("key"), F.col("line").alias("a"), "id")
    probe = distinct.select(F.explode("probes").alias("key"), F.col("line").alias("b"))
    earliest = index.groupBy("key").agg(F.min_by("a", "id").alias("a"), F.count("*").alias("n"))
    found = stored(earliest.join(probe, "key").where("a <> b or n > 1").select("a", "b", F.when(F.col("n") > 1, F.col("key")).alias("key")), "found")
    pairs = found.where("a <> b").select("a", "b").distinct()
    wanted = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), BROADCAST)
    texts = stored(texts_of(docs, distinct.select("line", "first").join(wanted, "line")).withColumn("letters", letter_counts(F.col("text"))), "texts")
    later = stored(later_lines(pairs, texts, edits), "later")

    shared = found.where("key is not null").select("key").distinct()
    known = texts.join(later.withColumn("gone", F.lit(True)), "line", "left").select("line", "first", "letters", "gone", "text")
    side = lambda rows, line, name: rows.join(shared, "key", "left_semi").select("key", F.col(line).alias("line")).join(known, "line").select(
        "key", F.struct("line", "first", "letters", "gone", "text").alias(name))
    one, two = F.col("one"), F.col("two")
    limit = allowed_edits(F.least(F.length(one["text"]), F.length(two["text"])), edits)
    undecided = F.when(one["first"] < two["first"], two["gone"].isNull()).otherwise(one["gone"].isNull())
    # Compared within the join, cheapest first, so that only lines that are alike become rows.
    alike = (counts_allow("one.letters", "two.letters", limit)
             & F.levenshtein(one["text"], two["text"], MOST if edits is None else edits).between(0, limit))
    rest = (side(index, "a", "one").join(side(probe, "b", "two"), "key").where((one["line"] != two["line"]) & undecided & alike)
            .select(F.when(one["first"] < two["first"], two["line"]).otherwise(one["line"]).alias("line")))
    gone = later.union(rest).distinct()
    first = distinct.select("line", "name", "first").join(gone.withColumn("later", F.lit(True)), "line", "left").drop("line")
    return (seen.select("doc", "place", "name").join(first, "name")
            .where(F.col("later") | (F.struct("doc", "place") != F.col("first")))
            .groupBy("doc").agg(F.array_sort(F.collect_set("place")).alias("places")))


def drop_repeated_lines(docs: DataFrame, edits: int | None = None, least: int = 30) -> DataFrame:
    """``docs`` with each line kept only where it first stands, and a column ``dropped_lines`` with their number.

    Lines count as repeats if they differ by at most ``edits`` letters after
    lower-casing and trimming; by default, by one for every 30 letters of the
    shorter line, up to three. Lines under ``least`` characters must be equal
    and have ``SHORT_WORDS`` words; shorter ones always stay.
    The first place is the smallest ``doc_id`` (nulls first), then the
    smallest line number; texts that share an id, or have none, are told apart
    by a hash. All columns and rows stay, with null texts as they are; rows
    that share both id and text lose the same lines. A text that only repeats
    others becomes empty.
    """
    path = f"{run_folder(docs.sparkSession, 'line_dedup')}/places"
    repeated_lines(docs, edits, least).write.parquet(path)
    places = docs.sparkSession.read.parquet(path).select(F.col("doc").alias("_repeated_in"), F.col("places").alias("_repeated_places"))
    joined = docs.withColumn("_repeated_in", document()).join(bounded_broadcast(places, BROADCAST), "_repeated_in", "left")
    lines = evaluate_once(joined, _split_lines=F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_split_lines") - 1), F.col("_repeated_places"))
    text = F.array_join(F.transform(kept, lambda n: F.get("_split_lines", n)), "\n")
    return (lines.withColumn("text", F.when(F.col("_repeated_places").isNull(), F.col("text")).otherwise(text))
            .withColumn("dropped_lines", F.coalesce(F.size("_repeated_places"), F.lit(0))).drop("_repeated_in", "_repeated_places", "_split_lines"))
