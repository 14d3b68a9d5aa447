"""Chat logs to training text: replay events into final messages, then render them.

A chat service logs what happens, not what remains: replies arrive in deltas,
users edit messages, replies are generated anew. Replaying a conversation's
events in order gives its final messages. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Put a backslash after every ``<``, ``[`` and backslash.

    No control string that starts with ``<`` or ``[`` is left in the text,
    neither this template's nor another's, such as ``</s>`` or ``[INST]``.
    """
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def replay(events: DataFrame) -> DataFrame:
    """Fold events into final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    An event has ``conv_id``, ``seq`` (its place in the log), ``turn``, ``kind``,
    ``role`` and ``text``; other columns are ignored. ``message`` and ``edit``
    set a turn's text, ``regenerate`` discards it and ``delta`` adds to it;
    other kinds count as ``delta``. A null text is empty, and the last role
    that isn't null holds. An event delivered twice counts once.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("message", "edit", "regenerate"), i).otherwise(0))
    said = F.slice("log", F.array_max(resets) + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    parts = F.transform(said, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    return log.select("conv_id", "turn", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                      F.array_join(parts, "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss``.

    Turns stand in order as ``<|turn|>role<|text|>text<|end|>``, escaped.
    ``loss`` lists the character ranges (``start``, ``end`` exclusive) of the
    texts that the model learns to write, those of ``learned_role``.
    """
    opening = F.concat(F.lit(TURN), escape("role"), F.lit(TEXT))
    whole = messages.select("conv_id", "turn", "role", opening.alias("opening"), escape("text").alias("body"))
    size = F.length("opening") + F.length("body") + len(END)
    until = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(size).over(until) - len(END)
    placed = whole.select("conv_id", "turn", F.concat("opening", "body", F.lit(END)).alias("piece"),
                          F.when(F.col("role") == learned_role,
                                 F.struct((end - F.length("body")).alias("start"), end.alias("end"))).alias("loss"))
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "piece", "loss"))).alias("turns"))
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                        F.filter(F.transform("turns", lambda t: t["loss"]), lambda s: s.isNotNull()).alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """What ``render`` wrote.

    ``conv_id``, ``turns`` (structs of ``role`` and ``text``), ``learned`` (all
    text under the loss) and ``formatted_chars``.
    """
    pieces = F.split("formatted", r"<\|turn\|>")
    turns = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(
        F.col("formatted").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return rendered.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
                           F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digest(events: DataFrame) -> DataFrame:
    """Replay and render ``events`` and return checksums of what the output reads back as.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line
    break for each turn), ``loss_chars`` and ``loss_sha256`` (of all text under
    the loss) and ``formatted_chars``.
    """
    read = read_back(render(replay(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
