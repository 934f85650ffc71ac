"""Chat conversations as training windows of a bounded token count.

A conversation longer than the budget becomes several windows. Each window
repeats the system turn and a limited stretch of history before its own turns,
and the loss covers only the assistant texts that no earlier window covered.
Turns are never cut.

One turn is written as ``<|start|>role<|message|>text<|end|>``. Inside roles and
texts every ``<|`` gets a backslash between its characters (and ``<\\|`` one
more), so control strings in a text stay text and ``unescape`` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.relational import running_sum

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Words in pieces of up to four letters, digits in threes and single signs: close to subword counts.
TOKEN_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
#: Control strings around each turn.
TURN_TOKENS = 3
#: Tokens of a conversation whose turns are placed together.
BLOCK = 1 << 16


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; undone by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def _openings(turns: DataFrame, system: DataFrame, budget: int, history: int) -> DataFrame:
    """(conv_id, window, opening, next): where each window's own turns begin and end, in tokens of the conversation.

    ``turns`` has where each turn begins and ends (at, until), without the ``system`` turns. A window opens at the first
    turn and at each that no longer fits the room since the last opening. So the openings in one stretch of a long
    conversation depend on the stretch before. For each turn at which the first of them may be, the last one
    is found, all stretches at once; then one pass over the stretches picks the right ones.
    """
    led = system.select(F.col("conv_id").alias("of"), F.col("until").alias("led"))
    parts = (turns.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
             .agg(F.array_sort(F.collect_list(F.struct("at", "until"))).alias("t")))
    parts = (parts.join(led, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
             .withColumn("led", F.coalesce("led", F.lit(0).cast("long")))
             .withColumn("room", F.greatest(F.lit(1).cast("long"), budget - history - F.col("led"))).checkpoint())

    def opens(last, t):
        return (t["at"] > last) & (t["until"] - last > F.col("room"))

    first = F.get("t", F.lit(0))["at"]
    reach = F.when(first == F.col("led"), first).otherwise(first + F.col("room"))
    ways = F.transform(F.filter("t", lambda t: t["at"] <= reach), lambda t: F.struct(t["at"].alias("at"), F.aggregate(
        "t", t["at"], lambda last, u: F.when(opens(last, u), u["at"]).otherwise(last)).alias("last")))
    talks = parts.select("conv_id", "room", F.struct(
        "block", first.alias("first"), F.element_at("t", -1)["until"].alias("until"), ways.alias("ways")).alias("part"))
    talks = talks.groupBy("conv_id", "room").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    none = F.struct((-F.col("room") - 1).alias("last"),
                    F.array().cast("array<struct<block:bigint,entry:bigint>>").alias("entries"))

    def enter(state, part):
        limit = state["last"] + F.col("room")
        way = F.element_at(F.filter(part["ways"], lambda w: w["at"] <= F.greatest(limit, part["first"])), -1)
        entry = F.struct(part["block"].alias("block"), way["at"].alias("entry"))
        return F.when(part["until"] <= limit, state).otherwise(
            F.struct(way["last"].alias("last"), F.concat(state["entries"], F.array(entry)).alias("entries")))

    entries = talks.select(F.col("conv_id").alias("of"), F.element_at("parts", -1)["until"].alias("end"),
                           F.explode(F.aggregate("parts", none, enter)["entries"]).alias("e")).select("of", "end", "e.*")
    found = F.aggregate("t", F.array("entry"), lambda o, t: F.when(
        opens(F.element_at(o, -1), t), F.concat(o, F.array(t["at"]))).otherwise(o))
    windows = (parts.join(entries.withColumnRenamed("block", "in"),
                          F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
               .select("conv_id", "end", F.explode(found).alias("opening")))
    order = Window.partitionBy("conv_id").orderBy("opening")
    return windows.select("conv_id", (F.row_number().over(order) - 1).alias("window"), "opening",
                          F.coalesce(F.lead("opening").over(order), "end").alias("next"))


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens=estimated_tokens) -> DataFrame:
    """Format conversations given as rows of (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    ``tokens`` maps a text column to its token count; prefix sums of the counts
    place the windows. Up to ``history`` tokens of whole earlier turns are
    repeated. A window exceeds the budget only where a single turn, with the
    system turn and history, does. Texts are brought together by window, never
    by conversation, so a conversation may be of any length.

    Returns conv_id, window (from 0), repeated (turns at the start that an
    earlier window holds), turns (of this window), tokens, text, and loss:
    (start, length) in characters of ``text``, one per assistant turn not yet
    learned. Turns go in the order of turn, role and text, null turns first;
    null roles and texts count as empty; repeated rows are repeated turns; rows
    without a conv_id form one conversation; other columns are ignored.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")).cast("long") + TURN_TOKENS)
    # Each turn has a token at least, so where it begins also tells it from the others of its conversation.
    rows = (running_sum(rows, ["conv_id"], ["turn", "role", "text"], "tokens", "until")
            .withColumn("at", F.col("until") - F.col("tokens")).drop("turn"))
    leads = (F.col("at") == 0) & (F.col("role") == "system")
    system, own = rows.where(leads), rows.where(~leads)
    windows = _openings(own.select("conv_id", "at", "until"), system, budget, history).withColumnRenamed("conv_id", "of")
    # Turns meet the windows that hold them by stretches of the conversation.
    since = F.col("opening") - history
    spans = windows.withColumn("near", F.explode(F.sequence(
        F.floor(F.greatest(since, F.lit(0)) / budget), F.floor((F.col("next") - 1) / budget))))
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    held = own.join(spans, same & (F.floor(F.col("at") / budget) == F.col("near"))
                    & (F.col("at") >= since) & (F.col("at") < F.col("next")))
    fields = ["conv_id", "at", "role", "text", "tokens"]
    # The first window has the system turn as its own; a system turn alone is a window too.
    every = held.select(*fields, "window", (F.col("at") < F.col("opening")).alias("again")).unionByName(
        system.join(windows, same, "left").select(*fields, F.coalesce("window", F.lit(0)).alias("window"),
                                                  F.coalesce(F.col("window") > 0, F.lit(False)).alias("again")))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    upto = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = (every.withColumn("head", F.char_length(head).cast("long"))
             .withColumn("piece", F.concat(head, escape(F.col("text")), F.lit(END)))
             .withColumn("chars", F.char_length("piece").cast("long"))
             .withColumn("begin", F.sum("chars").over(upto) - F.col("chars")))
    learned = F.when(~F.col("again") & (F.col("role") == "assistant"), F.struct(
        (F.col("begin") + F.col("head")).alias("start"), (F.col("chars") - F.col("head") - len(END)).alias("length")))
    cut = every.groupBy("conv_id", "window").agg(
        F.count_if("again").cast("int").alias("repeated"), F.count(F.lit(1)).cast("int").alias("turns"),
        F.sum("tokens").alias("tokens"), F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("t"),
        F.array_sort(F.collect_list(learned)).alias("loss"))
    return cut.select("conv_id", "window", "repeated", "turns", "tokens",
                      F.array_join("t.piece", "").alias("text"), "loss")


def read_turns(windows: DataFrame) -> DataFrame:
    """Windows with ``own``: (role, text) of the turns that no earlier window holds, parsed from the text,
    and ``learned``: the texts under the loss mask."""
    pieces = F.slice(F.split("text", r"<\|end\|>"), F.col("repeated") + 1, F.col("turns") - F.col("repeated"))
    own = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring_index(p, MESSAGE, 1), START, -1)).alias("role"),
        unescape(F.substring_index(p, MESSAGE, -1)).alias("text")))
    learned = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), (x["start"] + 1).cast("int"),
                                                                 x["length"].cast("int"))))
    return windows.withColumn("own", own).withColumn("learned", learned)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: the number of turns, a digest of all
    roles and texts, the characters and digest of everything the loss covers, and the formatted size."""
    one = read_turns(windows).select(
        "conv_id", "window", F.size("own").alias("n"), F.char_length("text").alias("chars"),
        F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                     "").alias("said"), F.array_join("learned", "").alias("learned"))
    all_of = one.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("w"))
    said, learned = F.array_join("w.said", ""), F.array_join("w.learned", "")
    return all_of.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                         F.char_length(learned).cast("long").alias("loss_chars"),
                         F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
