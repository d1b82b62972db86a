"""Chat formatting in budgeted windows.

Long conversations do not fit a training window. Prefix sums of the turns' token
counts cut each conversation into *spans* of whole turns within the budget; a turn that
crosses a multiple of the budget is a span of its own, so a span exceeds the budget only if
its single turn does. A window is one span, preceded by the conversation's system
turn and, as repeated history, the last turns of the span before. Each turn is new in
exactly one window. Assistant turns are trained on where they are new; repeated ones are
masked.

A turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a
line feed. Control strings inside texts are escaped: a backslash goes between ``<`` and
``|``, and one more where backslashes already stand there, so unescaping gives the text back.
Roles are URL-encoded, which leaves ordinary names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from timeledger.llm.expressions import let
from timeledger.llm.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
BUDGET, HISTORY = 1024, 256  # tokens of a span, and of the turns repeated before it
TURNS_AT_ONCE = 512  # turn numbers summed in one task; a longer conversation is spread over several


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """About four bytes to a token, and four tokens for the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def join_in_conversation(turns: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Join on conv_id, null included, and ``key``."""
    other = other.withColumnsRenamed({"conv_id": "other_conv_id", key: "other_key"})
    same = F.col("conv_id").eqNullSafe(F.col("other_conv_id")) & (F.col(key) == F.col("other_key"))
    return turns.join(other, same).drop("other_conv_id", "other_key")


def prefix_sums(turns: DataFrame) -> DataFrame:
    """Add ``place`` (from 1) and ``before`` (tokens of earlier turns) of each turn in its conversation.

    Turns are summed in parts of TURNS_AT_ONCE turn numbers, then the parts' totals, so a very
    long conversation does not meet in one task.
    """
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_AT_ONCE))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"place": F.count("*").over(inside), "before": F.sum("tokens").over(inside) - F.col("tokens")})
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("part_turns"), F.sum("tokens").alias("part_tokens"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("part_turns", "part_tokens")])
    return (join_in_conversation(turns, parts, "part")
            .withColumns({"place": F.col("place") + F.col("part_turns"), "before": F.col("before") + F.col("part_tokens")})
            .drop("part", "part_turns", "part_tokens"))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, n_repeated, loss.

    ``conversations`` has conv_id, turn, role and text; other columns are not read. Turns are
    ordered by turn, role and text, nulls first; null roles and texts count as empty, turns with a
    null conv_id as one conversation. ``n_repeated`` turns at the start of the text were new in an
    earlier window. ``loss`` lists (start, length) in code points of what is trained on: the texts
    of new assistant turns. ``history`` is at most ``budget``.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = prefix_sums(turns.withColumn("tokens", estimated_tokens(F.col("text"))))
    crossing = F.floor(F.col("before") / budget) != F.floor((F.col("before") + F.col("tokens") - 1) / budget)
    turns = turns.withColumn("span", 2 * F.floor(F.col("before") / budget) + crossing.cast("int"))
    of_conversation = Window.partitionBy("conv_id")
    spans = turns.groupBy("conv_id", "span").agg(F.max(F.col("before") + F.col("tokens")).alias("end"))
    spans = spans.withColumns({"window": F.row_number().over(of_conversation.orderBy("span")) - 1, "windows": F.count("*").over(of_conversation)})
    turns = join_in_conversation(turns, spans, "span")

    last = F.col("windows") - 1
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    to_next = (F.col("end") - F.col("before") <= history) & (F.col("window") < last)
    shown_until = F.when(is_system, last).otherwise(F.col("window") + to_next.cast("int"))
    shown = turns.select("conv_id", "window", "place", "role", "text", F.explode(F.sequence("window", shown_until)).alias("in_window"))
    turn = F.struct("place", (F.col("window") != F.col("in_window")).alias("repeated"),
                    F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")).alias("head"),
                    escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("target"))
    windows = shown.groupBy("conv_id", F.col("in_window").alias("window")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def spans_of_loss(turns: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def add(state: Column, turn: Column) -> Column:
            begins, length = state["at"] + F.length(turn["head"]), F.length(turn["body"])
            own = F.array(F.struct(begins.alias("start"), length.alias("length")))
            spans = F.when(turn["target"] & ~turn["repeated"], F.concat(state["spans"], own)).otherwise(state["spans"])
            return F.struct((begins + length + len(TURN_END)).alias("at"), spans.alias("spans"))

        return F.aggregate(turns, start, add, lambda state: state["spans"])

    written = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END)))
    return windows.select("conv_id", "window", F.array_join(written, "").alias("text"),
                          F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
                          spans_of_loss(F.col("turns")).alias("loss"))


def new_turns(windows: DataFrame) -> Column:
    """The turns that are new in a window, read back from its text: an array of (role, text)."""
    def read(written: Column) -> Column:
        rest = F.substr(written, F.lit(len(TURN_START) + 1))
        role_length = F.instr(rest, "\n")
        return F.struct(F.url_decode(F.substr(rest, F.lit(1), role_length - 1)).alias("role"),
                        unescape(F.substr(rest, role_length + 1)).alias("text"))

    # The text ends with the mark of a turn's end, so the last piece of the split is empty.
    pieces = F.split(windows["text"], r"<\|im_end\|>\n")
    return let(pieces, lambda p: F.transform(F.slice(p, windows["n_repeated"] + 1, F.size(p) - 1 - windows["n_repeated"]), read))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold per conversation, read back from them: new turns, trained text, and characters written."""
    trained = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", F.length("text").alias("chars"), new_turns(windows).alias("turns"),
                          F.array_join(trained, "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.select("conv_id", "chars", F.size("turns").alias("n_turns"),
                       F.struct("window", F.array_join(lines, "").alias("lines"), "trained").alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list("part")).alias("parts"))
    joined = lambda field: F.array_join(F.col("parts")[field], "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("lines"), 256).alias("turns_sha256"),
                        F.length(joined("trained")).cast("long").alias("loss_chars"),
                        F.sha2(joined("trained"), 256).alias("loss_sha256"), "formatted_chars")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text")
