"""Format conversations as training text in windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.  Each span is
one window; it repeats the opening system turn and a limited stretch of the turns before it,
for context.  The loss mask covers assistant texts, each only in the window that adds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Marks around a turn: START role line-break text END line-break.
START, END = "<|im_start|>", "<|im_end|>"
# A line break inside a role.
BREAK = "<|br|>"
BUDGET = 4096
HISTORY = 512
# Turns that are cut into windows together; it bounds what one task holds of a conversation.
BLOCK_TURNS = 1000
_TURN = "role string, text string"


def escape(text: Column) -> Column:
    """The text without ``<|``: a backslash is added wherever only backslashes stand between
    the two characters, so that ``unescape`` gives back the exact text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token."""
    return F.ceil(F.octet_length(text) / 4)


def _render(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END + "\n"))


def _loss(turns: Column, repeated: Column) -> Column:
    """Start and end, in characters of the window's text, of the assistant texts after the
    ``repeated`` turns."""
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"])
        counts = (state["turn"] >= repeated) & (turn["role"] == "assistant")
        return F.struct((end + len(END) + 1).alias("at"), (state["turn"] + 1).alias("turn"), F.when(
            counts, F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(
            state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("turn"), spans.alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def _opening_copies(rows: DataFrame) -> DataFrame:
    """A copy of the opening system turn for every later block of its conversation."""
    blocks = rows.groupBy("conv", "block").agg(F.min("at").alias("least"))
    long = blocks.groupBy("conv").agg(F.min("least").alias("opening"), F.count("*").alias("n")).where("n > 1")
    later = blocks.join(long.select(F.col("conv").alias("of"), "opening"), F.col("conv").eqNullSafe(F.col("of"))).where(
        "least > opening").select("of", "opening", F.col("block").alias("into"))
    copies = rows.where("role = 'system'").join(later, F.col("conv").eqNullSafe(F.col("of")) & (F.col("at") == F.col("opening")))
    return copies.withColumns({"block": F.col("into"), "copy": F.lit(True)}).select(*rows.columns)


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text", tokens: Column | None = None,
                         block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Windows of all conversations: conv_id, window (rises through the conversation), text,
    loss (start and end of each learned text in it), repeated (turns at the start that another
    window adds) and tokens.

    ``tokens`` counts the tokens of a turn's text; four are added for its marks.  A window
    exceeds ``budget`` only if one turn, or the system turn, leaves no room.  Rows are ordered by
    turn number (NULL counts as -1), role and text, and repeated rows are turns of their own.
    NULL roles and texts are empty.  History reaches back to the start of a block of
    ``block_turns`` turn numbers, and the system turn to that of the conversation.
    """
    at = F.coalesce(F.col(turn).cast("long"), F.lit(-1))
    said = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(
        F.col(conv_id).alias("conv"), F.floor(at / block_turns).alias("block"), at.alias("at"),
        F.regexp_replace(escape(F.coalesce(F.col(role), F.lit(""))), "\n", BREAK).alias("role"), escape(said).alias("text"),
        ((estimated_tokens(said) if tokens is None else tokens) + 4).cast("long").alias("tokens"), F.lit(False).alias("copy"))
    rows = rows.unionByName(_opening_copies(rows))
    before = Window.partitionBy("conv", "block").orderBy(F.desc("copy"), "at", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # The prefix sum comes first and differs for all turns, so it gives their order.
    grouped = rows.groupBy("conv", "block").agg(F.array_sort(F.collect_list(
        F.struct("before", "tokens", "role", "text", "copy"))).alias("turns"))
    first = F.get("turns", F.lit(0))
    system = F.when(first["role"] == "system", first["tokens"]).otherwise(0)
    grouped = grouped.withColumns({
        "opening": F.when(first["role"] == "system", F.array(first)).otherwise(F.slice("turns", 1, 0)),
        "room": F.greatest(budget - system - history, F.lit(budget // 4))})

    def cut(starts: Column, i: Column) -> Column:
        here, since = F.get("turns", i), F.get("turns", F.element_at(starts, -1))
        used = here["before"] + here["tokens"] - since["before"]
        room = F.when((F.size(starts) == 1) & ~first["copy"], budget).otherwise(F.col("room"))
        return F.when(used > room, F.array_append(starts, i)).otherwise(starts)

    # A copied system turn belongs to no span.
    own = F.when(first["copy"], 1).otherwise(0)
    starts = F.when(F.size("turns") > own + 1, F.aggregate(
        F.sequence(own + 1, F.greatest(F.size("turns") - 1, own + 1)), F.array(own), cut)).otherwise(F.array(own))
    grouped = grouped.withColumn("starts", starts)

    def window(start: Column, i: Column) -> Column:
        until = F.coalesce(F.get("starts", i + 1), F.size("turns"))
        since = F.get("turns", start)["before"] - history
        past = F.filter(F.slice("turns", 2, F.greatest(start - 1, F.lit(0))), lambda t: t["before"] >= since)
        # Without a system turn the first turn is history like the others.
        lead = F.when(start == 0, F.slice("turns", 1, 0)).when(F.size("opening") > 0, F.col("opening")).otherwise(
            F.filter(F.slice("turns", 1, 1), lambda t: t["before"] >= since))
        repeated = F.concat(lead, past)
        return F.struct(F.size(repeated).alias("repeated"),
                        F.concat(repeated, F.slice("turns", start + 1, until - start)).alias("turns"))

    windows = grouped.select("conv", "block", F.posexplode(F.transform("starts", window)).alias("number", "w"))
    return windows.select(
        F.col("conv").alias(conv_id), (F.shiftleft("block", 32) + F.col("number")).alias("window"),
        F.array_join(F.transform("w.turns", _render), "").alias("text"),
        _loss(F.col("w.turns"), F.col("w.repeated")).alias("loss"), F.col("w.repeated").alias("repeated"),
        F.aggregate("w.turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"))


def added_turns(text: Column, repeated: Column) -> Column:
    """Role and text of the turns that a window adds, read back from its text."""
    parts = F.split(text, r"<\|im_start\|>")

    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    return F.transform(F.slice(parts, repeated + 2, F.size(parts)), read)


def learned_text(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, without escapes and with nothing between them."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")


def read_conversations(windows: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Every conversation put together again from its windows: conv_id, turns (role and text),
    learned (the text under the loss mask) and formatted_chars."""
    parts = windows.groupBy(conv_id).agg(F.array_sort(F.collect_list(F.struct(
        "window", added_turns(F.col("text"), F.col("repeated")).alias("turns"),
        learned_text(F.col("text"), F.col("loss")).alias("learned")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"))
    return parts.select(conv_id, F.flatten("parts.turns").alias("turns"),
                        F.array_join("parts.learned", "").alias("learned"), "formatted_chars")
