"""Formats conversations into training windows that fit a token budget.

Running sums of turn tokens place every turn in a window of whole turns. Each window starts with the
conversation's system turn and repeats a limited stretch of the turns before it as context; only new
assistant texts count for the loss. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
TURN_BLOCK = 64
OPEN, CLOSE = "<|turn|>", "<|end|>\n"
SPANS = "array<struct<start:int,length:int>>"
#: A bracket that would start a control string, ours or another template's, after any backslashes.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """The text with one backslash more inside every control string, so none is left whole."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def token_estimate(text: Column) -> Column:
    """Words and punctuation marks, a close and cheap stand-in for tokens."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_chats(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows.

    One row per window: conv_id, window, text, context (number of repeated turns at its start), loss
    (start and length, in characters, of each text to learn) and tokens. Turns are ordered by turn,
    then role and text; repeated rows are turns of their own. Null text and role count as empty. Role
    names are percent-encoded in the header.

    A window's new turns fit the budget less system turn and history, unless a single turn is longer:
    turns are never cut. Running sums are taken inside blocks of turns, after the sums of the blocks
    before, so a very long conversation is not summed by one task.
    """
    order = ["turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumns({"tokens": (token_estimate(F.col("text")) + 4).cast("long"),
                               "block": F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 40)))})
    # Null ids are a conversation too, so joins on the id treat null as a value.
    turns = turns.withColumn("key", F.struct(F.coalesce("conv_id", F.lit(0)).alias("id"), F.col("conv_id").isNull().alias("none")))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("key", "block").agg(F.sum("tokens").alias("sum"))
              .select("key", "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("key", "block").orderBy(*order)
    turns = turns.withColumns({"start": F.sum("tokens").over(inside) - F.col("tokens"), "nth": F.row_number().over(inside)})
    turns = turns.join(blocks, ["key", "block"]).withColumn("start", F.col("start") + F.col("base"))

    system = (turns.where("start = 0 and role = 'system'")
              .select("key", F.struct("role", "text").alias("system"), F.col("tokens").alias("system_tokens")))
    turns = turns.join(system, "key", "left").withColumn(
        "room", F.greatest(F.lit(budget // 4), budget - history - F.coalesce("system_tokens", F.lit(0))))
    # A turn belongs where it starts. It may run over by a quarter of the room; a longer one stands alone.
    stride, slack = F.floor(F.col("room") * 0.75), F.floor(F.col("room") * 0.25)
    nth = F.floor(F.col("start") / stride)
    alone = (F.floor((F.col("start") + F.col("tokens") - 1) / stride) > nth) & (F.col("tokens") > slack)
    turns = turns.withColumn("window", nth * 2 + alone.cast("int"))

    following = Window.partitionBy("key").orderBy("window")
    windows = (turns.groupBy("key", "window").agg(F.min("start").alias("opens"))
               .select("key", "window", F.lead("window").over(following).alias("next"),
                       F.lead("opens").over(following).alias("next_opens")))
    repeats = (F.col("next_opens") - F.col("start") <= history) & ~((F.col("start") == 0) & F.col("system").isNotNull())
    places = F.filter(F.array(F.struct(F.col("window"), F.lit(1).alias("new")),
                              F.struct(F.when(repeats, F.col("next")).alias("window"), F.lit(0).alias("new"))),
                      lambda p: p["window"].isNotNull())
    placed = turns.join(windows, ["key", "window"]).withColumn("place", F.explode(places))
    first = (F.col("start") == 0) & F.col("system").isNotNull()
    turn = F.struct(F.col("place.new").alias("new"), "start", "block", "nth", "role", "text", "tokens")
    grouped = placed.groupBy("key", F.col("place.window").alias("window")).agg(
        F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(turn)).alias("turns"),
        F.max(first).alias("has_system"), F.first("system").alias("system"), F.first("system_tokens").alias("system_tokens"))

    def head(role: Column) -> Column:
        return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t["role"]).alias("head"), escape(t["text"]).alias("body"),
        ((t["new"] == 1) & (t["role"] == "assistant")).alias("learn")))
    lead_in = F.when(F.col("system").isNotNull() & ~F.col("has_system"),
                     F.concat(head(F.col("system.role")), escape(F.col("system.text")), F.lit(CLOSE))).otherwise("")
    begin = F.struct(F.length("lead").alias("at"), F.from_json(F.lit("[]"), SPANS).alias("loss"))
    spans = F.aggregate("pieces", begin, lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSE)).alias("at"),
        F.when(p["learn"], F.concat(done["loss"], F.array(F.struct(
            (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
        .otherwise(done["loss"]).alias("loss")), lambda done: done["loss"])
    text = F.concat("lead", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), ""))
    context = F.size(F.filter("turns", lambda t: t["new"] == 0)) + (F.col("lead") != "").cast("int")
    tokens = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]) + F.when(
        F.col("lead") != "", F.col("system_tokens")).otherwise(0)
    return (grouped.withColumns({"pieces": pieces, "lead": lead_in})
            .select("conv_id", "window", text.alias("text"), context.alias("context"), spans.alias("loss"), tokens.alias("tokens")))


def read_back(windows: DataFrame) -> DataFrame:
    """Recover the conversations from formatted windows and fingerprint them, one row per conversation.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (all text to learn, unescaped and joined), formatted_chars. Comparing these with the
    source proves that nothing was lost, repeated or learned twice.
    """
    parts = F.split("text", r"<\|end\|>\n")
    new = F.expr("slice(parts, context + 1, size(parts) - 1 - context)")
    plain = F.transform(new, lambda part: F.concat(
        F.url_decode(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), "\n", 1)), F.lit("\n"),
        unescape(F.regexp_replace(part, r"^[^\n]*\n", "")), F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"]))), "")
    read = windows.withColumn("parts", parts).select(
        "conv_id", F.struct("window", F.array_join(plain, "").alias("turns"), learned.alias("learned")).alias("part"),
        F.size(new).alias("n"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"),
                                        F.sum("chars").alias("formatted_chars"))
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
