"""Chat conversations formatted into training windows with a loss mask.

Each turn is written as ``<|role|>text<|end|>``.  Inside roles and texts the
strings that could be read as marks are escaped, and reading back restores them.
Prefix sums of the turns' tokens cut a conversation into windows that begin and
end between turns and keep to a budget.  A window starts with the system turn and the last part of the
history before it, both left out of the loss, so that every assistant text is
learnt once.  Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1536
HISTORY_TOKENS = 384
SYSTEM, ASSISTANT = "system", "assistant"
OPEN, CLOSE, END = "<|", "|>", "<|end|>"
TOKEN = r"[\p{L}\p{N}]{1,5}|[^\s\p{L}\p{N}]"

TURN = "struct<place:bigint,repeated:boolean,role:string,text:string>"


def escape(text: Column) -> Column:
    """Text without any mark; a backslash is doubled, and one is put inside what looks like a mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit(OPEN), F.lit("<\\|")), F.lit(CLOSE), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    marks = F.replace(F.replace(text, F.lit("|\\>"), F.lit(CLOSE)), F.lit("<\\|"), F.lit(OPEN))
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns in order with the number of tokens before each and the conversation's first system turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    counted = plain.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + 3)
    return counted.select(
        "conv_id", "role", "text", F.row_number().over(order).cast("long").alias("place"),
        "tokens", (F.sum("tokens").over(so_far) - F.col("tokens")).alias("before"),
        F.first(F.when(F.col("role") == SYSTEM, F.struct("role", "text")), ignorenulls=True).over(so_far).alias("system"))


def _in_windows(placed: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """Each turn in its own window, and once more in each whose history it belongs to.

    A turn belongs to the stretch of ``window_tokens`` in which it ends.  One that
    begins in an earlier stretch stands alone if the others leave it no room.
    """
    end = F.floor((F.col("before") + F.col("tokens") - 1) / window_tokens)
    together = F.sum("tokens").over(Window.partitionBy("conv_id", "stretch"))
    alone = (F.floor(F.col("before") / window_tokens) < F.col("stretch")) & (F.col("together") > window_tokens)
    dealt = placed.withColumn("stretch", end).withColumn("together", together).withColumn(
        "own", F.col("stretch") * 2 + F.when(alone, 0).otherwise(1))
    order = Window.partitionBy("conv_id").orderBy("before")
    opened = dealt.withColumn("opens", F.when(F.col("own") != F.lag("own").over(order), F.col("own")))
    later = F.collect_list("opens").over(order.rangeBetween(1, history_tokens))
    windows = F.concat(F.array(F.struct(F.col("own").alias("window"), F.lit(False).alias("repeated"))),
                       F.transform("later", lambda window: F.struct(window.alias("window"), F.lit(True).alias("repeated"))))
    return opened.withColumn("later", later).select(*placed.columns, F.inline(windows))


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of all conversations: conv_id, window, formatted, loss_spans, repeated_turns.

    The turns of a window have ``window_tokens`` at most, unless it is a single
    longer turn.  Before them come the system turn and those turns that begin within
    the last ``history_tokens``.  Windows ascend in the order of the conversation;
    some numbers are left out.  ``loss_spans`` has the start and length, in code
    points, of each assistant text that the window is the first to hold.  The first
    ``repeated_turns`` turns are the system turn and history.  Turns are ordered by
    turn (null first), role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty, and rows without conv_id form one conversation.
    """
    dealt = _in_windows(_placed(turns), window_tokens, history_tokens)
    grouped = dealt.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "repeated", "role", "text"))).alias("turns"),
        F.min_by("system", "place").alias("system"))
    # The system turn leads where the window's own turns begin after it.
    led = F.when(F.col("system").isNotNull() & ~F.exists("turns", lambda turn: turn["role"] == SYSTEM),
                 F.array(F.struct(F.lit(0).cast("long").alias("place"), F.lit(True).alias("repeated"),
                                  F.col("system.role").alias("role"), F.col("system.text").alias("text")))
                 ).otherwise(F.array().cast(f"array<{TURN}>"))
    written = grouped.select("conv_id", "window", F.explode(F.array(F.transform(
        F.concat(led, "turns"), lambda turn: F.struct(
            turn["repeated"].alias("repeated"), turn["role"].alias("role"),
            F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(CLOSE)).alias("head"),
            escape(turn["text"]).alias("body"))))).alias("turns"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        body_at = done["at"] + F.length(turn["head"])
        learnt = (turn["role"] == ASSISTANT) & ~turn["repeated"]
        span = F.array(F.struct(body_at.alias("start"), F.length(turn["body"]).alias("length")))
        return F.struct((body_at + F.length(turn["body"]) + len(END)).alias("at"),
                        F.when(learnt, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return written.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, step)["spans"].alias("loss_spans"),
        F.size(F.filter("turns", lambda turn: turn["repeated"])).alias("repeated_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted window holds."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(OPEN) + 1, 2**31 - 1), CLOSE, 1)).alias("role"),
        unescape(F.substring(piece, F.locate(CLOSE, piece) + len(CLOSE), F.lit(2**31 - 1))).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Each conversation as read back from its windows: turns, text under the loss mask, and digests."""
    own = F.filter(read_turns(F.col("formatted")), lambda _, place: place >= F.col("repeated_turns"))
    learnt = F.transform("loss_spans", lambda span: unescape(F.substring("formatted", span["start"], span["length"])))
    read = windows.select(
        "conv_id", "window", F.length("formatted").cast("long").alias("chars"), F.explode(F.array(F.struct(
            own.alias("turns"), F.array_join(learnt, "").alias("loss")))).alias("r"))
    lines = F.array_join(F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", F.size("r.turns").alias("n"), lines.alias("lines"),
                                             F.col("r.loss").alias("loss")))).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return parts.select(
        "conv_id", F.aggregate("parts.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_turns"),
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
