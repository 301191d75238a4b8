"""Chat formatting: conversations cut into budgeted windows with a loss mask.

A turn is written as ``<role>text</turn>`` and a line feed.  Inside roles and
texts the characters ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and
``\\g``, so no text can forge a marker and every text can be read back.

A window ends at the last turn that still fits the budget, so a conversation is
cut only where it must be, and between whole turns.  Every later window repeats
the conversation's system turn and the last few turns before it as context.  The
loss mask covers assistant texts where they first appear, never where they are
repeated.

Very long conversations are also cut after every ``BLOCK_TURNS`` turns.  The ends
of windows are thus chosen from a bounded list of turns, and the work grows in
proportion to a conversation's length.

Defined results: a null text or role is empty; rows with the same turn number
are ordered by role and text; a turn longer than the budget gets a window of
its own, uncut; an empty table gives no windows.  Only the four named columns
are read, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
MARKER_TOKENS = 4  # what a turn costs besides its text
BLOCK_TURNS = 512


def escape(text: Column) -> Column:
    for raw, written in _ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for raw, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(raw))
    return text


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks, a stand-in for a tokenizer's count."""
    return F.regexp_count(text, F.lit("\\w+|[^\\w\\s]")).cast("bigint")


def _turn(t: Column) -> Column:
    return F.concat(F.lit("<"), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(END))


def _mask(turns: Column) -> Column:
    """Start and length, in code points, of the assistant texts that are not context."""

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(escape(t["role"])) + 2
        own = ~t["context"] & (t["role"] == "assistant")
        span = F.struct(start.cast("bigint").alias("start"), F.length(escape(t["text"])).cast("bigint").alias("length"))
        return F.struct(
            (state["at"] + F.length(_turn(t))).cast("bigint").alias("at"),
            F.when(own, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return F.aggregate(turns, empty, add, lambda s: s["spans"])


def _opens_block(position: Column) -> Column:
    return (position - 1) % BLOCK_TURNS == 0


def _window_starts(costs: Column, system_tokens: Column, first_new: Column, budget: int) -> Column:
    """Positions of a block's turns that start a window, except for the conversation's first one."""

    def add(state: Column, t: Column) -> Column:
        total = state["total"] + t["tokens"]
        cut = ((total > budget) & (t["position"] > first_new)) | ((t["position"] > 1) & _opens_block(t["position"]))
        return F.struct(
            F.when(cut, system_tokens + t["context_tokens"] + t["tokens"]).otherwise(total).alias("total"),
            F.when(cut, F.concat(state["starts"], F.array(t["position"]))).otherwise(state["starts"]).alias("starts"),
        )

    empty = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(costs, empty, add, lambda s: s["starts"])


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
) -> DataFrame:
    """One row per window: conv_id, window, text, loss (spans), n_context (leading turns shown before) and n_tokens.

    A window that does not start the conversation shows its system turn and up
    to ``history_turns`` turns of context: the turn just before whenever both fit
    ``budget``, so a reply keeps its prompt, and more while the context has at
    most ``history_tokens``.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("tokens", count_tokens(F.col("text")) + MARKER_TOKENS)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("position", F.row_number().over(order))
    rows = rows.withColumn("is_system", (F.col("position") == 1) & (F.col("role") == "system"))
    system_tokens = F.first(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(so_far)
    rows = rows.withColumn("system_tokens", system_tokens).withColumn("first_new", F.when(F.col("system_tokens") > 0, 2).otherwise(1))
    # The context that each turn would get if a window started with it.
    before, n_context, context_tokens = F.lit(0), F.lit(0), F.lit(0).cast("bigint")
    for k in range(1, history_turns + 1):
        before = before + F.lag("tokens", k).over(order)
        fits = (F.col("position") - k >= F.col("first_new")) & (F.col("system_tokens") + before + F.col("tokens") <= budget)
        if k > 1:
            fits = fits & (before <= history_tokens)
        n_context, context_tokens = F.when(fits, k).otherwise(n_context), F.when(fits, before).otherwise(context_tokens)
    rows = rows.withColumn("n_context", n_context).withColumn("context_tokens", context_tokens)
    rows = rows.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_TURNS))
    block = Window.partitionBy("conv_id", "block").orderBy("position")
    costs = F.collect_list(F.struct("position", "tokens", "context_tokens")).over(
        block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # The fold runs once per block, on its first turn.
    cuts = F.when(_opens_block(F.col("position")), _window_starts(costs, F.col("system_tokens"), F.col("first_new"), budget))
    rows = rows.withColumn("cuts", cuts)
    rows = rows.withColumn("cuts", F.first("cuts").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.withColumn("cut", F.array_contains("cuts", F.col("position"))).drop("cuts", "block")
    rows = rows.withColumn("window", F.count_if("cut").over(so_far).cast("int"))
    rows = rows.withColumn("starts", F.col("cut") | (F.col("position") == 1)).drop("cut")
    # The windows that show a turn: its own, and those that start within the next few turns.
    shown = [F.struct(F.col("window").alias("window"), F.lit(False).alias("context"))]
    for k in range(1, history_turns + 1):
        near = F.lead("starts", k).over(order) & (F.lead("n_context", k).over(order) >= k)
        shown.append(F.when(near, F.struct(F.lead("window", k).over(order).alias("window"), F.lit(True).alias("context"))))
    rows = rows.withColumn("shown", F.array_compact(F.array(*shown))).withColumn("shown", F.explode("shown"))
    one = F.struct("position", F.col("shown.context").alias("context"), "role", "text", "tokens")
    windows = rows.groupBy("conv_id", F.col("shown.window").alias("window")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    system = rows.filter(F.col("is_system") & ~F.col("shown.context")).select(
        F.col("conv_id").alias("system_of"), F.struct("position", F.lit(True).alias("context"), "role", "text", "tokens").alias("system")
    )
    later = windows["conv_id"].eqNullSafe(system["system_of"]) & (windows["window"] > 0)
    windows = windows.join(system, later, "left").withColumn(
        "turns", F.when(F.col("system").isNull(), F.col("turns")).otherwise(F.concat(F.array("system"), F.col("turns")))
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", _turn), "").alias("text"),
        _mask(F.col("turns")).alias("loss"),
        F.size(F.filter("turns", lambda t: t["context"])).alias("n_context"),
        F.aggregate("turns", F.lit(0).cast("bigint"), lambda a, t: a + t["tokens"]).alias("n_tokens"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Reads windows back: conv_id, window, turns (role and text, each turn once), masked (texts under the loss mask) and chars."""
    parts = F.split("text", END)
    new = F.slice(parts, F.col("n_context") + 1, F.greatest(F.size(parts) - 1 - F.col("n_context"), F.lit(0)))
    turns = F.transform(
        new,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(2)), ">", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, F.lit(">")) + 1)).alias("text"),
        ),
    )
    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select("conv_id", "window", turns.alias("turns"), masked.alias("masked"), F.length("text").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a conversation's windows hold, as sizes and digests that do not depend on where it was cut."""
    parts = read_windows(windows)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = parts.select(
        "conv_id", F.size("turns").alias("n"), "chars", F.struct("window", whole.alias("all"), F.array_join("masked", "").alias("loss")).alias("part")
    )
    merged = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts")
    )
    loss = F.array_join(F.transform("parts", lambda p: p["loss"]), "")
    return merged.select(
        "conv_id",
        F.col("n_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", lambda p: p["all"]), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
