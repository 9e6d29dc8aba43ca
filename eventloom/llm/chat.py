"""Chat formatting in windows of a token budget.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn.  Inside
roles and texts a backslash is doubled and ``<|`` gets one between its two
characters, so no text can contain a marker, and ``unescape`` restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.words import words

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Tokens that the markers and the role add to a turn.
TURN_OVERHEAD = 4


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Of two backslashes in a row one stays; a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit(SEPARATOR))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, target: str = "assistant") -> DataFrame:
    """Formats conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns.

    Prefix sums of turn tokens (words and markers) cut a conversation into spans.
    A window holds the system turn that opens the conversation, up to ``history``
    tokens of the turns before the span, and the span.  It stays within
    ``budget`` unless a single turn is too long for that; turns are never cut.

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``n_repeated``
    (leading turns that an earlier window has brought) and ``loss``: start (from
    0) and length in characters of each ``target`` text, which repeated turns
    don't have.  A null text or role is empty.  Turns with equal numbers follow
    their role and text.  Turns without a conversation id belong to none and are
    left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
        (F.size(words("text")) + TURN_OVERHEAD).cast("long").alias("tokens"))
    opening = F.first(F.struct("role", "text", "tokens")).over(order)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("opening", opening)
    has_system = F.col("opening.role") == "system"
    is_system = has_system & (F.col("place") == 1)
    # Positions count tokens after the system turn.
    rows = rows.withColumn("own", F.when(is_system, 0).otherwise(F.col("tokens")))
    rows = rows.withColumn("end", F.sum("own").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("start", F.col("end") - F.col("own"))
    room = F.greatest(F.lit(1), budget - history - F.when(has_system, F.col("opening.tokens")).otherwise(0))
    # A turn that reaches over a multiple of the room stands alone, and those between two multiples stand together.
    block = F.floor(F.col("start") / room)
    alone = (F.col("end") > (block + 1) * room).cast("long")
    earlier = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    rows = (rows.withColumn("span", 2 * block + alone)
            .withColumn("before", F.collect_list(F.when(~is_system, F.struct("start", "role", "text"))).over(earlier)))
    spans = rows.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
        F.min_by(F.struct("before", "opening", "place"), "place").alias("first"))
    system = F.when((F.col("first.opening.role") == "system") & (F.col("first.place") > 1), F.array("first.opening")).otherwise(F.array())
    plain = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    spans = spans.select("conv_id", "span", F.concat(plain(system), plain(F.array_sort("first.before"))).alias("repeated"), plain(F.col("turns")).alias("turns"))
    spans = spans.withColumn("lead", _render(F.col("repeated")))
    # Each turn's text begins after everything before it and its own markers.
    loss = F.aggregate(
        "turns", F.struct(F.length("lead").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found")),
        lambda a, t: F.struct(
            (a["at"] + F.length(_head(t)) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(t["role"] == target, F.array_append(a["found"], F.struct((a["at"] + F.length(_head(t))).alias("start"), F.length(t["text"]).alias("length"))))
            .otherwise(a["found"]).alias("found")),
        lambda a: a["found"])
    return spans.select("conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("span")) - 1).alias("window"),
                        F.concat("lead", _render(F.col("turns"))).alias("formatted"), F.size("repeated").alias("n_repeated"), loss.alias("loss"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted window: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_end\|>")
    part = lambda piece, i: unescape(F.split(F.substring(piece, len(START) + 1, 1 << 30), r"<\|im_sep\|>")[i])
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(part(p, 0).alias("role"), part(p, 1).alias("text")))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation as its windows state it, for comparison with the source."""
    turns = F.slice(parse(F.col("formatted")), F.col("n_repeated") + 1, 1 << 30)
    masked = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.length("formatted").cast("long").alias("length"), F.size(turns).cast("long").alias("n_turns"),
                          F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"),
                          masked.alias("masked"))
    whole = read.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("length").alias("formatted_chars"),
                                        F.array_sort(F.collect_list(F.struct("window", "all", "masked"))).alias("parts"))
    text = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select("conv_id", "n_turns", F.sha2(text("all"), 256).alias("turns_sha256"), F.length(text("masked")).cast("long").alias("loss_chars"),
                        F.sha2(text("masked"), 256).alias("loss_sha256"), "formatted_chars")
