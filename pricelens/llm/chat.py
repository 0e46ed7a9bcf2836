"""Chat conversations as training text that can be read back turn by turn.

A conversation becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` for each turn.  The rendered text is parsed again by a fixed
grammar, which also removes one backslash from every escaped control string.
Turns that do not come back as they were hold conflicting strings; these are
escaped, and the result is parsed and compared once more.  The loss mask lists
the stretches of the rendered text that a model is trained to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Where a turn ends: at an end mark, or before a start mark that doesn't follow one.
TURN_END = r"<\|im_end\|>|(?<!<\|im_end\|>)(?=<\|im_start\|>)"
#: Stands for a line break in an escaped role, since a line break ends the role.
BREAK = "<|n|>"
TRAINED_ROLE = "assistant"
SPANS = "array<struct<start: int, end: int>>"


def escape(text: Column) -> Column:
    """Put a backslash into whatever starts like a control string, escaped ones included."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: Column) -> Column:
    """The turns (role, text) as one string."""
    return F.array_join(F.transform(turns, lambda x: F.concat(F.lit(START), x["role"], F.lit("\n"), x["text"], F.lit(END))), "")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(BREAK))


def _role(turn: Column) -> Column:
    """The role of a rendered turn: what lies between its start mark and the first line break."""
    role = F.substring_index(turn, "\n", 1)
    return unescape(F.replace(F.substring(role, len(START) + 1, F.length(role)), F.lit(BREAK), F.lit("\n")))


def _text_start(turn: Column) -> Column:
    """Where the text of a rendered turn starts, counted from 0."""
    return F.length(F.substring_index(turn, "\n", 1)) + 1


def parse(formatted: Column) -> Column:
    """The turns of a rendered string: from each start mark to the next mark of either kind, the role up to the first line break."""
    parts = F.split(formatted, TURN_END)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(turns, lambda x: F.struct(_role(x).alias("role"), unescape(F.substring(x, _text_start(x) + 1, F.length(x))).alias("text")))


def loss_spans(formatted: Column) -> Column:
    """The loss mask of a rendered conversation: where its assistant texts lie, in code points, ends exclusive.

    Marks and roles are never under the mask.  An empty text has an empty span.
    """
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(seen: Column, turn: Column) -> Column:
        end = seen["at"] + F.length(turn)
        span = F.struct((seen["at"] + _text_start(turn)).alias("start"), end.alias("end"))
        spans = F.when(_role(turn) == TRAINED_ROLE, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(F.split(formatted, TURN_END), nothing, add, lambda seen: seen["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under a loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, x["start"] + 1, x["end"] - x["start"]))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``turns`` and ``loss_spans`` as read from it.

    Turns come in order of turn, role and text, nulls first; repeated rows are
    repeated turns.  A null text or role counts as empty.  Rows without conv_id form a
    conversation of their own.  A conversation is one training example, so it is
    gathered in one row.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    source = gathered.select("conv_id", F.transform("rows", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("source"))
    # Escaping a turn changes nothing in the others, so each is tried by itself.
    back = lambda x: parse(render(F.array(x))) == F.array(x)
    escaped = lambda x: F.struct(escape_role(x["role"]).alias("role"), escape(x["text"]).alias("text"))
    safe = source.withColumn("formatted", render(F.transform("source", lambda x: F.when(back(x), x).otherwise(escaped(x)))))
    parsed = safe.withColumn("turns", parse(F.col("formatted")))
    changed = F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    formatted = F.when(F.col("turns") == F.col("source"), F.col("formatted")).otherwise(changed)
    return parsed.select("conv_id", formatted.alias("formatted"), "turns", loss_spans(F.col("formatted")).alias("loss_spans"))


def chat_training_text(turns: DataFrame) -> DataFrame:
    """Per conversation: size and digests of its turns, and of the text under the loss mask, as read back from the training text."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = masked_text(F.col("formatted"), F.col("loss_spans"))
    return format_conversations(turns).withColumn("_trained", trained).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
