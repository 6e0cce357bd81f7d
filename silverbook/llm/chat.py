"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on. Turns after the last reply make one
more example without a trainable part, so nothing of a conversation is lost.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Control strings inside a role or text are escaped with
character references, so they can't open or close a turn and the original
text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _replaced(c: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def escaped(c: Column) -> Column:
    """Text that holds no control string; null is empty."""
    return _replaced(F.coalesce(c, F.lit("")), ("&", "&amp;"), ("<|", "&lt;|"))


def unescaped(c: Column) -> Column:
    """The text that ``escaped`` was given."""
    return _replaced(c, ("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&"))


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id, last_turn, text, loss_start, loss_end``.

    ``turns`` has ``conv_id, turn, role, text``; ``last_turn`` counts the turns
    in the example. The loss mask covers the characters ``[loss_start,
    loss_end)`` of ``text``. Turns are ordered by ``turn`` (null first), then
    role and text; repeated rows stay. Rows with a null ``conv_id`` form one
    conversation. Null roles and texts are empty. A conversation must fit into
    one task, since its last example holds all of it.
    """
    role = _replaced(escaped(F.col("role")), ("\n", "&#10;"))
    written = turns.select("conv_id", "turn", "role", "text", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"))
    talks = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "head", "body"))).alias("said"))
    parts = talks.select("conv_id", "said", F.transform("said", lambda t: F.concat(t.head, t.body, F.lit(END))).alias("parts"))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("said")),
        lambda i: (F.get("said", i - 1)["role"] == "assistant") | (i == F.size("said")),
    )
    example = parts.select("conv_id", "said", "parts", F.explode(ends).alias("last_turn")).select(
        "conv_id",
        "last_turn",
        F.array_join(F.slice("parts", 1, F.col("last_turn")), "").alias("text"),
        F.get("said", F.col("last_turn") - 1).alias("last"),
    )
    trained = F.coalesce(F.col("last.role") == "assistant", F.lit(False))
    stop = F.length("text") - len(END)
    return example.select(
        "conv_id",
        "last_turn",
        "text",
        F.when(trained, stop - F.length("last.body")).otherwise(F.length("text")).alias("loss_start"),
        F.when(trained, stop).otherwise(F.length("text")).alias("loss_end"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, restored from its formatted examples.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line
    break of each turn), ``loss_chars, loss_sha256`` (all trained text in
    order) and ``formatted_chars`` (of all examples).
    """
    reply = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("text"),
        F.sort_array(F.collect_list(F.struct("last_turn", unescaped(reply).alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.concat(unescaped(role), F.lit("\n"), unescaped(body), F.lit("\n"))

    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), 2, 2**31 - 1)
    loss = F.array_join("replies.reply", "")
    return whole.select("conv_id", "formatted_chars", parts.alias("parts"), loss.alias("loss")).select(
        "conv_id",
        F.size("parts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
