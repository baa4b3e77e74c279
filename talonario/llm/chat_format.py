"""Chat transcripts as training examples: one per assistant turn, with all turns before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talonario.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
_TURN = r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gets a backslash between its signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    marked = F.replace(unescape(role), F.lit("\\\\"), F.lit("\\\0"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\\\0"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """Every assistant turn as an example of its own.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``n_turns`` (turns in the example), ``text`` (all turns up to this one, marked by the template),
    and ``loss_start`` and ``loss_chars``, the only part to train on: the reply without its marks.
    Turns after the last reply, or of a conversation without one, come as an example in which
    nothing is trained, so that the output holds every turn.

    A null role or text counts as empty. Turns with the same number are ordered by role and text,
    and repeated rows are turns of their own. Other columns are ignored. The length of all examples
    together grows with the square of the number of turns in a conversation, as each repeats the
    turns before it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("n_turns", F.row_number().over(order))
            .withColumn("last", F.lead("role").over(order).isNull())
            .withColumn("body", escape(F.col("text")))
            .withColumn("marked", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"),
                                           "body", F.lit(END + "\n")))
            .withColumn("context", F.array_join(F.collect_list("marked").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "")))
    reply = F.col("role") == "assistant"
    size = F.when(reply, F.char_length("body")).otherwise(0)
    return rows.where(reply | F.col("last")).select(
        "conv_id", "n_turns", F.col("context").alias("text"),
        (F.char_length("context") - len(END) - 1 - size).alias("loss_start"),
        size.alias("loss_chars"))


def conversations_of(examples: DataFrame) -> DataFrame:
    """Conversations read back from their examples.

    Returns ``conv_id``, ``turns`` (array of ``role`` and ``text``), ``loss_text`` (what is trained
    on, in order) and ``formatted_chars`` (length of all examples together).
    """
    trained = F.expr("substring(text, loss_start + 1, loss_chars)")
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.array_sort(F.collect_list(F.struct("n_turns", unescape(trained).alias("reply"))))
        .alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    heads = F.regexp_extract_all("whole", F.lit(_TURN), F.lit(1))
    bodies = F.regexp_extract_all("whole", F.lit(_TURN), F.lit(2))
    return found.select(
        "conv_id",
        F.zip_with(heads, bodies, lambda role, text: F.struct(
            _unescape_role(role).alias("role"), unescape(text).alias("text"))).alias("turns"),
        F.array_join("replies.reply", "").alias("loss_text"), "formatted_chars")


def format_digests(turns: DataFrame) -> DataFrame:
    """Store the examples of ``turns`` and describe each conversation as read back from them."""
    read_back = conversations_of(stored(training_examples(turns), "chat-examples"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
