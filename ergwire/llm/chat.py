"""Rebuild chats from event logs and render them as training text.

A log holds what happened in the order of ``seq``: pieces of streamed messages,
edits, and regenerated answers. An edit or a regeneration of a message voids
what the message said before, and every later message, since the chat went on
from there. What remains is rendered with a template that marks turns.

Template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. Inside roles and texts, a backslash goes between the two characters
of ``<|``, so no text can end its turn or open another; reading takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line, so their line breaks are escaped too."""
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    return _escape(one_line)


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(_unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into the messages that stand at the end: conv_id, message, role, text.

    ``events`` has conv_id, seq (order in the log), message (number of the
    message in the chat), kind, role and text. Kind ``text`` adds a piece to
    a message; ``edit`` replaces it; ``regenerate`` starts it anew. Null texts
    and roles count as empty, a null kind as ``text``.
    """
    later = Window.partitionBy("conv_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    restarted = F.when(F.col("kind").isin("edit", "regenerate"), F.col("message"))
    pieces = events.withColumn("_restarted", F.min(restarted).over(later)).where(
        "_restarted IS NULL OR message < _restarted"
    )
    piece = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    return (
        pieces.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(piece)).alias("_pieces"))
        .select(
            "conv_id", "message", F.col("_pieces")[0]["role"].alias("role"),
            F.array_join(F.col("_pieces")["text"], "").alias("text"),
        )
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per chat: conv_id, formatted, and loss_spans.

    ``loss_spans`` lists start (from 1) and length, in code points of
    ``formatted``, of every text of the role that a model is trained on.
    """
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    body = _escape(F.col("text"))
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        messages.select("conv_id", "message", "role", head.alias("_head"), body.alias("_body"))
        .withColumn("_turn", F.concat("_head", "_body", F.lit(END)))
        .withColumn("_before", F.coalesce(F.sum(F.length("_turn")).over(so_far), F.lit(0)))
        .select(
            "conv_id",
            F.struct(
                "message", "_turn", (F.col("role") == trained_role).alias("trained"),
                (F.col("_before") + F.length("_head") + 1).cast("int").alias("start"), F.length("_body").alias("length"),
            ).alias("_row"),
        )
    )
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    trained = F.filter("_rows", lambda row: row["trained"])
    spans = F.transform(trained, lambda row: F.struct(row["start"].alias("start"), row["length"].alias("length")))
    return rows.select("conv_id", F.array_join(F.col("_rows")["_turn"], "").alias("formatted"), spans.alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Add turns (role, text) and loss_texts, both read from the formatted text."""
    turns = F.split("formatted", r"<\|im_end\|>\n")
    parts = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2)
        return F.struct(
            _unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"), _unescape(text).alias("text")
        )

    def trained(span: Column) -> Column:
        return _unescape(F.substr(F.col("formatted"), span["start"], span["length"]))

    return chats.withColumn("turns", F.transform(parts, turn)).withColumn(
        "loss_texts", F.transform("loss_spans", trained)
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Numbers and checksums of rendered chats, for comparing two versions of a corpus."""
    back = read_back(chats)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
