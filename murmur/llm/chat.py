r"""Conversations as training text with a loss mask, with DataFrame functions only.

A turn is written as `<|turn|>role<|text|>content<|end|>`. In roles and texts a backslash is
doubled and `|` becomes `\|`, so no text, and no texts next to each other, can forge a marker, and
`unescape` restores them.
A turn's content is a text, or a list of typed parts: texts are joined in order, and every
other part becomes a placeholder such as `<|image|>` (`<|attachment|>` for unknown types), while its reference and the number of
tokens that it expands to are recorded in order. The loss mask covers what the assistant says.

Defined results: a missing text or role counts as empty. Turns are ordered by their number,
then by role and text; repeated rows are repeated turns. Rows without a conversation id form one
conversation. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def flatten_parts(parts: Column) -> Column:
    """The content of typed parts (type, text, reference, tokens) as one escaped text."""
    return F.array_join(F.transform(parts, lambda p: F.when(p["type"] == "text", escape(p["text"])).otherwise(
        F.concat(F.lit("<|"), F.when(p["type"].isin(*ATTACHMENTS), p["type"]).otherwise("attachment"), F.lit("|>")))), "")


def format_conversations(turns: DataFrame, parts: str | None = None, speaker: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments, attachment_tokens) from (conv_id, turn, role,
    text), or with the column `parts` in place of text. Spans are (start, length) in characters."""
    if parts:
        content = F.coalesce(flatten_parts(F.col(parts)), F.lit(""))
        attached = F.coalesce(F.transform(
            F.filter(parts, lambda p: ~F.coalesce(p["type"] == "text", F.lit(False))),
            lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), p["tokens"].cast("long").alias("tokens"))),
            F.expr("cast(array() as array<struct<type: string, reference: string, tokens: bigint>>)"))
    else:
        content = escape(F.col("text"))
        attached = F.expr("cast(array() as array<struct<type: string, reference: string, tokens: bigint>>)")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), head.alias("head"),
        attached.alias("attached")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    masked = F.aggregate(
        "turns", F.expr("named_struct('at', 0L, 'spans', cast(array() as array<struct<start: bigint, length: bigint>>))"),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["content"]) + len(END)).alias("at"),
            F.when(t["role"] == speaker, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"), F.length(t["content"]).cast("long").alias("length")))))
            .otherwise(done["spans"]).alias("spans")))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return grouped.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        masked["spans"].alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, read back from its text."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from the formatted text."""
    part = F.struct(F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("tokens"))
    done = format_conversations(turns.withColumn("parts", F.array(part)), "parts")
    parsed = done.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                         F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
                             F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
