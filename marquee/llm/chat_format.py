"""Chat formatting with typed content parts, reversible escapes and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that an attachment takes in the model's context for each unit of its size.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 500}  # tiles, seconds, pages

PART = "struct<kind string, text string, ref string, size double>"

_TURN = r"(?s)<turn ([^>]*)>(.*?)</turn>"


def escape(text: Column) -> Column:
    """Hide the characters that open and close control strings; ``unescape`` restores the text exactly."""
    for old, new in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unescape(text: Column) -> Column:
    for old, new in (("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def text_parts(text: Column) -> Column:
    """A message that is one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size")))


def _flat(part: Column) -> Column:
    """What one part leaves in the text: its escaped text, or a placeholder for an attachment."""
    written = F.when(F.coalesce(part.kind, F.lit("text")) == "text", escape(F.coalesce(part.text, F.lit(""))))
    for kind in TOKENS_PER_UNIT:
        written = written.when(part.kind == kind, F.lit(f"<{kind}/>"))
    return written.otherwise(F.lit("<other/>"))


def _tokens(part: Column) -> Column:
    cost = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        cost = F.when(part.kind == kind, tokens).otherwise(cost)
    return F.ceil(F.coalesce(part["size"], F.lit(1.0)) * cost)


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format messages (conv_id, turn, role, parts) into one training text per conversation.

    ``parts`` is an array of (kind, text, ref, size). Returns conv_id, formatted,
    loss_spans (start and length, in code points, of the content of every
    ``learned_role`` message), attachments (kind, ref and tokens of every
    placeholder, in order) and attachment_tokens.

    Messages go by turn, then role, then content, nulls first; repeated rows
    stay. Messages with a null conv_id are one conversation. Null roles, parts and texts count as empty, and an unknown kind of
    part leaves the placeholder ``<other/>``. Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    attached = F.transform(F.filter(parts, lambda p: p.kind != "text"), lambda p: F.struct(
        p.kind.alias("kind"), p.ref.alias("ref"), _tokens(p).alias("tokens")))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _flat), "").alias("content"), attached.alias("attached"))
    def opened(role: Column) -> Column:
        return F.concat(F.lit("<turn "), escape(role), F.lit(">"))

    # a running sum over the messages tells where each content starts
    order = ["turn", "role", "content", "attached"]
    earlier = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.length(opened(F.col("role")))
    before = F.coalesce(F.sum(opening + F.length("content") + len("</turn>")).over(earlier), F.lit(0))
    grouped = turns.withColumn("start", (before + opening).cast("int")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, "start"))).alias("turns"))
    return (grouped
            .select("conv_id",
                    F.array_join(F.transform("turns", lambda t: F.concat(opened(t.role), t.content, F.lit("</turn>"))), "")
                    .alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t.role == learned_role), lambda t: F.struct(
                        t.start.alias("start"), F.length(t.content).alias("length"))).alias("loss_spans"),
                    F.flatten(F.transform("turns", lambda t: t.attached)).alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a.tokens, F.lit(0)))))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted text as an array of (role, text), placeholders left in place."""
    roles, contents = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), contents.alias("text")), lambda t: F.struct(
        unescape(t.role).alias("role"), unescape(t.text).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn count, learned characters and digests of both, and the length."""
    return (formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))),
                                        "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
