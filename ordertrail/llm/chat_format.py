r"""Conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document. They are
visited in order: text is written as it is, every other part leaves a
placeholder, a reference to the attachment and the number of tokens that it
will take. Turns are marked by control strings that start with ``<|``:

    <|turn|>ROLE<|says|>CONTENT<|end|>

Control strings inside texts, the template's own and the common ones of other
templates, get a backslash after their first character, also where they have
some already; reading back removes one. So every text survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What follows the first character, "<" or "[", of a control string.
_REST = r"\||/?s>|/?INST\]|/?SYS>|<SYS>"
TRAINED_ROLE = "assistant"

# Tokens of an attachment for each of its units: tiles, seconds and pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 700}

PARTS = "array<struct<kind: string, text: string, uri: string, units: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.cast("string").alias("uri"), null.cast("int").alias("units"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """What a part leaves in the text."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(F.coalesce(part["kind"], F.lit("unknown"))), F.lit("|>"))
    )


def _attachment(part: Column) -> Column:
    per_unit = F.coalesce(*[F.when(part["kind"] == k, F.lit(n)) for k, n in UNIT_TOKENS.items()], F.lit(0))
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), (per_unit * F.coalesce(part["units"], F.lit(1))).alias("tokens"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from rows of ``id_col, turn, role, parts`` (:data:`PARTS`).

    Returns ``formatted``; ``loss_spans``, the start (from 0) and length in
    code points of each trained content; ``attachments`` in order, with the
    tokens each expands to; and ``attachment_tokens``, their sum. Turns go by
    ``turn``, nulls last; turns of equal number go by role and content, and
    repeated rows are repeated turns. A null role or text counts as empty.
    """
    not_text = lambda p: ~p["kind"].eqNullSafe(F.lit("text"))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    written = turns.select(
        F.col(id_col).alias("id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, not_text), _attachment).alias("attached"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    written = written.withColumns({"line": F.concat(head, F.col("content"), F.lit(END)), "head_chars": F.length(head)})
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "role", "content", F.to_json(F.struct("attached")))
    before = F.coalesce(F.sum(F.length("line")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((before + F.col("head_chars")).alias("start"), F.length("content").cast("long").alias("length"))
    placed = written.withColumns({"place": F.row_number().over(order), "span": F.when(F.col("role") == TRAINED_ROLE, span)})
    grouped = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "line", "span", "attached"))).alias("rows"))
    attachments = F.flatten(F.col("rows.attached"))
    return grouped.select(
        F.col("id").alias(id_col),
        F.array_join(F.col("rows.line"), "").alias("formatted"),
        F.filter(F.col("rows.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    lines = F.slice(F.split(formatted, r"<\|end\|>"), F.lit(1), F.size(F.split(formatted, r"<\|end\|>")) - 1)

    def turn(line: Column) -> Column:
        sides = F.split(F.substring(line, len(TURN) + 1, (1 << 31) - 1), r"<\|says\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(lines, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Figures read back from formatted conversations, to compare with the turns they came from."""
    texts = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        id_col,
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(texts.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
