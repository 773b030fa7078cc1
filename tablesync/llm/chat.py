"""Formats conversations of typed content parts as training text.

A message is a list of parts: ``text``, ``image``, ``audio`` or ``document``.
Each part is flattened in place: text is escaped, anything else becomes a
placeholder that names its attachment, whose reference and number of tokens are
recorded. The template is ``<|role|>ROLE<|text|>CONTENT<|end|>``. In roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so that a text can't
end its turn or begin another, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
#: Tokens that stand for an attachment: per 28 x 28 pixels, per second, per page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1024


def escape(text: str) -> str:
    """SQL for a text without control strings."""
    return rf"replace(replace({text}, '\\', '\\\\'), '<|', '<\\|')"


def unescape(text: str) -> str:
    """SQL for what :func:`escape` was given."""
    return rf"replace(replace({text}, '<\\|', '<|'), '\\\\', '\\')"


_TOKENS = f"""CASE p.type
    WHEN 'image' THEN ceil(coalesce(p.width, 0) / {PATCH}) * ceil(coalesce(p.height, 0) / {PATCH})
    WHEN 'audio' THEN ceil(coalesce(p.seconds, 0) * {PER_SECOND})
    WHEN 'document' THEN coalesce(p.pages, 0) * {PER_PAGE} ELSE 0 END"""


def as_parts(messages: DataFrame) -> DataFrame:
    """Messages of plain ``text`` as messages with one text part each."""
    part = "named_struct('type', 'text', 'text', text, 'uri', null, 'width', null, 'height', null, 'seconds', null, 'pages', null)"
    return messages.select("conv_id", "turn", "role", F.expr(f"array({part})").cast(f"array<{PART}>").alias("parts"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id``, ``turn``,
    ``role``, ``parts``, an array of :data:`PART`): ``conv_id, segments,
    attachments, n_attachment_tokens``.

    ``segments`` are the pieces of the formatted text in order, each with
    ``loss``, true for what an assistant says; joined they are the training
    text. ``attachments`` lists type, uri and tokens in the order of their
    placeholders. Null texts, roles and part lists are empty, unknown part types
    count as text. Equal turns are ordered by role and content; rows without a
    ``conv_id`` make one conversation.
    """
    kind = "p.type IN ('image', 'audio', 'document')"
    flat = messages.select(
        "conv_id",
        F.struct(
            "turn",
            F.expr("coalesce(role, '')").alias("role"),
            # Text is escaped once it is whole: a control string may begin in one part and end in the next.
            F.expr(
                f"aggregate(coalesce(parts, array()), named_struct('done', '', 'open', ''), (m, p) -> CASE WHEN {kind} "
                f"THEN named_struct('done', concat(m.done, {escape('m.open')}, '<|', p.type, '|>'), 'open', '') "
                f"ELSE named_struct('done', m.done, 'open', concat(m.open, coalesce(p.text, ''))) END, m -> concat(m.done, {escape('m.open')}))"
            ).alias("content"),
            F.expr(
                f"transform(filter(coalesce(parts, array()), p -> {kind}), "
                f"p -> named_struct('type', p.type, 'uri', p.uri, 'tokens', CAST({_TOKENS} AS long)))"
            ).alias("attachments"),
        ).alias("message"),
    )
    whole = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    return whole.select(
        "conv_id",
        F.expr(
            f"""flatten(transform(messages, m -> array(
                named_struct('text', concat('<|role|>', {escape('m.role')}, '<|text|>'), 'loss', false),
                named_struct('text', m.content, 'loss', m.role = 'assistant'),
                named_struct('text', '<|end|>', 'loss', false))))"""
        ).alias("segments"),
        F.expr("flatten(transform(messages, m -> m.attachments))").alias("attachments"),
    ).withColumn("n_attachment_tokens", F.expr("aggregate(attachments, 0L, (n, a) -> n + a.tokens)"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds: ``conv_id, n_turns,
    turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars, loss_sha256`` (of the unescaped text under the loss mask) and
    ``formatted_chars``."""
    text = formatted.select(
        "conv_id",
        F.expr("array_join(transform(segments, s -> s.text), '')").alias("formatted"),
        F.expr(f"array_join(transform(filter(segments, s -> s.loss), s -> {unescape('s.text')}), '')").alias("learned"),
    )
    turns = text.withColumn("turns", F.expr(r"filter(split(formatted, '<\\|end\\|>'), t -> t != '')"))
    said = unescape("replace(replace(t, '<|role|>', ''), '<|text|>', '\n')")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.expr(f"sha2(array_join(transform(turns, t -> concat({said}, '\n')), ''), 256)").alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.expr("sha2(learned, 256)").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
