"""Reconstruct conversation threads from quoted text in email and forum messages.

Each message is split into passages by quote level, which increases with ``>`` markers, ``[quote]`` tags and
"Original Message" separators. Quoted passages are normalized, hashed, and joined to the messages they originated
in to find each message's parent. The resulting reply trees are sorted into reading order with quotations removed,
so that no text appears twice in a training chat.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from homeward.llm.reply_order import with_reply_order
from homeward.llm.workers import Text, decode_utf8, text_column
from homeward.operators.joins import lookup_join
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import materialize_as_parquet

TURNS_PER_CHAT = 64

_NULL_ID = f"{-(2**63)}L"
_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
_LINE_END = re.compile(r"\r\n|\r|\n")
# Attribution lines that email clients insert before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,200}:\s*$"
)
_SEPARATOR = re.compile(
    r"\s*--+\s*(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original)\s*--+\s*",
    re.IGNORECASE,
)
_HEADER_FIELD = re.compile(r"\s*\w[\w -]{0,20}:(?:\s|$)")
_QUOTE_TAG = re.compile(
    r"\[(?P<closing>/)?quote(?:[= ][^\]\n]{0,200})?\]", re.IGNORECASE
)
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "digest": pa.binary(), "size": pa.int64()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def link_quotations(
    messages: DataFrame,
    forum: str = "forum",
    message_id: str = "message_id",
    role: str = "role",
    text: Text = "text",
) -> DataFrame:
    """Return each input row's position in its conversation and its ``text`` with quotations removed.

    Quotations are matched within a ``forum``, where the integer ``message_id`` increases over time. A passage is
    attributed to the first message that contains it unquoted. A message's parent is the earlier message it quotes
    most at its shallowest matching level; ties go to the latest. Quotations may be rewrapped, recased, or trimmed to
    whole lines.

    The columns are ``forum``, ``message_id``, ``parent_id``, ``conversation_id`` (the root message's id), zero-based
    ``position`` in reading order, ``depth``, ``quote_levels``, ``role`` and ``text``. A message with no matching
    quotations starts a conversation. Null text is treated as empty, a null forum is its own group, and a null id
    sorts first. Rows with the same forum and id are treated as one message and share its position. Empty input
    returns no rows. Texts are never truncated, and other columns are ignored regardless of their names.

    Linking and ordering use only hashes and ids; the texts are shuffled at most once, in the final join.
    """
    schema = (
        "text string, passages array<struct<level: int, digest: binary, size: long>>"
    )
    content = text_column(messages.sparkSession, _parse_messages, text, schema)
    projected = messages.select(forum, col(message_id).cast("long"), role, content)
    parsed = materialize_as_parquet(
        projected.toDF("forum", "message_id", "role", "content")
    ).selectExpr(
        "*",
        "concat_ws(':', '', string(forum)) AS scope",
        f"coalesce(message_id, {_NULL_ID}) AS message",
    )
    positions = materialize_with_size(
        with_reply_order(
            _find_parent_messages(
                parsed.select("scope", "message", inline("content.passages"))
            )
        )
    )
    return parsed.join(
        positions.join_side("*"), ["scope", "message"], "left"
    ).selectExpr(
        "forum",
        "message_id",
        f"nullif(parent, {_NULL_ID}) AS parent_id",
        f"nullif(coalesce(root, message), {_NULL_ID}) AS conversation_id",
        "coalesce(position, 0) AS position",
        "coalesce(depth, 0) AS depth",
        "coalesce(array_max(content.passages.level), 0) AS quote_levels",
        "role",
        "content.text",
    )


def build_chats(
    linked_messages: DataFrame, turns_per_chat: int = TURNS_PER_CHAT
) -> DataFrame:
    """Group linked messages into ``messages`` arrays of role and content, splitting long conversations into parts."""
    turns = sort_array(
        collect_set(struct("position", "role", col("text").alias("content")))
    )
    parts = linked_messages.groupBy(
        "forum", "conversation_id", expr(f"position div {turns_per_chat} AS part")
    )
    return parts.agg(
        transform(turns, lambda turn: turn.dropFields("position")).alias("messages")
    )


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and text. Attribution lines that precede a deeper quotation are blanked."""
    lines = list(_iter_lines_with_depth(text))
    if "--" in text:
        lines = list(_apply_separator_quoting(lines))
    nonblank_indices = [index for index, (_, line) in enumerate(lines) if line.strip()]
    for index, next_index in pairwise(nonblank_indices):
        level, line = lines[index]
        if lines[next_index][0] > level and _ATTRIBUTION.search(line):
            lines[index] = (level, "")
    return lines


def _iter_lines_with_depth(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line, split at quote tags, with its depth counted from ``>`` markers and enclosing tags.

    Markers before an opening tag apply to the rest of that line and are restored after the matching closing tag.
    """
    depth_stack, marker_depth = [], 0
    for segment, tag in _split_on_quote_tags(text):
        for index, prefix in enumerate(
            map(_QUOTE_MARKS.match, _LINE_END.split(segment))
        ):
            marker_depth = prefix[0].count(">") + (0 if index else marker_depth)
            yield len(depth_stack) + marker_depth, prefix.string[prefix.end() :]
        if tag and tag["closing"]:
            marker_depth = depth_stack.pop()
        elif tag:
            depth_stack.append(marker_depth)


def _split_on_quote_tags(text: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text segment with the quote tag that ends it, if any. Unmatched tags are treated as plain text."""
    open_tags, matched_tags = [], []
    for tag in _QUOTE_TAG.finditer(text):
        if not tag["closing"]:
            open_tags.append(tag)
        elif open_tags:
            matched_tags += [open_tags.pop(), tag]
    start = 0
    for tag in sorted(matched_tags, key=re.Match.start):
        yield text[start : tag.start()], tag
        start = tag.end()
    yield text[start:], None


def _apply_separator_quoting(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    """Add one quote level from each separator to the end of its enclosing message or quotation.

    The separator and the header lines that follow it are blanked.
    """
    separator_levels, in_header = [], False
    for level, line in lines:
        while separator_levels and level < separator_levels[-1] and line.strip():
            separator_levels.pop()
            in_header = False
        if _SEPARATOR.fullmatch(line):
            separator_levels.append(level)
            in_header = True
        elif in_header:
            in_header = bool(_HEADER_FIELD.match(line))
        yield level + len(separator_levels), "" if in_header else line


def _paragraphs(lines: list[tuple[int, str]]) -> Iterator[tuple[int, list[str]]]:
    for (level, has_text), group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_text:
            yield level, list(map(itemgetter(1), group))


def _parse_message(text: str) -> dict:
    """Return a message's unquoted text and a hashed passage for each paragraph and line at every quote level."""
    unquoted_paragraphs, passages = [], set()
    for level, lines in _paragraphs(quote_levels(text)):
        normalized = [
            " ".join(unicodedata.normalize("NFKC", line).casefold().split())
            for line in lines
        ]
        passages.update(
            (level, xxh3_128_digest(part), len(part))
            for part in (" ".join(normalized), *normalized)
        )
        if not level:
            unquoted_paragraphs.append("\n".join(lines))
    return {"text": "\n\n".join(unquoted_paragraphs), "passages": sorted(passages)}


def _parse_messages(texts: list[bytes]) -> pa.Array:
    return pa.array(map(_parse_message, decode_utf8(texts)), _PARSED_MESSAGE_TYPE)


def _find_parent_messages(passages: DataFrame) -> DataFrame:
    """Find each message's parent by joining its quoted passages to their source messages.

    Each passage maps to a single source, so common phrases cannot cause join fan-out.
    """
    sources = (
        passages.filter("level = 0")
        .groupBy("scope", "digest")
        .agg(F.min("message").alias("parent"))
    )
    matches = lookup_join(
        passages.filter("level > 0"), sources, ["scope", "digest"], ["message"], "inner"
    )
    candidates = (
        matches.filter("parent < message")
        .groupBy("scope", "message", "parent", "level")
        .agg(F.sum("size"))
    )
    best_candidate = F.max(struct(-col("level"), "sum(size)", "parent"))
    return candidates.groupBy("scope", "message").agg(
        best_candidate["parent"].alias("parent")
    )
