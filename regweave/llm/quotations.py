"""Rebuild conversations from messages that quote each other, as in mailing lists and forums.

Outside code fences, lines starting with ``>`` are quotes, with one nesting level per marker. Lines
such as ``>= 5`` or ``>>> print(1)`` are ambiguous and count as quotes only if an original is found.

Each sentence is hashed after normalizing case, punctuation and line breaks. A quoted sentence is
joined by hash to the latest earlier message that contains it unquoted. Each full quote is also
hashed with its nested quote, to distinguish identical replies to different messages. A message's
parent is the original it quotes at the shallowest level. Ties are broken by a matching nested
quote, then by the amount of text quoted, then by recency.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    format_string,
    inline,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from regweave.execution import materialize, register_pickle_by_value
from regweave.figures import measure
from regweave.llm.batches import split_batches
from regweave.llm.corpus import text_or_empty
from regweave.operators.joins import lookup_join
from regweave.operators.ordering import with_row_number, with_running_aggregates

register_pickle_by_value(__name__)

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_AMBIGUOUS_QUOTE = re.compile(r"[ \t]*(?:>>> |>+[=<:_|&/-])")
_CODE_FENCE = re.compile(r"[ \t]*(```|~~~)(?!.*\1)")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^.!?]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?。！？]+")
_NOT_LETTERS = re.compile(r"[^\w.!?。！？]+")

_PART_TYPE = pa.struct({"stretch": pa.int32(), "text": pa.string()})
_PASSAGE_TYPE = pa.struct(
    {"hash": pa.int64(), **dict.fromkeys(["level", "weight", "stretch"], pa.int32())}
)
N_UNRESOLVED = "count_if(climbing)"


class QuoteSegment(NamedTuple):
    """Consecutive lines at one quote ``level``. Only ambiguous segments keep their markers."""

    level: int
    text: str
    is_doubtful: bool = False


def link_replies(messages: DataFrame) -> DataFrame:
    """Group ``messages`` (conv_id, turn, role, text) into reply threads within each conv_id.

    ``turn`` gives the send order. Returns those columns with quotes stripped from ``text``, plus
    ``parent_turn``, ``thread`` (an ID that orders a conv_id's threads), the thread's
    ``first_turn``, and the message's ``depth`` and depth-first ``position`` in the thread.

    A message that quotes no earlier message starts a thread. Identical rows are deduplicated.
    Null text is treated as empty, a null conv_id forms its own conversation, null turns sort last,
    and ties are broken by role and text hash. Each text is loaded whole in a single task, however
    long it is. Empty input produces empty output, and other columns are ignored.
    """
    parsed = _parse_messages(messages)
    quotes = materialize(_match_quotes(parsed))
    matched_segments = quotes.groupBy("message").agg(
        collect_set("stretch").alias("quoted")
    )
    enriched = parsed.drop("passages", "digest").join(
        matched_segments, "message", "left"
    )
    unquoted_parts = (
        "filter(parts, part -> array_contains(quoted, part.stretch) IS NOT TRUE)"
    )
    enriched = enriched.join(
        _resolve_thread_roots(_find_parents(quotes)), "message", "left"
    ).withColumns(
        {
            "text": expr(f"array_join({unquoted_parts}.text, '\\n')"),
            "thread": coalesce("thread", "message"),
            "first_turn": expr("if(depth IS NULL, turn, top_turn)"),
            "depth": coalesce("depth", lit(0)),
        }
    )
    threaded = materialize(enriched.drop("parts", "quoted"))
    ordered = with_row_number(threaded, ["thread"], ["forks", "depth"], "position")
    thread_columns = ["parent_turn", "thread", "first_turn", "depth", "position"]
    return ordered.select("conv_id", "turn", "role", "text", *thread_columns)


def render_chats(threads: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render the output of ``link_replies`` as chat text, one row per thread.

    Threads longer than ``turns_per_part`` are split across rows numbered by ``part``. ``turns``
    and ``parent_turns`` list a part's messages in the order they appear in ``chat``.
    """
    rendered_turn = format_string(
        TURN_TEMPLATE, coalesce("role", lit(UNKNOWN_ROLE)), "text"
    )
    entry = struct("position", "turn", "parent_turn", rendered_turn.alias("said"))
    part = expr(f"position DIV {turns_per_part} AS part")
    parts = threads.groupBy("conv_id", "thread", "first_turn", part)
    return parts.agg(sort_array(collect_list(entry)).alias("entries")).selectExpr(
        "conv_id",
        "first_turn",
        "part",
        "entries.turn AS turns",
        "entries.parent_turn AS parent_turns",
        "array_join(entries.said, '') AS chat",
    )


def split_quotes(text: str) -> list[QuoteSegment]:
    """Split a message into segments, dropping attributions like "X wrote:" before a quote."""
    line_groups = groupby(
        _parse_lines(text), lambda line: (line.level, line.is_doubtful)
    )
    blocks = [(*key, [line.text for line in lines]) for key, lines in line_groups]
    for (level, _, lines), (next_level, is_ambiguous, _) in zip(blocks, blocks[1:]):
        while lines and not lines[-1].strip():
            lines.pop()
        if (
            lines
            and next_level > level
            and not is_ambiguous
            and _ATTRIBUTION.search(lines[-1][-120:])
        ):
            lines.pop()
    segments = (
        QuoteSegment(level, "\n".join(lines).strip(), ambiguous)
        for level, ambiguous, lines in blocks
    )
    return [segment for segment in segments if segment.text]


def _parse_lines(text: str) -> Iterator[QuoteSegment]:
    open_fence = None
    for line in text.split("\n"):
        if fence := _CODE_FENCE.match(line):
            open_fence = None if open_fence == fence[1] else open_fence or fence[1]
        prefix = "" if open_fence else _QUOTE_MARKS.match(line)[0]
        is_ambiguous = bool(prefix and _AMBIGUOUS_QUOTE.match(line))
        yield QuoteSegment(
            prefix.count(">"),
            line if is_ambiguous else line[len(prefix) :],
            is_ambiguous,
        )


def _hash_passages(stretches: list[QuoteSegment]) -> list[tuple[int, int, int, int]]:
    """Return (hash, quote level, length, segment index) for each distinct normalized sentence.

    Also includes context hashes, with length 0, that combine a level's text with its nested quote.
    """
    passages = set()
    sentences_by_level = defaultdict(set)
    for index, (level, text, is_ambiguous) in enumerate(stretches):
        for sentence in filter(
            None, _SENTENCE_END.split(_NOT_LETTERS.sub("", text.casefold()))
        ):
            passages.add((_hash_text(sentence), level, len(sentence), index))
            if not is_ambiguous:
                sentences_by_level[level].add(sentence)
    for level in (
        level for level in sentences_by_level if level + 1 in sentences_by_level
    ):
        context = ">".join(
            ".".join(sorted(sentences_by_level[depth])) for depth in (level, level + 1)
        )
        passages.add((_hash_text(context), level, 0, -1))
    return sorted(passages)


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, then number them in send order.

    ``parts`` holds each message's unquoted and ambiguous segments.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments_by_message = [
                split_quotes(text) for text in batch["text"].to_pylist()
            ]
            body_candidates = [
                [
                    (i, segment.text)
                    for i, segment in enumerate(segments)
                    if segment.is_doubtful or not segment.level
                ]
                for segments in segments_by_message
            ]
            passages = pa.array(
                map(_hash_passages, segments_by_message), pa.list_(_PASSAGE_TYPE)
            )
            parts = pa.array(body_candidates, pa.list_(_PART_TYPE))
            stripped = batch.drop_columns("text").append_column("parts", parts)
            yield stripped.append_column("passages", passages)

    normalized = messages.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        col("role").cast("string"),
        unhex(md5(text_or_empty())).alias("digest"),
        text_or_empty(),
    )
    schema = (
        "conv_id long, turn long, role string, digest binary, "
        "parts array<struct<stretch: int, text: string>>, "
        "passages array<struct<hash: long, level: int, weight: int, stretch: int>>"
    )
    sort_keys = ["conv_id", col("turn").asc_nulls_last(), "role", "digest"]
    return with_row_number(
        normalized.mapInArrow(parse_partition, schema).distinct(),
        [],
        sort_keys,
        "message",
        math.inf,
    )


def _match_quotes(parsed: DataFrame) -> DataFrame:
    """Match each quoted passage to the latest earlier message that contains it unquoted.

    The match is returned as ``original``. Unmatched passages are dropped.
    """
    passages = parsed.select("conv_id", "message", "turn", inline("passages"))
    passages = passages.withColumn("hash", xxhash64("conv_id", "hash")).drop("conv_id")
    latest_original = "max", "if(level = 0, struct(message, turn), NULL)"
    matched = with_running_aggregates(
        passages, ["hash"], ["message", desc("level")], original=latest_original
    )
    return matched.where("level > 0 AND original IS NOT NULL").drop("hash", "turn")


def _find_parents(quotes: DataFrame) -> DataFrame:
    """Return the ``parent``, ``parent_turn`` and ``forks`` of each ``message`` that is a reply.

    The first reply continues its parent's branch, and later replies start new ones. ``forks`` is
    the depth-first sort key, which orders forks from the end of a branch back to its start.
    """
    candidates = quotes.groupBy("message", "original", "level").agg(
        expr("bool_or(weight = 0) AS agrees"), F.sum("weight").alias("weight")
    )
    best_candidate = expr(
        "max(struct(-level, agrees, weight, original)).original AS choice"
    )
    parents = candidates.groupBy("message").agg(best_candidate)
    parents = materialize(
        parents.selectExpr("message", "choice.message parent", "choice.turn")
    )
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("first_reply"))
    forks = "if(message = first_reply, array(), array(-parent, message)) AS forks"
    return lookup_join(parents, first_replies, "parent").selectExpr(
        "message", "parent", "turn AS parent_turn", forks
    )


def _resolve_thread_roots(parents: DataFrame) -> DataFrame:
    """Resolve each reply's ``thread`` (root message), ``top_turn``, ``depth`` and full ``forks``.

    Uses pointer jumping: each iteration doubles the distance covered towards the root, and only
    unresolved replies are updated.
    """
    passthrough_columns = "message", "parent_turn"
    initial_exprs = (
        "parent AS thread",
        "parent_turn AS top_turn",
        "1L AS depth",
        "forks",
        "true climbing",
    )
    frontier = all_replies = materialize(
        parents.selectExpr(*passthrough_columns, *initial_exprs),
        observing=[N_UNRESOLVED],
    )
    resolved = frontier.limit(0)
    while measure(frontier, N_UNRESOLVED):
        ancestor_expr = "struct(thread, top_turn, depth, forks, climbing) AS up"
        ancestors = all_replies.selectExpr("message AS thread", ancestor_expr)
        frontier = lookup_join(
            frontier.where("climbing"), ancestors, "thread", "left"
        ).selectExpr(
            *passthrough_columns,
            "coalesce(up.thread, thread) AS thread",
            "if(up IS NULL, top_turn, up.top_turn) AS top_turn",
            "depth + coalesce(up.depth, 0) AS depth",
            "if(up IS NULL, forks, concat(up.forks, forks)) AS forks",
            "coalesce(up.climbing, false) AS climbing",
        )
        frontier = materialize(frontier, observing=[N_UNRESOLVED])
        all_replies = resolved.union(frontier)
        resolved = resolved.union(frontier.where("NOT climbing"))
    return resolved.drop("climbing")
