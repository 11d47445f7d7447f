"""Format conversations for training with any chat template, recording the span of each turn.

A template is treated as a black box that maps turns to text. Each prefix of the conversation is
rendered, and the text appended to the previous rendering is that turn's span. If a rendering does
not start with the previous one, the template rewrites history, for example by dropping earlier
reasoning. A turn's message text is located by rendering it with two different placeholders.

Rendering every prefix is quadratic, so long conversations are split into parts of bounded length.
Parts are formatted in parallel, each with a few preceding turns as context, and concatenate to the full text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm import chat_markup
from termloom.llm.chat_markup import Turn
from termloom.llm.workers import map_values
from termloom.operators.joins import SkewedRows, materialize_sized
from termloom.operators.ranking import with_rank

TURNS_PER_PART = 128
# Must be even to preserve turn parity for templates that alternate between two roles.
CONTEXT_TURNS = 4
TURN_ORDER = ("is_unnumbered", "turn", "role", "text")

SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text_start": pa.int64(),
        "text_end": pa.int64(),
        "in_loss": pa.bool_(),
    }
)
FORMATTED_TYPE = pa.struct(
    {"formatted": pa.string(), "spans": pa.list_(SPAN_TYPE), "rewritten_at": pa.int64()}
)

Span = tuple[int, int] | tuple[None, None]
NO_SPAN = (None, None)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template. ``render`` formats one or more turns, each already passed through ``escape`` once."""

    render: Callable[[Sequence[Turn]], str] = chat_markup.render
    escape: Callable[[Turn], Turn] = chat_markup.escape
    loss_roles: Collection[str] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
    in_order: bool = False,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, spans, rewritten_at)``.

    Each conversation yields one row per ``part_turns`` turns, numbered from 0. For each turn, ``spans``
    contains its ``role``, its ``start`` and ``end`` code point offsets in ``formatted``, the offsets of
    its message text, and whether that text is ``in_loss``. Text that the template omits or renders
    twice has no span and is excluded from the loss. With ``in_order``, the formatted parts of a long
    conversation are shuffled to one partition and sorted by part.

    ``rewritten_at`` is null if the template is append-only. Otherwise it is the 0-based index in the
    conversation of the first turn that changed earlier output, or that starts a part and depends on
    more than the two preceding turns. In that case turns have null ``start`` and ``end``, and their
    text offsets refer to the final rendering.

    Rows are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` form one conversation. Empty input yields empty output, and other columns are ignored.
    """
    if part_turns < CONTEXT_TURNS or part_turns % 2:
        raise ValueError(
            f"a part needs an even number of turns, at least {CONTEXT_TURNS}"
        )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias("turns")
    format_parts = partial(_format_parts, template=template, part_turns=part_turns)
    result = map_values(
        turns.sparkSession, format_parts, F.struct("part", "turns"), FORMATTED_TYPE
    )

    def apply_template(df: DataFrame) -> DataFrame:
        parts = (
            df.groupBy("conversation", "part")
            .agg(sorted_turns)
            .withColumn("result", result)
        )
        return parts.select("conversation.conv_id", "part", "result.*")

    single_part_df, multi_part_df = _split_into_parts(turns, part_turns)
    if multi_part_df is None:
        return apply_template(single_part_df)
    formatted_parts = apply_template(multi_part_df)
    if in_order:
        formatted_parts = formatted_parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
    return apply_template(single_part_df).union(formatted_parts)


def format_part(
    template: ChatTemplate,
    turns: Sequence[Turn],
    n_context: int = 0,
    turn_offset: int = 0,
) -> tuple:
    """Return ``(formatted, spans, rewritten_at)`` for the turns after the first ``n_context``."""
    render = template.render
    escaped = [template.escape(turn) for turn in turns]
    output = render(escaped[:n_context]) if n_context else ""
    context_len, turn_indices = len(output), range(n_context, len(turns))
    rewritten_at = None
    turn_spans = []
    text_spans = []
    for i in turn_indices:
        previous, output = output, render(escaped[: i + 1])
        is_boundary = i == n_context > 0
        if not output.startswith(previous) or (
            is_boundary and not _is_context_sufficient(render, escaped[: i + 1])
        ):
            rewritten_at = turn_offset + i - n_context
            break
        turn_spans.append((len(previous), len(output)))
        text_spans.append(
            _find_text_span(render, escaped[: i + 1], i, output, len(previous))
        )

    if rewritten_at is not None:
        output, turn_spans = render(escaped), [NO_SPAN] * len(turn_indices)
        text_spans = [_find_text_span(render, escaped, i, output) for i in turn_indices]
        # The context cannot be separated out here, so it stays in the output but is excluded from the loss.
        context_len = 0
    spans = []
    for (role, _), turn_span, text_span in zip(
        turns[n_context:], turn_spans, text_spans
    ):
        offsets = (
            None if offset is None else offset - context_len
            for offset in (*turn_span, *text_span)
        )
        spans.append(
            (role, *offsets, role in template.loss_roles and text_span != NO_SPAN)
        )
    return output[context_len:], spans, rewritten_at


def _split_into_parts(
    turns: DataFrame, part_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(conversation, part, *TURN_ORDER)`` rows for single-part and multi-part conversations.

    The second result is None if there are no multi-part conversations. The last turns of each part
    are repeated as context for the next part.
    """
    text_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    is_unnumbered = F.col("turn").isNull().alias("is_unnumbered")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"), is_unnumbered, "turn", *text_cols
    )
    turn_counts = rows.groupBy("conversation").agg(F.count("*").alias("n_rows"))
    long_conversations = materialize_sized(
        turn_counts.filter(F.col("n_rows") > part_turns), "long-conversations"
    )
    with_counts = SkewedRows(rows, "conversation", long_conversations.frame).look_up(
        long_conversations, "left"
    )
    single_part_df = with_counts.filter("n_rows IS NULL").select(
        *rows.columns, F.lit(0).cast("long").alias("part")
    )
    if not long_conversations.n_rows:
        return single_part_df, None
    ranked = with_rank(
        with_counts.filter("n_rows IS NOT NULL"), TURN_ORDER, ["conversation"]
    )
    last_dependent_rank = f"least(rank + {CONTEXT_TURNS}, n_rows)"
    parts = F.expr(
        f"sequence((rank - 1) div {part_turns}, ({last_dependent_rank} - 1) div {part_turns})"
    )
    return single_part_df, ranked.select(*rows.columns, F.explode(parts).alias("part"))


def _format_parts(
    parts: pa.StructArray, template: ChatTemplate, part_turns: int
) -> pa.StructArray:
    formatted = []
    for part_idx, rows in zip(
        parts.field("part").to_pylist(), parts.field("turns").to_pylist()
    ):
        turns = [(row["role"], row["text"]) for row in rows]
        formatted.append(
            format_part(
                template, turns, CONTEXT_TURNS if part_idx else 0, part_idx * part_turns
            )
        )
    return pa.array(formatted, FORMATTED_TYPE)


def _is_context_sufficient(
    render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn]
) -> bool:
    """Return whether the last turn appends the same text with two turns of context as with all of them."""
    suffixes = {
        render(window).removeprefix(render(window[:-1]))
        for window in (turns, turns[-3:])
    }
    return len(suffixes) == 1


def _find_text_span(
    render: Callable[[Sequence[Turn]], str],
    turns: Sequence[Turn],
    idx: int,
    output: str,
    min_start: int = 0,
) -> Span:
    """Return the span of turn ``idx``'s text in ``output``, given that it starts at or after ``min_start``."""
    first, second = (
        render([*turns[:idx], (turns[idx][0], placeholder), *turns[idx + 1 :]])
        for placeholder in "xy"
    )
    start = min_start + _common_prefix_length(first[min_start:], second[min_start:])
    prefix, suffix = first[:start], first[start + 1 :]
    end = len(output) - len(suffix)
    occurs_once = start < len(first) and second[start + 1 :] == suffix
    matches_output = (
        start <= end and output.startswith(prefix) and output.endswith(suffix)
    )
    return (start, end) if occurs_once and matches_output else NO_SPAN


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    return bisect_left(
        range(len(first)), True, key=lambda i: not second.startswith(first[: i + 1])
    )
