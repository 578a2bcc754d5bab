"""Format conversations as training examples that fit a token budget.

Long conversations are split into windows, only at turn boundaries. Each subsequent window starts
with the system turn and recent history, to preserve context for the assistant's responses.
Responses repeated as history are excluded from the loss, so each is trained on exactly once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from studytrail.functions.columns import union_by_name
from studytrail.llm import chat_template
from studytrail.llm.batches import split_batches, broadcast_model, read_tokenizer
from studytrail.llm.frames import materialize_for_join, sanitized_text
from studytrail.llm.text_encoder import TextEncoder

SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn overhead: the start and end special tokens, plus the trailing newline.
_MARKER_TOKENS = 3

_WINDOWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_repeated": pa.int32(),
        "n_new": pa.int32(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size and overlap."""

    tokens: int = 2048
    history_turns: int = 2
    """Maximum number of previous turns to repeat, excluding the system turn."""
    history_tokens: int = 512
    """Maximum total number of tokens in those turns."""
    section_turns: int = 1024
    """Turn numbers per section, the unit in which a conversation is distributed across tasks."""


class _Turn(NamedTuple):
    place: tuple[int | None, int]
    is_context: bool
    role: str
    opening: str
    body: str
    tokens: int


def format_chats(
    turns: DataFrame, tokenizer_file: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    ``section`` and ``window`` order a conversation's windows. ``text`` contains ``n_repeated``
    context turns followed by ``n_new`` new turns. ``loss_spans`` are the character ranges of the new
    assistant responses. ``n_tokens`` counts each marker as one token. A turn that doesn't fit
    alongside the system turn is not truncated; its window is flagged ``over_budget``.

    Turns are assumed to be numbered sequentially, and each section starts a new window. A null role
    or text is treated as empty, a null ``turn`` sorts last, and rows with a null ``conv_id`` form
    one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other
    columns are ignored, and empty input produces no windows.
    """
    get_encoder = broadcast_model(
        turns.sparkSession, TextEncoder, read_tokenizer(tokenizer_file)
    )

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted_turns = _count_turn_tokens(
            split_batches(batches, "text"), get_encoder()
        )
        windows = (
            {"conv_id": conv_id, "section": section, "window": index, **window}
            for (conv_id, section), group in itertools.groupby(
                counted_turns, lambda turn: turn.place
            )
            for index, window in enumerate(_windows(group, budget))
        )
        for rows in itertools.batched(windows, _WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)

    return (
        _split_into_sections(turns, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(format_sections, from_arrow_schema(_WINDOW_SCHEMA))
    )


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to sections and copy in the context each section needs from earlier ones."""
    turn = col("turn")
    section_size = budget.section_turns
    sectioned = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        turn.cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        sanitized_text(),
    ).withColumn("section", coalesce(floor(turn / section_size), lit(2**62)))
    history = sectioned.where(
        pmod(turn, section_size) >= section_size - budget.history_turns
    )
    history = history.withColumn("section", col("section") + 1)
    first_system_turns = (
        sectioned.where(col("role") == SYSTEM)
        .groupBy(col("conv_id").alias("system_of"))
        .agg(F.min(struct("section", "turn", "role", "text")).alias("system"))
    )
    is_later_section = col("conv_id").eqNullSafe(col("system_of")) & (
        col("section") > col("system.section")
    )
    system_context = (
        sectioned.select("conv_id", "section")
        .distinct()
        .join(materialize_for_join(first_system_turns), is_later_section)
        .select("conv_id", "section", "system.turn", "system.role", "system.text")
    )
    context = union_by_name([history, system_context]).distinct()
    return union_by_name(
        [
            sectioned.withColumn("is_context", lit(False)),
            context.withColumn("is_context", lit(True)),
        ]
    )


def _count_turn_tokens(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[_Turn]:
    for batch in batches:
        rows = batch.to_pylist()
        headers = [chat_template.opening(row["role"]) for row in rows]
        bodies = [chat_template.escape(row["text"]) for row in rows]
        turn_texts = (
            header.removeprefix(chat_template.START) + body
            for header, body in zip(headers, bodies)
        )
        encoded = encoder.encode(pa.array(turn_texts, pa.string()))
        for row, header, body, token_ids in zip(rows, headers, bodies, encoded):
            section_key = row["conv_id"], row["section"]
            yield _Turn(
                section_key,
                row["is_context"],
                row["role"],
                header,
                body,
                len(token_ids) + _MARKER_TOKENS,
            )


def _windows(turns: Iterator[_Turn], budget: WindowBudget) -> Iterator[dict]:
    """Split a section into windows, buffering only about one window of turns at a time."""
    system: list[_Turn] = []
    history: list[_Turn] = []
    pending: list[_Turn] = []

    def update_context(turn: _Turn) -> None:
        (system if turn.role == SYSTEM and not system else history).append(turn)
        del history[: max(0, len(history) - budget.history_turns)]

    def flush_window() -> dict:
        available_tokens = budget.tokens - _tokens(system)
        history_budget = min(
            budget.history_tokens, available_tokens - pending[0].tokens
        )
        overlap = history[
            len(history) - _count_fitting_turns(history[::-1], history_budget) :
        ]
        new_turns = pending[
            : max(1, _count_fitting_turns(pending, available_tokens - _tokens(overlap)))
        ]
        window = _render(system + overlap, new_turns, budget)
        del pending[: len(new_turns)]
        for turn in new_turns:
            update_context(turn)
        return window

    for turn in turns:
        if turn.is_context:
            update_context(turn)
            continue
        pending.append(turn)
        while _tokens(pending) > budget.tokens:
            yield flush_window()
    while pending:
        yield flush_window()


def _tokens(turns: list[_Turn]) -> int:
    return sum(turn.tokens for turn in turns)


def _count_fitting_turns(turns: list[_Turn], max_tokens: int) -> int:
    """Count the leading turns that fit in ``max_tokens``, using prefix sums of token counts."""
    return int(
        np.searchsorted(np.cumsum([turn.tokens for turn in turns]), max_tokens, "right")
    )


def _render(
    context_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> dict:
    text, loss_spans = "", []
    for index, turn in enumerate(context_turns + new_turns):
        start = len(text) + len(turn.opening)
        text += turn.opening + turn.body + chat_template.TURN_SUFFIX
        if turn.role == ASSISTANT and index >= len(context_turns):
            loss_spans.append({"start": start, "end": start + len(turn.body)})
    n_tokens = _tokens(context_turns + new_turns)
    return {
        "text": text,
        "loss_spans": loss_spans,
        "n_repeated": len(context_turns),
        "n_new": len(new_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
    }
