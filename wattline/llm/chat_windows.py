"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of token counts. Each window starts with the system turn, repeats a
little history as context, and then adds new turns up to the budget. The loss mask covers an assistant turn only in the
window where it first appears, so each target is trained on once.

Very long conversations are split into bounded-length sections that are packed by separate tasks. Each section also
receives the system turn and the turns immediately preceding it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattline.llm import chat_template
from wattline.llm.prefix_sums import with_prefix_sums
from wattline.llm.tokenizer import BpeVocabulary
from wattline.operators.joins import LookupTable, broadcast_if_small

SYSTEM, ASSISTANT = "system", "assistant"

_TURN_ORDER = ("place.unnumbered", "place.turn", "role", "text")
_SECTIONS_PER_BATCH = 64
_WINDOW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("n_tokens", pa.int64()),
        ("repeated_turns", pa.int64()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: ``tokens`` in total, with history capped at ``history_turns`` and ``history_tokens``.

    ``section_turns`` is the number of a conversation's turns packed by a single task.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256


class WindowSpan(NamedTuple):
    """Turn indices of a window: history in ``[start, new)`` and new turns in ``[new, end)``."""

    start: int
    new: int
    end: int


def compute_window_spans(
    token_counts: Sequence[int], num_pinned: int, first_new: int, budget: WindowBudget
) -> Iterator[WindowSpan]:
    """Yield spans covering the turns from ``first_new`` on. The first ``num_pinned`` turns precede every span.

    A window always includes one new turn, dropping history to make room. Further turns fill the remaining budget.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    available_tokens = budget.tokens - prefix_sums[num_pinned]
    new_start = max(first_new, num_pinned)
    if first_new < new_start == len(token_counts):
        yield WindowSpan(new_start, new_start, new_start)
    while new_start < len(token_counts):
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[new_start])
        )
        start = bisect_left(
            prefix_sums,
            prefix_sums[new_start] - history_budget,
            max(num_pinned, new_start - budget.history_turns),
            new_start,
        )
        end = max(
            new_start + 1,
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
        )
        yield WindowSpan(start, new_start, end)
        new_start = end


def format_conversations(
    turns: DataFrame, vocabulary: BpeVocabulary, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into windows. Sort by ``(conv_id, section, window)`` to read in order.

    ``text`` is rendered with ``chat_template``, and its first ``repeated_turns`` turns appeared in an earlier window.
    ``loss_spans`` are ``[start, end)`` code point offsets. Turns are never truncated: one that doesn't fit alongside
    the system turn gets its own window, flagged ``over_budget``.

    A null text or role is treated as empty, and rows with a null id form one conversation. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as repeated turns. Only a conversation's
    first turn can be pinned as its system turn. Other columns are ignored.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    turn_key = F.struct(F.isnull("turn"), F.zeroifnull("turn"), F.xxhash64(role, text))
    turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        turn_key.cast("struct<unnumbered: byte, turn: long, tie: long>").alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    assigned_turns = turns.join(
        broadcast_if_small(_assign_sections(turns, budget)),
        ["conversation", "place"],
        "left",
    )
    turn_struct = F.struct(*_TURN_ORDER, F.coalesce("use", F.lit("new")).alias("use"))
    section = F.zeroifnull("section").alias("section")
    sections = assigned_turns.groupBy("conversation", section).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = vocabulary.counter()
        for batch in batches:
            for offset in range(0, len(batch), _SECTIONS_PER_BATCH):
                rows = batch.slice(offset, _SECTIONS_PER_BATCH).to_pylist()
                window_rows = [
                    window
                    for row in rows
                    for window in _build_windows(row, count_tokens, budget)
                ]
                yield pa.RecordBatch.from_pylist(window_rows, _WINDOW_SCHEMA)

    windows = sections.mapInArrow(pack_batches, from_arrow_schema(_WINDOW_SCHEMA))
    return windows.withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn of a long conversation to every section that needs it, as ``new``, ``history`` or ``system``."""
    section_size = budget.section_turns
    long_conversations = LookupTable(
        turns.groupBy("conversation").count().where(F.col("count") > section_size),
        ["conversation"],
    )
    distinct_turns = long_conversations.attach_to(turns, salt_by="place").groupBy(
        *turns.columns, "count"
    )
    distinct_turns = distinct_turns.agg(F.count("*").alias("repeats"))
    indexed_turns = with_prefix_sums(
        distinct_turns, "conversation", _TURN_ORDER, before=F.col("repeats")
    )
    is_pinned = (F.col("role") == SYSTEM) & (F.col("before") == 0)
    history_end = F.col("before") + F.col("repeats") + budget.history_turns
    context_end = F.when(is_pinned, F.col("count")).otherwise(history_end)
    first_section = F.floor(F.col("before") / section_size)
    assignments = indexed_turns.withColumn(
        "section",
        F.explode(F.sequence(first_section, F.floor((context_end - 1) / section_size))),
    )
    usage = (
        F.when(F.col("section") == first_section, "new")
        .when(is_pinned, SYSTEM)
        .otherwise("history")
    )
    return assignments.select("conversation", "place", "section", usage.alias("use"))


def _build_windows(
    section: dict, count_tokens: Callable[[str], int], budget: WindowBudget
) -> Iterator[dict]:
    turns = section["turns"]
    rendered = [
        chat_template.render_turn(chat_template.Turn(turn["role"], turn["text"]))
        for turn in turns
    ]
    token_counts = [count_tokens(text) for text in rendered]
    num_pinned = int(turns[0]["role" if section["section"] == 0 else "use"] == SYSTEM)
    first_new = sum(turn["use"] != "new" for turn in turns)
    for window_index, span in enumerate(
        compute_window_spans(token_counts, num_pinned, first_new, budget)
    ):
        turn_indices = [*range(num_pinned), *range(span.start, span.end)]
        turn_offsets = accumulate(
            (len(rendered[index]) for index in turn_indices), initial=0
        )
        loss_spans = [
            tuple(offset + bound for bound in chat_template.text_span(rendered[index]))
            for offset, index in zip(turn_offsets, turn_indices)
            if index >= span.new and turns[index]["role"] == ASSISTANT
        ]
        yield {
            "conv_id": section["conversation"]["id"],
            "section": section["section"],
            "window": window_index,
            "text": "".join(rendered[index] for index in turn_indices),
            "n_tokens": sum(token_counts[index] for index in turn_indices),
            "repeated_turns": (
                num_pinned + span.new - span.start if window_index or first_new else 0
            ),
            "loss_spans": loss_spans,
        }
