"""Split conversations into context-length examples that train on each assistant turn once."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourmill.llm.chat_template import ASSISTANT, SYSTEM, ChatTemplate
from fourmill.llm.corpus import limit_batch_bytes
from fourmill.llm.token_counts import Vocabulary
from fourmill.operators.lists import sorted_positions
from fourmill.operators.skew import Measured, compact, join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize

register_module_by_value(__name__)

WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns int, n_repeated int, is_last boolean, "
    "n_tokens bigint, text string, loss_spans array<struct<start: int, end: int>>"
)

_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size, including delimiters, and on the history it may repeat.

    A new window also starts at every multiple of ``segment_turns``, so a very long conversation
    can be processed by many tasks in parallel.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens:
            raise ValueError("the history must leave room for new turns")
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("a segment must be longer than the history")


class Span(NamedTuple):
    """A window's turn indices: ``[history, start)`` are repeated and ``[start, end)`` are new."""

    history: int
    start: int
    end: int


class _Turn(NamedTuple):
    conv_id: int
    segment: int
    is_context: bool
    in_last_segment: bool
    role: str
    opening: str
    body: str
    closing: str


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary | None = None,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split conversations (``conv_id, turn, role, text``) into windows at turn boundaries.

    A window contains the system turn, if the conversation starts with one, then the most recent
    turns within the history limits, then as many new turns as fit. The output columns are:

    - ``first_turn, n_turns``: the zero-based index of the first new turn and the new turn count;
    - ``n_repeated``: the number of leading turns included only as context;
    - ``is_last``: whether this is the conversation's last window;
    - ``text, n_tokens``: the formatted text and the sum of its turns' token counts;
    - ``loss_spans``: the start and end offsets of each new assistant turn's text, in code points.

    Turns are never split. An oversized turn gets its own window, with ``n_tokens`` over budget,
    and a system turn that fills the budget is not repeated. A null text or role is treated as
    empty, and invalid UTF-8 becomes U+FFFD. Rows are ordered by turn (nulls last), role and text;
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` and extra columns are
    ignored, and empty input produces no windows.
    """
    spark = turns.sparkSession
    limit_batch_bytes(spark)
    role_expr, text_expr = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    entries = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        f"struct(turn IS NULL AS late, turn, {role_expr}, {text_expr}) AS entry",
    )
    segments = _assign_segments(entries, budget).repartition("conv_id", "segment")
    opening, closing = template.marks(col("entry.role"))
    delimited_turns = segments.sortWithinPartitions(
        "conv_id", "segment", "position", "entry"
    ).select(
        *("conv_id", "segment", "is_context", "in_last_segment", "entry.role"),
        *(opening, template.escape(col("entry.text")), closing),
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary or Vocabulary.read())
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))
    format_func = partial(
        _format_batches, broadcast_vocab, budget, template.start, schema
    )
    return delimited_turns.toDF(*_Turn._fields).mapInArrow(format_func, WINDOW_SCHEMA)


def choose_spans(
    token_counts: Sequence[int],
    assistant_mask: Sequence[bool],
    start: int,
    max_tokens: int,
    budget: WindowBudget,
) -> Iterator[Span]:
    """Split the turns from ``start`` onward into spans of up to ``max_tokens``, using prefix sums.

    History is trimmed to fit the next assistant turn, and a span ends on an assistant turn if it
    contains one, which keeps a prompt and its response together whenever possible.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    boundaries = [
        *(i + 1 for i, is_assistant in enumerate(assistant_mask) if is_assistant),
        len(token_counts),
    ]
    while start < len(token_counts):
        required_tokens = (
            prefix_sums[boundaries[bisect_right(boundaries, start)]]
            - prefix_sums[start]
        )
        history_budget = min(
            budget.history_tokens,
            max_tokens
            - (
                required_tokens
                if required_tokens <= max_tokens
                else token_counts[start]
            ),
        )
        min_history_start = max(start - budget.history_turns, 0)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + max_tokens) - 1,
            start + 1,
        )
        end = max(
            boundaries[bisect_right(boundaries, start) : bisect_right(boundaries, end)],
            default=end,
        )
        yield Span(history_start, start, end)
        start = end


def _assign_segments(entries: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to segments. Positions are computed only for multi-segment conversations."""
    turn_counts = entries.groupBy("conv_id").count()
    long_convs = compact(turn_counts.where(col("count") > budget.segment_turns))
    single_segment_exprs = (
        "0L AS position",
        "0L AS segment",
        "false AS is_context",
        "true AS in_last_segment",
    )
    if not long_convs.rows:
        return entries.selectExpr("*", *single_segment_exprs)
    short_conv_entries = join_lookup(
        entries, long_convs.pick("conv_id"), "conv_id", "left_anti"
    )
    return short_conv_entries.selectExpr("*", *single_segment_exprs).unionByName(
        _split_long_conversations(entries, long_convs, budget)
    )


def _split_long_conversations(
    entries: DataFrame, long_convs: Measured, budget: WindowBudget
) -> DataFrame:
    """Split long conversations into segments, copying the system turn and history into each."""
    segment_size = budget.segment_turns
    entries = join_lookup(entries, long_convs.pick("conv_id"), "conv_id", "left_semi")
    indexed_df = materialize(sorted_positions(entries, "conv_id", "entry"))
    indexed_df = indexed_df.withColumn("segment", expr(f"position DIV {segment_size}"))
    history = indexed_df.where(
        f"position % {segment_size} >= {segment_size - budget.history_turns}"
    )
    later_segments = indexed_df.where(
        f"position > 0 AND position % {segment_size} = 0"
    ).select("conv_id", "segment")
    system_turns = indexed_df.where(
        (col("position") == 0) & (col("entry.role") == SYSTEM)
    )
    segment_entries = indexed_df.union(
        history.withColumn("segment", col("segment") + 1)
    ).unionByName(
        join_lookup(later_segments, compact(system_turns.drop("segment")), "conv_id")
    )
    return (
        join_lookup(segment_entries, long_convs, "conv_id")
        .where(f"segment * {segment_size} < count")
        .withColumn("is_context", expr(f"position < segment * {segment_size}"))
        .withColumn("in_last_segment", expr(f"(segment + 1) * {segment_size} >= count"))
        .drop("count")
    )


def _format_batches(
    vocabulary: Broadcast,
    budget: WindowBudget,
    start_mark: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    turns = (
        _Turn(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    windows = (
        window
        for _, segment in groupby(turns, attrgetter("conv_id", "segment"))
        for window in _build_windows(
            list(segment), vocabulary.value, budget, start_mark
        )
    )
    while chunk := list(islice(windows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _build_windows(
    turns: list[_Turn], vocabulary: Vocabulary, budget: WindowBudget, start_mark: str
) -> Iterator[dict]:
    token_counts = [
        vocabulary.count(turn.opening + turn.body + turn.closing) for turn in turns
    ]
    overhead = vocabulary.count(start_mark)
    n_context = sum(turn.is_context for turn in turns)
    for indices, first_new in _plan_window_layouts(
        turns, token_counts, budget.tokens - overhead, budget
    ):
        text, loss_spans = start_mark, []
        for i in indices:
            turn = turns[i]
            start = len(text) + len(turn.opening)
            if turn.role == ASSISTANT and i >= first_new:
                loss_spans.append({"start": start, "end": start + len(turn.body)})
            text += turn.opening + turn.body + turn.closing
        yield {
            "conv_id": turns[0].conv_id,
            "first_turn": turns[0].segment * budget.segment_turns
            + first_new
            - n_context,
            "n_turns": indices[-1] + 1 - first_new,
            "n_repeated": indices.index(first_new),
            "is_last": turns[0].in_last_segment and indices[-1] == len(turns) - 1,
            "n_tokens": overhead + sum(token_counts[i] for i in indices),
            "text": text,
            "loss_spans": loss_spans,
        }


def _plan_window_layouts(
    turns: list[_Turn], token_counts: list[int], max_tokens: int, budget: WindowBudget
) -> Iterator[tuple[list[int], int]]:
    """Yield each window's turn indices within the segment and the index of its first new turn."""
    n_context = sum(turn.is_context for turn in turns)
    # After the first segment, only a context turn in excess of the history is the system turn.
    n_system = int(
        n_context > budget.history_turns
        if turns[0].segment
        else turns[0].role == SYSTEM
    )
    pinned = [0] if n_system and token_counts[0] < max_tokens and len(turns) > 1 else []
    if n_system and not pinned and not n_context:
        yield [0], 0
    assistant_mask = [turn.role == ASSISTANT for turn in turns[n_system:]]
    max_tokens -= token_counts[0] * len(pinned)
    for span in choose_spans(
        token_counts[n_system:],
        assistant_mask,
        max(n_context - n_system, 0),
        max_tokens,
        budget,
    ):
        first_new = (
            0 if pinned and not n_context and span.start == 0 else n_system + span.start
        )
        yield [*pinned, *range(n_system + span.history, n_system + span.end)], first_new
