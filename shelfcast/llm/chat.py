"""Format conversations and derive loss masks, treating the chat template as a black box.

A template is any function from turns to text. Diffing the output of successive prefixes gives each
turn's span, and rendering the turn with two placeholders locates its content. A template that
changes earlier output, for example by dropping old reasoning, is said to *rewrite history*.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from shelfcast.functions.joins import null_safe_join_condition
from shelfcast.llm.chat_template import Turn, render_turns
from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.llm.tasks import Columns, map_partitions
from shelfcast.sources.scratch import Scratch, materialize

ChatTemplate = Callable[[Sequence[Turn]], str]

MAX_TURNS = 256
EXAMPLES_PER_BATCH = 128

# The placeholders must differ in both their first and last characters.
_PLACEHOLDER_TEXTS = "0", "1"

_EXAMPLES_SCHEMA = """
    conv_id long, first_turn long, text string, rewritten boolean,
    spans array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean
    >>
"""


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its content in the rendered output."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    loss: bool


@dataclass
class ChatExample:
    """A rendered training example with spans for the turns from index ``first_turn`` onward."""

    first_turn: int
    text: str = ""
    rewritten: bool = False
    spans: list[TurnSpan] = field(default_factory=list)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = render_turns,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into training examples.

    Each example has a ``conv_id``, the rendered ``text`` and the ``spans`` of its turns, starting
    at index ``first_turn``. The loss mask covers the content of spans where ``loss`` is true.

    Most conversations produce one example. A new example starts every ``max_turns`` turns, which
    bounds the cost of rendering prefixes and distributes very long conversations across tasks. One
    also starts when the template rewrites history, and the previous example is then marked
    ``rewritten``. In both cases, every turn has exactly one span.

    Rows are not deduplicated. They are ordered by ``turn`` with nulls last, then by role and text.
    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation.
    """
    role = coalesce("role", lit("")).alias("role")
    df = turns_df.select(col("conv_id").cast("long"), "turn", role, text_or_empty())
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    df = _split_conversations(df, sort_cols, max_turns).repartition("conv_id", "part")
    df = df.sortWithinPartitions("conv_id", "part", *sort_cols).drop("turn")
    render = partial(_render_parts, template=template, loss_roles=loss_roles)
    return map_partitions(df, render, _EXAMPLES_SCHEMA)


def render_examples(
    turns: Sequence[Turn], template: ChatTemplate, loss_roles: Collection[str]
) -> list[ChatExample]:
    """Build examples by rendering each conversation prefix and diffing consecutive outputs.

    A template may replace whatever follows the last turn's content, such as an end marker. If it
    changes anything earlier, the previous output is kept as a separate example, so each turn is
    trained in the context it had when it was the latest turn.
    """
    examples = [ChatExample(0)]
    for index, turn in enumerate(turns):
        example, output = examples[-1], template(turns[: index + 1])
        probe_a, probe_b = (
            template([*turns[:index], Turn(turn.role, text)])
            for text in _PLACEHOLDER_TEXTS
        )
        text_start = _common_prefix_length(output, probe_a, probe_b)
        reversed_suffixes = (
            text[text_start:][::-1] for text in (output, probe_a, probe_b)
        )
        text_end = len(output) - _common_prefix_length(*reversed_suffixes)
        start = min(_common_prefix_length(example.text, output), text_start)
        if example.spans and start < example.spans[-1].text_end:
            example.rewritten = True
            examples.append(example := ChatExample(index))
            start = text_start - _turn_header_length(turns[: index + 1], template)
        elif example.spans:
            example.spans[-1] = example.spans[-1]._replace(end=start)
        is_loss_role = turn.role in loss_roles
        example.spans.append(
            TurnSpan(turn.role, start, len(output), text_start, text_end, is_loss_role)
        )
        example.text = output
    return examples


def _turn_header_length(turns: Sequence[Turn], template: ChatTemplate) -> int:
    """Return the last turn's header length, using placeholder content to avoid history rewrites."""
    *history, last_turn = (Turn(turn.role, _PLACEHOLDER_TEXTS[0]) for turn in turns)
    probe_a, probe_b = (
        template([*history, Turn(last_turn.role, text)]) for text in _PLACEHOLDER_TEXTS
    )
    return _common_prefix_length(probe_a, probe_b) - _common_prefix_length(
        probe_a, probe_b, template(history)
    )


def _common_prefix_length(first: str, *others: str) -> int:
    """Return the length of the strings' longest common prefix, using binary search."""
    length = len(first)
    for other in others:
        low, high = 0, min(length, len(other))
        # Start near the end of the shorter string, where rendered outputs usually diverge.
        mid = max(high - 64, (high + 1) // 2)
        while low < high:
            if other.startswith(first[low:mid], low):
                low = mid
            else:
                high = mid - 1
            mid = (low + high + 1) // 2
        length = low
    return length


def _split_conversations(
    turns_df: DataFrame, sort_cols: list, max_turns: int
) -> DataFrame:
    """Add ``part``, the index of the first turn in each chunk of up to ``max_turns`` turns.

    Row numbers are computed only for conversations longer than ``max_turns``.
    """
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_convs_df = materialize(
        turn_counts_df.filter(col("count") > max_turns).select("conv_id")
    ).alias("long")
    unsplit_df = turns_df.withColumn("part", lit(0).cast("long")).alias("turn")
    if long_convs_df.isEmpty():
        return unsplit_df
    join_condition = null_safe_join_condition("turn", "long", ["conv_id"])
    with Scratch(turns_df.sparkSession) as scratch:
        split_df = unsplit_df.join(long_convs_df, join_condition, "left_semi")
        split_df = with_exclusive_cumsum(
            split_df, "number", lit(1), sort_cols, scratch, ["conv_id"]
        )
        split_df = split_df.withColumn(
            "part", col("number") - col("number") % max_turns
        ).drop("number")
        return unsplit_df.join(long_convs_df, join_condition, "left_anti").unionByName(
            materialize(split_df)
        )


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    loss_roles: Collection[str],
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    parts = groupby(rows, lambda row: (row["conv_id"], row["part"]))
    examples = (
        (
            conv_id,
            part + example.first_turn,
            example.text,
            example.rewritten,
            example.spans,
        )
        for (conv_id, part), part_rows in parts
        for example in render_examples(
            [Turn(row["role"], row["text"]) for row in part_rows], template, loss_roles
        )
    )
    while batch := list(islice(examples, EXAMPLES_PER_BATCH)):
        yield list(zip(*batch))
