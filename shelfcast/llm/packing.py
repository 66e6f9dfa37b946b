"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Friesen and Langston, 1986; Crainic
et al., 2011). Pieces are placed longest first, each into the open sequence of any capacity with the
tightest fit. If none fits, a new sequence is opened with the lowest cost per token. Finally, each
sequence is resized to the cheapest capacity that holds its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.llm.tasks import Columns, map_groups
from shelfcast.sources.scratch import Scratch, materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_PER_WINDOW = 8192

_PLACEMENTS_SCHEMA = (
    "sequence_id long, capacity int, offset int, doc_id long, start long, length int"
)


def attention_costs(
    capacities: Iterable[int] = CAPACITIES,
    overhead: float = 128,
    break_even: float = 32768,
) -> dict[int, float]:
    """Return each capacity's cost in tokens: fixed overhead, token count and quadratic attention.

    At length ``break_even``, the attention cost equals the linear token cost.
    """
    return {
        capacity: overhead + capacity + capacity**2 / break_even
        for capacity in capacities
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    order_by: Sequence[str] = ("doc_id",),
    window: int = PIECES_PER_WINDOW,
) -> DataFrame:
    """Assign all tokens of ``docs``, given by ``doc_id`` and ``n_tokens``, to sequences.

    ``costs`` maps each allowed sequence length to its cost, and defaults to ``attention_costs``.
    Only documents that exceed the maximum length are split. Each output row places ``length``
    tokens from ``start`` of ``doc_id`` at ``offset`` in ``sequence_id``, of length ``capacity``.

    Pieces are packed ``window`` at a time, sorted by ``order_by``. Sequence ids increase with the
    windows, which preserves curriculum order. Every row is a separate document, even with a null
    or duplicate id. Rows without a positive ``n_tokens`` are skipped.
    """
    costs = dict(attention_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_capacity = max(costs)
    n_tokens = col("n_tokens").cast("long")
    nonempty_docs = docs.filter(n_tokens > 0).select(
        struct(*order_by).alias("place"), col("doc_id").cast("long"), n_tokens
    )
    with Scratch(docs.sparkSession) as scratch:
        nonempty_docs = with_exclusive_cumsum(
            nonempty_docs,
            "before",
            ceil(n_tokens / max_capacity),
            nonempty_docs.columns,
            scratch,
        )
        starts = posexplode(sequence(lit(0), n_tokens - 1, lit(max_capacity)))
        piece_index = col("before") + col("part")
        pieces = nonempty_docs.select("*", starts.alias("part", "start")).select(
            floor(piece_index / window).alias("window"),
            piece_index.alias("number"),
            "doc_id",
            "start",
            least(n_tokens - col("start"), lit(max_capacity)).alias("length"),
        )
        pack_pieces = partial(_place, costs=costs)
        return materialize(
            map_groups(pieces, ["window"], pack_pieces, _PLACEMENTS_SCHEMA)
        )


def assemble_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build padded sequences from placements and a table of token ``ids`` per ``doc_id``.

    Each sequence has its ``capacity``, that many ``ids``, and the ``doc_ids`` and ``lengths`` of
    its pieces, from which attention masks can be derived.
    """
    piece_tokens = F.slice("ids", col("start").cast("int") + 1, col("length")).alias(
        "ids"
    )
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", piece_tokens))
    )
    sequences = placements.join(tokens.select("doc_id", "ids"), "doc_id")
    sequences = sequences.groupBy("sequence_id", "capacity").agg(pieces.alias("pieces"))
    token_ids = flatten("pieces.ids")
    padding = array_repeat(lit(pad_id), col("capacity") - F.size(token_ids))
    return sequences.select(
        "sequence_id",
        "capacity",
        concat(token_ids, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack the lengths in order, returning the bin id, final bin capacity and offset of each."""
    open_bins: list[tuple[int, int]] = []
    loads, placements, remaining_tokens = [], [], sum(lengths)
    for length in lengths:
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            # A bin's usable capacity is capped by the number of tokens left to pack.
            unit_costs = [
                (costs[size] / min(size, remaining_tokens), size)
                for size in costs
                if size >= length
            ]
            free_space, bin_id = min(unit_costs)[1], len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((costs[size], size) for size in costs if size >= load)[1] for load in loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def _place(pieces: pa.RecordBatch, costs: Mapping[int, float]) -> Columns:
    pieces = pieces.sort_by([("length", "descending"), ("number", "ascending")])
    bin_ids, capacities, offsets = np.array(
        pack_best_fit(pieces["length"].to_pylist(), costs)
    ).T
    sequence_ids = pieces["number"].to_numpy().min() + bin_ids
    return [
        sequence_ids,
        capacities,
        offsets,
        pieces["doc_id"],
        pieces["start"],
        pieces["length"],
    ]
