"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

Each window of ``length`` bytes gets a *route*, a partition key that depends only on its content,
so identical windows land in the same partition. Consecutive windows with the same route are
shuffled as one *piece*. Each task shards its pieces, merges the shards' Burrows-Wheeler transforms,
and finds repeats from the common prefixes. Hashes only determine partitioning; duplicates are
identified by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.functions.joins import get_shuffle_partitions, union_all
from shelfcast.llm import bwt
from shelfcast.llm.anchors import Anchors
from shelfcast.llm.arrays import (
    merge_spans,
    merge_signed_spans,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.key_filter import (
    BloomFilter,
    broadcast_bloom_filter,
    apply_bloom_filter,
)
from shelfcast.llm.tasks import Columns, map_batches, map_partitions
from shelfcast.llm.texts import Texts
from shelfcast.sources.scratch import Scratch, materialize

# Texts are split into overlapping chunks of this many windows, which caps the size of a piece.
CHUNK_WINDOWS = 2**14
# Anchors with up to this many occurrences are routed by chunk; more frequent ones by anchor hash.
MAX_FOLLOWERS = 8
MAX_ROUTE_BYTES = 2**20
BATCH_BYTES = 2**17

_PIECES_SCHEMA = "route long, doc_id long, start long, text binary"
_SPANS_SCHEMA = "doc_id long, start long, end long, sign int"
_RESULT_SCHEMA = """
    doc_id long, n_bytes long, spans array<struct<start: long, end: long>>,
    kept_bytes binary, text string
"""


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    carry: Sequence[str] = (),
    max_route_bytes: int = MAX_ROUTE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are matched against the
    original input, may overlap, and never cross document boundaries. Returns each document's
    original ``n_bytes``, the maximal removed ``spans`` as byte offsets, the ``kept_bytes``, and
    their decoded ``text``, which omits partial characters left at span boundaries. The ``carry``
    passthrough columns are appended unless they collide with an output column name.

    See ``prepare_documents`` for the input format. Texts shorter than ``length`` are unchanged.
    ``max_route_bytes`` limits memory use per task and doesn't affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    carry = [
        name for name in carry if name not in StructType.fromDDL(_RESULT_SCHEMA).names
    ]
    texts = prepare_documents(docs, *carry).withColumn(
        "text", col("text").cast("binary")
    )
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_duplicate_spans(
            texts.drop(*carry), length, max_route_bytes, scratch
        )
        signed_spans = collect_list(struct("start", "end", "sign")).alias("spans")
        spans = materialize(spans.groupBy("doc_id").agg(signed_spans))
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *texts.select(carry).schema]
    ).toDDL()
    return map_batches(
        texts.join(spans, "doc_id", "left"), partial(_remove_spans, length), schema
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return signed spans of window starts that sum to 1 at duplicates and 0 elsewhere.

    Every candidate window contributes +1, and first occurrences also contribute -1. A duplicated
    passage thus forms one span however many pieces it was split into, and duplicates never need
    to be looked up.

    A passage shared by many documents makes its route a hot key, so pieces are deduplicated before
    the shuffle. If a route is still too large because the surrounding text differs, it is split
    using wider anchors. The widest anchor is the whole window, which leaves one string per route.
    """
    widths = sorted({max(1, length * tenths // 10) for tenths in (3, 6, 9, 10)})
    pieces = _find_candidate_pieces(
        _split_into_chunks(texts, length), length, widths.pop(0), scratch
    )
    pieces, final_pieces = scratch.keep(pieces), []
    extents = pieces.select(
        "doc_id", "start", (F.length("text") - length + 1).alias("windows")
    )
    while True:
        unique_pieces = scratch.keep(_deduplicate_pieces(pieces))
        route_sizes = unique_pieces.groupBy("route").agg(
            F.sum(F.length("text")).alias("size")
        )
        hot_routes = scratch.keep(
            route_sizes.filter(col("size") > max_bytes).select("route")
        )
        if not widths or hot_routes.isEmpty():
            final_pieces.append(unique_pieces)
            break
        final_pieces.append(unique_pieces.join(hot_routes, "route", "left_anti"))
        reroute = partial(_reroute, length=length, width=widths.pop(0))
        pieces = map_batches(
            unique_pieces.join(hot_routes, "route", "left_semi"),
            reroute,
            _PIECES_SCHEMA,
        )
    partitioned = union_all(final_pieces).repartition(
        get_shuffle_partitions(texts), "route"
    )
    partitioned = partitioned.sortWithinPartitions("route", "doc_id", "start")
    find_first = partial(_find_first_occurrences, length=length)
    first_occurrences = map_partitions(
        partitioned, find_first, _SPANS_SCHEMA, BATCH_BYTES
    )
    return union_all(
        [first_occurrences, map_batches(extents, _candidate_spans, _SPANS_SCHEMA)]
    )


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one."""
    starts = sequence(lit(0), F.length("text") - length, lit(CHUNK_WINDOWS))
    chunk = substring("text", col("start") + 1, CHUNK_WINDOWS + length - 1)
    return (
        texts.filter(F.length("text") >= length)
        .withColumn("start", explode(starts))
        .select("doc_id", col("start").cast("long"), chunk.alias("text"))
    )


def _find_candidate_pieces(
    chunks: DataFrame, length: int, width: int, scratch: Scratch
) -> DataFrame:
    """Return the pieces whose anchors occur more than once. Only these can contain duplicates.

    A rare anchor is routed by the hash of one of the chunks that contain it. All anchors of a
    duplicated passage then share a route, so the passage is not fragmented.
    """
    keyed_chunks = chunks.select(F.hash("doc_id", "start").alias("home"), "text")
    find_occurrences = partial(_places, length=length, width=width)
    occurrences = map_batches(
        keyed_chunks, find_occurrences, "anchor long, home int", BATCH_BYTES
    )
    route = when(count("*") <= MAX_FOLLOWERS, F.min("home")).otherwise(col("anchor"))
    anchors = occurrences.groupBy("anchor").agg(
        route.alias("route"), count("*").alias("places")
    )
    routes = scratch.keep(anchors.filter("places > 1").drop("places"))

    anchor_filter = broadcast_bloom_filter(routes.select("anchor"))
    find_runs = partial(
        _find_anchor_runs, length=length, width=width, shared=anchor_filter
    )
    schema = "doc_id long, start long, offset int, windows int, anchor long"
    runs = map_batches(chunks, find_runs, schema, BATCH_BYTES).join(routes, "anchor")
    sorted_runs = sort_array(collect_list(struct("offset", "windows", "route")))
    runs = scratch.keep(runs.groupBy("doc_id", "start").agg(sorted_runs.alias("runs")))
    candidates = apply_bloom_filter(chunks, runs.select("doc_id")).join(
        runs, ["doc_id", "start"]
    )
    return map_batches(
        candidates,
        partial(_merge_adjacent_runs, length=length),
        _PIECES_SCHEMA,
        BATCH_BYTES,
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces by route and text, keeping the earliest occurrence."""
    earliest = F.min(struct("doc_id", "start")).alias("place")
    return (
        pieces.groupBy("route", "text").agg(earliest).select("route", "place.*", "text")
    )


def _candidate_spans(extents: pa.RecordBatch) -> Columns:
    doc_ids, starts, window_counts = (column.to_numpy() for column in extents.columns)
    spans = merge_signed_spans(
        doc_ids, starts, starts + window_counts, np.ones_like(doc_ids)
    )
    return [*spans, np.full(len(spans[0]), 1)]


def _places(chunks: pa.RecordBatch, length: int, width: int) -> Columns:
    texts = Texts.of(chunks["text"])
    positions, anchors = Anchors(texts, length, width).places()
    return [anchors, chunks["home"].take(texts.text_at(positions))]


def _find_anchor_runs(
    chunks: pa.RecordBatch, length: int, width: int, shared: Broadcast[BloomFilter]
) -> Columns:
    texts = Texts.of(chunks["text"])
    runs = Anchors(texts, length, width).runs()
    is_candidate = shared.value.may_hold(runs[2])
    starts, window_counts, anchors = (column[is_candidate] for column in runs)
    rows = texts.text_at(starts)
    chunk_keys = chunks.select(["doc_id", "start"]).take(rows).columns
    return [*chunk_keys, starts - texts.offsets[rows], window_counts, anchors]


def _merge_adjacent_runs(chunks: pa.RecordBatch, length: int) -> Columns:
    """Merge adjacent runs with the same route into a single piece."""
    texts = Texts.of(chunks["text"])
    offsets, window_counts, routes = (
        field.to_numpy() for field in chunks["runs"].flatten().flatten()
    )
    starts = np.repeat(texts.offsets[:-1], chunks["runs"].value_lengths()) + offsets
    cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
    first_runs = np.flatnonzero(
        run_start_mask(routes, cumulative_gaps, texts.text_at(starts))
    )
    sizes = np.add.reduceat(window_counts, first_runs) + length - 1
    return _build_pieces(chunks, texts, starts[first_runs], sizes, routes[first_runs])


def _reroute(pieces: pa.RecordBatch, length: int, width: int) -> Columns:
    texts = Texts.of(pieces["text"])
    starts, window_counts, anchors = Anchors(texts, length, width).runs()
    return _build_pieces(pieces, texts, starts, window_counts + length - 1, anchors)


def _build_pieces(
    batch: pa.RecordBatch,
    texts: Texts,
    starts: np.ndarray,
    sizes: np.ndarray,
    routes: np.ndarray,
) -> Columns:
    rows = texts.text_at(starts)
    doc_offsets = batch["start"].to_numpy()[rows] + starts - texts.offsets[rows]
    data = texts.data.tobytes()
    content = [
        data[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return [routes, batch["doc_id"].take(rows), doc_offsets, content]


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Yield spans with sign -1 for the windows that have no earlier occurrence."""
    for pieces in _align_batches_to_routes(batches):
        texts = Texts.of(pieces["text"])
        all_rows = np.arange(pieces.num_rows)
        rows, offsets = bwt.find_repeated_substrings(texts, length)
        repeat_spans = merge_spans(rows, offsets, offsets + 1)
        full_spans = (
            all_rows,
            np.zeros_like(all_rows),
            np.diff(texts.offsets) - length + 1,
        )
        signs = np.repeat([1, -1], [len(all_rows), len(repeat_spans[0])])
        rows, starts, ends = merge_signed_spans(
            *map(np.concatenate, zip(full_spans, repeat_spans)), signs
        )
        doc_ids = pieces["doc_id"].take(rows)
        piece_starts = pieces["start"].to_numpy()[rows]
        yield [
            doc_ids,
            piece_starts + starts,
            piece_starts + ends,
            np.full(len(rows), -1),
        ]


def _align_batches_to_routes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no route is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_route_start = run_offsets(batch["route"].to_numpy())[-2]
        if last_route_start or pending and pending[0]["route"][0] != batch["route"][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_route_start)])
            pending = []
        pending.append(batch.slice(last_route_start))
    if pending:
        yield pa.concat_batches(pending)


def _remove_spans(length: int, batch: pa.RecordBatch) -> Columns:
    rows = np.repeat(
        np.arange(batch.num_rows), batch["spans"].value_lengths().fill_null(0)
    )
    signed_spans = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    rows, starts, ends = merge_signed_spans(rows, *signed_spans)
    rows, starts, ends = merge_spans(rows, starts, ends + length - 1)
    offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    texts = batch["text"].to_pylist()
    retained_parts = [
        [
            text[start:end]
            for start, end in zip([0, *ends[first:last]], [*starts[first:last], None])
        ]
        for text, (first, last) in zip(texts, pairwise(offsets))
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        batch["doc_id"],
        [len(text) for text in texts],
        pa.ListArray.from_arrays(offsets, spans),
        [b"".join(parts) for parts in retained_parts],
        [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in retained_parts
        ],
        *batch.drop_columns(["doc_id", "text", "spans"]).columns,
    ]
