"""Within-document repetition scoring using a word-level suffix array."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from shelfcast.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hash64,
    segment_sums,
)
from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.suffix_arrays import suffix_array_with_lcp
from shelfcast.llm.tasks import Columns, map_batches
from shelfcast.llm.texts import Texts, Words

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,
    spans array<struct<start: long, end: long>>
"""


def score_repetition(
    docs: DataFrame,
    min_words: int = 5,
    max_coverage: float = 0.2,
    max_repeat_words: int = 100,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each document on the passages of at least ``min_words`` words that repeat within it.

    Returns the ``carry`` passthrough columns plus:

    - ``n_words`` and ``word_chars``: the word count and the number of code points in those words;
    - ``spans``: the union of all occurrences, including the first, as code point offsets;
    - ``n_repeat_words`` and ``repeat_chars``: the same counts within the spans, and ``covered``,
      the ratio of ``repeat_chars`` to ``word_chars``;
    - ``longest_repeat``: the longest repeat in words, allowing overlapping occurrences;
    - ``kept``: true unless ``max_coverage`` or ``max_repeat_words`` is exceeded.

    Rows are scored independently, regardless of id, with no shuffle. Null or empty text has no
    repeats and is kept. A metric column replaces a passthrough column of the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = docs.select(struct(*carry).alias("carried"), text_or_empty())
    schema = f"{rows.select('carried').schema.toDDL()}, {_METRICS_SCHEMA}"
    metrics = map_batches(
        rows, partial(_compute_repetition_metrics, min_words=min_words), schema
    )
    coverage = col("repeat_chars") / greatest("word_chars", lit(1))
    passes_filter = (coverage <= max_coverage) & (
        col("longest_repeat") <= max_repeat_words
    )
    scored = metrics.withColumns({"covered": coverage, "kept": passes_filter})
    metric_cols = scored.columns[1:]
    passthrough_cols = [
        col("carried")[name].alias(name) for name in carry if name not in metric_cols
    ]
    return scored.select(*passthrough_cols, *metric_cols)


def find_maximal_repeats(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and length of each repeat occurrence not inside a longer one.

    Suffixes that share a repeat form an LCP interval of the suffix array. The depth of a suffix's
    innermost interval is the larger of its LCPs with its two neighbours, which makes that repeat
    right-maximal. It is also left-maximal unless a longer repeat starts at the previous word.
    """
    text_indices = offsets_to_segment_ids(words.offsets)
    sentinels = mix_hash64(np.arange(len(words.offsets) - 1))
    # Salt word hashes with their text's sentinel to prevent matches across texts in a batch.
    symbols = np.insert(
        words.hashes ^ sentinels[text_indices], words.offsets[1:], sentinels
    )
    suffixes, lcp = suffix_array_with_lcp(symbols)
    depths = np.empty_like(lcp)
    depths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    depths = depths[np.arange(len(text_indices)) + text_indices]
    starts = np.flatnonzero((depths >= min_words) & (depths >= np.roll(depths, 1)))
    return starts, depths[starts]


def _compute_repetition_metrics(batch: pa.RecordBatch, min_words: int) -> Columns:
    texts = Texts.of(batch["text"])
    words = texts.words()
    starts, lengths = find_maximal_repeats(words, min_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    text_indices = texts.text_at(words.starts[starts])
    np.maximum.at(longest_repeat, text_indices, lengths)
    text_indices, starts, ends = merge_spans(text_indices, starts, starts + lengths)
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    char_offsets = lengths_to_offsets((texts.data & 0xC0) != 0x80)
    word_starts = char_offsets[words.starts]
    word_ends = char_offsets[words.ends]
    cumulative_chars = lengths_to_offsets(word_ends - word_starts)
    text_starts = char_offsets[texts.offsets[text_indices]]
    spans = pa.StructArray.from_arrays(
        [word_starts[starts] - text_starts, word_ends[ends - 1] - text_starts],
        ["start", "end"],
    )
    return [
        batch["carried"],
        np.diff(words.offsets),
        np.diff(cumulative_chars[words.offsets]),
        segment_sums(ends - starts, span_offsets),
        segment_sums(cumulative_chars[ends] - cumulative_chars[starts], span_offsets),
        longest_repeat,
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
