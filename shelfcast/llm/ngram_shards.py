"""Bringing the n-grams that were *learnt* and those that are *asked* about together by context.

An n-gram shares its last word but one with its suffixes down to the bigram, and with all n-grams
of their contexts. Dealt by that word, all these lengths meet in one shard. A *hot* word would fill
its shard, so its n-grams are dealt anew for each length: by their context, or by all their words
if the context is hot too. Rows travel packed, one parcel per shard, which keeps shuffles small.
Every shard sends parcels to every other, so there are only as many shards as the text calls for.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfcast.functions.joins import union_all
from shelfcast.llm.arrays import run_offsets, mix_hash64
from shelfcast.llm.ngrams import EMPTY_NGRAM_KEY, WordNgrams
from shelfcast.llm.tasks import Columns, map_batches, map_partitions
from shelfcast.llm.texts import Texts

# A shard gets the n-grams of at most this much text. It holds only the learnt ones.
SHARD_BYTES = 2**22
HOT_OCCURRENCES = 2**17
MAX_HOT_CONTEXTS = 2**16
_PROBE_HITS = 64
_MAX_BUFFERED_ROWS = 2**17
# Words are hashed to buckets, from which slices of equal load are put together.
_NUM_BUCKETS = 2**10
# A bucket that the sample missed counts as this part of a hit.
_UNSEEN_LOAD = 0.5
# Adding up results takes little time and no memory, so one task can do it for several shards.
_SHARDS_PER_SUM = 8

# The kinds of parcel, in the order in which a shard reads them.
_RESULTS, _LEARNT, _ASKED = range(3)
_PACKED_ROWS_SCHEMA = "shard int, kind int, rows binary"

Fields = list[tuple[str, type]]
ShardFunction = Callable[[list[np.ndarray], Iterable[np.ndarray]], Iterable[np.ndarray]]

_TRAINING_FIELDS: Fields = [("count", np.int64)]
# An asked n-gram sets out with its document alone, and gains the rest when it is first shortened.
_INITIAL_QUERY_FIELDS: Fields = [("doc_id", np.int64)]
_QUERY_FIELDS: Fields = [
    *_INITIAL_QUERY_FIELDS,
    ("n_known", np.int64),
    ("bonus", np.float64),
    ("log10_prob", np.float64),
]


@dataclass(frozen=True)
class AggregationSpec:
    """The shape of a result, whose ``values`` add up over rows with equal ``keys``."""

    keys: Fields
    values: Fields

    def rows(self, size: int, **columns: np.ndarray | int) -> np.ndarray:
        """Rows of this shape. Columns that are left out hold 0."""
        return _make_records(np.dtype(self.keys + self.values), size, **columns)

    def fold(self, rows: np.ndarray) -> np.ndarray:
        """Sort the rows by their first key, and add up neighbours whose keys are all equal."""
        rows = rows.take(np.argsort(rows[self.keys[0][0]], kind="stable"))
        firsts = run_offsets(*[rows[name] for name, _ in self.keys])[:-1]
        folded = rows.take(firsts)
        for name, _ in self.values:
            folded[name] = np.add.reduceat(rows[name], firsts)
        return folded


@dataclass(frozen=True)
class NgramShards:
    """How n-grams of up to ``order`` words are dealt.

    No result depends on which are ``hot``, on the buckets' ``loads`` or on the ``count`` of shards.
    """

    order: int
    hot: pd.Index
    loads: np.ndarray
    count: int = 1

    @classmethod
    def fitting(cls, texts: DataFrame, order: int) -> "NgramShards":
        """Shards for learning the texts. A thin sample tells their hot contexts and loads."""
        rate = min(1.0, _PROBE_HITS / HOT_OCCURRENCES)

        def probe(batch: pa.RecordBatch) -> Columns:
            ngrams = WordNgrams(Texts.of(batch["text"]), order)
            tokens = np.flatnonzero(
                np.random.default_rng(0).random(ngrams.offsets[-1]) < rate
            )
            contexts = [ngrams.keys(length, tokens) for length in range(1, order)]
            keys = np.concatenate([_bucket_ids(ngrams.keys(1, tokens)), *contexts])
            return [keys, np.arange(order).repeat(len(tokens))]

        hits = (
            map_batches(texts, probe, "key long, length long")
            .groupBy("key", "length")
            .count()
        )
        is_bucket = col("length") == 0
        hits = hits.where(is_bucket | (col("count") >= rate * HOT_OCCURRENCES))
        hits = hits.orderBy(~is_bucket, desc("count"), "key").limit(
            _NUM_BUCKETS + MAX_HOT_CONTEXTS
        )
        keys, lengths, counts = np.array(hits.collect(), np.int64).reshape(-1, 3).T
        # A hot word counts again, because its n-grams are dealt again.
        loads = np.bincount(
            _bucket_ids(keys[lengths <= 1]), counts[lengths <= 1], _NUM_BUCKETS
        )
        return cls(
            order, pd.Index(keys[lengths > 0]).unique(), np.maximum(loads, _UNSEEN_LOAD)
        )

    def sized(self, slice_bytes: int, cores: int) -> "NgramShards":
        """Enough shards for slices with so much text, in full waves of one shard per core."""
        return replace(self, count=cores * (1 + slice_bytes // (cores * SHARD_BYTES)))

    def slices(self, n_slices: int) -> np.ndarray:
        """The slice of each bucket. From the heaviest on, each goes to the lightest slice."""
        slices = np.empty(_NUM_BUCKETS, np.int64)
        totals = np.zeros(n_slices)
        for bucket in np.argsort(-self.loads, kind="stable"):
            slices[bucket] = totals.argmin()
            totals[slices[bucket]] += self.loads[bucket]
        return slices

    def visit(
        self,
        texts: list[DataFrame],
        number: int,
        n_slices: int,
        work: ShardFunction,
        sums: AggregationSpec,
    ) -> DataFrame:
        """Do ``work`` in every shard of one slice of the n-grams, and give its partial ``sums``.

        Texts that have a ``doc_id`` are asked about, and the others learnt. ``work`` gets the
        distinct learnt n-grams of each length from the longest, and batches of asked ones. A
        learnt ``count`` says how many different words precede the n-gram, or how often it occurs
        if none can. Only the counts of unigrams are partial. ``work`` yields rows of ``sums``,
        and the asked n-grams that ``part`` sends on.
        """

        def send(
            rows: DataFrame, step: Callable[..., Iterable[np.ndarray]]
        ) -> DataFrame:
            return map_partitions(
                rows,
                lambda batches: self._pack(step(batches), sums),
                _PACKED_ROWS_SCHEMA,
            )

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, rows in _unpack_rows(batches, 1, _QUERY_FIELDS, sums):
                rows = sums.fold(rows)
                yield [rows[name] for name in rows.dtype.names]

        in_slice = self.slices(n_slices) == number
        parcels = union_all(
            [send(rows, partial(self._cut, in_slice=in_slice)) for rows in texts]
        )
        has_hot = in_slice[_bucket_ids(self.hot.to_numpy())].any()
        for length in range(self.order, 1, -1) if has_hot else [self.order]:
            meet = partial(self._meet, length=length, work=work, sums=sums)
            parcels = parcels.repartitionById(self.count, "shard").sortWithinPartitions(
                "kind"
            )
            parcels = send(parcels, meet)
        types = {np.int64: "long", np.float64: "double"}
        schema = ", ".join(
            f"{name} {types[kind]}" for name, kind in sums.keys + sums.values
        )
        cores = parcels.sparkSession.sparkContext.defaultParallelism
        tasks = max(cores, self.count // _SHARDS_PER_SUM)
        return map_partitions(parcels.repartitionById(tasks, "shard"), finish, schema)

    def part(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of n-grams that have just been shortened, those that stay and those that move on."""
        if rows["words"].shape[1] == 1:
            return rows, rows[:0]
        moves = self.hot.get_indexer(rows["words"][:, -2]) >= 0
        return rows.compress(~moves), rows.compress(moves)

    def _cut(
        self, batches: Iterator[pa.RecordBatch], in_slice: np.ndarray
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            ngrams = WordNgrams(Texts.of(batch["text"]), self.order)
            dealt_by = ngrams.first_tokens(min(2, self.order))
            tokens = np.flatnonzero(in_slice.take(_bucket_ids(dealt_by)))
            words = ngrams.words(self.order, tokens)
            if "doc_id" in batch.schema.names:
                sizes = np.diff(np.searchsorted(tokens, ngrams.offsets))
                yield _ngrams(
                    words,
                    _INITIAL_QUERY_FIELDS,
                    doc_id=batch["doc_id"].to_numpy().repeat(sizes),
                )
            else:
                yield _merge_duplicate_ngrams(_ngrams(words, _TRAINING_FIELDS, count=1))

    def _meet(
        self,
        batches: Iterator[pa.RecordBatch],
        length: int,
        work: ShardFunction,
        sums: AggregationSpec,
    ) -> Iterator[np.ndarray]:
        learnt = [np.empty(0, _ngram_dtype(length, _TRAINING_FIELDS))]
        asked = ()
        fields = _INITIAL_QUERY_FIELDS if length == self.order else _QUERY_FIELDS
        for kind, parcels in groupby(
            _unpack_rows(batches, length, fields, sums), itemgetter(0)
        ):
            parts = map(itemgetter(1), parcels)
            if kind == _RESULTS:
                yield from parts
            elif kind == _LEARNT:
                learnt += parts
            else:
                asked = parts
                break
        levels = [_merge_duplicate_ngrams(_concat_records(learnt))]
        learnt.clear()
        for _ in range(1, length):
            longer = levels[-1]
            counts = np.where(
                longer["words"][:, 0] == WordNgrams.VOID, longer["count"], 1
            )
            staying, moving = self.part(drop_first_word(longer, count=counts))
            levels.append(_merge_duplicate_ngrams(staying))
            yield _merge_duplicate_ngrams(moving)
        yield from work(levels, asked)

    def _pack(
        self, parts: Iterable[np.ndarray], sums: AggregationSpec
    ) -> Iterator[Columns]:
        held = defaultdict(list)
        for part in filter(len, parts):
            held[part.dtype].append(part)
            if sum(map(len, held[part.dtype])) >= _MAX_BUFFERED_ROWS:
                yield self._parcels(_concat_records(held.pop(part.dtype)), sums)
        for rest in held.values():
            yield self._parcels(_concat_records(rest), sums)

    def _parcels(self, rows: np.ndarray, sums: AggregationSpec) -> Columns:
        if "words" in rows.dtype.names:
            kind = _ASKED if "doc_id" in rows.dtype.names else _LEARNT
            routes = self._routes(rows)
        else:
            rows = sums.fold(rows)
            kind, routes = _RESULTS, rows[rows.dtype.names[0]]
        shards = (mix_hash64(routes) % self.count).astype(
            np.min_scalar_type(self.count)
        )
        order = np.argsort(shards, kind="stable")
        runs = run_offsets(shards[order])
        buffers = [
            (runs * rows.itemsize).astype(np.int32),
            rows.take(order).view(np.uint8),
        ]
        size = len(runs) - 1
        packed = pa.Array.from_buffers(
            pa.binary(), size, [None, *map(pa.py_buffer, buffers)]
        )
        return [
            shards[order[runs[:-1]]].astype(np.int32),
            np.full(size, kind, np.int32),
            packed,
        ]

    def _routes(self, rows: np.ndarray) -> np.ndarray:
        words = rows["words"]
        if self.order == 1:
            return rows["doc_id"] if "doc_id" in rows.dtype.names else words[:, 0]
        routes = words[:, -2].copy()
        hot = np.flatnonzero(self.hot.get_indexer(routes) >= 0)
        routes[hot] = hash_ngrams(words[hot, :-1])
        hot = hot[self.hot.get_indexer(routes[hot]) >= 0]
        routes[hot] = hash_ngrams(words[hot])
        return routes


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """The key that ``WordNgrams`` gives each row of words."""
    keys = np.ascontiguousarray(words[:, -1])
    for earlier in words.T[-2::-1]:
        keys = mix_hash64(keys).view(np.int64) + earlier
    return keys


def drop_first_word(rows: np.ndarray, **changes: np.ndarray) -> np.ndarray:
    """The n-grams without their first word, and with some columns changed or added."""
    others = {name: rows[name] for name in rows.dtype.names[1:]} | changes
    fields = [(name, column.dtype.type) for name, column in others.items()]
    return _ngrams(rows["words"][:, 1:], fields, **others)


def _bucket_ids(words: np.ndarray) -> np.ndarray:
    return words & (_NUM_BUCKETS - 1)


def _merge_duplicate_ngrams(learnt: np.ndarray) -> np.ndarray:
    groups, keys = pd.factorize(hash_ngrams(learnt["words"]))
    examples = np.empty(len(keys), np.int64)
    examples[groups] = np.arange(len(groups))
    distinct = learnt.take(examples)
    distinct["count"] = np.bincount(groups, learnt["count"])
    return distinct


def _unpack_rows(
    batches: Iterator[pa.RecordBatch], length: int, asked: Fields, sums: AggregationSpec
) -> Iterator[tuple[int, np.ndarray]]:
    types = {
        _RESULTS: sums.rows(0).dtype,
        _LEARNT: _ngram_dtype(length, _TRAINING_FIELDS),
        _ASKED: _ngram_dtype(length, asked),
    }
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        packed = Texts.of(batch["rows"])
        for start, end in pairwise(run_offsets(kinds)):
            data = packed.data[packed.offsets[start] : packed.offsets[end]]
            yield kinds[start], data.view(types[kinds[start]])


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _ngram_dtype(length: int, fields: Fields) -> np.dtype:
    return np.dtype([("words", np.int64, (length,)), *fields])


def _ngrams(
    words: np.ndarray, fields: Fields, **columns: np.ndarray | int
) -> np.ndarray:
    rows = _make_records(_ngram_dtype(words.shape[1], fields), len(words), **columns)
    # NumPy copies a few long columns much faster than many short rows.
    for place, column in enumerate(words.T):
        rows["words"][:, place] = column
    return rows


def _make_records(
    dtype: np.dtype, size: int, **columns: np.ndarray | int
) -> np.ndarray:
    rows = np.zeros(size, dtype)
    for name, column in columns.items():
        rows[name] = column
    return rows
