"""Unigram language model with add-one (Laplace) smoothing, used as a baseline."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from shelfcast.llm.backoff import BackoffModel
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.ngrams import EMPTY_NGRAM_KEY, WordNgrams, count_ngrams
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class UnigramModel(BackoffModel):
    """A word-level unigram model and its training token count."""

    train_tokens: int


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Train on lowercased words and end-of-text markers. Unknown words share one pseudocount."""
    ngram_factory = partial(WordNgrams, longest=1, lower_case=True)
    columns = {"suffix": lit(EMPTY_NGRAM_KEY).cast("long"), "length": lit(1)}
    counts = count_ngrams(prepare_documents(docs), ngram_factory, 1).withColumns(
        columns
    )
    table = materialize(counts.withColumn("weight", log10(col("count") + 1)))
    num_tokens, vocab_size = table.agg(zeroifnull(F.sum("count")), count("*")).first()
    return UnigramModel(
        table, -math.log10(num_tokens + vocab_size + 1), 1, ngram_factory, num_tokens
    )
