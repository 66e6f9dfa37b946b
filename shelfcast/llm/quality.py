"""Perplexity-based quality filtering, with models and thresholds fitted on trusted documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, pmod, xxhash64

from shelfcast.functions.joins import (
    broadcast_or_merge,
    null_safe_join_condition,
    union_all,
)
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.kneser_ney import train_kneser_ney
from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.sources.scratch import Scratch, materialize

NUM_FOLDS = 2

# Minimum cost of a text against the training budget, so the budget also caps the number of texts.
MIN_TEXT_BYTES = 256

# Perplexities are rounded up into this many bins per power of ten before computing quantiles.
STEPS_PER_DECADE = 1000


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    tolerance: float = 1.5,
    max_training_bytes: int | None = None,
) -> DataFrame:
    """Return ``lang, n_tokens, perplexity, max_perplexity`` and ``kept`` for each ``doc_id``.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Texts are split into two
    folds by hash, and each fold is scored by a Kneser-Ney model trained on the other fold's
    deduplicated trusted texts. Every trusted text is thus used for training, and no text is scored
    by a model trained on it. Each language's threshold is ``tolerance`` times the ``quantile`` of
    the perplexities of all its trusted documents. For a quick trial run, ``max_training_bytes``
    caps the total training data across both models.

    See ``prepare_documents`` for the input format. A null ``lang`` is treated as a separate
    language. Models with no training data don't contribute to thresholds, and documents in a
    language with no threshold are kept. Texts with no words are always rejected.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    texts = prepare_documents(docs, "lang")
    with Scratch(docs.sparkSession) as scratch:
        metadata_exprs = [
            "doc_id",
            "lang",
            "xxhash64(text) AS text_hash",
            "octet_length(text) AS n_bytes",
        ]
        metadata = scratch.keep(texts.selectExpr(*metadata_exprs))
        trusted_metadata = metadata.join(
            trusted.select("doc_id"), "doc_id", "left_semi"
        )
        training_ids = scratch.keep(
            _select_training_texts(trusted_metadata, max_training_bytes, scratch)
        )
        scores = union_all(
            [
                _score_fold(texts, training_ids, fold, order, scratch)
                for fold in range(NUM_FOLDS)
            ]
        )
        trained_folds = [
            n
            for n in range(NUM_FOLDS)
            if not training_ids.filter(_assign_fold("text_hash") != n).isEmpty()
        ]
        held_out = trusted_metadata.filter(
            _assign_fold("text_hash").isin(trained_folds)
        )
        lang_quantiles = _quantiles_by_language(
            held_out.join(scores.filter("n_tokens > 1"), "doc_id"), quantile
        )
        scored = metadata.join(scores, "doc_id").alias("doc")
        scored = scored.join(
            scratch.keep(lang_quantiles).alias("limit"),
            null_safe_join_condition("doc", "limit", ["lang"]),
            "left",
        )
        perplexity = F.pow(10.0, "surprise")
        threshold = tolerance * F.pow(10.0, "usual_surprise")
        passes_filter = (col("n_tokens") > 1) & (
            threshold.isNull() | (perplexity <= threshold)
        )
        quality_cols = {
            "perplexity": perplexity,
            "max_perplexity": threshold,
            "kept": passes_filter,
        }
        scored = scored.withColumns(quality_cols)
        return materialize(
            scored.select("doc_id", "doc.lang", "n_tokens", *quality_cols)
        )


def _assign_fold(text_hash: Column | str) -> Column:
    """Assign a fold by text hash, so duplicates of a scored text can't leak into training."""
    return pmod(text_hash, lit(NUM_FOLDS))


def _select_training_texts(
    trusted_metadata: DataFrame, max_bytes: int | None, scratch: Scratch
) -> DataFrame:
    """Select one ``doc_id`` per ``text_hash``, up to the ``max_bytes`` budget if one is set."""
    deduplicated = trusted_metadata.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"),
        greatest(F.max("n_bytes"), lit(MIN_TEXT_BYTES)).alias("cost"),
    )
    if max_bytes is not None:
        cumulative_costs = with_exclusive_cumsum(
            deduplicated, "spent", col("cost"), ["text_hash"], scratch
        )
        deduplicated = cumulative_costs.filter(col("spent") + col("cost") <= max_bytes)
    return deduplicated.select("doc_id", "text_hash")


def _score_fold(
    texts: DataFrame, training_ids: DataFrame, fold: int, order: int, scratch: Scratch
) -> DataFrame:
    """Compute ``surprise`` (negative log10 probability per token) for each text in a fold.

    The fold's model is released before the next one is trained.
    """
    out_of_fold_ids = training_ids.filter(_assign_fold("text_hash") != fold).select(
        "doc_id"
    )
    in_fold = _assign_fold(xxhash64("text")) == fold
    training_texts = texts.filter(~in_fold).join(
        broadcast_or_merge(out_of_fold_ids), "doc_id", "left_semi"
    )
    with Scratch(texts.sparkSession) as model_scratch:
        model = train_kneser_ney(training_texts, order, model_scratch.keep)
        scores = model.score(texts.filter(in_fold), store=model_scratch.keep)
        log_perplexity = (-col("log10_prob") / col("n_tokens")).alias("surprise")
        return scratch.keep(scores.select("doc_id", "n_tokens", log_perplexity))


def _quantiles_by_language(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's log-perplexity ``quantile`` as ``usual_surprise``.

    Values are binned first, so tasks shuffle only a small number of bin counts.
    """
    binned = scores.withColumn("step", ceil(col("surprise") * STEPS_PER_DECADE))
    quantile_bin = expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY step)"
    )
    return binned.groupBy("lang").agg(
        (quantile_bin / STEPS_PER_DECADE).alias("usual_surprise")
    )
