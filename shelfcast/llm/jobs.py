"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count_if,
    crc32,
    expr,
    lit,
    regexp_count,
    sha2,
    split,
)

from shelfcast.llm.chat import format_chats
from shelfcast.llm.curriculum import (
    Curriculum,
    join_on_source,
    plan_curriculum,
    build_ramp_schedules,
)
from shelfcast.llm.digests import token_digests
from shelfcast.llm.documents import text_or_empty, prepare_documents
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.pivot_search import build_index, quantize
from shelfcast.llm.ppm import code_lengths, train_ppm
from shelfcast.llm.quality import score_quality
from shelfcast.llm.repetition import score_repetition
from shelfcast.llm.substring_dedup import deduplicate_substrings
from shelfcast.llm.texts import WORD_PATTERN
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import count_tokens, default_tokenizer_path
from shelfcast.llm.unigrams import train_unigrams
from shelfcast.sources.scratch import Scratch, materialize, scratch_folder

__all__ = [
    "packed_sequences",
    "compression_scores",
    "perplexity_verdicts",
    "token_file_export",
    "source_mix",
    "nearest_embeddings",
    "near_duplicate_components",
    "chat_examples",
    "repeated_passage_report",
    "repetition_verdicts",
]

# Characters that are typical of markup and spam.
SYMBOL_PATTERN = r"[#*$%&|<>]"


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document's tokens to packed training sequences of 512 to 8,192 tokens."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_sequences(
        materialize(count_tokens(texts, tokenizer_file or default_tokenizer_path()))
    )


def compression_scores(
    spark: SparkSession, data_dir: str, *, order: int = 5
) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline.

    Both models lowercase ASCII and train on six sevenths of the documents; the rest are ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    unigram_model = train_unigrams(docs.filter(~is_held_out))
    ppm_model = train_ppm(docs.filter(~is_held_out), order, lower_case=True)
    base_scores = materialize(unigram_model.score(docs)).withColumnRenamed(
        "log10_prob", "base_score"
    )
    return base_scores.join(code_lengths(ppm_model, docs), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_prob").alias("score"),
        "n_bytes",
        "code_bits",
        "bits_per_symbol",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass/fail flag, training on the trusted documents."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ORC files and return a manifest with checksums.

    If ``target`` is omitted, the files go to a scratch directory kept until the application ends.
    """
    target = target or scratch_folder(spark).path
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, target, tokenizer_file or default_tokenizer_path())
    return token_digests(read_token_files(spark, target))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions under ``build_tiered_curriculum``."""
    sizes = word_counts(read_table(spark, data_dir, "documents"))
    curriculum = build_tiered_curriculum(sizes)
    sample_stats = curriculum.stream.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    report = (
        join_on_source(sizes, curriculum.targets)
        .join(sample_stats, "doc_id", "left")
        .fillna({"taken": 0})
    )
    return report.select(
        "doc_id", "size", "source_size", "target", *sample_stats.columns[1:], "source"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_step: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the exact nearest neighbors of every vector whose id is a multiple of ``query_step``."""
    index = build_index(quantize(read_table(spark, data_dir, "embeddings"), scale))
    return index.search(index.table.filter(col("vec_id") % query_step == 0), k)


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    similarity: float = 0.85,
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words, similarity)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as text, with turn spans and loss masks."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's symbol, duplicate line and repetition metrics, with a pass/fail flag.

    A document always fails if it has fewer than 10 words or over 20% are in repeated passages.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty())
    docs = docs.withColumn("lines", lines).withColumns(
        {
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(array_distinct("lines"))).cast(
                "long"
            ),
        }
    )
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return score_repetition(docs, carry=["doc_id", "n_symbols", "n_dup_lines"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "covered",
        "longest_repeat",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled good and never labelled bad or toxic."""
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    is_trusted = (F.min("quality") == 1) & (count_if(col("toxic") == 1) == 0)
    return labels_by_doc.agg(is_trusted.alias("good")).filter("good").select("doc_id")


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source`` and its word count as ``size``."""
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    return materialize(
        prepare_documents(docs, "source").select("doc_id", "source", size)
    )


def build_tiered_curriculum(sizes: DataFrame) -> Curriculum:
    """Build a corpus-sized curriculum with source weights cycling 1, 2, 3, 1, ... in name order.

    Training starts with uniform weights and shifts linearly towards the higher-weighted sources.
    """
    with Scratch(sizes.sparkSession) as scratch:
        sources = sizes.select("source").distinct()
        sort_keys = [asc_nulls_last("source")]
        ranked = with_exclusive_cumsum(sources, "rank", lit(1), sort_keys, scratch)
        weights = scratch.keep(
            ranked.select("source", (col("rank") % 3 + 1).alias("weight"))
        )
        return plan_curriculum(sizes, build_ramp_schedules(weights))
