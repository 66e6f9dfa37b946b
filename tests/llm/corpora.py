"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    _amount _slice before block bucket component count epoch ids kept key length n_bytes n_tokens
    n_words number offset part perplexity position progress rank route row score shard spans start
    target weight window
""".split()


def random_text(seed: int, num_words: int, vocab_size: int = 500) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


PASSAGE = random_text(1, 60)
LONG_TEXT = random_text(2, 30_000)

EDGE_CASE_ROWS = [
    (-5, PASSAGE, "en", "web"),
    (0, None, None, None),
    (1, "", "en", "web"),
    (2, " \t\r\n\x0b\x0c ", "en", None),
    (3, "ÄÖ äö ß 日本語 🙂 \x00 end", None, "books"),
    (4, PASSAGE.upper(), "en", "web"),
    (5, PASSAGE, "en", "web"),
    (5, PASSAGE, "en", "web"),
    (6, "a lesser version", "en", "web"),
    (6, "the greater version", "en", "web"),
    (7, LONG_TEXT, "en", "books"),
    (8, "x" * 40_000, "de", None),
    (None, "no id", "en", "web"),
    (2**62, f"{random_text(3, 40)}\n{PASSAGE}", "en", "web"),
]
# Expected text by document ID after deduplicating EDGE_CASE_ROWS and dropping null IDs.
EDGE_CASE_TEXTS = {row[0]: row[1] or "" for row in EDGE_CASE_ROWS if row[0] is not None}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting extra columns."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


def sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def split_words(text: str, lower_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^ \t-\r]+", text.encode().lower().decode() if lower_case else text
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by document ID, asserting that the IDs are unique."""
    pairs = df.select("doc_id", column).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)
