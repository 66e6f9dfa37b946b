"""Document normalization and deduplication by id."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

log = logging.getLogger(__name__)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, for results that are reported or ordered by id.

    For duplicate ids, the maximum row is kept, compared column by column. Rows with a null id are
    dropped. Both cases log a warning. The initial check reads only the id column, so full rows
    are not shuffled when the ids are already unique and non-null.
    """
    key_col, *value_cols = df.columns
    dropped_per_key = count("*") - col(key_col).isNotNull().cast("int")
    n_dropped = (
        df.groupBy(key_col)
        .agg(dropped_per_key.alias("surplus"))
        .agg(F.sum("surplus"))
        .first()[0]
    )
    if not n_dropped:
        return df
    log.warning("Leaving out %d rows whose %s is null or repeated", n_dropped, key_col)
    grouped = df.filter(col(key_col).isNotNull()).groupBy(key_col)
    return grouped.agg(F.max(struct(value_cols)).alias("version")).select(
        key_col, "version.*"
    )


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)
    )
