"""Table schemas, reader and document join key for a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id BIGINT, text STRING",
    # Raw crawled web pages.
    "pages": "page_id BIGINT, url STRING, html STRING",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, keeping only the columns in its schema and casting to their types."""
    raw_df = spark.read.parquet(table_path(data_dir, name))
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in raw_df.columns
    ]
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in fields))


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build a compact, non-null join key from `doc_id` and a hash of `text`.

    The key is used to join per-document results back to the texts. It matches the right row even
    when ids are null or reused, and avoids the skew of sending all copies of a text to one task.
    """
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))
