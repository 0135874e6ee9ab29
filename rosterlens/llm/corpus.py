"""Helpers for keying documents and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

KEY = "doc_key"
ROW = "row"


def document_key(*extra_key_cols: Column | str) -> Column:
    """Return a 16-byte hash of a row's id, text and any ``extra_key_cols``.

    Unlike the id, the key is never null and distinguishes different texts that share an id.
    """
    hashes = [xxhash64(column) for column in ("text", *extra_key_cols)]
    return unhex(md5(concat_ws(":", "doc_id", *hashes))).alias(KEY)


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def pack_documents(documents: DataFrame, *extra_key_cols: Column | str) -> DataFrame:
    """Return each document's key and its row, nested in a struct to avoid name collisions."""
    return documents.select(document_key(*extra_key_cols), struct("*").alias(ROW))


def unpack_documents(packed_df: DataFrame) -> DataFrame:
    """Restore the original columns from the output of ``pack_documents``."""
    return packed_df.select(f"{ROW}.*")


def join_documents(
    keyed_df: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results to documents by key. Both grow with the corpus, so neither is broadcast."""
    return keyed_df.join(results.hint("merge"), KEY, how)


def without(
    documents: DataFrame, rejected: DataFrame, *extra_key_cols: Column | str
) -> DataFrame:
    """Return the documents whose key is not in ``rejected``, preserving all columns."""
    keyed_df = pack_documents(documents, *extra_key_cols)
    return unpack_documents(join_documents(keyed_df, rejected.select(KEY), "left_anti"))


def tie_breaker() -> Column:
    """Return a sort key for packed rows that share a key, using non-text columns of any type."""
    return col(ROW).dropFields("text").cast("string")
