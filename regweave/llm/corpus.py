"""Helpers for reading corpus tables and building document keys that are stable across shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, md5, struct, to_json, unhex

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return unhex(md5(text_or_empty())).alias("digest")


def document_key(*extra_cols: str) -> Column:
    """Return a 128-bit hash key derived from ``doc_id``, the text and ``extra_cols``.

    Unlike ``doc_id``, the key is never null and is shared only by duplicate rows.
    """
    key_cols = [col(column).cast("string") for column in ("doc_id", *extra_cols)]
    return unhex(md5(to_json(array(*key_cols, md5(text_or_empty()))))).alias("key")


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair each ``key`` with its full ``row``, nested in a struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))
