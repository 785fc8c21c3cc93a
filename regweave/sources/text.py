"""Read text files in parallel, preserving each row's source file and line number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.filesystem import RAW_LOCAL_FS_CONF, FileSystem
from regweave.operators.ordering import number_presorted_rows

PARENT_DIR_EXPR = r"regexp_replace(file_path, r'/?[^/]*\z', '')"
FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to ``folder``."""
    encoded_path = r"regexp_replace(_metadata.file_path, r'\A[^/]*:(//[^/]*)?', '')"
    depth = FileSystem(spark, folder).depth(folder)
    encoded_subpath = rf"regexp_replace({encoded_path}, r'\A(/[^/]*){{{depth}}}/', '')"
    return expr(f"url_decode(replace({encoded_subpath}, '+', '%2B'))")


def read_text(
    spark: SparkSession, folder: str, glob: str = "*", **options: str
) -> DataFrame:
    """Recursively read matching files as ``file_path``, ``line_text`` and ``modified_at``."""
    reader = spark.read.options(**RAW_LOCAL_FS_CONF)
    raw_df = reader.text(
        folder, pathGlobFilter=glob, recursiveFileLookup=True, **options
    )
    return raw_df.select(
        relative_path(spark, folder).alias("file_path"),
        expr("value AS line_text"),
        expr("_metadata.file_modification_time AS modified_at"),
    )


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read files with :func:`read_text` and add a per-file ``line_no``."""
    return add_line_numbers(read_text(spark, folder, glob), ["file_path"])


def add_line_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` per key. ``df`` must be a direct, unfiltered text file scan.

    Numbering continues across files that share a key, in numeric file name order.
    """
    split = "struct(length(_metadata.file_name), _metadata.file_name, _metadata.file_block_start)"
    sliced_df = df.selectExpr(
        "*", f"{split} AS _slice", "monotonically_increasing_id() AS _row"
    )
    numbered_df = number_presorted_rows(materialize(sliced_df), keys, "line_no")
    return numbered_df.withColumn("line_no", expr("line_no + 1"))
