"""Region sets: named lists of intervals, grouped into folders.

A set is keyed by ``folder`` and ``file_name``. Sets derived from a sample's topics also have a
``sample_id``, which is propagated through enrichment as an additional key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.functions.numbers import double_literal
from regweave.operators.intervals import INTERVAL_COLUMNS, overlap_join


def scope_keys(df: DataFrame) -> list[str]:
    return ["sample_id"] if "sample_id" in df.columns else []


def folder_keys(df: DataFrame) -> list[str]:
    return [*scope_keys(df), "folder"]


def set_keys(df: DataFrame) -> list[str]:
    return [*folder_keys(df), "file_name"]


def map_to_regions(
    sets: DataFrame, regions: DataFrame, min_overlap: float
) -> DataFrame:
    """Map each set to the ``target`` regions that overlap an interval by at least ``min_overlap``.

    ``best_fraction`` is the largest overlap, as a fraction of the shorter of interval and region.
    """
    keys = set_keys(sets)
    fraction = "shared / least(left_end - left_start, right_end - right_start)"
    # Sets share most of their intervals, so deduplicate before the overlap join.
    distinct_intervals = materialize(sets.select(*INTERVAL_COLUMNS).distinct())
    overlaps = overlap_join(
        distinct_intervals, regions.select("target", *INTERVAL_COLUMNS)
    )
    matches = overlaps.where(f"{fraction} >= {double_literal(min_overlap)}").selectExpr(
        "chrom",
        "left_start AS chrom_start",
        "left_end AS chrom_end",
        "target",
        f"{fraction} share",
    )
    grouped = sets.join(matches, list(INTERVAL_COLUMNS)).groupBy(*keys, "target")
    return grouped.agg(expr("max(share) AS best_fraction"))


def filter_members(mapping: DataFrame, min_overlap: float) -> DataFrame:
    """Filter the output of :func:`map_to_regions` by a stricter overlap threshold."""
    return mapping.where(f"best_fraction >= {double_literal(min_overlap)}").drop(
        "best_fraction"
    )
