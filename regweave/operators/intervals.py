"""Operations on half-open genomic intervals (``chrom``, ``chrom_start``, ``chrom_end``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regweave.execution import file_bytes
from regweave.functions.regions import parse_coordinates, is_well_formed

INTERVAL_COLUMNS = ("chrom", "chrom_start", "chrom_end")

# Level 0 bins are 2**10 bases wide, and each subsequent level is 2**7 times coarser.
BIN_BITS = 10
LEVEL_BITS = 7
ALL_LEVELS = range((64 - BIN_BITS) // LEVEL_BITS + 1)
SMALL_TABLE_BYTES = 1 << 20
_LEVEL = (
    f"int(log2(shiftright(chrom_end - 1, {BIN_BITS}) - shiftright(chrom_start, {BIN_BITS}) + 1)"
    f" / {LEVEL_BITS})"
)


def parse_region_names(df: DataFrame, name: str) -> DataFrame:
    """Keep rows with a well-formed region name in column ``name`` and add its coordinates."""
    return df.where(is_well_formed(name)).select("*", *parse_coordinates(name))


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of intervals that match on ``keys`` and overlap by at least one base.

    The result has the remaining columns of both sides, ``left_start``, ``left_end``,
    ``right_start``, ``right_end`` and the overlap length in bases, ``shared``.

    This is an equi-join on genomic bins. Each pair is joined at the bin level of its longer
    interval, so no interval explodes into more than about 128 bins regardless of length. A pair is
    kept only in the bin where its overlap starts, so no deduplication is needed. Unless both
    inputs are tiny, they are scanned once up front to find which levels occur.
    """
    left, right = (
        side.where("chrom_start < chrom_end").selectExpr("*", f"{_LEVEL} AS _level")
        for side in (left, right)
    )
    left_levels, right_levels = _levels(left, right)
    left_bins = _assign_bins(
        left,
        "left",
        [_level_key_expr("_level", level) for level in right_levels or [0]],
    )
    right_bins = _assign_bins(
        right,
        "right",
        [_level_key_expr(level, "_level") for level in left_levels or [0]],
    )
    overlap_start = "greatest(left_start, right_start)"
    overlap_end = "least(left_end, right_end)"
    return (
        left_bins.join(right_bins, [*keys, "chrom", "_lane", "_bin"])
        .where(f"{overlap_start} < {overlap_end} AND _bin = {_bin_expr(overlap_start)}")
        .selectExpr(
            "* EXCEPT (_lane, _bin)", f"{overlap_end} - {overlap_start} AS shared"
        )
    )


def _levels(left: DataFrame, right: DataFrame) -> tuple[Sequence[int], Sequence[int]]:
    """Return each side's possible bin levels. For small inputs, using all is cheaper than a scan."""
    if all(0 < file_bytes(side) <= SMALL_TABLE_BYTES for side in (left, right)):
        return ALL_LEVELS, ALL_LEVELS
    return (
        left.selectExpr("_level AS of_left", "NULL AS of_right")
        .union(right.selectExpr("NULL", "_level"))
        .selectExpr("collect_set(of_left)", "collect_set(of_right)")
        .first()
    )


def _level_key_expr(left_level: str | int, right_level: str | int) -> str:
    """Build the ``_lane`` join key: twice the higher level, plus 1 if the right interval has it.

    Distinguishing the two cases prevents short intervals from joining each other in coarse bins.
    """
    return f"greatest(2 * {left_level}, 2 * {right_level} + 1)"


def _bin_expr(position: str) -> str:
    return f"shiftright({position}, {BIN_BITS} + {LEVEL_BITS} * shiftright(_lane, 1))"


def _assign_bins(intervals: DataFrame, side: str, level_keys: list[str]) -> DataFrame:
    key_expr = (
        level_keys[0]
        if len(level_keys) == 1
        else f"explode(array_distinct(array({', '.join(level_keys)})))"
    )
    return intervals.selectExpr("*", f"{key_expr} AS _lane").selectExpr(
        "* EXCEPT (chrom_start, chrom_end, _level)",
        f"chrom_start AS {side}_start",
        f"chrom_end AS {side}_end",
        f"explode(sequence({_bin_expr('chrom_start')}, {_bin_expr('chrom_end - 1')})) AS _bin",
    )


def filter_records_by_kind(bed_records: DataFrame, kind: str) -> DataFrame:
    """Return the interval records of the given kind, such as ``blacklist`` or ``region_set``."""
    return bed_records.where(col("kind") == kind)


def get_chromosome_sizes(bed_records: DataFrame) -> DataFrame:
    """Return the ``chrom_size`` of each ``chrom``, using the largest if several are listed."""
    chrom_sizes = filter_records_by_kind(bed_records, "chromsizes")
    return chrom_sizes.groupBy("chrom").agg(expr("max(chrom_end) AS chrom_size"))


def validate_records(bed_records: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Deduplicate records, adding ``n_copies`` and ``status`` (the first failed check, or ``ok``).

    Catalog and gene regions must be named, and catalog names must be unique.
    """
    columns = ["kind", "folder", "file_name", *INTERVAL_COLUMNS, "region_name"]
    records = bed_records.groupBy(*columns).agg(expr("count(*) AS n_copies"))
    duplicate_names = (
        filter_records_by_kind(bed_records, "catalog")
        .groupBy("kind", "region_name")
        .agg(expr("count(*) > 1 AS is_repeated"))
        .where("is_repeated")
    )
    status_expr = """
        CASE WHEN chrom_start < 0 OR chrom_start >= chrom_end THEN 'bad_interval'
             WHEN chrom_size IS NULL THEN 'unknown_chrom'
             WHEN chrom_end > chrom_size THEN 'past_end'
             WHEN kind IN ('catalog', 'gene_regions') AND coalesce(region_name, '') = ''
                  THEN 'no_name'
             WHEN is_repeated THEN 'repeated_name'
             ELSE 'ok' END AS status"""
    return (
        records.join(chrom_sizes, "chrom", "left")
        .join(duplicate_names, ["kind", "region_name"], "left")
        .selectExpr(*columns, "n_copies", status_expr)
    )


def compute_overlap_fractions(peaks: DataFrame, regions: DataFrame) -> DataFrame:
    """Join ``peak`` region names to overlapping regions and compute the fraction of each covered."""
    return overlap_join(parse_region_names(peaks, "peak"), regions).selectExpr(
        "peak",
        "right_start AS chrom_start",
        "right_end AS chrom_end",
        "chrom",
        "shared",
        "shared / (left_end - left_start) AS peak_fraction",
        "shared / (right_end - right_start) AS region_fraction",
    )
