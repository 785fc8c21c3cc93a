"""Cleaning and quality control of raw peak-by-cell accessibility counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.functions.numbers import parse_finite_number
from regweave.functions.regions import parse_coordinates, is_well_formed
from regweave.operators.bundles import BUCKET_COLUMN, bucket_entries, join_entries
from regweave.operators.intervals import (
    INTERVAL_COLUMNS,
    parse_region_names,
    overlap_join,
)
from regweave.operators.joins import broadcast_if_small, is_small
from regweave.operators.matrices import CELL_KEYS, PEAK_KEYS

MIN_OPEN_FRAGMENTS = 1
RAW_ENTRY_COLUMNS = [*CELL_KEYS, "peak", "raw_value"]


def parse_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate entries and parse ``fragments``. Invalid values get 0 and ``is_unreadable``."""
    return _deduplicate_entries(
        bucket_entries(counts.select(*RAW_ENTRY_COLUMNS)), BUCKET_COLUMN
    )


def _deduplicate_entries(counts: DataFrame, *partition_columns: str) -> DataFrame:
    grouped = counts.groupBy(*partition_columns, *CELL_KEYS, "peak")
    deduplicated = grouped.agg(F.max(parse_finite_number("raw_value")).alias("value"))
    return deduplicated.selectExpr(
        *CELL_KEYS,
        "peak",
        "coalesce(value, 0) AS fragments",
        "value IS NULL AS is_unreadable",
    )


def find_unusable_peaks(peaks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Given distinct ``peak`` names, return the malformed or blacklisted ones with a ``reason``.

    Validating names rather than entries runs the interval join once for all samples and cells.
    """
    malformed = peaks.where(~is_well_formed("peak")).selectExpr(
        "peak", "'malformed' AS reason"
    )
    overlaps = overlap_join(
        parse_region_names(peaks, "peak"),
        blacklist.select(*INTERVAL_COLUMNS).distinct(),
    )
    return malformed.union(
        overlaps.selectExpr("peak", "'blacklisted' AS reason").distinct()
    )


def profile_counts(counts: DataFrame) -> DataFrame:
    """Return each sample's peak names, with the ``barcode`` of every count with a minus sign.

    This single pass gathers everything cleaning needs up front, and the result is far smaller
    than the counts.
    """
    signed_barcode_expr = "if(contains(raw_value, '-'), barcode, NULL) AS barcode"
    return counts.selectExpr(*PEAK_KEYS, signed_barcode_expr).distinct()


def find_negative_total_cells(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Find the cells whose negative counts bring their total to zero or below.

    Only cells in ``profile`` (from :func:`profile_counts`) are summed, which avoids a second
    shuffle for the rest. If there are too many to broadcast, a bound on the sum first prunes the
    cells whose total must be positive.
    """
    candidates = materialize(
        profile.where("barcode IS NOT NULL").select(*CELL_KEYS).distinct()
    )
    if not is_small(candidates, "80"):
        candidates = materialize(
            _find_negative_total_candidates(counts), replacing=[candidates]
        )
    candidate_counts = join_entries(
        counts.select(*RAW_ENTRY_COLUMNS), candidates, CELL_KEYS, "80", "left_semi"
    )
    entries = _deduplicate_entries(candidate_counts.repartition(*CELL_KEYS))
    totals = entries.groupBy(*CELL_KEYS).agg(expr("sum(fragments) AS total"))
    return totals.where("NOT total > 0").select(*CELL_KEYS)


def _find_negative_total_candidates(counts: DataFrame) -> DataFrame:
    """Find the cells with a minus sign in any count whose total may be zero or negative.

    Each count of 1 or more sets the bit its peak hashes to. Duplicates set the same bit, so the bit
    count is a lower bound on the positive sum, and only one small row per cell is shuffled.
    """
    bit_expr = "if(value >= 1, shiftleft(1L, hash(peak)), 0L)"
    bounds = counts.withColumn("value", parse_finite_number("raw_value")).groupBy(
        *CELL_KEYS
    )
    bounds = bounds.agg(
        expr("bool_or(contains(raw_value, '-')) AS is_signed"),
        expr(f"bit_count(bit_or({bit_expr})) AS gain"),
        expr("-sum(least(value, 0)) AS loss"),
    )
    # The factor of 2 allows for rounding error in either sum.
    return bounds.where("is_signed AND gain <= 2 * loss").select(*CELL_KEYS)


def clean_matrix(
    entries: DataFrame, negative_total_cells: DataFrame, unusable_peaks: DataFrame
) -> DataFrame:
    """Keep the positive entries of usable peaks, in cells whose counts sum to more than 0."""
    return (
        entries.where("fragments > 0")
        .join(broadcast_if_small(negative_total_cells), CELL_KEYS, "left_anti")
        .join(broadcast_if_small(unusable_peaks), "peak", "left_anti")
        .selectExpr(
            *PEAK_KEYS,
            "barcode",
            "fragments",
            f"fragments >= {MIN_OPEN_FRAGMENTS} AS is_open",
        )
    )


def build_consensus_regions(
    entries: DataFrame, negative_total_cells: DataFrame
) -> DataFrame:
    """Return each sample's well-formed peaks with their mean signal over its covered cells."""
    # Sum by peak and by cell in one pass. Only negative-total cells need excluding, because other
    # uncovered cells contain only zeros.
    sums = materialize(
        entries.join(
            negative_total_cells.selectExpr("*", "true AS is_cancelled"),
            CELL_KEYS,
            "left",
        )
        .groupingSets([PEAK_KEYS, CELL_KEYS], *PEAK_KEYS, "barcode")
        .agg(expr("sum(if(is_cancelled, 0, fragments)) AS total"))
    )
    covered_cell_counts = sums.groupBy("sample_id").agg(
        expr("count_if(peak IS NULL AND total > 0) AS n_cells")
    )
    return parse_region_names(
        sums.join(covered_cell_counts, "sample_id"), "peak"
    ).selectExpr(
        *PEAK_KEYS, *INTERVAL_COLUMNS, "try_divide(total, n_cells) AS mean_signal"
    )


def summarize_dropped_peaks(entries: DataFrame, unusable_peaks: DataFrame) -> DataFrame:
    """Count the cells with a positive count and sum those counts, per sample and dropped peak."""
    return (
        entries.join(unusable_peaks, "peak")
        .groupBy(*PEAK_KEYS, "reason")
        .agg(
            expr("count_if(fragments > 0) AS n_cells"),
            expr("sum(greatest(fragments, 0)) AS fragments"),
        )
    )


def compute_cell_qc(entries: DataFrame, unusable_peaks: DataFrame) -> DataFrame:
    """Compute each cell's totals before and after cleaning in a single pass over the entries."""
    cell_stats = (
        entries.join(unusable_peaks, "peak", "left")
        .groupBy(*CELL_KEYS)
        .agg(
            expr("count_if(is_unreadable) AS n_unreadable"),
            expr("sum(fragments) AS raw_total"),
            expr("sum(if(reason IS NULL, greatest(fragments, 0), 0)) AS usable_total"),
            expr(
                f"count_if(reason IS NULL AND fragments >= {MIN_OPEN_FRAGMENTS}) AS usable_open"
            ),
        )
    )
    return cell_stats.selectExpr(
        *CELL_KEYS,
        "n_unreadable",
        "raw_total",
        "raw_total > 0 AS is_covered",
        "if(raw_total > 0, usable_total, 0) AS clean_total",
        "if(raw_total > 0, usable_open, 0) AS n_open",
    )


def compute_peak_qc(clean_entries: DataFrame) -> DataFrame:
    """Compute each clean peak's width, total fragments and fraction of open cells, per sample."""
    cell_counts = clean_entries.groupBy("sample_id").agg(
        expr("count(DISTINCT barcode) AS n_cells")
    )
    peak_stats = clean_entries.groupBy(*PEAK_KEYS).agg(
        expr("sum(fragments) AS fragments"), expr("count_if(is_open) AS n_open")
    )
    with_coordinates = peak_stats.join(cell_counts, "sample_id").select(
        "*", *parse_coordinates("peak")
    )
    return with_coordinates.selectExpr(
        *PEAK_KEYS,
        "chrom_end - chrom_start AS width",
        "fragments",
        "n_open",
        "n_open / n_cells AS open_share",
    )
