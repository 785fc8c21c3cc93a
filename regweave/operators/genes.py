"""Transcription start sites (TSS), promoters and each gene's regulatory search window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from regweave.execution import materialize_narrowly
from regweave.operators.intervals import (
    INTERVAL_COLUMNS,
    parse_region_names,
    overlap_join,
)
from regweave.operators.ordering import get_group_size_bound, with_running_aggregates
from regweave.settings import SearchSettings

GENOME_CHROM = "if(seq_name = 'MT', 'chrM', concat('chr', seq_name)) AS chrom"


def start_sites(transcripts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Return transcripts on known chromosomes in 0-based coordinates, with their start site ``tss``."""
    placed_transcripts = transcripts.selectExpr("*", GENOME_CHROM).join(
        chrom_sizes, "chrom", "left_semi"
    )
    return placed_transcripts.selectExpr(
        "transcript_id",
        "gene",
        "chrom",
        "tx_start - 1 AS chrom_start",
        "tx_end AS chrom_end",
        "if(strand = 1, '+', '-') AS strand",
        "if(strand = 1, tx_start, tx_end) - 1 AS tss",
        "biotype",
    )


def find_unplaced_transcripts(
    transcripts: DataFrame, chrom_sizes: DataFrame
) -> DataFrame:
    """Return the transcripts on sequences that are missing from the genome."""
    return transcripts.selectExpr("*", GENOME_CHROM).join(
        chrom_sizes, "chrom", "left_anti"
    )


def flag_promoters(
    regions: DataFrame, start_sites: DataFrame, max_distance: int
) -> DataFrame:
    """Count distinct TSSs within ``max_distance`` bases of each ``target`` interval and flag promoters."""
    promoters = start_sites.selectExpr(
        "chrom",
        f"tss - {max_distance} AS chrom_start",
        f"tss + {max_distance} + 1 AS chrom_end",
    ).distinct()
    overlaps = overlap_join(regions, promoters).selectExpr("target", "1L AS n_sites")
    by_target = overlaps.union(regions.selectExpr("target", "0L")).groupBy("target")
    return by_target.agg(
        expr("sum(n_sites) AS n_sites"), expr("sum(n_sites) > 0 AS is_promoter")
    )


def build_search_windows(
    start_sites: DataFrame, chrom_sizes: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Extend each gene's longest transcript to its neighbouring genes, within the configured limits."""
    longest_transcript = (
        "max_by(struct(*), struct(chrom_end - chrom_start, ~transcript_id))"
    )
    tss_upstream, tss_downstream = settings.around_tss
    gene_bodies = materialize_narrowly(
        start_sites.where("gene IS NOT NULL")
        .groupBy("gene")
        .agg(expr(f"{longest_transcript} AS longest"))
        .select("longest.*")
        .selectExpr(
            "gene",
            "chrom",
            "strand",
            "tss",
            f"least(chrom_start, tss - if(strand = '+', {tss_upstream}, {tss_downstream})) AS body_start",
            f"greatest(chrom_end, tss + if(strand = '+', {tss_downstream}, {tss_upstream}) + 1) AS body_end",
        )
    )
    max_group_size = get_group_size_bound(gene_bodies, ["chrom"])
    order = ["body_start", "body_end", "gene"]
    reverse_order = [desc(column) for column in order]
    gene_bodies = with_running_aggregates(
        gene_bodies, ["chrom"], order, max_group_size, last_end=("max", "body_end")
    )
    gene_bodies = with_running_aggregates(
        gene_bodies,
        ["chrom"],
        reverse_order,
        max_group_size,
        next_start=("min", "body_start"),
    )

    def clamp_extension(
        gap: str, plus_limits: tuple[int, int], minus_limits: tuple[int, int]
    ) -> str:
        plus, minus = (
            f"greatest({low}, least({high}, {gap}))"
            for low, high in (plus_limits, minus_limits)
        )
        return f"if(strand = '+', {plus}, {minus})"

    left_extension = clamp_extension(
        "body_start - last_end", settings.upstream, settings.downstream
    )
    right_extension = clamp_extension(
        "next_start - body_end", settings.downstream, settings.upstream
    )
    return gene_bodies.join(chrom_sizes, "chrom").selectExpr(
        "gene",
        "chrom",
        "strand",
        "tss",
        f"greatest(0, body_start - {left_extension}) AS window_start",
        f"least(chrom_size, body_end + {right_extension}) AS window_end",
    )


def find_peaks_in_windows(peaks: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the peaks in each gene's window with their ``distance`` from the TSS (negative upstream)."""
    intervals = windows.withColumnsRenamed(
        dict(zip(("window_start", "window_end"), INTERVAL_COLUMNS[1:]))
    )
    tss_offset = "greatest(left_start - tss, 0) + least(left_end - 1 - tss, 0)"
    return overlap_join(parse_region_names(peaks, "peak"), intervals).selectExpr(
        "gene", "peak", f"({tss_offset}) * if(strand = '+', 1, -1) AS distance"
    )


def search_space(
    genes: DataFrame, peaks: DataFrame, gene_peak_pairs: DataFrame
) -> DataFrame:
    """Return the :func:`find_peaks_in_windows` rows whose gene and peak occur in the same sample."""
    return (
        peaks.join(gene_peak_pairs, "peak")
        .join(genes, ["sample_id", "gene"], "left_semi")
        .select("sample_id", "gene", "peak", "distance")
    )
