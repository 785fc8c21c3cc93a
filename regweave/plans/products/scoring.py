"""Prepare sequences, motifs and tracks, and build new score databases from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regweave.execution import materialize
from regweave.functions.database_names import Shard
from regweave.operators import motif_scan, motifs, sequences, tracks
from regweave.operators.databases import ScoreDatabase, assign_shards, require_unique
from regweave.operators.intervals import parse_region_names
from regweave.operators.joins import filter_by_ids
from regweave.plans.products import genome, matrices
from regweave.plans.run import Run, shared


def filter_to_shard(features: DataFrame, shard: Shard | None) -> DataFrame:
    """Return the features assigned to ``shard``, or all features if it is ``None``."""
    if shard is None:
        return features
    shard_features = assign_shards(features, shard.total).where(
        f"shard = {shard.number}"
    )
    return materialize(shard_features.select(*features.columns))


@shared
def placed_peaks(run: Run) -> DataFrame:
    """Return all samples' well-formed peaks, with a ``reason`` if outside the genome's bounds."""
    peaks = parse_region_names(matrices.peak_names(run), "peak")
    return sequences.validate_interval_bounds(peaks, genome.chromosome_sizes(run))


@shared
def padded_peaks(run: Run) -> DataFrame:
    valid_peaks = placed_peaks(run).where("reason IS NULL").drop("reason")
    chunks = run.tables.read("genome_chunks")
    padding = run.settings.scoring.padding
    padded = sequences.with_sequence(valid_peaks, chunks, padding)
    return materialize(padded.select("peak", "left_n", "right_n", "sequence"))


@shared
def gene_regions(run: Run) -> motif_scan.GenomeRegions:
    """Return each gene's genomic regions, skipping names with whitespace (invalid sequence IDs)."""
    valid_df = genome.gene_regions(run).where(r"region_name NOT RLIKE r'\s'")
    regions = (
        valid_df.drop("region_name")
        .distinct()
        .join(genome.chromosome_sizes(run), "chrom")
    )
    return motif_scan.GenomeRegions(
        materialize(regions), run.tables.read("genome_chunks")
    )


@shared
def motif_list(run: Run) -> DataFrame:
    return materialize(motifs.resolve_motif_list(run.tables.read("motif_files")))


@shared
def motif_matrices(run: Run) -> DataFrame:
    return materialize(motifs.parse_matrices(run.tables.read("motif_files")))


@shared
def all_motifs(run: Run) -> DataFrame:
    library = motifs.build_motif_library(motif_matrices(run))
    return materialize(library, observing=[motif_scan.MAX_MATRIX_WIDTH_EXPR])


@shared
def selected_motifs(run: Run) -> DataFrame:
    """Return the listed motifs within the matrix count limits, with library data for valid ones."""
    settings = run.settings.scoring
    resolved_list, parsed_matrices = run.together(motif_list, motif_matrices)
    files = motifs.select_listed_files(
        resolved_list, settings.min_matrices, settings.max_matrices
    )
    library = motifs.build_motif_library(
        parsed_matrices.join(files, "file_name", "left_semi")
    )
    selected = files.drop("file_name").join(library, "feature", "left")
    return materialize(selected, observing=[motif_scan.MAX_MATRIX_WIDTH_EXPR])


def scan_sequences(
    run: Run,
    targets: motif_scan.Sequences,
    library: DataFrame,
    padding: int,
    mask_repeats: bool,
) -> DataFrame:
    """Return the stored score per ``target`` sequence and motif, using the configured method."""
    settings = run.settings.scoring
    options = motif_scan.ScanOptions(padding, mask_repeats, settings.pseudocount)
    if settings.method == "site":
        return motif_scan.score_best_sites(targets, library, options)
    cluster_args = settings.cluster_gap, settings.background_reach
    return motif_scan.score_best_clusters(targets, library, options, *cluster_args)


@shared
def peak_database(run: Run, shard: Shard | None) -> ScoreDatabase:
    """Score the selected motifs, or one shard of them, against all padded peaks."""
    settings = run.settings.scoring

    def build_targets(run: Run) -> DataFrame:
        valid_peaks = placed_peaks(run).where("reason IS NULL").drop("reason")
        return materialize(valid_peaks.withColumnRenamed("peak", "target"))

    peaks, library = run.together(
        build_targets, lambda run: filter_to_shard(selected_motifs(run), shard)
    )
    regions = motif_scan.GenomeRegions(peaks, run.tables.read("genome_chunks"))
    scores, _ = run.together(
        lambda run: scan_sequences(
            run, regions, library, settings.padding, settings.mask_region_repeats
        ),
        lambda run: require_unique(peaks, "target"),
    )
    return ScoreDatabase(scores, library.select("feature"), peaks.select("target"))


@shared
def track_ids(run: Run) -> DataFrame:
    return materialize(tracks.track_ids(run.tables.read("track_signal")))


@shared
def track_database(run: Run, shard: Shard | None) -> ScoreDatabase:
    """Score all tracks, or one shard of them, against the catalog regions."""
    regions, features = run.together(
        genome.catalog_regions, lambda run: filter_to_shard(track_ids(run), shard)
    )
    signal = run.tables.read("track_signal")
    if shard is not None:
        signal = filter_by_ids(signal, features.toDF("track_id"))
    scores = tracks.region_scores(signal, regions, run.settings.scoring.track_statistic)
    return ScoreDatabase(scores, features, regions.select("target"))
