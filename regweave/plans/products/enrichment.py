"""Ranking-based and contrast-based motif enrichment of region sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regweave.execution import materialize
from regweave.functions.numbers import double_literal
from regweave.functions.regions import parse_coordinates
from regweave.operators import cistromes, contrast, recovery, region_sets
from regweave.plans.products import databases, genome, matrices, topics
from regweave.plans.products.databases import MOTIF_REGION_RENAMES
from regweave.plans.run import Run, product, shared


@shared
def sets(run: Run) -> DataFrame:
    if run.settings.regulons.region_sets == "topics":
        return topics.topic_region_sets(run)
    if run.settings.regulons.region_sets == "differential":
        key_columns = expr("string(sample_id) AS folder"), expr(
            "cell_group AS file_name"
        )
        peaks = matrices.differential_tests(run).where("is_differential")
        return peaks.select("sample_id", *key_columns, *parse_coordinates("peak"))
    return genome.bed_records(run, "region_set")


@shared
def set_mapping(run: Run) -> DataFrame:
    """Map region sets to database regions using the lower of the two methods' overlap thresholds."""
    min_overlap = min(
        run.settings.recovery.min_overlap, run.settings.contrast.min_overlap
    )
    intervals, regions = run.together(sets, databases.home_regions)
    return materialize(region_sets.map_to_regions(intervals, regions, min_overlap))


@shared
def ranking_members(run: Run) -> DataFrame:
    return region_sets.filter_members(
        set_mapping(run), run.settings.recovery.min_overlap
    )


@shared
def ranking_depths(run: Run) -> tuple[int, int]:
    """Return the rank cutoffs for the AUC and the leading edge."""
    settings = run.settings.recovery
    n_regions = databases.home_database(run).n_targets
    return (
        recovery.auc_cutoff(settings.auc_depth, n_regions),
        recovery.edge_depth(settings.rank_depth, n_regions),
    )


@shared
def recovered_members(run: Run) -> DataFrame:
    members, top_rankings = run.together(
        ranking_members,
        lambda run: materialize(
            databases.reference_species_rankings(run, max(ranking_depths(run)))
        ),
    )
    return materialize(recovery.join_member_ranks(members, top_rankings))


@shared
def recovery_areas(run: Run) -> DataFrame:
    member_ranks = recovered_members(run)
    motifs = databases.home_database(run).feature_axis
    return materialize(
        recovery.compute_auc(
            ranking_members(run), member_ranks, motifs, ranking_depths(run)[0]
        )
    )


@shared
def recovery_steps(run: Run) -> DataFrame:
    member_ranks = recovered_members(run)
    n_motifs = databases.home_database(run).n_features
    return recovery.compute_recovery_curves(
        member_ranks, n_motifs, ranking_depths(run)[1]
    )


@shared
def ranking_motifs(run: Run) -> DataFrame:
    return recovery_areas(run).where(
        f"nes >= {double_literal(run.settings.recovery.min_nes)}"
    )


@product()
def ranking_hits(run: Run) -> DataFrame:
    curves, motifs = run.together(recovery_steps, ranking_motifs)
    return recovery.find_leading_edges(curves, motifs, ranking_depths(run)[1])


@product()
def ranking_enrichment(run: Run) -> DataFrame:
    hits = ranking_hits(run)
    curve_keys = [*region_sets.set_keys(hits), "feature"]
    hit_counts = hits.groupBy(*curve_keys, "rank_at_max").agg(
        expr("count(*) AS n_hits")
    )
    motifs = (
        ranking_motifs(run)
        .drop("n_members")
        .join(hit_counts, curve_keys, "left")
        .fillna(0, ["n_hits"])
    )
    return cistromes.with_tfs(motifs, databases.motif_tfs(run)).withColumnsRenamed(
        MOTIF_REGION_RENAMES
    )


@shared
def foreground(run: Run) -> DataFrame:
    return region_sets.filter_members(
        set_mapping(run), run.settings.contrast.min_overlap
    )


@shared
def backgrounds(run: Run) -> DataFrame:
    """Sample the plain and promoter-balanced backgrounds.

    If balancing is disabled, no region is flagged as a promoter.
    """
    settings = run.settings.contrast
    if settings.balance_promoters:
        foreground_df, flags = run.together(foreground, databases.promoter_flags)
    else:
        foreground_df = foreground(run)
        flags = foreground_df.selectExpr("target", "false AS is_promoter")
    promoters = flags.where("is_promoter")
    return contrast.sample_backgrounds(
        foreground_df, promoters, settings.background_size, run.settings.seed
    )


@shared
def contrast_groups(run: Run) -> DataFrame:
    mode = "balanced" if run.settings.contrast.balance_promoters else "plain"
    background = backgrounds(run).where(col("mode") == mode)
    return contrast.build_contrast_groups(foreground(run), background)


@product()
def contrast_enrichment(run: Run) -> DataFrame:
    test_results = contrast.run_rank_sum_tests(
        *run.together(contrast_groups, databases.home_database)
    )
    return contrast.filter_enriched(
        test_results, run.settings.contrast
    ).withColumnsRenamed(MOTIF_REGION_RENAMES)


@product()
def contrast_hits(run: Run) -> DataFrame:
    """Find hits of enriched motifs, skipping the rank-sum tests if every p-value would pass."""
    settings = run.settings.contrast
    if settings.max_adjusted_p >= 1:
        groups, database = run.together(contrast_groups, databases.home_database)
        fold_changes = contrast.compute_fold_changes(
            groups, database, sparse=settings.min_log2fc > 0
        )
        motifs = materialize(contrast.filter_enriched(fold_changes, settings))
    else:
        motifs = contrast_enrichment(run).withColumnRenamed("motif_id", "feature")
    entries = databases.home_database(run).entries
    return contrast.find_motif_hits(
        foreground(run), motifs, entries, settings.hit_score
    )
