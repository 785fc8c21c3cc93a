"""Infer links, regulons and regulon activity from paired matrices and motif hits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regweave.execution import materialize, coalesce_if_small
from regweave.operators import (
    activity,
    correlation,
    genes,
    importance,
    networks,
    regulons,
)
from regweave.operators import cistromes as binding
from regweave.operators.matrices import CellMatrix
from regweave.plans.products import databases, enrichment, genome, matrices
from regweave.plans.run import Run, product, shared
from regweave.settings import LEARNERS

# Table and setting dependencies of the links. Other enrichment or regulon changes keep them valid.
SEARCH_DEPS = (*matrices.PAIRING_DEPS, "gene_annotations", "search")
PEAK_LINK_DEPS = (*SEARCH_DEPS, "regulons.peak_correlation")
TF_LINK_DEPS = (*matrices.PAIRING_DEPS, "motif_annotations", "annotation")

PEAK_LINK_ROLES = {"peak": "predictor", "gene": "target"}
TF_LINK_ROLES = {"tf": "predictor", "gene": "target"}

# The components of a sample's bundle, with and without a cell dimension.
CELL_COMPONENTS = (
    "expression",
    "accessibility",
    "direct_gene_activity",
    "extended_gene_activity",
    "direct_region_activity",
    "extended_region_activity",
)
REGULON_COMPONENTS = ("direct_regulons", "extended_regulons")


def _rename_role_columns(links: DataFrame, roles: dict[str, str]) -> DataFrame:
    return links.withColumnsRenamed({role: name for name, role in roles.items()})


@shared
def peaks_near_genes(run: Run) -> DataFrame:
    peaks, windows = run.together(matrices.peak_names, genome.search_windows)
    return materialize(genes.find_peaks_in_windows(peaks, windows))


@product(*SEARCH_DEPS)
def search_space(run: Run) -> DataFrame:
    gene_matrix, peak_matrix, nearby_peaks = run.together(
        matrices.gene_matrix, matrices.peak_matrix, peaks_near_genes
    )
    return genes.search_space(
        gene_matrix.names("gene"), peak_matrix.names("peak"), nearby_peaks
    )


@shared
def tf_matrix(run: Run) -> CellMatrix:
    """Return the expression matrix filtered to annotated transcription factors."""
    tfs = materialize(databases.motif_tfs(run).selectExpr("tf AS feature").distinct())
    return matrices.gene_matrix(run).restricted(tfs)


@shared
def peak_regions(run: Run) -> DataFrame:
    peaks, regions = run.together(matrices.peak_names, databases.home_regions)
    return materialize(binding.map_peaks_to_regions(peaks, regions))


@product()
def cistromes(run: Run) -> DataFrame:
    ranking_hits, contrast_hits, overlaps, tfs, peaks = run.together(
        enrichment.ranking_hits,
        enrichment.contrast_hits,
        peak_regions,
        tf_matrix,
        matrices.peak_matrix,
    )
    hits = ranking_hits.unionByName(contrast_hits, allowMissingColumns=True)
    annotation = databases.listed_motif_tfs(run)
    return binding.build_cistromes(
        hits, overlaps, annotation, tfs.names("tf"), peaks.names("peak")
    )


@product(*TF_LINK_DEPS)
def tf_correlations(run: Run) -> DataFrame:
    tfs, gene_matrix = run.together(tf_matrix, matrices.gene_matrix)
    return _rename_role_columns(
        correlation.correlate_all(tfs, gene_matrix), TF_LINK_ROLES
    )


@product(*PEAK_LINK_DEPS)
def peak_correlations(run: Run) -> DataFrame:
    use_ranks = run.settings.regulons.peak_correlation == "spearman"
    transform = correlation.as_ranks if use_ranks else lambda matrix: matrix
    peak_matrix, gene_matrix, links = run.together(
        lambda run: transform(matrices.peak_matrix(run)),
        lambda run: transform(matrices.gene_matrix(run)),
        search_space,
    )
    correlations = correlation.correlate_links(
        peak_matrix, gene_matrix, links.withColumnsRenamed(PEAK_LINK_ROLES)
    )
    return _rename_role_columns(correlations, PEAK_LINK_ROLES)


@product(*TF_LINK_DEPS, *LEARNERS, "learners.tf_to_gene")
def tf_importances(run: Run) -> DataFrame:
    links = tf_correlations(run).withColumnsRenamed(TF_LINK_ROLES)
    learner = getattr(run.settings, run.settings.learners.tf_to_gene)
    fit_args = tf_matrix(run), matrices.gene_matrix(run), learner, run.settings.seed
    scored_links = _rename_role_columns(
        importance.with_importance(links, *fit_args, all_linked=True), TF_LINK_ROLES
    )
    return scored_links.select("sample_id", "tf", "gene", "importance", "rho")


@product(*PEAK_LINK_DEPS, *LEARNERS, "learners.region_to_gene")
def peak_importances(run: Run) -> DataFrame:
    links = peak_correlations(run).withColumnsRenamed(PEAK_LINK_ROLES)
    training_data = matrices.peak_matrix(run), matrices.gene_matrix(run)
    learner = getattr(run.settings, run.settings.learners.region_to_gene)
    scored_links = importance.with_importance(
        links, *training_data, learner, run.settings.seed
    )
    return _rename_role_columns(scored_links, PEAK_LINK_ROLES).selectExpr(
        "sample_id",
        "gene",
        "peak",
        "distance",
        "importance",
        "rho",
        "importance * rho AS importance_x_rho",
        "importance * abs(rho) AS importance_x_abs_rho",
    )


@shared
def gene_orders(run: Run) -> DataFrame:
    if run.settings.regulons.importance == "learned":
        links = coalesce_if_small(tf_importances(run))
    else:
        links = regulons.with_squared_rho_importance(
            coalesce_if_small(tf_correlations(run))
        )
    return materialize(
        regulons.rank_genes_per_tf(links, run.settings.regulons.order_genes_by)
    )


@shared
def selected_links(run: Run) -> DataFrame:
    if run.settings.regulons.importance == "learned":
        links = coalesce_if_small(peak_importances(run))
    else:
        links = regulons.with_squared_rho_importance(
            coalesce_if_small(peak_correlations(run))
        )
    return materialize(regulons.select_links(links, run.settings.regulons))


@shared
def triplets(run: Run) -> DataFrame:
    inputs = run.together(cistromes, selected_links, gene_orders)
    return regulons.build_triplets(*inputs, run.settings.regulons.min_abs_rho)


def _regulons(run: Run, is_extended: bool) -> DataFrame:
    settings = run.settings.regulons
    candidates = triplets(run).where(col("is_extended") == is_extended)
    gsea_results = regulons.run_module_gsea(candidates, settings.min_peaks_per_gene)
    return regulons.assemble_regulons(gsea_results, settings.min_genes)


@product()
def direct_regulons(run: Run) -> DataFrame:
    return _regulons(run, is_extended=False)


@product()
def extended_regulons(run: Run) -> DataFrame:
    return _regulons(run, is_extended=True)


def regulon_activity(run: Run, member_col: str) -> DataFrame:
    """Score each regulon's activity per cell from its ``gene`` or ``peak`` members."""
    direct, extended = (
        df.selectExpr(
            "sample_id", "regulon", f"{member_col} AS feature", f"{flag} AS is_extended"
        )
        for df, flag in zip(
            run.together(direct_regulons, extended_regulons), (False, True)
        )
    )
    matrix = (
        matrices.gene_matrix(run) if member_col == "gene" else matrices.peak_matrix(run)
    )
    members = materialize(direct.union(extended).distinct())
    return activity.regulon_activity(matrix, members, run.settings.seed)


@product(folders=["sample_id", "component"], grouped=True)
def bundle(run: Run) -> DataFrame:
    gene_activity, peak_activity = run.together(
        lambda run: materialize(regulon_activity(run, "gene")),
        lambda run: materialize(regulon_activity(run, "peak")),
    )
    cell_dfs = (
        matrices.paired_expression(run),
        matrices.paired_accessibility(run),
        gene_activity.where("NOT is_extended"),
        gene_activity.where("is_extended"),
        peak_activity.where("NOT is_extended"),
        peak_activity.where("is_extended"),
    )
    # Entries and activities are already clustered by sample, but regulons are partitioned by TF.
    regulon_dfs = direct_regulons(run), extended_regulons(run)
    dfs = *cell_dfs, *(df.hint("rebalance", "sample_id") for df in regulon_dfs)
    return networks.bundle(
        dict(zip((*CELL_COMPONENTS, *REGULON_COMPONENTS), dfs, strict=True))
    )


@product()
def bundle_manifest(run: Run) -> DataFrame:
    """Summarize the contents of the written ``bundle`` by sample and component."""
    samples = matrices.paired_cells(run).select("sample_id").distinct()
    return networks.bundle_manifest(
        bundle(run), samples, CELL_COMPONENTS, REGULON_COMPONENTS
    )
