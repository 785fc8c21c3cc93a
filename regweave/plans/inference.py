"""Jobs that link TFs, peaks and genes into regulons.

By default, regulons are built from the input region sets with squared correlations as
importances, so that results can be specified exactly. Use ``Settings.regulons`` to switch any of
these jobs to per-sample topics and learned importances.
"""

from pyspark.sql import DataFrame, SparkSession

from regweave.execution import materialize
from regweave.operators import permutation, regulons
from regweave.plans.products import databases, inference
from regweave.plans.run import Run
from regweave.sources.store import TEXT, TSV


def search_space(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the candidate peaks around each expressed gene, with their distance to its TSS."""
    run = Run(spark, data_dir, **options)
    return _write_text_copy(run, "search_space", inference.search_space(run))


def cistromes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge ranking and contrast enrichment results into the peaks bound by each expressed TF."""
    run = Run(spark, data_dir, **options)
    bound_peaks = inference.cistromes(run)
    run.together(
        lambda run: run.write("cistromes_direct", bound_peaks.where("NOT is_extended")),
        lambda run: run.write("cistromes_extended", bound_peaks.where("is_extended")),
        lambda run: run.write_by_sample(
            "tf_names", bound_peaks.select("sample_id", "tf").distinct(), TEXT
        ),
    )
    return bound_peaks


def tf_gene_correlation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Correlate every TF's expression with every other gene's across a sample's cells."""
    return inference.tf_correlations(Run(spark, data_dir, **options))


def region_gene_correlation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the rank correlation of accessibility and expression for each peak-to-gene link."""
    return inference.peak_correlations(Run(spark, data_dir, **options))


def tf_to_gene(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the feature importance of each TF's expression for predicting each gene."""
    run = Run(spark, data_dir, **options)
    return _write_text_copy(run, "tf_to_gene", inference.tf_importances(run))


def region_to_gene(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the feature importance of nearby peaks' accessibility for predicting each gene."""
    run = Run(spark, data_dir, **options)
    return _write_text_copy(run, "region_to_gene", inference.peak_importances(run))


def link_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score all TF-to-gene and peak-to-gene links with the method configured for each type."""
    return _write_links(Run(spark, data_dir, **options))


def link_importance_forest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score all TF-to-gene and peak-to-gene links with random forests."""
    forest_learners = {"tf_to_gene": "forest", "region_to_gene": "forest"}
    return _write_links(
        Run(spark, data_dir, **options).overriding(learners=forest_learners)
    )


def links_binarize(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select each gene's strongest peak links under every percentile and top-n rule."""
    return inference.selected_links(Run(spark, data_dir, **options))


def candidate_triplets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join TF binding, peak-to-gene links and TF-to-gene correlations into triplets."""
    return inference.triplets(Run(spark, data_dir, **options)).select(
        *(
            "sample_id",
            "is_extended",
            "rule",
            "tf",
            "peak",
            "gene",
            "tf_sign",
            "link_sign",
        ),
        *regulons.EVIDENCE_COLUMNS,
    )


def module_enrichment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run GSEA for each module against its TF's gene ranking, and find the leading edge."""
    return _modules(Run(spark, data_dir, **options))


def module_permutation_test(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the significance of each module's enrichment from random gene sets."""
    run = Run(spark, data_dir, **options)
    modules = _modules(run).drop("leading_edge")
    gene_rankings = inference.gene_orders(run)
    n_permutations = run.settings.regulons.permutations
    return permutation.with_p_values(
        modules, gene_rankings, n_permutations, run.settings.seed
    )


def regulons_direct(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each sample's regulons from directly annotated motifs."""
    run = Run(spark, data_dir, **options)
    return _write_text_copy(run, "regulons_direct", inference.direct_regulons(run))


def regulons_extended(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each sample's regulons from motifs annotated through orthology."""
    run = Run(spark, data_dir, **options)
    return _write_text_copy(run, "regulons_extended", inference.extended_regulons(run))


def metacell_regulons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build direct regulons from unpaired (non-multiome) matrices using metacells."""
    run = Run(spark, data_dir, **options).overriding(pairing={"is_multiome": False})
    return _write_text_copy(run, "metacell_regulons", inference.direct_regulons(run))


def triplet_rank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each sample's direct triplets by combined TF-to-gene, peak-to-gene and motif evidence."""

    def compute_motif_ranks(run: Run) -> DataFrame:
        motif_tfs = databases.listed_motif_tfs(run)
        ranks, peak_regions = run.together(
            lambda run: databases.reference_species_rankings(
                run, motifs=motif_tfs.where("NOT is_extended")
            ),
            inference.peak_regions,
        )
        return materialize(
            regulons.get_best_motif_ranks(ranks, motif_tfs, peak_regions)
        )

    run = Run(spark, data_dir, **options)
    return regulons.rank_triplets(
        *run.together(inference.direct_regulons, compute_motif_ranks)
    )


def regulon_activity_genes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each regulon's activity per cell from the expression ranks of its genes."""
    return _write_activity(Run(spark, data_dir, **options), "gene")


def regulon_activity_regions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Score each regulon's activity per cell from the accessibility ranks of its peaks."""
    return _write_activity(Run(spark, data_dir, **options), "peak")


def result_bundle(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bundle each sample's paired matrices, regulons and activities, and return the manifest."""
    return inference.bundle_manifest(Run(spark, data_dir, **options))


def _modules(run: Run) -> DataFrame:
    min_peaks = run.settings.regulons.min_peaks_per_gene
    return regulons.summarize_modules(
        regulons.run_module_gsea(inference.triplets(run), min_peaks)
    )


def _write_text_copy(run: Run, name: str, df: DataFrame) -> DataFrame:
    run.write_by_sample(f"tables/{name}", df, TSV)
    return df


def _write_links(run: Run) -> DataFrame:
    importances = run.together(
        lambda run: _write_text_copy(run, "tf_to_gene", inference.tf_importances(run)),
        lambda run: _write_text_copy(
            run, "region_to_gene", inference.peak_importances(run)
        ),
    )
    score_columns = "importance", "rho"
    tf_links, peak_links = (
        df.selectExpr(
            "sample_id",
            f"'{link_type}' AS link",
            "gene",
            f"{link_type} AS predictor",
            *score_columns,
        )
        for link_type, df in zip(("tf", "peak"), importances)
    )
    return tf_links.union(peak_links)


def _write_activity(run: Run, member_type: str) -> DataFrame:
    activity = inference.regulon_activity(run, member_type)
    partition_columns = ["sample_id", "is_extended"]
    return run.write(
        f"{member_type}_activity",
        activity,
        partition_by=partition_columns,
        grouped=True,
    ).read()
