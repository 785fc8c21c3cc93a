"""End-to-end jobs: from raw matrices to each sample's regulatory network."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from regweave.execution import materialize, coalesce_if_small, new_shared_path
from regweave.operators import networks, subsamples
from regweave.plans.genome import write_padded_fasta, write_start_sites
from regweave.plans.matrices import report_pairing
from regweave.plans.products import enrichment, inference, matrices, topics
from regweave.plans.run import Run, find_stale_samples
from regweave.plans.scoring import write_peak_database
from regweave.plans.topics import compare_models, write_topic_results
from regweave.settings import require_choice
from regweave.sources.networks import read_networks, write_networks
from regweave.sources.store import TSV, Store
from regweave.sources.tables import filter_samples

NO_NETWORK_REPORT = "samples_without_network"
SAMPLE_ACTIONS_REPORT = "sample_actions"


def export_networks(run: Run, states: Mapping[int, str] | None = None) -> None:
    """Write the direct regulons as edge tables, and report the samples that have none.

    Given all samples' ``states``, only the networks that have changed since the last such export
    are written, and those of samples that are gone are withdrawn.
    """
    regulons, samples = run.together(inference.direct_regulons, matrices.sample_types)
    with_edges = coalesce_if_small(regulons).select("sample_id").distinct()
    empty = samples.join(with_edges, "sample_id", "left_anti")
    if states and (last := run.store.latest(f"reports/{NO_NETWORK_REPORT}")):
        changed = find_stale_samples(states, last)
        gone = last.sample_states.keys() - states.keys()
        withdrawn = run.spark.createDataFrame(
            [(sample, "") for sample in gone], samples.schema
        )
        regulons = filter_samples(regulons, changed)
        samples = filter_samples(samples, changed).union(withdrawn)
    write_networks(run.store, networks.edges(regulons), samples)
    run.report(NO_NETWORK_REPORT, empty, states=run.settled(states))


def export_changed_networks(run: Run) -> None:
    export_networks(run, run.sample_states())


def report_sample_actions(run: Run) -> None:
    """Report what became of each sample since the last finished run in the same folder."""
    states = run.sample_states()
    last = run.store.latest(f"reports/{SAMPLE_ACTIONS_REPORT}")
    known = last.sample_states if last else {}
    actions = dict.fromkeys(known, "removed")
    for sample in states:
        if sample in known:
            actions[sample] = "rebuilt" if sample in run.built_samples else "reused"
        else:
            actions[sample] = "added"
    columns = pa.array(list(actions), pa.int64()), pa.array(
        list(actions.values()), pa.string()
    )
    rows = run.spark.createDataFrame(pa.table(columns, ["sample_id", "action"]))
    run.report(SAMPLE_ACTIONS_REPORT, rows, states=states)


@dataclass(frozen=True)
class Step:
    """A part of :func:`sample_to_network` that can be switched off, with the tables it reads.

    The network doesn't depend on an ``optional`` step, which is therefore off by default.
    """

    work: Sequence[Callable[[Run], object]]
    tables: Sequence[str]
    optional: bool = False


PAIRED_PRODUCTS = (
    matrices.paired_cells,
    matrices.paired_expression,
    matrices.paired_accessibility,
)

STEPS = {
    "expression": Step([matrices.expression], ["rna_counts"]),
    "accessibility": Step([matrices.accessibility], matrices.CLEANING_DEPS),
    "topics": Step([topics.topic_model, topics.topic_region_sets], []),
    "topic_reports": Step(
        [write_topic_results, compare_models], matrices.CLEANING_DEPS, optional=True
    ),
    "start_sites": Step([write_start_sites], ["gene_annotations", "bed_records"]),
    "sequences": Step(
        [write_padded_fasta], [*matrices.CLEANING_DEPS, "genome_chunks"], optional=True
    ),
    "motif_database": Step(
        [write_peak_database],
        [*matrices.CLEANING_DEPS, "genome_chunks", "motif_files"],
        optional=True,
    ),
    "pairing": Step(
        [*PAIRED_PRODUCTS, matrices.pairing_status, report_pairing],
        ["rna_counts", "atac_counts"],
    ),
    "regulons": Step(
        [
            inference.search_space,
            inference.tf_correlations,
            inference.peak_correlations,
            inference.tf_importances,
            inference.peak_importances,
            enrichment.ranking_hits,
            enrichment.contrast_hits,
            inference.cistromes,
            inference.direct_regulons,
        ],
        [
            *matrices.CLEANING_DEPS,
            "gene_annotations",
            "motif_scores",
            "motif_annotations",
        ],
    ),
    "bundle": Step([inference.bundle_manifest], ["motif_annotations"], optional=True),
    "export": Step([export_changed_networks], ["rna_counts", "atac_counts"]),
}
DEFAULT_STEPS = tuple(name for name, step in STEPS.items() if not step.optional)

# Each stage of inference with its product, followed by the side products that later stages read.
STAGES = {
    "multiome_pair": PAIRED_PRODUCTS,
    "search_space": (inference.search_space,),
    "enrichment_by_ranking": (enrichment.ranking_enrichment, enrichment.ranking_hits),
    "enrichment_by_contrast_balanced": (
        enrichment.contrast_enrichment,
        enrichment.contrast_hits,
    ),
    "cistromes": (inference.cistromes,),
    "tf_gene_correlation": (inference.tf_correlations,),
    "region_gene_correlation": (inference.peak_correlations,),
    "regulons_direct": (inference.direct_regulons,),
    "regulons_extended": (inference.extended_regulons,),
    "result_bundle": (inference.bundle_manifest,),
}


def sample_to_network(
    spark: SparkSession,
    data_dir: str,
    steps: Collection[str] = DEFAULT_STEPS,
    **options,
) -> DataFrame:
    """Infer every sample's TF-to-gene network from its raw expression and accessibility.

    Region sets come from each sample's own topics, and importances from trees. All samples go
    through each step together. A step that isn't among ``steps`` doesn't run; if its product is
    needed, an earlier run must have left it in ``output_dir``.

    Run again on that folder, it finds the new and changed samples from the tables' content and
    computes only those. The optional steps other than the bundle describe all samples at once, and
    run in full.
    """
    for step in steps:
        require_choice("step", step, tuple(STEPS))
    wanted = [work for step in steps for work in STEPS[step].work]
    unwanted = [
        work for step in STEPS if step not in steps for work in STEPS[step].work
    ]
    run = (
        Run(spark, data_dir, **options)
        .overriding(regulons={"region_sets": "topics", "importance": "learned"})
        .split_all_by_sample()
        .switch_off(*unwanted)
    )
    needed = {table for step in steps for table in STEPS[step].tables}
    if "motif_scores" in needed and run.settings.regulons.motif_database == "peaks":
        needed = needed - {"motif_scores"} | {"genome_chunks", "motif_files"}
    run.tables.require(needed)
    run.together(*wanted)
    if options.get("output_dir"):
        report_sample_actions(run)
    if "regulons" not in steps and not run.has_product("direct_regulons"):
        return spark.createDataFrame([], networks.EDGES)
    return networks.edges(inference.direct_regulons(run))


def network_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Bring the networks in a folder up to date, and mark each edge with its sample's ``action``.

    That is ``added`` for a sample that no finished run had, ``rebuilt`` for one whose rows, shared
    inputs or settings have changed, and ``reused`` for one whose products were left untouched.
    """
    output_dir = output_dir or new_shared_path(spark, "output")
    edges = sample_to_network(spark, data_dir, output_dir=output_dir, **options)
    return edges.join(
        Store(spark, output_dir).read(f"reports/{SAMPLE_ACTIONS_REPORT}"), "sample_id"
    )


def network_inference(
    spark: SparkSession, data_dir: str, stages: Sequence[str] = tuple(STAGES), **options
) -> DataFrame:
    """Run the inference stages, skipping those that an earlier run has finished.

    Returns each stage's number of stored rows and whether its product was ``reused``.
    """
    for stage in stages:
        require_choice("stage", stage, tuple(STAGES))
    run = Run(spark, data_dir, **options)
    run.together(*(product for stage in stages for product in STAGES[stage]))

    def outcome(stage: str) -> DataFrame:
        product = STAGES[stage][0]
        reused = product.__name__ in run.reused
        return product(run).selectExpr(
            f"'{stage}' AS stage", "count(*) AS n_rows", f"{reused} AS reused"
        )

    return reduce(DataFrame.union, map(outcome, stages))


def network_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each sample's direct regulons as a Source, Target, Score table, and read them back."""
    run = Run(spark, data_dir, **options)
    export_networks(run)
    return read_networks(run.store)


def network_edge_stability(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare replicates: in how many networks of a cell type does each edge recur?"""
    run = Run(spark, data_dir, **options)
    edges = networks.edges(inference.direct_regulons(run))
    typed = networks.sample_cell_types(edges, run.tables.read("cell_annotations"))
    return networks.edge_stability(typed)


def network_subsample_stability(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Rebuild each network from subsamples of its cells, and count how often each edge returns.

    Every subsample, and the whole sample beside them, goes through inference as a sample of its
    own, so all of them share one set of Spark jobs. Motif enrichment is done only once.
    """
    run = Run(spark, data_dir, **options)

    def drawn(run: Run) -> tuple[DataFrame, dict]:
        cells, genes, peaks = run.together(*PAIRED_PRODUCTS)
        settings = run.settings
        stand_ins, members = subsamples.draw_cells(
            cells, settings.subsamples, settings.seed
        )
        entries = run.together(
            lambda run: materialize(subsamples.entries_of(genes, members)),
            lambda run: materialize(subsamples.entries_of(peaks, members)),
        )
        return stand_ins, dict(
            zip(PAIRED_PRODUCTS, (subsamples.cells_of(members), *entries))
        )

    common = (
        enrichment.ranking_hits,
        enrichment.contrast_hits,
        inference.peaks_near_genes,
        inference.peak_regions,
    )
    (stand_ins, paired), *results = run.together(drawn, *common)
    given = {
        step: subsamples.handed_on(rows, stand_ins)
        for step, rows in zip(common, results)
    }
    regulons = inference.direct_regulons(
        run.variant("subsample_products", paired | given)
    )
    edges = networks.edges(regulons).withColumnRenamed("sample_id", "stand_in")
    edges = edges.join(stand_ins, "stand_in")
    folders = ["sample_id", "subsample"]
    table = edges.selectExpr(
        *folders, "source AS Source", "target AS Target", "score AS Score"
    )
    table = table.where(f"subsample != {subsamples.WHOLE_SAMPLE}")
    run.write(
        "subsample_networks", table, TSV, partition_by=folders, one_file_each=True
    )
    return subsamples.edge_recurrence(edges)
