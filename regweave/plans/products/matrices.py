"""Build the cleaned and paired matrices for each sample."""

from pyspark.sql import DataFrame

from regweave.execution import materialize, materialize_narrowly, coalesce_if_small
from regweave.operators import accessibility as atac
from regweave.operators import expression as rna
from regweave.operators import networks, pairing
from regweave.operators.bundles import join_entries
from regweave.operators.differential import run_differential_tests
from regweave.operators.matrices import CELL_KEYS, CellMatrix
from regweave.plans.products import genome
from regweave.plans.run import Run, product, shared
from regweave.settings import require_choice

# Table and setting dependencies of the cleaned accessibility matrix and of the paired matrices.
CLEANING_DEPS = ("atac_counts", "bed_records")
PAIRING_DEPS = (
    *CLEANING_DEPS,
    "rna_counts",
    "cell_annotations",
    "group_cells_by",
    "pairing",
    "seed",
)


@product("rna_counts", grouped=True)
def expression(run: Run) -> DataFrame:
    renames = materialize(
        rna.build_duplicate_gene_renames(run.tables.read("rna_counts"))
    )
    return rna.build_expression_matrix(run.tables.read("rna_counts"), renames)


@shared
def atac_entries(run: Run) -> DataFrame:
    return atac.parse_counts(run.tables.read("atac_counts"))


@shared
def atac_inventory(run: Run) -> DataFrame:
    return materialize_narrowly(atac.profile_counts(run.tables.read("atac_counts")))


@shared
def peak_names(run: Run) -> DataFrame:
    """Return the distinct peak names across all samples, including unusable peaks."""
    return materialize(atac_inventory(run).select("peak").distinct())


@shared
def unusable_peaks(run: Run) -> DataFrame:
    return materialize(
        atac.find_unusable_peaks(
            coalesce_if_small(peak_names(run)), genome.blacklist(run)
        )
    )


@shared
def cancelled_cells(run: Run) -> DataFrame:
    return materialize(
        atac.find_negative_total_cells(
            run.tables.read("atac_counts"), atac_inventory(run)
        )
    )


@product(*CLEANING_DEPS, grouped=True)
def accessibility(run: Run) -> DataFrame:
    return atac.clean_matrix(
        *run.together(atac_entries, cancelled_cells, unusable_peaks)
    )


@shared
def cell_groups(run: Run) -> DataFrame:
    annotations = run.tables.read_with_extras("cell_annotations")
    require_choice(
        "group_cells_by", run.settings.group_cells_by, tuple(annotations.columns)
    )
    return pairing.get_cell_groups(annotations, run.settings.group_cells_by)


@shared
def cell_entries(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the expression and accessibility matrix entries with common column names."""
    rna_df, atac_df = run.together(expression, accessibility)
    return (
        rna_df.selectExpr(*CELL_KEYS, "gene AS feature", "expr_value AS value"),
        atac_df.selectExpr(*CELL_KEYS, "peak AS feature", "fragments AS value"),
    )


@product(*PAIRING_DEPS)
def metacells(run: Run) -> DataFrame:
    size = run.settings.pairing.cells_per_metacell
    return pairing.build_metacells(
        *cell_entries(run), cell_groups(run), size, run.settings.seed
    )


@shared
def entries_to_pair(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the expression and accessibility entries, keyed by the barcodes used for pairing."""
    settings = run.settings.pairing
    if not settings.is_multiome:
        return tuple(
            pairing.get_metacell_entries(metacells(run), assay)
            for assay in ("RNA", "ATAC")
        )
    rna_df, atac_df = cell_entries(run)
    if settings.barcode_pattern is not None:
        rename_rule = pairing.make_regex_rule(
            settings.barcode_pattern, settings.barcode_replacement
        )
        rna_df = pairing.rename_cells(rna_df, rename_rule)
    return rna_df, atac_df


@shared
def cell_coverage(run: Run) -> DataFrame:
    return materialize_narrowly(pairing.compute_cell_coverage(*entries_to_pair(run)))


@product(*PAIRING_DEPS)
def paired_cells(run: Run) -> DataFrame:
    return cell_coverage(run).where("is_paired").drop("is_paired")


@product(*PAIRING_DEPS, grouped=True)
def paired_expression(run: Run) -> DataFrame:
    return join_entries(
        entries_to_pair(run)[0], paired_cells(run), CELL_KEYS, "80", "left_semi"
    )


@product(*PAIRING_DEPS, grouped=True)
def paired_accessibility(run: Run) -> DataFrame:
    return join_entries(
        entries_to_pair(run)[1], paired_cells(run), CELL_KEYS, "80", "left_semi"
    )


@shared
def gene_matrix(run: Run) -> CellMatrix:
    return CellMatrix.of(paired_expression(run), paired_cells(run))


@shared
def peak_matrix(run: Run) -> CellMatrix:
    return CellMatrix.of(paired_accessibility(run), paired_cells(run))


@shared
def samples(run: Run) -> DataFrame:
    """Return the distinct sample IDs found in either raw matrix."""
    rna_df = run.tables.read("rna_counts")
    atac_df = atac_inventory(run)
    sample_ids = rna_df.select("sample_id").union(atac_df.select("sample_id"))
    return materialize_narrowly(sample_ids.distinct())


@product("atac_counts", "rna_counts", "cell_annotations")
def sample_types(run: Run) -> DataFrame:
    return networks.sample_cell_types(
        samples(run), run.tables.read_if_present("cell_annotations")
    )


@product(*PAIRING_DEPS)
def pairing_status(run: Run) -> DataFrame:
    return pairing.build_pairing_report(*run.together(cell_coverage, samples))


@product(*CLEANING_DEPS, "cell_annotations", "group_cells_by", "differential")
def differential_tests(run: Run) -> DataFrame:
    return run_differential_tests(
        accessibility(run), cell_groups(run), run.settings.differential
    )
