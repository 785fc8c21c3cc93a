"""Pair a sample's expression and accessibility data by barcode or by metacell.

Matrices are in long format, one row per entry: ``sample_id``, ``barcode``, ``feature``, ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from regweave.errors import raise_if_any_rows
from regweave.execution import materialize
from regweave.functions.text import shuffle_key
from regweave.operators.bundles import join_entries
from regweave.operators.matrices import CELL_KEYS
from regweave.operators.ordering import with_row_number

BarcodeRule = Callable[[Column], Column]
"""A barcode transformation. Can be any column function, including a pandas UDF."""

GROUP_KEYS = ["sample_id", "cell_group"]
METACELL_KEYS = [*GROUP_KEYS, "metacell"]


def unchanged(barcode: Column) -> Column:
    return barcode


def make_regex_rule(pattern: str | None, replacement: str) -> BarcodeRule:
    """Return a regex replacement rule, or the identity rule if ``pattern`` is None."""
    if pattern is None:
        return unchanged
    return lambda barcode: regexp_replace(barcode, pattern, replacement)


DOT_TO_DASH = make_regex_rule(r"\.([0-9]+)\z", "-$1")
"""Undoes the ``AAAC-1`` to ``AAAC.1`` rewriting that some tools apply to column names."""


def union_modalities(rna: DataFrame, atac: DataFrame) -> DataFrame:
    """Union the RNA and ATAC rows, tagging each with its ``modality``."""
    tagged_rna = rna.selectExpr("*", "'RNA' AS modality")
    return tagged_rna.unionByName(atac.selectExpr("*", "'ATAC' AS modality"))


def match_barcodes(
    rna: DataFrame, atac: DataFrame, rule: BarcodeRule = unchanged
) -> DataFrame:
    """Flag whether each RNA cell matches an ATAC barcode before and after applying ``rule``."""
    atac_cells = atac.select(*CELL_KEYS).distinct().selectExpr("*", "true AS found")
    rna_cells = (
        rna.select(*CELL_KEYS)
        .distinct()
        .withColumn("new_barcode", rule(col("barcode")))
    )
    renamed_keys = ["sample_id", "new_barcode"]
    collisions = (
        rna_cells.groupBy(*renamed_keys)
        .agg(expr("count(*) > 1 AS is_shared"))
        .where("is_shared")
    )
    return (
        rna_cells.join(atac_cells, CELL_KEYS, "left")
        .join(atac_cells.toDF(*renamed_keys, "found_after"), renamed_keys, "left")
        .join(collisions, renamed_keys, "left")
        .selectExpr(
            *CELL_KEYS,
            "new_barcode",
            "found IS NOT NULL AS matched_before",
            "found_after IS NOT NULL AS matched_after",
            "is_shared IS NOT NULL AS collides",
        )
    )


def rename_cells(entries: DataFrame, rule: BarcodeRule) -> DataFrame:
    """Apply ``rule`` to the barcodes. Fails if that would merge two cells of a sample."""
    new_barcode = rule(col("barcode"))
    cells = (
        entries.select(*CELL_KEYS)
        .distinct()
        .groupBy("sample_id", new_barcode.alias("barcode"))
    )
    raise_if_any_rows(
        cells.count().where("count > 1"),
        "the barcode rule gives several cells one name",
    )
    return entries.withColumn("barcode", new_barcode)


def compute_cell_coverage(rna: DataFrame, atac: DataFrame) -> DataFrame:
    """Count and sum each cell's entries per modality, and add an ``is_paired`` flag."""
    totals = (
        union_modalities(rna, atac)
        .groupBy(*CELL_KEYS)
        .agg(
            expr("count_if(modality = 'RNA') AS n_genes"),
            expr("sum(if(modality = 'RNA', value, 0)) AS rna_total"),
            expr("count_if(modality = 'ATAC') AS n_peaks"),
            expr("sum(if(modality = 'ATAC', value, 0)) AS atac_total"),
        )
    )
    return totals.selectExpr("*", "n_genes > 0 AND n_peaks > 0 AS is_paired")


def build_pairing_report(coverage: DataFrame, samples: DataFrame) -> DataFrame:
    """Count paired and unpaired cells per sample, with a ``status`` indicating any missing data."""
    counts = (
        coverage.unionByName(samples, allowMissingColumns=True)
        .groupBy("sample_id")
        .agg(
            expr("count_if(is_paired) AS n_paired"),
            expr("count_if(n_peaks = 0) AS n_expression_only"),
            expr("count_if(n_genes = 0) AS n_accessibility_only"),
        )
    )
    status = """CASE WHEN n_paired > 0 THEN 'ok'
                     WHEN n_expression_only = 0 THEN 'no_expression'
                     WHEN n_accessibility_only = 0 THEN 'no_accessibility'
                     ELSE 'no_paired_cells' END AS status"""
    return counts.selectExpr("*", status)


def get_cell_groups(annotations: DataFrame, column: str) -> DataFrame:
    """Return each cell's value in ``column`` as its ``cell_group``, dropping nulls."""
    groups = annotations.select(
        *CELL_KEYS, col(column).cast("string").alias("cell_group")
    )
    return groups.where("cell_group IS NOT NULL").distinct()


def build_metacells(
    rna: DataFrame, atac: DataFrame, groups: DataFrame, size: int, seed: int
) -> DataFrame:
    """Average random batches of ``size`` cells into metacells, per group and modality.

    Metacells are paired across modalities by index; unmatched ones are dropped.
    """
    entries = union_modalities(rna, atac)
    cells = materialize(
        entries.select(*CELL_KEYS, "modality").distinct().join(groups, CELL_KEYS)
    )
    shuffled = cells.withColumn("shuffled", shuffle_key(seed, "barcode"))
    numbered = with_row_number(
        shuffled, [*GROUP_KEYS, "modality"], ["shuffled"], "position"
    )
    group_sizes = cells.groupBy(*GROUP_KEYS).agg(
        expr("count_if(modality = 'RNA') AS n_rna"),
        expr("count_if(modality = 'ATAC') AS n_atac"),
    )
    remaining = f"if(modality = 'RNA', n_rna, n_atac) - metacell * {size}L"
    members = (
        numbered.selectExpr("*", f"int(position div {size}) AS metacell")
        .join(group_sizes, GROUP_KEYS)
        .where(f"metacell * {size}L < least(n_rna, n_atac)")
        .selectExpr(
            *METACELL_KEYS,
            "barcode",
            "modality",
            f"int(least({size}, {remaining})) AS n_cells",
        )
    )
    return (
        join_entries(entries, materialize(members), [*CELL_KEYS, "modality"], "160")
        .groupBy(*METACELL_KEYS, "modality", "feature", "n_cells")
        .agg(expr("sum(value) / n_cells AS mean_value"))
    )


def get_metacell_entries(means: DataFrame, modality: str) -> DataFrame:
    """Convert one modality of :func:`build_metacells` to entries with a barcode per metacell."""
    return means.where(
        (col("modality") == modality) & expr("mean_value != 0")
    ).selectExpr(
        "sample_id",
        "concat(cell_group, '#', metacell) AS barcode",
        "feature",
        "mean_value AS value",
    )
