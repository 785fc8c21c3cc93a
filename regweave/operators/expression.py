"""Build a cell-by-gene matrix from raw expression entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regweave.execution import materialize_narrowly
from regweave.operators.bundles import bucket_entries
from regweave.operators.joins import broadcast_if_small
from regweave.operators.matrices import CELL_KEYS
from regweave.operators.ordering import (
    get_group_size_bound,
    with_row_number,
    with_running_aggregates,
)

GENE_KEYS = ["sample_id", "gene"]
NUMBERED_NAME_PATTERN = r"(?s)\A(.*)-([1-9][0-9]{0,17})\z"


def build_expression_matrix(counts: DataFrame, renames: DataFrame) -> DataFrame:
    """Return one row per cell and gene with a finite, nonzero value, using unique gene names."""
    valid_counts = counts.where(
        "gene IS NOT NULL AND expr_value != 0 AND abs(expr_value) < double('inf')"
    )
    entries = bucket_entries(
        valid_counts.select(*CELL_KEYS, "line_no", "gene", "expr_value")
    ).distinct()
    return entries.join(
        broadcast_if_small(renames, "120"), [*GENE_KEYS, "line_no"], "left"
    ).selectExpr(
        *CELL_KEYS,
        "coalesce(unique_name, gene) AS gene",
        "gene AS original_gene",
        "expr_value",
        "'RNA' AS modality",
    )


def build_duplicate_gene_renames(counts: DataFrame) -> DataFrame:
    """Assign a ``unique_name`` to every matrix line that duplicates an earlier line's gene name.

    The k-th duplicate of a name gets the k-th unused suffix: k plus the number of smaller suffixes
    already used by original names. A used suffix is smaller if fewer than k unused ones lie below
    it, so one sorted pass over the duplicates and used suffixes resolves all names.
    """
    named_counts = counts.where("gene IS NOT NULL")
    lines = materialize_narrowly(named_counts.select(*GENE_KEYS, "line_no").distinct())
    max_group_size = 2 * get_group_size_bound(lines, ["sample_id"])
    duplicates = with_row_number(
        lines, GENE_KEYS, ["line_no"], "nth_free", max_group_size
    ).where("nth_free > 0")
    suffixes = (
        lines.where(col("gene").rlike(NUMBERED_NAME_PATTERN))
        .selectExpr(
            "sample_id",
            f"regexp_extract(gene, r'{NUMBERED_NAME_PATTERN}', 1) AS gene",
            f"try_cast(regexp_extract(gene, r'{NUMBERED_NAME_PATTERN}', 2) AS bigint) AS suffix",
        )
        .distinct()
    )
    used_suffixes = with_row_number(
        suffixes, GENE_KEYS, ["suffix"], "taken_below", max_group_size
    ).selectExpr(
        *GENE_KEYS, "int(NULL) AS line_no", "suffix - 1 - taken_below AS nth_free"
    )
    combined = duplicates.unionByName(used_suffixes).selectExpr(
        "*", "int(line_no IS NULL) AS is_taken"
    )
    skip_counts = with_running_aggregates(
        combined,
        GENE_KEYS,
        ["nth_free", "is_taken"],
        max_group_size,
        skipped=("sum", "is_taken"),
    )
    return skip_counts.where("is_taken = 0").selectExpr(
        *GENE_KEYS, "line_no", "concat(gene, '-', nth_free + skipped) AS unique_name"
    )
