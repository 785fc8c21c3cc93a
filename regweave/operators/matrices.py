"""Sparse cell-by-feature matrices for many samples, stored in one long-format table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize_narrowly, coalesce_if_small
from regweave.figures import measure

CELL_KEYS = ["sample_id", "barcode"]
PEAK_KEYS = ["sample_id", "peak"]
FEATURE_KEYS = ["sample_id", "feature"]
MAX_STORED_EXPR = "max(n_stored)"


@dataclass(frozen=True)
class CellMatrix:
    """One sparse matrix per sample, where missing entries are 0.

    ``entries``: ``sample_id``, ``barcode``, ``feature`` and a nonzero ``value``.
    ``cells``: ``sample_id``, ``barcode``.
    ``features``: the output of :func:`compute_feature_moments`.
    ``levels``: the entry count (``tied``) per feature and distinct ``value``. Count data has few
    distinct values, so moments, ranks and quantiles all come from one pass over the entries.
    ``originals``: the source entries, if this matrix was made by transforming another's values.
    Each ``levels`` row then also holds the ``original`` value that it replaces.
    """

    entries: DataFrame
    cells: DataFrame
    features: DataFrame
    levels: DataFrame
    known_bound: int | None = None
    originals: DataFrame | None = None

    @classmethod
    def of(cls, entries: DataFrame, cells: DataFrame) -> CellMatrix:
        """Build a matrix from stored ``entries`` and the exact set of ``cells`` they belong to."""
        cells = coalesce_if_small(cells).select(*CELL_KEYS)
        cell_counts = cells.groupBy("sample_id").agg(expr("count(*) AS n_cells"))
        value_counts = entries.groupBy(*FEATURE_KEYS, "value").agg(
            expr("count(*) AS tied")
        )
        levels = materialize_narrowly(value_counts.join(cell_counts, "sample_id"))
        features = materialize_narrowly(
            compute_feature_moments(levels), observing=[MAX_STORED_EXPR]
        )
        return cls(entries, cells, features, levels)

    @property
    def most_stored(self) -> int:
        """Upper bound on the number of stored entries per feature."""
        return self.known_bound or measure(self.features, MAX_STORED_EXPR) or 0

    def names(self, alias: str) -> DataFrame:
        """Return ``sample_id`` and each feature's name, with the name in column ``alias``."""
        return self.features.selectExpr("sample_id", f"feature AS {alias}")

    def restricted(self, features: DataFrame) -> CellMatrix:
        """Filter the matrix to the features that match a row of ``features``, keeping all cells."""
        entries, selected_features, levels = (
            df.join(features, features.columns, "left_semi")
            for df in (self.entries, self.features, self.levels)
        )
        return CellMatrix(
            entries,
            self.cells,
            materialize_narrowly(selected_features),
            levels,
            self.most_stored,
        )


def compute_feature_moments(levels: DataFrame) -> DataFrame:
    """Compute each feature's ``n_stored``, ``total`` and ``spread`` from its value counts.

    ``levels`` must include ``n_cells``. ``spread`` is ``n_cells`` times the population standard
    deviation, including zeros. It is null for constant features, which are detected from the
    minimum and maximum because the sums are subject to rounding error.
    """
    feature_stats = levels.groupBy(*FEATURE_KEYS, "n_cells").agg(
        expr("sum(tied) AS n_stored"),
        expr("min(value) < max(value) AS varies"),
        expr("sum(tied * value) AS total"),
        expr("sum(tied * value * value) AS squares"),
    )
    scaled_variance = "n_cells * squares - total * total"
    return feature_stats.selectExpr(
        *FEATURE_KEYS,
        "n_cells",
        "n_stored",
        "total",
        f"if((varies OR n_stored < n_cells) AND {scaled_variance} > 0, sqrt({scaled_variance}), NULL) AS spread",
    )


def compute_matrix_shape(entries: DataFrame, feature_col: str) -> DataFrame:
    """Compute the exact ``n_cells`` and ``n_features`` for each sample."""
    return entries.groupBy("sample_id").agg(
        expr("count(DISTINCT barcode) AS n_cells"),
        expr(f"count(DISTINCT {feature_col}) AS n_features"),
    )


def estimate_shapes(entries: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct cells and features by ``modality``, per sample and overall.

    A single pass builds two HyperLogLog sketches per sample, which are merged across samples for
    the overall estimates. With 14 bits the standard error is 0.8%, and small counts are exact.
    """
    # Hash the names first because sketches ignore empty strings.
    feature_hash = "if(feature IS NULL, NULL, xxhash64(feature))"
    sample_sketches = entries.groupBy("modality", "sample_id").agg(
        expr("count(*) AS n_rows"),
        expr(
            f"hll_sketch_agg(xxhash64(sample_id, barcode), {precision_bits}) AS cells"
        ),
        expr(f"hll_sketch_agg({feature_hash}, {precision_bits}) AS features"),
    )
    scoped_sketches = sample_sketches.selectExpr(
        "*", "explode(array(string(sample_id), 'all')) AS scope"
    )
    return scoped_sketches.groupBy("modality", "scope").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("hll_sketch_estimate(hll_union_agg(cells)) AS n_cells"),
        expr("hll_sketch_estimate(hll_union_agg(features)) AS n_features"),
    )
