"""Statistical functions that are not built into Spark."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_PROBABILITY = 1e-300
SERIES_LIMIT = 3
SERIES_TERMS = 40
FRACTION_TERMS = 60

# The pseudocount keeps the log ratio finite when a mean is 0.
LOG2_FOLD_CHANGE = "log2((mean_fg + 1e-12) / (mean_bg + 1e-12))"


def rank_sum_z(negative: str, positive_fg: str) -> str:
    """Build the SQL expression for the tie-corrected Wilcoxon rank-sum z-score of sparse data.

    It reads the group sizes ``n_fg`` and ``n_bg`` and these columns describing the nonzero values:
    ``stored`` (count), ``stored_fg`` (foreground count), ``stored_ranks`` (foreground rank sum
    among nonzero values) and ``cubes`` (sum of cubed tie sizes). ``negative`` counts all negative
    values, and ``positive_fg`` counts the positive foreground values.
    """
    n = "double(n_fg + n_bg)"
    n_zeros = "(n_fg + n_bg - stored)"
    zero_midrank = f"({negative} + ({n_zeros} + 1) / 2)"
    rank_sum = f"stored_ranks + {positive_fg} * {n_zeros} + (n_fg - stored_fg) * {zero_midrank}"
    tie_corrected_term = (
        f"({n} * {n} * {n} - cubes - {n_zeros} * {n_zeros} * {n_zeros})"
    )
    stddev = f"sqrt({tie_corrected_term} * n_fg * n_bg / (12 * {n} * ({n} - 1)))"
    return f"if({tie_corrected_term} > 0, ({rank_sum} - n_fg * ({n} + 1) / 2) / {stddev}, 0)"


def two_sided_normal_p(z_col: str) -> Column:
    """Compute the two-sided standard normal p-value for the z-score in ``z_col``.

    Uses a power series near zero and Laplace's continued fraction in the tails, which gives
    about twelve significant digits down to 1e-300. Smaller p-values are returned as 0.
    """
    abs_z = f"abs({z_col})"
    twice_density = f"sqrt(2 / pi()) * exp(-{z_col} * {z_col} / 2)"
    power_series = (
        f"aggregate(sequence({SERIES_TERMS}, 1), 1D, "
        f"(rest, term) -> 1 + rest * {z_col} * {z_col} / (2 * term + 1))"
    )
    tail_prob = f"{twice_density} / whole"
    continued_fraction = (
        f"aggregate(sequence({FRACTION_TERMS}, 1), {abs_z}, (rest, term) -> {abs_z} + term / rest, "
        f"whole -> if({tail_prob} < {MIN_PROBABILITY}, 0, {tail_prob}))"
    )
    return expr(
        f"if({abs_z} < {SERIES_LIMIT}, 1 - {twice_density} * {abs_z} * {power_series}, {continued_fraction})"
    )


def array_sum(array_col: str, max_length: int) -> Column:
    """Sum equal-length arrays element-wise, with partial aggregation before the shuffle."""
    sums = ", ".join(f"sum(get({array_col}, {index}))" for index in range(max_length))
    return expr(f"slice(array({sums}), 1, max(size({array_col})))")


def benjamini_hochberg(p_value_col: str, keys: Sequence[str]) -> Column:
    """Compute Benjamini-Hochberg adjusted p-values (FDR) within each group of ``keys``."""
    group_window = f"PARTITION BY {', '.join(keys)}"
    desc_window = f"{group_window} ORDER BY {p_value_col} DESC"
    n_tests = f"count(*) OVER ({group_window})"
    scaled_p = (
        f"{p_value_col} * {n_tests} / ({n_tests} - rank() OVER ({desc_window}) + 1)"
    )
    return expr(f"least(1D, min({scaled_p}) OVER ({desc_window}))")
