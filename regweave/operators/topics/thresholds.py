"""Binarize topics by selecting each topic's items from the long-form weights of one axis.

Otsu and Li thresholding need only a histogram per topic, so neither sorts a topic's items.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from regweave.execution import materialize
from regweave.operators.ordering import with_row_number
from regweave.operators.topics.labels import TOPIC_KEYS

MIN_RANGE = 1e-12


def select_top_items(
    weights: DataFrame, top_n: int, max_items: int | None = None
) -> DataFrame:
    """Return each topic's ``top_n`` items by weight, with their 1-based ``position``.

    Ties are broken by name. ``max_items`` is a known upper bound on the number of items per topic.
    """
    ranked = with_row_number(
        weights, TOPIC_KEYS, [desc("weight"), "item"], "position", max_items
    )
    return ranked.where(f"position < {top_n}").selectExpr(
        *TOPIC_KEYS, "item", "int(position + 1) AS position", "weight"
    )


def select_items_by_otsu(weights: DataFrame, bins: int) -> DataFrame:
    """Return the items above the ``threshold`` that maximizes between-class variance (Otsu 1979).

    The variance is a ratio of integers. Comparing its quotient and remainder using decimal
    arithmetic ensures that equally good thresholds tie exactly.
    """
    scaled_mean_diff = "(cast(sum_below AS decimal(18)) * n_above - cast(sum_above AS decimal(18)) * n_below)"
    numerator = f"({scaled_mean_diff} * {scaled_mean_diff})"
    denominator = "(n_below * n_above)"
    remainder = f"({numerator} % {denominator})"
    score_expr = f"({numerator} - {remainder}) / {denominator}, double({remainder}) / {denominator}"
    return _filter_above_best_threshold(
        weights, bins, "highest > lowest", "bin", score_expr
    )


def select_items_by_li(weights: DataFrame, bins: int) -> DataFrame:
    """Return the items above the ``threshold`` that minimizes cross-entropy (Li and Lee 1993)."""
    score_expr = (
        "sum_below * ln(sum_below / n_below) + sum_above * ln(sum_above / n_above)"
    )
    return _filter_above_best_threshold(
        weights, bins, f"highest - lowest >= {MIN_RANGE}", "weight", score_expr
    )


def _filter_above_best_threshold(
    weights: DataFrame, bins: int, range_condition: str, sum_col: str, score_expr: str
) -> DataFrame:
    """Keep the items above the threshold that maximizes ``score_expr`` for each topic.

    Only the upper edges of non-empty bins are candidates: each is the lowest threshold that
    produces its split.
    """
    weight_ranges = weights.groupBy(*TOPIC_KEYS).agg(
        expr("min(weight) AS lowest"), expr("max(weight) AS highest")
    )
    scaled_weight = f"try_divide({bins} * (weight - lowest), highest - lowest)"
    bin_expr = f"least(floor(rint({scaled_weight} * 1e9) / 1e9), {bins - 1})"
    below_window = "OVER (PARTITION BY sample_id, topic ORDER BY bin)"
    above_window = (
        "OVER (PARTITION BY sample_id, topic ORDER BY bin DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    group_cols = [*TOPIC_KEYS, "lowest", "highest"]
    thresholds = materialize(
        weights.join(materialize(weight_ranges.where(range_condition)), TOPIC_KEYS)
        .withColumn("bin", expr(bin_expr))
        .groupBy(*group_cols, "bin")
        .agg(expr("count(*) AS n"), expr(f"sum({sum_col}) AS total"))
        .selectExpr(
            *group_cols,
            "bin",
            f"sum(n) {below_window} AS n_below",
            f"sum(total) {below_window} AS sum_below",
            f"sum(n) {above_window} AS n_above",
            f"sum(total) {above_window} AS sum_above",
        )
        .where("n_above > 0")
        .groupBy(*group_cols)
        .agg(expr(f"max_by(bin + 1, struct({score_expr}, -bin)) AS cut"))
    )
    threshold_expr = f"lowest + cut * (highest - lowest) / {bins} AS threshold"
    selected = weights.join(thresholds, TOPIC_KEYS).where(f"{bin_expr} >= cut")
    return selected.selectExpr(*TOPIC_KEYS, "item", "weight", threshold_expr)
