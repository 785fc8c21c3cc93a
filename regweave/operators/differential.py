"""Differential accessibility: peaks more accessible in one cell group than in a sample's other groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from regweave.execution import materialize, together
from regweave.functions.numbers import double_literal
from regweave.functions.statistics import (
    LOG2_FOLD_CHANGE,
    benjamini_hochberg,
    rank_sum_z,
    two_sided_normal_p,
)
from regweave.operators.bundles import join_entries
from regweave.operators.matrices import CELL_KEYS, PEAK_KEYS
from regweave.operators.ordering import with_running_aggregates
from regweave.operators.pairing import GROUP_KEYS
from regweave.operators.tiling import Axis, build_grid
from regweave.settings import DifferentialSettings


def run_differential_tests(
    accessibility: DataFrame, groups: DataFrame, settings: DifferentialSettings
) -> DataFrame:
    """Run a one-vs-rest Wilcoxon rank-sum test for every peak and ``cell_group``.

    A peak's ranks are the same in all of its contrasts, so they are computed once from the cell
    count per value. Zeros are counted but never materialized.
    """
    groups = materialize(groups)
    cells = accessibility.select(*CELL_KEYS).distinct().join(groups, CELL_KEYS)
    labeled_entries = join_entries(
        accessibility.select(*CELL_KEYS, "peak", "fragments"),
        groups,
        CELL_KEYS,
        "120",
        "left",
    )
    counts, sizes = together(
        accessibility.sparkSession,
        lambda: materialize(
            labeled_entries.groupBy(*PEAK_KEYS, "fragments", "cell_group").count()
        ),
        lambda: materialize(cells.groupBy(*GROUP_KEYS).agg(expr("count(*) AS n_fg"))),
    )
    sizes = sizes.selectExpr(
        "*", "sum(n_fg) OVER (PARTITION BY sample_id) - n_fg AS n_bg"
    )
    value_counts = counts.groupBy(*PEAK_KEYS, "fragments").agg(
        expr("double(sum(if(cell_group IS NULL, 0, count))) AS tied")
    )
    value_counts = materialize(
        with_running_aggregates(
            value_counts, PEAK_KEYS, ["fragments"], below=("sum", "tied")
        )
    )
    peak_stats = value_counts.groupBy(*PEAK_KEYS).agg(
        expr("sum(tied) AS stored"),
        expr("sum(tied * fragments) AS total"),
        expr("sum(tied * tied * tied) AS cubes"),
    )
    foreground_stats = counts.join(value_counts, [*PEAK_KEYS, "fragments"]).groupBy(
        *GROUP_KEYS, "peak"
    )
    foreground_stats = foreground_stats.agg(
        expr("sum(count) AS stored_fg"),
        expr("sum(count * fragments) AS sum_fg"),
        expr("sum(count * (below + (tied + 1) / 2)) AS stored_ranks"),
    )
    results = (
        build_grid(
            Axis(sizes.where("n_bg > 0"), ["cell_group"]),
            Axis(peak_stats, ["peak"]),
            ["sample_id"],
        )
        .join(foreground_stats, [*GROUP_KEYS, "peak"], "left")
        .fillna(0)
        .selectExpr(
            *GROUP_KEYS,
            "peak",
            "n_fg",
            "n_bg",
            "sum_fg / n_fg AS mean_fg",
            "if(stored_fg = stored, 0, (total - sum_fg) / n_bg) AS mean_bg",
            f"round({LOG2_FOLD_CHANGE}, 9) AS log2fc",
            f"{rank_sum_z(negative='0', positive_fg='stored_fg')} AS z",
        )
        .withColumn("p_value", two_sided_normal_p("z"))
        .withColumns(
            {
                "adjusted_p": benjamini_hochberg("p_value", GROUP_KEYS),
                "z": F.round("z", 9),
            }
        )
    )
    is_significant = f"adjusted_p <= {double_literal(settings.max_adjusted_p)}"
    meets_min_log2fc = f"log2fc >= {double_literal(settings.min_log2fc)}"
    return results.selectExpr(
        "*", f"{is_significant} AND {meets_min_log2fc} AS is_differential"
    )
