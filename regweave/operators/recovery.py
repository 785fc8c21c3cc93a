"""Rank-based enrichment of region sets in motif or track rankings.

Only the top of each ranking matters, so all steps use *recovered* rows: set members joined to
the top ranks. Recovery curves are never expanded to one row per rank.
"""

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.operators.joins import with_sums
from regweave.operators.ordering import (
    repartition_if_groups_fit,
    with_row_number,
    with_running_aggregates,
    with_group_aggregates,
)
from regweave.operators.region_sets import set_keys
from regweave.operators.tiling import Axis, build_grid


def auc_cutoff(fraction: float, n_targets: int) -> int:
    """Return the number of top ranks included in the AUC."""
    return ceil(Fraction(str(fraction)) * n_targets)


def edge_depth(fraction: float, n_targets: int) -> int:
    """Return the number of top ranks within which a leading edge may end."""
    return floor(Fraction(str(fraction)) * n_targets) + 1


def join_member_ranks(members: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join set members to their ``rank`` for every ``feature`` that ranks them."""
    return members.join(rankings.select("feature", "target", "rank"), "target")


def compute_auc(
    members: DataFrame, recovered: DataFrame, features: Axis, cutoff: int
) -> DataFrame:
    """Compute the ``auc`` and its within-set z-score ``nes`` for every set and feature."""
    keys = set_keys(members)
    set_sizes = materialize(members.groupBy(*keys).agg(expr("count(*) AS n_members")))
    hits = recovered.where(f"rank < {cutoff}").selectExpr(
        "*", f"{cutoff} - rank AS area"
    )
    set_window = f"OVER (PARTITION BY {', '.join(keys)})"
    z_score = (
        f"round((area - avg(area) {set_window}) / stddev_pop(area) {set_window}, 9)"
    )
    areas = with_sums(
        build_grid(Axis(set_sizes, keys), features), hits, [*keys, "feature"], "area"
    )
    return areas.selectExpr(
        *keys,
        "feature",
        "n_members",
        f"area / ({cutoff} * n_members) AS auc",
        f"if(min(area) {set_window} < max(area) {set_window}, {z_score}, NULL) AS nes",
    )


def compute_recovery_curves(
    recovered: DataFrame, n_features: int, depth: int
) -> DataFrame:
    """Compute the cumulative ``recovery`` and the threshold ``bar`` at each recovered member.

    The threshold is the mean plus two standard deviations of the set's recovery over all features.
    When a curve steps from k - 1 to k, the sum over all curves grows by 1 and the sum of their
    squares by 2k - 1, so both moments are running sums over the set's ranks.
    """
    keys = set_keys(recovered)
    max_group_size = depth * n_features
    hits = repartition_if_groups_fit(
        recovered.where(f"rank < {depth}"), keys, max_group_size
    )
    points = with_row_number(hits, [*keys, "feature"], ["rank"], "n_before", depth)
    sums = {"total": ("sum", "1D"), "squares": ("sum", "2D * n_before + 1")}
    scaled_variance = f"greatest({n_features} * squares - total * total, 0)"
    return with_running_aggregates(
        points, keys, ["rank"], max_group_size, inclusive=True, **sums
    ).selectExpr(
        *keys,
        "feature",
        "target",
        "rank",
        "n_before + 1 AS recovery",
        f"(total + 2 * sqrt({scaled_variance})) / {n_features} AS bar",
    )


def find_leading_edges(curves: DataFrame, enriched: DataFrame, depth: int) -> DataFrame:
    """Return members up to ``rank_at_max``, where an enriched curve most exceeds the threshold.

    Each curve has at most ``depth`` points, which are already co-located.
    """
    curve_keys = [*set_keys(curves), "feature"]
    rank_at_max = "max_by(rank, struct(rint((recovery - bar) * 1e9), -rank))"
    enriched_curves = curves.join(enriched, curve_keys, "left_semi")
    annotated = with_group_aggregates(
        enriched_curves, curve_keys, depth, rank_at_max=rank_at_max
    )
    return annotated.where("rank <= rank_at_max").select(
        *curve_keys, "target", "rank", "rank_at_max"
    )
