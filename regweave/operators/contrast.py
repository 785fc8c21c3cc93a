"""Contrast enrichment: find motifs that score higher in a region set than in the rest of its folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from regweave.execution import (
    copartition_by_keys,
    materialize,
    materialize_narrowly,
    together,
)
from regweave.figures import measure
from regweave.functions.numbers import double_literal
from regweave.functions.statistics import (
    LOG2_FOLD_CHANGE,
    benjamini_hochberg,
    rank_sum_z,
    two_sided_normal_p,
)
from regweave.functions.text import shuffle_key
from regweave.operators.databases import ENTRY_KEYS, ScoreDatabase
from regweave.operators.ordering import (
    ROWS_PER_SORT,
    get_group_limit,
    get_max_value,
    with_running_aggregates,
    estimate_sort_partitions,
)
from regweave.operators.region_sets import folder_keys, set_keys
from regweave.operators.sampling import sample_from_pool
from regweave.operators.tiling import Axis, build_grid
from regweave.settings import ContrastSettings

GROUP_SIZES = {"n_fg": "count_if(is_fg)", "n_bg": "count_if(NOT is_fg)"}
N_SET_REGIONS = "n_fg + n_bg"


def sample_backgrounds(
    foreground: DataFrame, promoters: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample a ``plain`` and a ``balanced`` background for each set from the rest of its folder.

    A balanced background matches the foreground's promoter fraction, given enough candidates.
    Sampling is stratified into promoters and other regions; both modes reuse those two samples.
    """
    folder_columns = folder_keys(foreground)
    keys = set_keys(foreground)
    stratum_keys = [*folder_columns, "is_promoter"]
    flagged = materialize(
        foreground.join(promoters, "target", "left").selectExpr(
            *keys, "target", "is_promoter IS TRUE AS is_promoter"
        )
    )
    count_exprs = expr("count(*) AS n_own"), expr(
        "count_if(is_promoter) AS n_promoters"
    )
    pool, set_sizes = together(
        flagged.sparkSession,
        lambda: materialize_narrowly(
            flagged.select(*stratum_keys, "target").distinct()
        ),
        lambda: materialize_narrowly(flagged.groupBy(*keys).agg(*count_exprs)),
    )
    n_available = "count - if(is_promoter, n_promoters, n_own - n_promoters)"
    n_sampled = (
        f"least({size}, sum({n_available}) OVER (PARTITION BY {', '.join(keys)}))"
    )
    promoter_quota = f"{n_sampled} * n_promoters div n_own"
    requests = set_sizes.join(
        pool.groupBy(*stratum_keys).count(), folder_columns
    ).selectExpr(
        *stratum_keys,
        "file_name",
        f"{size} AS wanted",
        f"{n_available} AS available",
        f"if(is_promoter, {promoter_quota}, {n_sampled} - {promoter_quota}) AS quota",
    )
    sort_key = shuffle_key(seed, "folder", "file_name", "target")
    sampled = sample_from_pool(
        requests,
        pool,
        flagged,
        keys=stratum_keys,
        request="file_name",
        item="target",
        order=sort_key,
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key))
    plain = sampled.withColumn("place", row_number).where(f"place <= {size}")
    balanced = sampled.where("position < quota")
    return plain.selectExpr(*keys, "'plain' AS mode", "target", "is_promoter").union(
        balanced.selectExpr(*keys, "'balanced' AS mode", "target", "is_promoter")
    )


def build_contrast_groups(foreground: DataFrame, background: DataFrame) -> DataFrame:
    """Union each set's foreground and background regions, flagged by ``is_fg``.

    A set without a background has no contrast and is excluded from the downstream results.
    """
    keys = set_keys(foreground)
    return foreground.selectExpr(*keys, "target", "true AS is_fg").union(
        background.selectExpr(*keys, "target", "false AS is_fg")
    )


def compute_fold_changes(
    groups: DataFrame, database: ScoreDatabase, sparse: bool = False
) -> DataFrame:
    """Compute both groups' sizes and mean scores, and ``log2fc``, for every set and feature.

    ``sparse`` omits the pairs with no stored score, whose ``log2fc`` is 0.
    """
    keys = set_keys(groups)
    sizes = _count_group_sizes(groups)
    sums = (
        _join_set_scores(groups, sizes, database)
        .groupBy(*keys, "feature", "band")
        .agg(
            expr("sum(if(is_fg, double(score), 0)) AS sum_fg"),
            expr("sum(if(is_fg, 0, double(score))) AS sum_bg"),
        )
        .drop("band")
    )
    return _with_means(
        sums.join(sizes, keys) if sparse else _fill_missing_pairs(sizes, database, sums)
    )


def run_rank_sum_tests(groups: DataFrame, database: ScoreDatabase) -> DataFrame:
    """Return the :func:`compute_fold_changes` columns plus Wilcoxon ``z``, ``p_value`` and ``adjusted_p``.

    Only stored scores are sorted. The zeros form one tie group, whose size and rank are derived
    from the counts.
    """
    keys = set_keys(groups)
    sizes = _count_group_sizes(groups)
    pair_keys = [*keys, "feature"]
    max_group_size = get_max_value(sizes, N_SET_REGIONS)
    score_counts = (
        _join_set_scores(groups, sizes, database, "score != 0")
        .groupBy(*pair_keys, "band", "score")
        .agg(
            expr("double(count(*)) AS tied"), expr("double(count_if(is_fg)) AS tied_fg")
        )
    )
    sums = (
        with_running_aggregates(
            score_counts,
            [*pair_keys, "band"],
            ["score"],
            max_group_size,
            below=("sum", "tied"),
        )
        .groupBy(*pair_keys, "band")
        .agg(
            expr("sum(tied_fg * score) AS sum_fg"),
            expr("sum((tied - tied_fg) * score) AS sum_bg"),
            expr("sum(tied) AS stored"),
            expr("sum(tied_fg) AS stored_fg"),
            expr("sum(if(score < 0, tied, 0)) AS negative"),
            expr("sum(if(score > 0, tied_fg, 0)) AS positive_fg"),
            expr("sum(tied_fg * (below + (tied + 1) / 2)) AS stored_ranks"),
            expr("sum(tied * tied * tied) AS cubes"),
        )
    )
    z = rank_sum_z("negative", "positive_fg")
    return (
        _with_means(_fill_missing_pairs(sizes, database, sums.drop("band")))
        .selectExpr(
            *pair_keys, "n_fg", "n_bg", "mean_fg", "mean_bg", "log2fc", f"{z} AS z"
        )
        .withColumn("p_value", two_sided_normal_p("z"))
        .withColumn("adjusted_p", benjamini_hochberg("p_value", keys))
    )


def filter_enriched(contrasts: DataFrame, settings: ContrastSettings) -> DataFrame:
    """Keep contrasts that meet all thresholds. Test results are only needed if ``max_adjusted_p < 1``."""
    enriched = contrasts.where(
        f"log2fc >= {double_literal(settings.min_log2fc)} AND mean_fg >= {double_literal(settings.min_mean_fg)}"
    )
    if settings.max_adjusted_p >= 1:
        return enriched
    return enriched.where(f"adjusted_p <= {double_literal(settings.max_adjusted_p)}")


def find_motif_hits(
    foreground: DataFrame, motifs: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return the foreground regions where a set's enriched ``motifs`` score above ``threshold``."""
    keys = set_keys(foreground)
    candidate_hits = foreground.join(
        entries.where(f"score > {double_literal(threshold)}"), "target"
    )
    return candidate_hits.join(motifs, [*keys, "feature"], "left_semi").select(
        *keys, *ENTRY_KEYS, "score"
    )


def _count_group_sizes(groups: DataFrame) -> DataFrame:
    """Compute ``GROUP_SIZES`` for the sets that have a background."""
    count_exprs = (expr(sql).alias(name) for name, sql in GROUP_SIZES.items())
    sizes = groups.groupBy(*set_keys(groups)).agg(*count_exprs).where("n_bg > 0")
    return materialize(
        sizes, observing=[f"max({N_SET_REGIONS})", f"sum({N_SET_REGIONS})"]
    )


def _join_set_scores(
    groups: DataFrame,
    sizes: DataFrame,
    database: ScoreDatabase,
    condition: str = "true",
) -> DataFrame:
    """Join each set's regions to the stored scores that meet ``condition``, keeping ``is_fg``.

    Sets in a folder share regions, so a region's scores are shuffled once per folder, as arrays,
    and exploded only after the last shuffle. That shuffle partitions by folder and feature bucket
    (``band``), or by set and band if a folder is too large for one task. Grouping the result by
    set and band needs no further shuffle.
    """
    keys = set_keys(groups)
    partition_keys = folder_keys(groups)
    n_regions = get_max_value(
        sizes.groupBy(*partition_keys).agg(expr(f"sum({N_SET_REGIONS}) AS n")), "n"
    )
    if n_regions > get_group_limit(groups):
        partition_keys = keys
        n_regions = get_max_value(sizes, N_SET_REGIONS)
    n_bands = 1 + n_regions * database.n_features // ROWS_PER_SORT
    entries_per_region = measure(database.entries) / max(database.n_targets, 1)
    n_partitions = estimate_sort_partitions(
        groups, int(entries_per_region * (measure(sizes, f"sum({N_SET_REGIONS})") or 0))
    )

    regions, entries = copartition_by_keys(
        [groups, database.entries.where(condition)], "target"
    )
    memberships = collect_list(struct(*keys[len(partition_keys) :], "is_fg")).alias(
        "uses"
    )
    band = expr(f"int(pmod(xxhash64(feature), {n_bands})) AS band")
    stored_scores = expr("collect_list(struct(feature, score)) AS stored")
    region_arrays = regions.groupBy("target", *partition_keys).agg(memberships)
    region_arrays = region_arrays.join(
        entries.groupBy("target", band).agg(stored_scores).hint("merge"), "target"
    )
    return (
        region_arrays.select(
            *partition_keys, "band", "uses", "stored.feature", "stored.score"
        )
        .repartition(n_partitions, *partition_keys, "band")
        .selectExpr("* EXCEPT (uses)", "inline(uses)")
        .selectExpr("*", "posexplode(feature) AS (place, name)")
        .selectExpr(*keys, "band", "is_fg", "name AS feature", "score[place] AS score")
    )


def _fill_missing_pairs(
    sizes: DataFrame, database: ScoreDatabase, sums: DataFrame
) -> DataFrame:
    keys = set_keys(sizes)
    pairs = build_grid(Axis(sizes, keys), database.feature_axis)
    return pairs.join(sums, [*keys, "feature"], "left").fillna(0)


def _with_means(sums: DataFrame) -> DataFrame:
    means = sums.selectExpr(
        "* EXCEPT (sum_fg, sum_bg)",
        "sum_fg / n_fg AS mean_fg",
        "sum_bg / n_bg AS mean_bg",
    )
    return means.selectExpr("*", f"{LOG2_FOLD_CHANGE} AS log2fc")
