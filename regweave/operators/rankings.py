"""Per-feature target rankings, 0-based and ordered by descending score."""

from __future__ import annotations

from dataclasses import replace
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr

from regweave.errors import raise_if_any_rows
from regweave.execution import materialize
from regweave.figures import measure
from regweave.functions.database_names import DatabaseType
from regweave.functions.text import shuffle_key
from regweave.operators.bundles import repartition_bundled
from regweave.operators.databases import ENTRY_KEYS, ScoreDatabase
from regweave.operators.joins import salted_join
from regweave.operators.ordering import (
    fits_one_task,
    get_group_limit,
    with_radix_row_number,
    with_row_number,
    estimate_sort_partitions,
)

# Log-scale bins for positive scores, each about 3% wide; about 6,000 cover the float range.
SCORE_BIN = "floor(32 * ln(score))"
# Order-preserving variant for signed scores. Bin 0 is reserved for a score of 0.
SIGNED_SCORE_BIN = (
    "if(score < 0, -1, 1) * nvl(floor(32 * ln(least(abs(score), 1e39))) + 4000, 0)"
)

# The n-th roots of combined ratios are roughly uniform. Bin them this much finer than tasks need.
RATIO_STEPS = 16

# Target bins are hash-partitioned for rank fusion, so several bins per task balance the load.
BINS_PER_TASK = 8

# Every motif collection has IDs with this prefix, and no track ID uses it.
MOTIF_ID_PREFIX = "jaspar"


def rank_scores(
    scores: DataFrame, database: ScoreDatabase, seed: int, max_group_size: int
) -> DataFrame:
    """Rank ``scores`` in descending order, given at most ``max_group_size`` rows per feature.

    Ties are broken by a hash of seed, feature and target. This avoids bias from target names
    and makes each feature's ranking independent of the other features in the input.
    """
    keys = database.feature_keys
    n_rows = max_group_size * database.n_features
    # Compute the hash after the shuffle: it is larger than the rest of the row and incompressible.
    tie_break = shuffle_key(seed, *keys, "target")
    rows = scores.select(*keys, "target", "score")
    order = [desc("score"), tie_break]
    if fits_one_task(rows, keys, max_group_size):
        partitioned = rows.repartition(estimate_sort_partitions(rows, n_rows), *keys)
        ranked = with_row_number(partitioned, keys, order, "rank", max_group_size)
    else:
        digits = _with_radix_digits(
            rows.withColumn("shuffled", tie_break), database, max_group_size
        )
        ranked = with_radix_row_number(
            digits.drop("shuffled"), keys, "digit", order, "rank", n_rows
        )
    return ranked.selectExpr(*keys, "target", "score", "int(rank) AS rank")


def _with_radix_digits(
    hashed_scores: DataFrame, database: ScoreDatabase, max_group_size: int
) -> DataFrame:
    """Add a radix ``digit`` that splits each feature's ranking into task-sized buckets.

    The digit encodes the score bin, the sub-bin within a skewed bin and, for heavily tied
    scores such as 0, the leading bits of the tie-break hash.
    """
    keys = database.feature_keys
    bucket_size = max(get_group_limit(hashed_scores) // 2, 1)
    rows = hashed_scores.selectExpr("*", f"{SIGNED_SCORE_BIN} AS band")
    sub_bin = "0"
    is_tied = "score = 0"
    if (split_points := _split_skewed_bins(database, bucket_size)) is not None:
        row_bytes = "200 + 4 * size(cuts)"
        rows = salted_join(
            rows, split_points, [*keys, "band"], col("target"), row_bytes, "left"
        )
        is_split_point = "array_contains(cuts, score) IS TRUE"
        sub_bin = f"2 * nvl(array_size(filter(cuts, cut -> cut > score)), 0) + int({is_split_point})"
        is_tied += f" OR {is_split_point}"
    n_buckets = min(-(-max_group_size // bucket_size), 1 << 16)
    hash_bucket = f"if({is_tied}, bigint(conv(left(shuffled, 4), 16, 10)) * {n_buckets} DIV 65536, 0)"
    digit = f"shiftleft(-band, 40) + shiftleft(bigint({sub_bin}), 16) + {hash_bucket} AS digit"
    return rows.selectExpr(*hashed_scores.columns, digit)


def _split_skewed_bins(database: ScoreDatabase, bucket_size: int) -> DataFrame | None:
    """Return the scores that split each feature's skewed bins every ``bucket_size`` entries.

    Only sparse entries are counted. A bin holds fewer than 500,000 distinct floats.
    """
    bin_keys = [*database.feature_keys, "band"]
    binned = database.entries.where("score != 0").selectExpr(
        "*", f"{SIGNED_SCORE_BIN} AS band"
    )
    skewed_bins = materialize(
        binned.groupBy(*bin_keys).count().where(f"count > {2 * bucket_size}")
    )
    if not measure(skewed_bins):
        return None
    score_counts = (
        binned.groupBy(*bin_keys, "score")
        .count()
        .join(skewed_bins, bin_keys, "left_semi")
    )
    running_count = f"sum(count) OVER (PARTITION BY {', '.join(bin_keys)} ORDER BY score DESC) AS reached"
    split_points = score_counts.selectExpr("*", running_count).where(
        f"reached % {bucket_size} < count"
    )
    return materialize(
        split_points.groupBy(*bin_keys).agg(collect_list("score").alias("cuts"))
    )


def compute_full_rankings(database: ScoreDatabase, seed: int) -> DataFrame:
    """Return the ``score`` and ``rank`` of every target for every feature."""
    return rank_scores(database.dense(), database, seed, database.n_targets)


def compute_top_rankings(database: ScoreDatabase, depth: int, seed: int) -> DataFrame:
    """Return exactly the rows of :func:`compute_full_rankings` with a rank below ``depth``.

    To avoid a full sort, a per-feature histogram finds the lowest score bin needed, and only
    entries in or above that bin are shuffled and sorted. Zeros are filled in only for features
    with too few positive scores.
    """
    keys = database.feature_keys
    positive = database.entries.where("score > 0").selectExpr(
        "*", f"{SCORE_BIN} AS band"
    )
    running_count = (
        f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY band DESC)"
    )
    cutoffs = materialize(
        positive.groupBy(*keys, "band")
        .count()
        .selectExpr("*", f"{running_count} AS n_contenders")
        .where(f"n_contenders >= {depth}")
        .groupBy(*keys)
        .agg(
            expr("max(band) AS lowest_band"), expr("min(n_contenders) AS n_contenders")
        ),
        observing=["max(n_contenders)"],
    )
    n_cutoffs = measure(cutoffs)
    max_group_size = measure(cutoffs, "max(n_contenders)") or 0
    columns = [*keys, "target", "score"]
    candidates = (
        positive.join(cutoffs, keys).where("band >= lowest_band").select(*columns)
    )
    if n_cutoffs < database.n_features:
        sparse = replace(
            database, features=database.features.join(cutoffs, keys, "left_anti")
        )
        candidates = candidates.union(sparse.dense().select(*columns))
        max_group_size = database.n_targets
    return rank_scores(candidates, database, seed, max_group_size).where(
        f"rank < {depth}"
    )


def with_order_statistic(
    df: DataFrame, ratios_col: str, n: int, name: str
) -> DataFrame:
    """Add the probability that ``n`` sorted uniform values are each at most the sorted ratios.

    The recurrence over the number of values is unrolled into plain arithmetic so that Spark
    can use codegen; a fold over the array would be interpreted.
    """
    probabilities = df.selectExpr("*", "1D AS _w0")
    for k in range(1, n + 1):
        ratio, horner = f"{ratios_col}[{n - k}]", "0"
        for j in range(k, 0, -1):
            horner = f"{ratio} * ({comb(k, j)}D * _w{k - j} - {horner})"
        probabilities = probabilities.selectExpr("*", f"{horner} AS _w{k}")
    return probabilities.selectExpr(*df.columns, f"_w{n} AS {name}")


def fuse_rankings(rankings: DataFrame) -> DataFrame:
    """Fuse the rankings of several ``species`` into one using order statistics.

    Evaluating the result fails unless all species rank the same features and targets.
    """
    n_species, n_targets, n_rows = rankings.selectExpr(
        "size(collect_set(species))", "coalesce(max(rank) + 1, 0)", "count(*)"
    ).first()
    # Species are stored in separate files, so map-side aggregation would only sort and spill.
    # Stored rankings are ordered by target, so a bundle stores each target name once.
    n_partitions = estimate_sort_partitions(rankings, n_rows)
    bin_expr = f"pmod(xxhash64(target), {BINS_PER_TASK * n_partitions}) AS band"
    partitioned = repartition_bundled(
        rankings.selectExpr(*ENTRY_KEYS, "rank", bin_expr), "band", n_partitions
    )
    grouped = partitioned.groupBy("band", *ENTRY_KEYS).agg(
        expr(f"sort_array(collect_list((rank + 1) / {n_targets})) AS ratios")
    )
    error_message = f"concat(feature, ' in ', target, ' must be ranked once by all {n_species} species')"
    validated = grouped.selectExpr(
        *ENTRY_KEYS,
        f"if(size(ratios) = {n_species}, ratios, raise_error({error_message})) AS ratios",
    )
    fused = with_order_statistic(validated, "ratios", n_species, "combined_ratio").drop(
        "ratios"
    )
    keys = ["feature"]
    order = ["combined_ratio", "target"]
    if fits_one_task(fused, keys, n_targets):
        ranked = with_row_number(fused, keys, order, "rank", n_targets)
    else:
        n_bins = RATIO_STEPS * n_targets // get_group_limit(fused)
        digit = f"floor({n_bins} * pow(greatest(combined_ratio, 0), 1 / {n_species})) AS digit"
        digits = fused.selectExpr("*", digit)
        ranked = with_radix_row_number(
            digits, keys, "digit", order, "rank", n_rows // n_species
        )
    return ranked.selectExpr(*ENTRY_KEYS, "combined_ratio", "int(rank) AS rank")


def build_feature_index(features: DataFrame) -> DataFrame:
    """Assign each ``feature`` a 0-based ``feature_no`` in code-point order."""
    numbered = with_row_number(features, [], ["feature"], "feature_no")
    return numbered.selectExpr("feature", "int(feature_no) AS feature_no")


def pack(df: DataFrame, index: DataFrame, value_col: str, name: str) -> DataFrame:
    """Collect a dense database's values into one array per ``target``, in index order."""
    sorted_values = (
        f"sort_array(collect_list(struct(feature_no, {value_col}))).{value_col}"
    )
    return (
        df.join(index, "feature")
        .groupBy("target")
        .agg(expr(f"{sorted_values} AS {name}"))
    )


def unpack(packed: DataFrame, index: DataFrame) -> DataFrame:
    """Explode ``ranks``, which must match the index, into ``feature``, ``target`` and ``rank``."""
    n_features = index.count()
    lengths = packed.selectExpr("target", "size(ranks) AS length")
    raise_if_any_rows(
        lengths.where(f"NOT length <=> {n_features}"),
        f"rows must hold {n_features} ranks",
    )
    ranks = packed.selectExpr("target", "posexplode(ranks) AS (feature_no, rank)")
    return ranks.join(index, "feature_no").selectExpr(*ENTRY_KEYS, "int(rank) AS rank")


def infer_type(packed: DataFrame, index: DataFrame) -> DatabaseType:
    """Infer the database type of packed rankings from their target and feature ID formats."""
    has_genes = not packed.where(
        "target NOT LIKE '%:%' OR target NOT LIKE '%-%'"
    ).isEmpty()
    has_motifs = not index.where(col("feature").startswith(MOTIF_ID_PREFIX)).isEmpty()
    return DatabaseType(
        "rankings",
        "genes" if has_genes else "regions",
        "motifs" if has_motifs else "tracks",
    )
