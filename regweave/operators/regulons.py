"""Regulons: a transcription factor with the peaks it binds and the genes those peaks regulate.

Window partitions hold the links of one gene or one TF within a sample. Their size is bounded
by the sample's gene and peak counts, and doesn't grow with the number of cells or samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regweave.execution import repartition_by_keys, copartition_by_keys, materialize
from regweave.functions.numbers import double_literal
from regweave.operators.joins import broadcast_if_small, salted_join
from regweave.operators.ordering import count_smaller, get_group_size_bound
from regweave.settings import LINK_ORDERS, RegulonSettings

TF_GENE_KEYS = ["sample_id", "tf", "gene"]
MODULE_KEYS = ["sample_id", "is_extended", "rule", "tf", "tf_sign", "link_sign"]
REGULON_KEYS = ["sample_id", "is_extended", "tf", "tf_sign", "link_sign"]
EVIDENCE_COLUMNS = ["tf_importance", "tf_rho", "link_importance", "link_rho"]


def with_squared_rho_importance(correlations: DataFrame) -> DataFrame:
    """Add the explained variance as a fast, exact alternative to a learned ``importance``."""
    return correlations.selectExpr("*", "rho * rho AS importance")


def select_links(links: DataFrame, settings: RegulonSettings) -> DataFrame:
    """Select the strongest peak-to-gene links, with one row per link and matching ``rule``."""
    gene_window = "PARTITION BY sample_id, gene"
    peak_window = "PARTITION BY sample_id, peak"
    strength = LINK_ORDERS[settings.order_peaks_by]
    ranked = links.where("rho IS NOT NULL").selectExpr(
        "*",
        f"count(*) OVER ({gene_window}) AS n_links",
        f"rank() OVER ({gene_window} ORDER BY {strength}) - 1 AS n_weaker",
        f"row_number() OVER ({gene_window} ORDER BY {strength} DESC, peak) AS place",
        f"row_number() OVER ({peak_window} ORDER BY {strength} DESC, gene) AS place_in_peak",
    )
    rules = {
        f"q{p}": f"n_weaker > {p} * (n_links - 1) div 100" for p in settings.percentiles
    }
    rules |= {f"top{n}": f"place <= {n}" for n in settings.top_per_gene}
    rules |= {f"peak_top{n}": f"place_in_peak <= {n}" for n in settings.top_per_peak}
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return (
        ranked.where(f"abs(rho) > {double_literal(settings.min_abs_rho)}")
        .selectExpr(
            "sample_id",
            "gene",
            "peak",
            f"explode(array({rule_exprs})) AS rule",
            "if(rho > 0, '+', '-') AS link_sign",
            "importance",
            "rho",
        )
        .where("rule IS NOT NULL")
    )


def rank_genes_per_tf(tf_links: DataFrame, order_by: str = "importance") -> DataFrame:
    """Rank each TF's ``n_listed`` genes with a non-null ``rho`` by ``strength``, as ``place``."""
    tf_window = "PARTITION BY sample_id, tf"
    strength = LINK_ORDERS[order_by]
    return tf_links.where("rho IS NOT NULL").selectExpr(
        *TF_GENE_KEYS,
        "importance AS tf_importance",
        "rho AS tf_rho",
        f"{strength} AS strength",
        f"row_number() OVER ({tf_window} ORDER BY {strength} DESC, gene) AS place",
        f"count(*) OVER ({tf_window}) AS n_listed",
    )


def build_triplets(
    cistromes: DataFrame, links: DataFrame, gene_rankings: DataFrame, min_abs_rho: float
) -> DataFrame:
    """Build TF-peak-gene triplets where the TF binds a selected peak of a correlated gene."""
    correlated = gene_rankings.where(f"abs(tf_rho) > {double_literal(min_abs_rho)}")
    return (
        links.withColumnsRenamed({"importance": "link_importance", "rho": "link_rho"})
        .join(cistromes.drop("n_motifs"), ["sample_id", "peak"])
        .join(correlated, TF_GENE_KEYS)
        .selectExpr("*", "if(tf_rho > 0, '+', '-') AS tf_sign")
    )


def run_module_gsea(candidates: DataFrame, min_peaks_per_gene: int = 0) -> DataFrame:
    """Return each module's genes with their ``links``, the module ``es`` and a leading-edge flag.

    The enrichment score is the extremum of the running sum of Subramanian et al. (2005) over the
    TF's gene ranking. The sum only decreases between members, so it is evaluated just before
    and after each member without scanning the rest of the list. A single shuffle by sample
    and TF covers this step and everything derived from it.
    """
    members = (
        repartition_by_keys(candidates, "sample_id", "tf")
        .groupBy(
            *MODULE_KEYS,
            "gene",
            "tf_importance",
            "tf_rho",
            "strength",
            "place",
            "n_listed",
        )
        .agg(
            expr("count(*) AS n_links"),
            expr("collect_list(struct(peak, link_importance, link_rho)) AS links"),
        )
        .where(f"n_links >= {min_peaks_per_gene}")
    )
    module_window = f"PARTITION BY {', '.join(MODULE_KEYS)} ORDER BY place"
    preceding_frame = (
        f"OVER ({module_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    full_frame = f"OVER ({module_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    running_sums = members.selectExpr(
        "*",
        f"int(count(*) {full_frame}) AS n_genes",
        f"sum(strength) {full_frame} AS total",
        f"coalesce(sum(strength) {preceding_frame}, 0) AS gained",
        f"place - row_number() OVER ({module_window}) AS n_missed",
    )
    miss_penalty = "n_missed / greatest(n_listed - n_genes, 1)"
    running_scores = running_sums.selectExpr(
        "*",
        f"if(total > 0, round(gained / total - {miss_penalty}, 9), 0) AS before",
        f"if(total > 0, round((gained + strength) / total - {miss_penalty}, 9), 0) AS after",
    )
    extremum = """max(greatest(
        struct(abs(before) AS size, 1 - place AS earliness, before AS es),
        struct(abs(after) AS size, -place AS earliness, after AS es)))"""
    return running_scores.selectExpr(
        "*", f"{extremum} {full_frame} AS extreme"
    ).selectExpr(
        *members.columns,
        "n_genes",
        "extreme.es",
        "extreme.es > 0 AND place <= -extreme.earliness AS is_leading",
    )


def summarize_modules(gsea_results: DataFrame) -> DataFrame:
    """Return each module's ``n_genes``, ``es`` and ``leading_edge`` genes in rank order."""
    leading_genes = (
        "sort_array(collect_list(if(is_leading, struct(place, gene), NULL))).gene"
    )
    return gsea_results.groupBy(*MODULE_KEYS, "n_genes", "es").agg(
        expr(f"{leading_genes} AS leading_edge")
    )


def assemble_regulons(gsea_results: DataFrame, min_genes: int) -> DataFrame:
    """Merge leading-edge triplets across rules into regulons with at least ``min_genes`` genes."""
    leading_triplets = (
        gsea_results.where("is_leading")
        .selectExpr(*REGULON_KEYS, "gene", "tf_importance", "tf_rho", "inline(links)")
        .distinct()
    )
    regulon_window = f"PARTITION BY {', '.join(REGULON_KEYS)}"
    distinct_counts = (
        f"max(dense_rank() OVER ({regulon_window} ORDER BY {column})) OVER ({regulon_window}) AS n_{column}s"
        for column in ("gene", "peak")
    )
    name = (
        "concat(tf, if(is_extended, '_extended_', '_direct_'), tf_sign, '/', link_sign)"
    )
    return leading_triplets.selectExpr(
        "sample_id",
        "tf",
        "peak",
        "gene",
        f"{name} AS regulon",
        *EVIDENCE_COLUMNS,
        "link_importance * abs(link_rho) AS importance_x_abs_rho",
        *distinct_counts,
    ).where(f"n_genes >= {min_genes}")


def get_best_motif_ranks(
    rankings: DataFrame, annotation: DataFrame, peak_overlaps: DataFrame
) -> DataFrame:
    """Per TF and peak, return the best rank of an overlapping region for directly annotated motifs.

    The dense ranks are shuffled once for the peak join, and only then fanned out to each motif's TFs.
    """
    direct_annotation = materialize(
        annotation.where("NOT is_extended").select("feature", "tf").distinct()
    )
    ranks = rankings.select("feature", "target", "rank")
    ranks, peaks = copartition_by_keys([ranks, peak_overlaps], "target")
    return (
        ranks.join(peaks.hint("shuffle_hash"), "target")
        .join(broadcast_if_small(direct_annotation, "120"), "feature")
        .groupBy("tf", "peak")
        .agg(expr("min(rank) AS motif_rank"))
    )


def rank_triplets(regulons: DataFrame, motif_ranks: DataFrame) -> DataFrame:
    """Rank each sample's triplets by the order statistic of their TF, link and motif evidence.

    The statistic is an integer divided by n cubed. Ranking by the numerator keeps ties exact.
    """
    triplets = materialize(regulons.join(motif_ranks, ["tf", "peak"], "left"))
    max_group_size = get_group_size_bound(triplets, ["sample_id"])
    sample_sizes = triplets.groupBy("sample_id").agg(expr("double(count(*)) AS n"))
    ranked = salted_join(triplets, sample_sizes, "sample_id", col("peak"), "64")
    evidence = {
        "by_tf": "-tf_importance",
        "by_link": "-link_importance",
        "by_motif": "motif_rank",
    }
    for name, sort_expr in evidence.items():
        ranked = count_smaller(ranked, ["sample_id"], sort_expr, name, max_group_size)
    low, high = (f"{func}({', '.join(evidence)})" for func in ("least", "greatest"))
    middle = f"{' + '.join(evidence)} - {low} - {high}"
    a, b, c = (f"cast({rank} + 1 AS decimal(12))" for rank in (low, middle, high))
    fused = ranked.selectExpr(
        "*",
        f"{a} * (6 * {b} * {c} - 3 * {b} * {b} - 3 * {a} * {c} + {a} * {a}) AS fused",
    )
    return count_smaller(
        fused, ["sample_id"], "fused", "triplet_rank", max_group_size
    ).selectExpr(
        "sample_id",
        "tf",
        "peak",
        "gene",
        "motif_rank",
        "double(fused) / (n * n * n) AS combined_ratio",
        "triplet_rank",
    )
