"""Build cistromes, the peaks bound by each transcription factor (TF), from enriched motifs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from regweave.functions.numbers import double_literal
from regweave.operators.databases import ENTRY_KEYS
from regweave.operators.intervals import parse_region_names, overlap_join
from regweave.operators.region_sets import scope_keys, set_keys
from regweave.settings import DIRECT, ORTHOLOGY, AnnotationSettings


def filter_annotations(
    annotations: DataFrame, settings: AnnotationSettings
) -> DataFrame:
    """Return one row per motif (``feature``), ``tf`` and ``kind`` that meets the thresholds."""
    threshold_condition = (
        f"tf IS NOT NULL AND similarity_q <= {double_literal(settings.max_similarity_q)} "
        f"AND orth_identity >= {double_literal(settings.min_identity)} AND NOT isnan(orth_identity)"
    )
    return (
        annotations.where(col("kind").isin(*settings.kinds))
        .where(threshold_condition)
        .groupBy(expr("motif_id AS feature"), "tf", "kind")
        .agg(
            expr("min(similarity_q) AS best_q"),
            expr("max(orth_identity) AS best_identity"),
        )
    )


def expand_by_annotation_list(
    annotations: DataFrame, settings: AnnotationSettings
) -> DataFrame:
    """Emit each motif-TF link once per annotation list with its kind, flagged by ``is_extended``."""
    direct, extended = (
        annotations.where(col("kind").isin(*kinds)).withColumn(
            "is_extended", lit(is_extended)
        )
        for kinds, is_extended in (
            (settings.direct_kinds, False),
            (settings.extended_kinds, True),
        )
    )
    return direct.union(extended)


def find_region_set_regulators(
    ranking_hits: DataFrame, contrast_hits: DataFrame, tf_links: DataFrame
) -> DataFrame:
    """Collect the supporting motifs, kinds and methods per set, ``tf``, annotation list and region."""
    keys = set_keys(ranking_hits)
    hits = ranking_hits.selectExpr(*keys, *ENTRY_KEYS, "true AS is_ranked").union(
        contrast_hits.selectExpr(*keys, *ENTRY_KEYS, "false")
    )
    return (
        hits.join(tf_links, "feature")
        .groupBy(*keys, "tf", "is_extended", "target")
        .agg(
            expr("sort_array(collect_set(feature)) AS motif_ids"),
            expr("sort_array(collect_set(kind)) AS kinds"),
            expr("bool_or(is_ranked) AS by_ranking"),
            expr("bool_or(NOT is_ranked) AS by_contrast"),
        )
    )


def summarize_regulators(
    hits: DataFrame, motifs: DataFrame, tf_links: DataFrame
) -> DataFrame:
    """Aggregate hit motifs, distinct regions and best metrics per set, ``tf`` and annotation list.

    ``hits`` and the enriched ``motifs`` have a ``method`` column; each method populates its own metric.
    """
    keys = set_keys(hits)
    motif_metrics = motifs.select(*keys, "method", "feature", "nes", "log2fc").join(
        tf_links, "feature"
    )
    return (
        hits.join(motif_metrics, [*keys, "method", "feature"])
        .groupBy(*keys, "tf", "is_extended")
        .agg(
            expr("sort_array(collect_set(feature)) AS motif_ids"),
            expr("count(DISTINCT target) AS n_regions"),
            expr("max(nes) AS best_nes"),
            expr("round(max(log2fc), 9) AS best_log2fc"),
        )
    )


def with_tfs(motifs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add the sorted ``direct_tfs`` and ``orthology_tfs`` of each row's motif."""
    kind_by_column = {"direct_tfs": DIRECT, "orthology_tfs": ORTHOLOGY}
    tf_lists = annotations.groupBy("feature").agg(
        *(
            expr(f"sort_array(collect_set(if(kind = '{kind}', tf, NULL))) AS {name}")
            for name, kind in kind_by_column.items()
        )
    )
    return motifs.join(tf_lists, "feature", "left").selectExpr(
        *motifs.columns,
        *(f"coalesce({name}, array()) AS {name}" for name in kind_by_column),
    )


def map_peaks_to_regions(peaks: DataFrame, regions: DataFrame) -> DataFrame:
    """Map each distinct ``peak`` to the database regions (``target``) it overlaps by at least one base."""
    return overlap_join(parse_region_names(peaks, "peak"), regions).select(
        "peak", "target"
    )


def build_cistromes(
    hits: DataFrame,
    peak_regions: DataFrame,
    annotations: DataFrame,
    tfs: DataFrame,
    peaks: DataFrame,
) -> DataFrame:
    """Return each sample's peaks that contain a motif hit for one of its expressed ``tfs``.

    ``peak_regions`` comes from :func:`map_peaks_to_regions`, and ``annotations`` from
    :func:`expand_by_annotation_list`. Hits that are not sample-specific are resolved once per peak
    name before being joined to the samples.
    """
    scope = scope_keys(hits)
    hits_by_peak = hits.join(peak_regions, "target").groupBy(*scope, "peak")
    peak_motifs = hits_by_peak.agg(collect_set("feature").alias("features"))
    bound_peaks = (
        peak_motifs.selectExpr(*scope, "peak", "explode(features) AS feature")
        .join(annotations.select("feature", "tf", "is_extended").distinct(), "feature")
        .groupBy(*scope, "peak", "tf", "is_extended")
        .agg(expr("int(count(*)) AS n_motifs"))
    )
    return (
        peaks.join(bound_peaks, [*scope, "peak"])
        .join(tfs, ["sample_id", "tf"], "left_semi")
        .select("sample_id", "tf", "is_extended", "peak", "n_motifs")
    )
