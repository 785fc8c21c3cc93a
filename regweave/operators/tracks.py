"""Aggregate run-length encoded signal tracks over regions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.operators.intervals import INTERVAL_COLUMNS, overlap_join


def track_ids(signal: DataFrame) -> DataFrame:
    """Return the distinct track IDs as ``feature``."""
    return signal.selectExpr("track_id AS feature").distinct()


def region_statistics(signal: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute coverage, sum, means, min and max for each overlapping track and region.

    ``regions`` must be distinct intervals with a ``target`` name, which need not be unique.
    """
    runs = signal.selectExpr(
        "track_id AS feature",
        "chrom",
        "run_start AS chrom_start",
        "run_end AS chrom_end",
        "signal_value",
    )
    aggregates = (
        overlap_join(runs, regions.select("target", *INTERVAL_COLUMNS))
        .groupBy("feature", "target", "chrom", "right_start", "right_end")
        .agg(
            expr("sum(shared) AS covered"),
            expr("sum(double(signal_value) * shared) AS signal_sum"),
            expr("min(signal_value) AS min_value"),
            expr("max(signal_value) AS max_value"),
        )
    )
    return aggregates.selectExpr(
        "feature",
        "target",
        "covered",
        "signal_sum",
        "signal_sum / (right_end - right_start) AS mean_all",
        "signal_sum / covered AS mean_covered",
        "min_value",
        "max_value",
    )


def region_scores(signal: DataFrame, regions: DataFrame, statistic: str) -> DataFrame:
    """Return sparse database entries with one :func:`region_statistics` column as the ``score``."""
    statistics = region_statistics(signal, regions)
    return statistics.selectExpr("feature", "target", f"float({statistic}) AS score")


def gene_scores(signal: DataFrame, regions: DataFrame, statistic: str) -> DataFrame:
    """Return sparse entries with the maximum score across the regions of each ``target``.

    A region without signal scores 0, which outranks negative scores in the gene's other regions.
    """
    region_counts = regions.groupBy("target").agg(expr("count(*) AS n_regions"))
    score_expr = "if(n_scored < n_regions, greatest(best, float(0)), best)"
    return (
        region_scores(signal, regions, statistic)
        .groupBy("feature", "target")
        .agg(expr("max(score) AS best"), expr("count(*) AS n_scored"))
        .join(region_counts, "target")
        .selectExpr("feature", "target", f"{score_expr} AS score")
    )
