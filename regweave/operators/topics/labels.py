"""Derive topics from annotated cell groups instead of fitting a model.

The output has the same shape as a fitted model, so every step downstream of topic modelling can
be run, and verified exactly, on known cell states.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.functions.numbers import double_literal
from regweave.functions.statistics import array_sum
from regweave.operators.bundles import join_entries
from regweave.operators.matrices import CELL_KEYS, PEAK_KEYS
from regweave.operators.tiling import Axis, build_grid

TOPIC_KEYS = ["sample_id", "topic"]
TOPICS_PER_BUCKET = 12


def compute_peak_weights(
    open_entries: DataFrame, cell_groups: DataFrame, prior: float
) -> DataFrame:
    """Return each peak's smoothed fraction of each cell group's open entries, in long form."""
    counts = materialize(
        join_entries(open_entries, materialize(cell_groups), CELL_KEYS, "120", "left")
        .groupBy(*PEAK_KEYS, expr("cell_group AS topic"))
        .agg(expr("count(*) AS n_open"))
    )
    peaks = materialize(counts.select(*PEAK_KEYS).distinct())
    topics = (
        counts.where("topic IS NOT NULL")
        .groupBy(*TOPIC_KEYS)
        .agg(expr("sum(n_open) AS total"))
        .join(peaks.groupBy("sample_id").agg(expr("count(*) AS n_peaks")), "sample_id")
    )
    weight_expr = f"(coalesce(n_open, 0) + {double_literal(prior)}) / (total + {double_literal(prior)} * n_peaks)"
    return (
        build_grid(
            Axis(peaks, ["peak"], band=1024), Axis(topics, ["topic"]), ["sample_id"]
        )
        .join(counts, [*PEAK_KEYS, "topic"], "left")
        .selectExpr(
            "sample_id",
            "'peak' AS axis",
            "peak AS item",
            "topic",
            f"{weight_expr} AS weight",
        )
    )


def compute_cell_weights(
    open_entries: DataFrame, peaks: DataFrame, prior: float
) -> DataFrame:
    """Return each cell's topic mixture in long form.

    Each open peak contributes to the topics in proportion to its weights. These shares are packed
    into short arrays, so an entry is joined once per bucket of topics rather than once per topic.
    """
    # Rename the column first so the window functions and the groupBy share one shuffle.
    peak_window = "PARTITION BY sample_id, peak"
    shares = materialize(
        peaks.withColumnRenamed("item", "peak")
        .selectExpr(
            *TOPIC_KEYS,
            "peak",
            f"weight / sum(weight) OVER ({peak_window}) AS share",
            f"count(*) OVER ({peak_window}) AS n_topics",
            f"(row_number() OVER ({peak_window} ORDER BY topic) - 1) div {TOPICS_PER_BUCKET} AS band",
        )
        .groupBy(*PEAK_KEYS, "band", "n_topics")
        .agg(expr("sort_array(collect_list(struct(topic, share))) AS pairs"))
        .selectExpr(
            "* EXCEPT (pairs)", "pairs.topic AS topics", "pairs.share AS shares"
        )
    )
    topic_buckets = shares.select("sample_id", "band", "topics", "n_topics").distinct()
    weight_expr = f"(share + {double_literal(prior)} / n_topics) / (n_open + {double_literal(prior)})"
    return (
        join_entries(
            open_entries, shares.select(*PEAK_KEYS, "band", "shares"), PEAK_KEYS, "200"
        )
        .groupBy(*CELL_KEYS, "band")
        .agg(
            expr("count(*) AS n_open"),
            array_sum("shares", TOPICS_PER_BUCKET).alias("shares"),
        )
        .join(topic_buckets, ["sample_id", "band"])
        .selectExpr("*", "inline(arrays_zip(topics, shares)) AS (topic, share)")
        .selectExpr(
            "sample_id",
            "'cell' AS axis",
            "barcode AS item",
            "topic",
            f"{weight_expr} AS weight",
        )
    )
