"""Build accessibility topics, learned or based on cell labels, and their downstream products.

Steps with a ``weights`` parameter support both kinds: pass :func:`learned_weights` or
:func:`label_weights`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from regweave.execution import materialize
from regweave.figures import get_known_row_count
from regweave.functions.regions import parse_coordinates
from regweave.operators.matrices import CELL_KEYS
from regweave.operators.ordering import get_group_size_bound
from regweave.operators.topics import blocks, labels, model, quality, thresholds
from regweave.plans.products import matrices
from regweave.plans.run import Run, product, shared

# Region set folders for the two topic binarization methods.
OTSU_FOLDER = "Topics_otsu"
TOP_FOLDER = "Topics_top_3k"

WeightsFn = Callable[[Run, str], DataFrame]
"""A function that returns long-form weights for the ``peak`` or ``cell`` axis."""


@shared
def open_entries(run: Run) -> DataFrame:
    return matrices.accessibility(run).where("is_open").select(*CELL_KEYS, "peak")


@shared
def cell_blocks(run: Run) -> DataFrame:
    max_rows = get_known_row_count(matrices.accessibility(run))
    blocks_df = blocks.build_cell_blocks(
        open_entries(run), run.settings.topics.entries_per_block, max_rows
    )
    return materialize(blocks_df, observing=[blocks.MAX_BLOCKS_EXPR])


@product(*matrices.CLEANING_DEPS, "topics")
def topic_model(run: Run) -> DataFrame:
    """Fit one model per sample with the selected number of topics."""
    settings = run.settings.topics
    return model.fit_models(cell_blocks(run), [settings.selected], settings)


@product(*matrices.CLEANING_DEPS, "topics")
def other_topic_models(run: Run) -> DataFrame:
    """Fit models for the remaining topic counts, for comparison with the selected model."""
    settings = run.settings.topics
    topic_counts = sorted(set(settings.sizes) - {settings.selected})
    if not topic_counts:
        return topic_model(run).limit(0)
    return model.fit_models(cell_blocks(run), topic_counts, settings)


@shared
def learned_weights(run: Run, axis: str) -> DataFrame:
    vectors = topic_model(run).where(col("axis") == axis)
    return model.to_long_form(vectors.drop("n_topics", "n_open"))


@shared
def label_weights(run: Run, axis: str) -> DataFrame:
    entries = open_entries(run)
    settings = run.settings.topics
    if axis == "peak":
        groups = matrices.cell_groups(run)
        return materialize(
            labels.compute_peak_weights(entries, groups, settings.peak_prior)
        )
    return materialize(
        labels.compute_cell_weights(
            entries, label_weights(run, "peak"), settings.cell_prior
        )
    )


@shared
def top_peaks(run: Run, weights: WeightsFn) -> DataFrame:
    max_group_size = (
        get_group_size_bound(topic_model(run), ["sample_id"])
        if weights is learned_weights
        else None
    )
    return thresholds.select_top_items(
        weights(run, "peak"), run.settings.topics.top_peaks, max_group_size
    )


@shared
def otsu_peaks(run: Run, weights: WeightsFn) -> DataFrame:
    n_bins = run.settings.topics.threshold_bins
    return thresholds.select_items_by_otsu(weights(run, "peak"), n_bins)


@shared
def li_cells(run: Run, weights: WeightsFn) -> DataFrame:
    n_bins = run.settings.topics.threshold_bins
    return thresholds.select_items_by_li(weights(run, "cell"), n_bins)


@shared
def coherence(run: Run, weights: WeightsFn) -> DataFrame:
    blocks_df, peak_weights = run.together(
        cell_blocks, lambda run: weights(run, "peak")
    )
    return materialize(
        quality.coherence(blocks_df, peak_weights, run.settings.topics.coherence_peaks)
    )


def topic_quality(run: Run, weights: WeightsFn) -> DataFrame:
    quality_inputs = run.together(
        lambda run: otsu_peaks(run, weights),
        lambda run: li_cells(run, weights),
        lambda run: coherence(run, weights),
    )
    open_counts = (
        open_entries(run)
        .groupBy(*CELL_KEYS)
        .count()
        .toDF("sample_id", "item", "n_open")
    )
    cell_weights = weights(run, "cell").join(open_counts, ["sample_id", "item"])
    return quality.topic_quality(cell_weights, weights(run, "peak"), *quality_inputs)


def as_region_sets(peaks: DataFrame, folder: str) -> DataFrame:
    """Convert each topic's selected peaks to a region set in ``folder``."""
    return peaks.select(
        "sample_id",
        lit(folder).alias("folder"),
        expr("concat('Topic_', topic, '.bed') AS file_name"),
        *parse_coordinates("item"),
    )


@product(*matrices.CLEANING_DEPS, "topics")
def topic_region_sets(run: Run) -> DataFrame:
    otsu_df, top_df = run.together(
        lambda run: otsu_peaks(run, learned_weights),
        lambda run: top_peaks(run, learned_weights),
    )
    return as_region_sets(otsu_df, OTSU_FOLDER).union(
        as_region_sets(top_df, TOP_FOLDER)
    )
