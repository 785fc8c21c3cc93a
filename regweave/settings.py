"""Thresholds, seeds and sizes for all jobs, with permissive and strict presets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, ClassVar

# Evidence types for TF-motif binding.
DIRECT = "Direct_annot"
ORTHOLOGY = "Orthology_annot"
SIMILARITY = "Motif_similarity_annot"
ANNOTATION_KINDS = (
    DIRECT,
    ORTHOLOGY,
    SIMILARITY,
    "Motif_similarity_and_Orthology_annot",
)

TRACK_STATISTICS = (
    "covered",
    "signal_sum",
    "mean_all",
    "mean_covered",
    "min_value",
    "max_value",
)

# Link strength metrics, as SQL expressions.
LINK_ORDERS = {
    "importance": "importance",
    "importance_x_abs_rho": "importance * abs(rho)",
}

# Models that estimate feature importance. Each name matches its settings section.
LEARNERS = ("boosting", "forest")


def require_choice(setting: str, value: Any, choices: tuple) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{setting} must be one of {choices}, not {value!r}")


def _validate_split_count(n_splits: int) -> None:
    if not 1 <= n_splits <= 250:
        raise ValueError(f"splits_per_predictor must be from 1 to 250, not {n_splits}")


@dataclass(frozen=True)
class PairingSettings:
    """Settings for pairing a sample's expression and accessibility matrices.

    Multiome data are paired by barcode, after replacing ``barcode_pattern`` in the expression
    barcodes. Otherwise cells of the same group are averaged into metacells.
    """

    is_multiome: bool = True
    barcode_pattern: str | None = None
    barcode_replacement: str = ""
    cells_per_metacell: int = 10


@dataclass(frozen=True)
class TopicSettings:
    """Settings for accessibility topic models and their downstream products.

    ``cell_prior`` is divided among the topics. ``entries_per_block`` and ``blocks_per_task``
    control task size and affect the model only through rounding error.
    """

    sizes: tuple[int, ...] = (2, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50)
    selected: int = 40
    iterations: int = 150
    seed: int = 555
    cell_prior: float = 50.0
    peak_prior: float = 0.1
    entries_per_block: int = 2_000_000
    blocks_per_task: int = 4
    top_peaks: int = 3000
    threshold_bins: int = 100
    coherence_peaks: int = 20


@dataclass(frozen=True)
class VariabilitySettings:
    """Scale factors for imputed accessibility and thresholds for highly variable peaks."""

    imputed_scale: int = 1_000_000
    normalized_scale: int = 10_000
    bins: int = 20
    min_mean: float = 0.0125
    max_mean: float = 3.0
    min_z: float = 0.05


@dataclass(frozen=True)
class DifferentialSettings:
    """Thresholds for calling a peak more accessible in one cell group than in the rest."""

    max_adjusted_p: float = 0.05
    min_log2fc: float = 1.0


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for building score databases from motifs and signal tracks.

    ``min_matrices`` and ``max_matrices`` filter the motifs for region databases. Stripping
    ``gene_pattern`` from a region name yields its gene name. ``method`` selects whether a sequence
    is scored by a motif's best ``site`` or its best ``cluster`` of sites.
    """

    method: str = "site"
    padding: int = 1000
    min_matrices: int = 5
    max_matrices: int | None = 1000
    mask_region_repeats: bool = False
    mask_gene_repeats: bool = True
    gene_pattern: str = r"#[0-9]+\z"
    pseudocount: float = 0.375
    cluster_gap: float = 35.0
    background_reach: int = 10_000
    track_statistic: str = "max_value"
    shards: int = 10

    def __post_init__(self) -> None:
        require_choice("method", self.method, ("site", "cluster"))
        require_choice("track_statistic", self.track_statistic, TRACK_STATISTICS)
        if self.padding < 0:
            raise ValueError("padding must not be negative")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the enhancer search space around each gene.

    ``upstream`` and ``downstream`` are the (min, max) number of bases searched beyond the gene.
    ``around_tss`` is the number of bases up- and downstream of the TSS that count as gene body.
    """

    upstream: tuple[int, int] = (1000, 5000)
    downstream: tuple[int, int] = (1000, 5000)
    around_tss: tuple[int, int] = (10, 10)


@dataclass(frozen=True)
class AnnotationSettings:
    """Settings for filtering motif-to-TF annotations.

    ``direct_kinds`` and ``extended_kinds`` list the evidence for each regulon type and may overlap.
    """

    direct_kinds: tuple[str, ...] = (DIRECT,)
    extended_kinds: tuple[str, ...] = (ORTHOLOGY,)
    max_similarity_q: float = 0.001
    min_identity: float = 0.0

    def __post_init__(self) -> None:
        for kind in self.kinds:
            require_choice("annotation kind", kind, ANNOTATION_KINDS)

    @property
    def kinds(self) -> tuple[str, ...]:
        return (*self.direct_kinds, *self.extended_kinds)


@dataclass(frozen=True)
class RecoverySettings:
    """Settings for ranking-based enrichment. Depths are fractions of the database's regions."""

    min_overlap: float = 0.2
    auc_depth: float = 0.01
    min_nes: float = 0.01
    rank_depth: float = 0.03


@dataclass(frozen=True)
class ContrastSettings:
    """Settings for enrichment of a region set against a background drawn from sibling sets."""

    min_overlap: float = 0.1
    background_size: int = 500
    balance_promoters: bool = True
    promoter_reach: int = 1000
    max_adjusted_p: float = 1.0
    min_log2fc: float = 0.05
    min_mean_fg: float = 0.0
    hit_score: float = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for boosted regression trees.

    If ``cells_per_block`` is unset, a block holds as many cells as fit in a task. Blocks over 16,384
    cells process genes in smaller batches, which changes the predictors sampled at each node.
    """

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.1
    predictor_share: float = 0.7
    min_leaf_cells: int = 3
    splits_per_predictor: int = 8
    cells_per_block: int | None = None

    def __post_init__(self) -> None:
        _validate_split_count(self.splits_per_predictor)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for random forests. ``cells_per_block`` sets task size, as in ``BoostingSettings``.

    If ``predictor_share`` is unset, each node considers about ``sqrt(n)`` of the ``n`` predictors.
    """

    is_bagged: ClassVar[bool] = True
    learning_rate: ClassVar[float] = 1.0

    trees: int = 32
    depth: int = 4
    predictor_share: float | None = None
    min_leaf_cells: int = 3
    splits_per_predictor: int = 8
    cells_per_block: int | None = None

    def __post_init__(self) -> None:
        _validate_split_count(self.splits_per_predictor)


@dataclass(frozen=True)
class LearnerSettings:
    """The model from ``LEARNERS`` used to estimate importances for each link type."""

    tf_to_gene: str = "boosting"
    region_to_gene: str = "boosting"

    def __post_init__(self) -> None:
        for field in fields(self):
            require_choice(
                f"the method of {field.name}", getattr(self, field.name), LEARNERS
            )


@dataclass(frozen=True)
class SubsampleSettings:
    """Settings for subsampling a sample's paired cells.

    Each of the ``count`` subsamples takes a fraction (``share``) or a fixed number (``cells``).
    """

    count: int = 10
    share: float = 0.7
    cells: int | None = None

    def __post_init__(self) -> None:
        if (
            self.count < 1
            or not 0 < self.share <= 1
            or self.cells is not None
            and self.cells < 1
        ):
            raise ValueError(
                "subsamples need a count, a share up to 1, and at least one cell"
            )


@dataclass(frozen=True)
class RegulonSettings:
    """Settings for building regulons from links.

    ``region_sets`` selects the ``given`` interval files, each sample's ``topics``, or the
    ``differential`` peaks of its cell groups.
    ``motif_database`` is either the ``given`` database or one rescored on all samples' ``peaks``.
    ``importance`` is either the squared ``correlation``, which is fast, or ``learned`` by tree
    ensembles. Peaks per gene and genes per TF are each ranked by one of the ``LINK_ORDERS``.
    """

    region_sets: str = "given"
    motif_database: str = "given"
    importance: str = "correlation"
    order_peaks_by: str = "importance"
    order_genes_by: str = "importance"
    peak_correlation: str = "spearman"
    percentiles: tuple[int, ...] = (80, 85, 90, 95)
    top_per_gene: tuple[int, ...] = (5, 10, 15, 20)
    top_per_peak: tuple[int, ...] = ()
    min_abs_rho: float = 0.05
    min_peaks_per_gene: int = 0
    min_genes: int = 3
    permutations: int = 1000

    def __post_init__(self) -> None:
        require_choice(
            "region_sets", self.region_sets, ("given", "topics", "differential")
        )
        require_choice("importance", self.importance, ("correlation", "learned"))
        require_choice("motif_database", self.motif_database, ("given", "peaks"))
        require_choice("order_peaks_by", self.order_peaks_by, tuple(LINK_ORDERS))
        require_choice("order_genes_by", self.order_genes_by, tuple(LINK_ORDERS))
        require_choice(
            "peak_correlation", self.peak_correlation, ("spearman", "pearson")
        )
        if not (self.percentiles or self.top_per_gene or self.top_per_peak):
            raise ValueError("at least one rule must select links")


@dataclass(frozen=True)
class Settings:
    """All settings for a run. ``seed`` controls all permutations and sampling outside topic models.

    ``group_cells_by`` names the cell annotation column that holds each cell's group.
    """

    seed: int = 666
    home_species: str = "velAur2"
    group_cells_by: str = "cell_group"
    pairing: PairingSettings = PairingSettings()
    topics: TopicSettings = TopicSettings()
    variability: VariabilitySettings = VariabilitySettings()
    differential: DifferentialSettings = DifferentialSettings()
    scoring: ScoringSettings = ScoringSettings()
    search: SearchSettings = SearchSettings()
    annotation: AnnotationSettings = AnnotationSettings()
    recovery: RecoverySettings = RecoverySettings()
    contrast: ContrastSettings = ContrastSettings()
    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    learners: LearnerSettings = LearnerSettings()
    regulons: RegulonSettings = RegulonSettings()
    subsamples: SubsampleSettings = SubsampleSettings()

    def updated(self, **overrides: Any) -> Settings:
        """Return a copy with overrides, e.g. ``updated(seed=1, recovery={"min_nes": 2.5})``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    values = {}
    for name, value in overrides.items():
        require_choice("setting", name, tuple(field.name for field in fields(section)))
        current = getattr(section, name)
        if is_dataclass(current) and isinstance(value, Mapping):
            value = _apply_overrides(current, value)
        values[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **values)


PERMISSIVE = Settings()
"""Default preset. Keeps weak evidence, for networks that are ranked or compared downstream."""

STRICT = PERMISSIVE.updated(
    recovery={
        "min_overlap": 0.4,
        "auc_depth": 0.005,
        "min_nes": 3.0,
        "rank_depth": 0.05,
    },
    contrast={
        "min_overlap": 0.4,
        "max_adjusted_p": 0.05,
        "min_log2fc": 1.0,
        "hit_score": 3.0,
    },
    regulons={
        "percentiles": (85, 90, 95),
        "top_per_gene": (5, 10, 15),
        "min_genes": 10,
    },
)
"""Keeps only strongly enriched motifs and large regulons."""

PRESETS = {"permissive": PERMISSIVE, "strict": STRICT}
