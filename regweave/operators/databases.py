"""Score databases: a score for every feature (motif or track) and target (region or gene).

A database is a long-format table with the columns ``feature``, ``target`` and ``score``. It stays
sparse as long as possible, and transposing it only changes the sort order on write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    lower,
    pmod,
)

from regweave.errors import DataError, raise_if_any_rows
from regweave.execution import copartition_by_keys, materialize, together
from regweave.figures import measure
from regweave.functions.database_names import (
    DatabaseType,
    parse_file_name,
    parse_shard_file_name,
)
from regweave.operators.ordering import with_row_number
from regweave.operators.tiling import Axis, build_grid

ENTRY_KEYS = ["feature", "target"]
MAX_INT16_TARGETS = 2**15
QUANTILE_STEPS = 1000
TARGETS_PER_BUCKET = 1024
FEATURES_PER_BUCKET = 64


@dataclass(frozen=True)
class ScoreDatabase:
    """Sparse score ``entries`` with their feature and target axes. Missing entries are 0.

    A feature is keyed by all columns of ``features``. With a ``species`` column in both
    ``features`` and ``entries``, one instance holds the databases of several species.
    """

    entries: DataFrame
    features: DataFrame
    targets: DataFrame

    @classmethod
    def spanned_by(cls, entries: DataFrame) -> ScoreDatabase:
        """Build a database whose axes are the distinct ids in the stored ``entries``."""
        axis_builders = (
            lambda axis=axis: materialize(entries.select(axis).distinct())
            for axis in ENTRY_KEYS
        )
        return cls(entries, *together(entries.sparkSession, *axis_builders))

    @property
    def feature_keys(self) -> list[str]:
        return self.features.columns

    @cached_property
    def n_features(self) -> int:
        return measure(self.features)

    @cached_property
    def n_targets(self) -> int:
        return measure(self.targets)

    @property
    def feature_axis(self) -> Axis:
        return Axis(self.features, self.feature_keys, size=self.n_features)

    def positions(self) -> DataFrame:
        """Return every feature-target pair, left-joined to the stored entries."""
        target_axis = Axis(self.targets, ["target"], size=self.n_targets)
        join_keys = [*self.feature_keys, "target"]
        return build_grid(self.feature_axis, target_axis).join(
            self.entries, join_keys, "left"
        )

    def dense(self) -> DataFrame:
        """Return every feature-target pair with its ``score`` and an ``is_stored`` flag.

        Targets and entries are joined as arrays per target bucket (``band``), so the zeros are
        only generated after the shuffles.
        """
        keys = self.feature_keys
        n_bands = max(1, -(-self.n_targets // TARGETS_PER_BUCKET))
        band = expr(f"int(pmod(xxhash64(target), {n_bands})) AS band")
        targets_by_band = self.targets.groupBy(band).agg(
            collect_list("target").alias("targets")
        )
        entries_by_band = self.entries.groupBy(*keys, band).agg(
            expr("collect_list(struct(target, score)) AS stored")
        )
        band_ids = self.targets.sparkSession.range(n_bands).selectExpr(
            "int(id) AS band"
        )
        feature_bands = build_grid(
            self.feature_axis, Axis(band_ids, ["band"], size=n_bands)
        )
        feature_bands = feature_bands.join(
            entries_by_band.hint("merge"), [*keys, "band"], "left"
        )

        n_salts = max(1, -(-self.n_features // FEATURES_PER_BUCKET))
        feature_bands = feature_bands.withColumn(
            "part", pmod(F.hash(*keys), lit(n_salts))
        )
        salted_targets = targets_by_band.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS part"
        )
        feature_bands, salted_targets = copartition_by_keys(
            [feature_bands, salted_targets], "band", "part"
        )
        band_arrays = feature_bands.join(
            salted_targets.hint("merge"), ["band", "part"]
        ).selectExpr(
            *keys,
            "stored.score AS scores",
            "coalesce(stored.target, array()) AS scored",
            "array_except(targets, scored) AS zeros",
            "array_except(scored, targets) AS strays",
        )
        exploded = band_arrays.selectExpr(
            "*", "posexplode(concat(scored, zeros)) AS (place, target)"
        )
        exploded = exploded.withColumn("score", expr("get(scores, place)"))
        return exploded.where(
            "score IS NULL OR NOT array_contains(strays, target)"
        ).selectExpr(
            *keys,
            "target",
            "coalesce(score, float(0)) AS score",
            "score IS NOT NULL AS is_stored",
        )

    def completed(self) -> ScoreDatabase:
        """Return a copy of the database with every entry stored, including zeros."""
        return replace(self, entries=materialize(self.dense().drop("is_stored")))

    def stray_entries(self) -> DataFrame:
        """Return the entries with an unknown feature or target, along with the ``reason``."""
        flagged = flag_unknown_ids(
            self.entries, feature=self.features, target=self.targets
        )
        return flagged.where("reason IS NOT NULL")


def rank_bits(n_targets: int) -> int:
    """Return the smallest integer bit width (16 or 32) that can hold every rank."""
    return 16 if n_targets <= MAX_INT16_TARGETS else 32


def get_latest_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``score`` per key, breaking ties by the highest score."""
    return df.groupBy(*keys).agg(expr("max(struct(written_at, score)).score AS score"))


def get_best_scores(scores: DataFrame) -> DataFrame:
    """Keep the highest score per feature and target, for genes scored in several regions."""
    return scores.groupBy(*ENTRY_KEYS).agg(expr("max(score) AS score"))


def flag_unknown_ids(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add ``reason``: ``unknown_<column>`` for the first column whose id is not in its lookup table."""
    columns = df.columns
    for column, lookup in lookups.items():
        known_ids = (
            lookup.select(column).distinct().selectExpr("*", f"true AS _has_{column}")
        )
        df = df.join(known_ids, column, "left")
    when_clauses = " ".join(
        f"WHEN _has_{column} IS NULL THEN 'unknown_{column}'" for column in lookups
    )
    return df.selectExpr(*columns, f"CASE {when_clauses} END AS reason")


def require_unique(df: DataFrame, *id_columns: str) -> None:
    """Raise ``DataError`` if there are duplicate rows on ``id_columns``."""
    raise_if_any_rows(
        df.groupBy(*id_columns).count().where("count > 1"), "ids must be unique"
    )


def require_scores(df: DataFrame) -> None:
    """Raise ``DataError`` if the valid ``file_name`` values include ranking files but no score files."""

    def has_measure(measure_name: str) -> bool:
        candidates = df.where(lower("file_name").contains(f".{measure_name}."))
        parsed = candidates.select(*parse_file_name("file_name"))
        return not parsed.where(col("measure") == measure_name).isEmpty()

    if not has_measure("scores") and has_measure("rankings"):
        raise DataError("only scores can be ranked, but these files hold rankings")


def require_all_scored(scores: DataFrame, features: DataFrame, n_targets: int) -> None:
    """Raise ``DataError`` unless the dense ``scores`` cover all targets for every feature."""
    counts = features.join(scores.groupBy("feature").count(), "feature", "left")
    raise_if_any_rows(
        counts.where(f"coalesce(count, 0) != {n_targets}"), "not everything was scored"
    )


def require_consistent_ids(
    df: DataFrame, group_column: str, id_columns: Sequence[str]
) -> None:
    """Raise ``DataError`` unless every value of ``group_column`` has the same set of ids."""
    n_groups = df.select(group_column).distinct().count()
    group_counts = df.groupBy(*id_columns).agg(
        expr(f"count(DISTINCT {group_column}) AS found_in")
    )
    raise_if_any_rows(
        group_counts.where(f"found_in < {n_groups}"),
        f"ids differ from one {group_column} to another",
    )


def compare_ids(df: DataFrame, reference_species: str) -> DataFrame:
    """Compare each species' motif and region ids with those of the reference species."""
    ids = df.selectExpr(
        "species", "stack(2, 'motifs', feature, 'regions', target) AS (axis, id)"
    ).distinct()
    reference_ids = ids.where(col("species") == reference_species).selectExpr(
        "axis", "id", "true AS at_home"
    )
    counts = (
        ids.join(reference_ids, ["axis", "id"], "left")
        .groupBy("species", "axis")
        .agg(
            expr("count(*) AS n_ids"),
            expr("count_if(at_home IS NULL) AS n_extra"),
            expr("min(if(at_home IS NULL, id, NULL)) AS first_extra"),
        )
        .join(reference_ids.groupBy("axis").count(), "axis", "left")
        .selectExpr("*", "coalesce(count, 0) - (n_ids - n_extra) AS n_missing")
    )
    return counts.selectExpr(
        "species",
        "axis",
        "n_ids",
        "n_extra",
        "n_missing",
        "n_extra = 0 AS is_subset",
        "n_missing = 0 AS is_superset",
        "n_extra = 0 AND n_missing = 0 AS is_equal",
        "first_extra",
    )


def build_file_catalog(df: DataFrame) -> DataFrame:
    """List each database file with its shape and the metadata parsed from its name."""
    shapes = df.groupBy("file_name").agg(
        expr("count(DISTINCT feature) AS n_motifs"),
        expr("count(DISTINCT target) AS n_regions"),
        expr("count(*) AS n_entries"),
    )
    return shapes.select(
        "file_name",
        *parse_file_name("file_name"),
        "n_motifs",
        "n_regions",
        "n_entries",
        expr(f"if(n_regions <= {MAX_INT16_TARGETS}, 16, 32) AS rank_bits"),
    )


def find_shard_files(df: DataFrame, kind: DatabaseType) -> DataFrame:
    """Return the score shard files with their parsed names. Raise ``DataError`` if there are none."""
    file_names = materialize(df.select("file_name").distinct())
    shards = file_names.select("*", *parse_shard_file_name("file_name", kind)).where(
        "db_name IS NOT NULL"
    )
    if shards.isEmpty():
        raise DataError(f"no file is named like a shard of a {kind} database")
    return shards


def find_incomplete_databases(shards: DataFrame) -> DataFrame:
    """Return the databases with missing shards, along with the shard numbers ``found``."""
    shards_by_database = shards.groupBy("db_name", "matrix_limits", "n_shards").agg(
        expr(
            "sort_array(collect_set(if(shard BETWEEN 1 AND n_shards, shard, NULL))) AS found"
        )
    )
    return shards_by_database.where("size(found) < n_shards").selectExpr(
        "* EXCEPT (found)",
        "n_shards - size(found) AS n_missing",
        "string(found) AS found",
    )


def combine_shards(df: DataFrame, shards: DataFrame) -> DataFrame:
    """Merge the shards of each ``db_name``, keeping the latest score for each entry."""
    shard_entries = df.join(shards.select("file_name", "db_name"), "file_name")
    return get_latest_scores(shard_entries, ["db_name", *ENTRY_KEYS])


def assign_shards(features: DataFrame, n_shards: int) -> DataFrame:
    """Assign features to shards round-robin, adding ``position`` and ``shard``.

    If ``n_matrices`` is present, the most expensive features go first to balance the shards' load.
    """
    cost_order = [desc("n_matrices")] if "n_matrices" in features.columns else []
    numbered = with_row_number(features, [], [*cost_order, "feature"], "_dealt")
    return numbered.selectExpr(
        *features.columns,
        "int(_dealt + 1) AS position",
        f"int(_dealt % {n_shards} + 1) AS shard",
    )


def estimate_score_cutoffs(
    database: ScoreDatabase, permilles: Sequence[int]
) -> DataFrame:
    """Estimate each feature's score cutoff at the given ranking depths, in thousandths from the top.

    One mergeable quantile sketch per feature covers the positive scores. Zeros are never
    materialized: a depth beyond the positive scores gets a cutoff of 0. The combined rank error
    of the quantile grid and the sketch is at most 0.06% of the targets.
    """
    keys = database.feature_keys
    n_targets = database.n_targets
    quantiles = ", ".join(
        f"{step / QUANTILE_STEPS}D" for step in range(QUANTILE_STEPS, -1, -1)
    )
    sketches = (
        database.entries.where("score > 0")
        .join(database.targets, "target", "left_semi")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n_positive"),
            expr(f"percentile_approx(score, array({quantiles}), 10000) AS from_top"),
        )
    )
    depth = f"top_permille / 1000 * {n_targets}"
    nearest_quantile = f"from_top[int(round({QUANTILE_STEPS} * {depth} / n_positive))]"
    return (
        database.features.join(sketches, keys, "left")
        .withColumn("top_permille", explode(lit(list(permilles))))
        .selectExpr(
            *keys,
            "top_permille",
            f"{n_targets}L AS n_regions",
            f"if({depth} <= n_positive, {nearest_quantile}, float(0)) AS cutoff",
        )
    )
