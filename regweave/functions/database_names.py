"""Database names: ``<prefix>[.part_<n>_of_<m>].<columns>_vs_<rows>.<measure>[.<extension>]``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from regweave.settings import require_choice

MEASURES = ("scores", "rankings")
FEATURE_KINDS = ("motifs", "tracks")
TARGET_KINDS = ("regions", "genes")
AXES = tuple(
    axes
    for feature in FEATURE_KINDS
    for target in TARGET_KINDS
    for axes in (f"{feature}_vs_{target}", f"{target}_vs_{feature}")
)
CROSS_SPECIES = ".cross_species"

# Patterns for file name components, the shard and matrix-limit suffixes, and score shard files.
FILE_NAME = r"(?s)\A(.*)\.([^.]*)\.([^.]*)\.[^.]*\z"
SHARD_SUFFIX = r"\.part_([0-9]{1,9})_of_([0-9]{1,9})(?![0-9])"
MATRIX_LIMITS = r"\.min_[0-9]+_to_max_(?:[0-9]+_)?motifs"
SHARD_FILE = (
    rf"(?s)\A(.+)\.part_([0-9]+)_of_([0-9]+)({MATRIX_LIMITS})?"
    r"\.(?:{features}_vs_{targets}|{targets}_vs_{features})\.scores\.feather\z"
)


@dataclass(frozen=True)
class DatabaseType:
    """A database's measure and axes. Its layout is optimized for lookups by ``column_kind``."""

    measure: str
    column_kind: str
    row_kind: str

    def __post_init__(self) -> None:
        require_choice("measure", self.measure, MEASURES)
        require_choice("axes", f"{self.column_kind}_vs_{self.row_kind}", AXES)

    def __str__(self) -> str:
        return f"{self.column_kind}_vs_{self.row_kind}.{self.measure}"

    @classmethod
    def parse(cls, name: str) -> tuple[str, DatabaseType]:
        """Parse a name without an extension into its prefix and case-insensitive type."""
        parts = name.rsplit(".", 2)
        if len(parts) != 3:
            raise ValueError(f"{name!r} is not <prefix>.<columns>_vs_<rows>.<measure>")
        prefix, axes, measure = parts
        column_kind, _, row_kind = axes.lower().partition("_vs_")
        return prefix, cls(measure.lower(), column_kind, row_kind)

    @property
    def by_feature(self) -> bool:
        return self.column_kind in FEATURE_KINDS

    @property
    def feature_kind(self) -> str:
        return self.column_kind if self.by_feature else self.row_kind

    @property
    def target_kind(self) -> str:
        return self.row_kind if self.by_feature else self.column_kind

    def transposed(self) -> DatabaseType:
        return DatabaseType(self.measure, self.row_kind, self.column_kind)

    def ranked(self) -> DatabaseType:
        """Return the type of the rankings derived from these scores, with targets as columns."""
        if self.measure != "scores":
            raise ValueError(f"only scores can be ranked, not {self}")
        return DatabaseType("rankings", self.target_kind, self.feature_kind)

    def name(self, prefix: str) -> str:
        return f"{prefix}.{self}"


@dataclass(frozen=True)
class Shard:
    """One of ``total`` shards of a motif or track list, numbered from 1."""

    number: int
    total: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= self.total:
            raise ValueError(f"shard {self.number} is not between 1 and {self.total}")

    @property
    def suffix(self) -> str:
        return f".part_{self.number:04d}_of_{self.total:04d}"


def matrix_limits_suffix(min_count: int, max_count: int | None) -> str:
    """Build the name suffix for the minimum and maximum number of matrices per scored motif."""
    return (
        f".min_{min_count}_to_max_motifs"
        if max_count is None
        else f".min_{min_count}_to_max_{max_count}_motifs"
    )


def cross_species_prefix(prefix: str) -> str:
    return prefix.removesuffix(CROSS_SPECIES) + CROSS_SPECIES


def parse_file_name(name: str) -> list[Column]:
    """Return ``is_valid`` plus prefix, kind, measure and shard columns (null for invalid names)."""
    prefix, axes, measure = (
        f"regexp_extract({name}, r'{FILE_NAME}', {group})" for group in (1, 2, 3)
    )
    is_valid = f"(lower({axes}) IN {AXES} AND lower({measure}) IN {MEASURES})"
    field_exprs = {
        "prefix": prefix,
        "column_kind": f"split_part(lower({axes}), '_vs_', 1)",
        "row_kind": f"split_part(lower({axes}), '_vs_', 2)",
        "measure": f"lower({measure})",
        "shard": f"try_cast(regexp_extract({prefix}, r'{SHARD_SUFFIX}', 1) AS int)",
        "n_shards": f"try_cast(regexp_extract({prefix}, r'{SHARD_SUFFIX}', 2) AS int)",
    }
    return [
        F.expr(f"{is_valid} AS is_valid"),
        *(
            F.expr(f"if({is_valid}, {expr}, NULL) AS {alias}")
            for alias, expr in field_exprs.items()
        ),
    ]


def parse_shard_file_name(name: str, kind: DatabaseType) -> list[Column]:
    """Parse a score shard file name into ``db_name``, ``shard``, ``n_shards``, ``matrix_limits``.

    ``db_name`` is null unless the file is a shard of ``kind`` or its transpose.
    """
    pattern = SHARD_FILE.format(features=kind.feature_kind, targets=kind.target_kind)
    db_name, shard, n_shards, matrix_limits = (
        f"regexp_extract({name}, r'{pattern}', {group})" for group in (1, 2, 3, 4)
    )
    return [
        F.expr(f"nullif({db_name}, '') AS db_name"),
        F.expr(f"try_cast({shard} AS bigint) AS shard"),
        F.expr(f"try_cast({n_shards} AS bigint) AS n_shards"),
        F.expr(f"{matrix_limits} AS matrix_limits"),
    ]
