"""Read and write score and ranking databases.

A database is a long-format Parquet table, range-partitioned and sorted by the first axis in its
name. Filtering on a few ids of that axis therefore prunes all other files and row groups.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from regweave.errors import DataError, MissingInputError
from regweave.execution import materialize, together
from regweave.functions.database_names import (
    CROSS_SPECIES,
    MATRIX_LIMITS,
    SHARD_SUFFIX,
    TARGET_KINDS,
    DatabaseType,
    Shard,
)
from regweave.operators.databases import ENTRY_KEYS, ScoreDatabase, rank_bits
from regweave.operators.joins import broadcast_if_small, filter_by_ids
from regweave.operators.rankings import build_feature_index, pack
from regweave.settings import require_choice
from regweave.sources.store import COMPACT_PARQUET, PARQUET, Store, Version

CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"
COMPRESSIONS = ("zstd", "lz4", "none")
LEGACY_ID_COLUMN = "features"


def write_database(
    store: Store,
    prefix: str,
    kind: DatabaseType,
    df: DataFrame,
    *,
    n_targets: int | None = None,
    expected_rows: int = 0,
    partition_by: Sequence[str] = (),
    tag: str = "",
) -> Version:
    """Write ``df`` in one orientation. If ``n_targets`` is set, downcast ranks where possible."""
    if n_targets is not None and rank_bits(n_targets) == 16:
        df = df.withColumn("rank", expr("smallint(rank)"))
    sort_keys = ENTRY_KEYS if kind.by_feature else ENTRY_KEYS[::-1]
    options = {
        "partition_by": partition_by,
        "sort_by": sort_keys,
        "expected_rows": expected_rows,
    }
    return store.write(kind.name(prefix), df, COMPACT_PARQUET, tag=tag, **options)


def write_both_arrangements(
    store: Store, prefix: str, kind: DatabaseType, df: DataFrame, **options
) -> list[Version]:
    """Run :func:`write_database` for both ``kind`` and its transpose."""
    return together(
        store.spark,
        lambda: write_database(store, prefix, kind, df, **options),
        lambda: write_database(store, prefix, kind.transposed(), df, **options),
    )


def fetch_by_ids(database: Version, ids_df: DataFrame) -> DataFrame:
    """Return the rows matching ``ids_df``, which has a single ``feature`` or ``target`` column."""
    return filter_by_ids(database.read(), ids_df)


def shard_name_pattern(prefix: str, kind: DatabaseType) -> str:
    """Return a regex for database and shard names, capturing shard, total and matrix limits."""
    return rf"{re.escape(prefix)}(?:{SHARD_SUFFIX}({MATRIX_LIMITS})?)?\.{re.escape(str(kind))}"


def read_shards(store: Store, prefix: str, kind: DatabaseType) -> DataFrame:
    """Union the scores of all shards of a database, adding ``shard`` and ``shard_name`` columns.

    Motifs with different matrix limits may form separate shard sets; each must be complete.
    """
    matches = (
        re.fullmatch(shard_name_pattern(prefix, kind), name) for name in store.names()
    )
    shards = [match for match in matches if match and match[1]]
    if not shards:
        raise MissingInputError(f"{store.root} holds no shard of {kind.name(prefix)}")
    expected = {
        kind.name(prefix + Shard(number, int(total)).suffix + limits)
        for total, limits in {shard.groups("")[1:] for shard in shards}
        for number in range(1, int(total) + 1)
    }
    missing = sorted(expected - {shard[0] for shard in shards})
    if missing:
        raise MissingInputError(f"{store.root} lacks the shards {', '.join(missing)}")
    shard_dfs = (
        store.read(shard[0]).withColumns(
            {"shard": lit(int(shard[1])), "shard_name": lit(shard[0])}
        )
        for shard in shards
    )
    return reduce(DataFrame.unionByName, shard_dfs)


def read_species_rankings(store: Store, prefix: str) -> tuple[DatabaseType, DataFrame]:
    """Read all species' rankings under ``prefix``, excluding shards and cross-species results.

    The input is either one database with a ``species`` column or several named ``prefix.species``.
    """
    name_pattern = re.compile(
        rf"{re.escape(prefix)}(?:\.([^.]+))?\.\w+_vs_\w+\.rankings"
    )
    rankings = {}
    for match in filter(None, map(name_pattern.fullmatch, store.names())):
        name, species = match[0], match[1]
        full_prefix, kind = DatabaseType.parse(name)
        if not (re.search(SHARD_SUFFIX, name) or full_prefix.endswith(CROSS_SPECIES)):
            if kind.feature_kind != "motifs":
                raise DataError(
                    f"only motif rankings can be fused across species, not {name}"
                )
            rankings[species, kind.target_kind] = store.read(name)
    target_kinds = {target_kind for _, target_kind in rankings}
    if not rankings:
        raise MissingInputError(f"{store.root} holds no rankings named {prefix}")
    if len(target_kinds) > 1:
        raise DataError(f"the rankings named {prefix} mix regions and genes")
    dfs = (
        df.select(
            lit(species).alias("species") if species else "species", *ENTRY_KEYS, "rank"
        )
        for (species, _), df in rankings.items()
    )
    return DatabaseType("rankings", "motifs", *target_kinds), reduce(
        DataFrame.union, dfs
    )


def write_wide(
    store: Store,
    name: str,
    database: ScoreDatabase,
    target_kind: str,
    compression: str = "zstd",
) -> Version:
    """Write one column per feature in code-point order, then an id column named ``target_kind``."""
    require_choice("compression", compression, COMPRESSIONS)
    require_choice("target_kind", target_kind, TARGET_KINDS)
    index_df = materialize(build_feature_index(database.features))
    features = sorted(row.feature for row in index_df.collect())
    if target_kind in features:
        raise DataError(f"a feature is named like the id column {target_kind!r}")
    score_exprs = (f"scores[{i}]" for i in range(len(features)))
    wide_df = pack(database.dense(), index_df, "score", "scores").selectExpr(
        *score_exprs, "target"
    )
    renamed_df = _copy_to_session(
        wide_df, _get_session_for_columns(store.spark, [*features, target_kind])
    ).toDF(*features, target_kind)
    return store.write(name, renamed_df, {**PARQUET, "compression": compression})


def read_wide(version: Version) -> DataFrame:
    """Unpivot a wide table into ``feature``, ``target``, ``column_no`` and ``score``."""
    spark = version.spark
    columns = version.schema.names
    if columns[-1] not in (*TARGET_KINDS, LEGACY_ID_COLUMN):
        raise DataError(f"the last column of {version.path} must hold the ids")
    features = columns[:-1]
    aliases = [f"_{i}" for i in range(len(features))]
    unpivot_expr = f"posexplode(cast(array({', '.join(aliases)}) AS array<float>)) AS (column_no, score)"
    wide_df = replace(version, spark=_get_session_for_columns(spark, columns)).read()
    long_df = _copy_to_session(
        wide_df.toDF(*aliases, "target").selectExpr("target", unpivot_expr), spark
    )
    index_df = spark.createDataFrame(
        list(enumerate(features)), "column_no int, feature string"
    )
    return long_df.join(broadcast_if_small(index_df), "column_no").select(
        *ENTRY_KEYS, "column_no", "score"
    )


def _get_session_for_columns(
    spark: SparkSession, columns: Sequence[str]
) -> SparkSession:
    """Return ``spark``, or a new case-sensitive session if any column names differ only in case."""
    if len({name.lower() for name in columns}) == len(columns):
        return spark
    session = spark.newSession()
    session.conf.set(CASE_SENSITIVE_CONF, "true")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return session


def _copy_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    if df.sparkSession is spark:
        return df
    return spark.read.schema(df.schema).parquet(*materialize(df).inputFiles())
