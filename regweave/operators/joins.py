"""Joins that handle data skew, where one key holds a large share of the rows.

Input tables are read more than once, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, first, pmod

from regweave.execution import materialize, estimate_task_count
from regweave.figures import measure

BROADCAST_LIMIT_SETTING = "spark.regweave.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
HOT_KEY_SETTING = "spark.regweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500
MOST_HOT_KEYS = 1000
MOST_IDS_IN_A_FILTER = 1000
MOST_KEYS_IN_A_MAP = 128


def total_bytes_expr(row_bytes: str) -> str:
    """Build the size aggregate for :func:`is_small`, so it can be observed during materialization."""
    return f"sum({row_bytes})"


def is_small(table: DataFrame, row_bytes: str) -> bool:
    """Return whether the sum of the ``row_bytes`` expression is within the broadcast limit."""
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if row_bytes.isdigit():
        return int(row_bytes) * measure(table) <= int(limit)
    return (measure(table, total_bytes_expr(row_bytes)) or 0) <= int(limit)


def broadcast_if_small(table: DataFrame, row_bytes: str = "80") -> DataFrame:
    """Broadcast ``table`` to avoid a shuffle if it is small; otherwise hint a sort-merge join."""
    return broadcast(table) if is_small(table, row_bytes) else table.hint("merge")


def make_salted_joiner(table: DataFrame, row_bytes: str) -> Callable[..., DataFrame]:
    """Return :func:`salted_join` as ``join(df, key, salt_col, how)``, measuring ``table`` once."""
    if is_small(table, row_bytes):
        return lambda df, key, salt_col, how="inner": df.join(
            broadcast(table), key, how
        )

    def join(
        df: DataFrame, key: str | Sequence[str], salt_col: Column, how: str = "inner"
    ):
        keys = [key] if isinstance(key, str) else list(key)
        hot_keys = _find_hot_keys(df.groupBy(*keys).count())
        n_salts_expr = f"int(least(count DIV {_get_hot_key_threshold(df)} + 1, {estimate_task_count(df)})) AS _salts"
        hot_keys = broadcast(materialize(hot_keys.selectExpr(*keys, n_salts_expr)))
        salted, replicated = (
            side.join(hot_keys, keys, "left").fillna(1, "_salts")
            for side in (df, table)
        )
        salted = salted.withColumn("_salt", pmod(F.hash(salt_col), "_salts")).drop(
            "_salts"
        )
        replicated = replicated.selectExpr(
            "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return join


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    salt_col: Column,
    row_bytes: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a much smaller ``table`` by broadcasting it or salting hot keys with ``salt_col``."""
    return make_salted_joiner(table, row_bytes)(df, key, salt_col, how)


class Layout:
    """Small integer parameters per key, such as each sample's number of blocks and batches.

    With only a few numeric keys, the values are inlined as query literals to avoid a join.
    Otherwise ``table`` is materialized and joined using :func:`make_salted_joiner`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._names = [name for name in table.columns if name not in keys]
        is_numeric = [dtype for _, dtype in table.select(*keys).dtypes] == ["bigint"]
        collected_rows = table.take(MOST_KEYS_IN_A_MAP + 1) if is_numeric else []
        self._listed = (
            collected_rows if len(collected_rows) <= MOST_KEYS_IN_A_MAP else []
        )
        if not self._listed:
            self._stored = materialize(
                table, observing=[f"max({name})" for name in self._names]
            )
            self._join = make_salted_joiner(self._stored, "128")

    def most(self, name: str) -> int:
        """Return the maximum of column ``name``, or 0 if the layout is empty."""
        if self._listed:
            return max(row[name] for row in self._listed)
        return measure(self._stored, f"max({name})") or 0

    def add_to(self, df: DataFrame, salt_col: Column) -> DataFrame:
        """Add the layout columns, dropping unmatched rows. ``salt_col`` salts hot keys if needed."""
        if not self._listed:
            return self._join(df, self._keys, salt_col)
        (key,) = self._keys

        def build_lookup_expr(name: str) -> str:
            if len({row[name] for row in self._listed}) == 1:
                return f"{self.most(name)} AS {name}"
            map_entries = ", ".join(f"{row[key]}L, {row[name]}" for row in self._listed)
            return f"map({map_entries})[{key}] AS {name}"

        key_literals = ", ".join(f"{row[key]}L" for row in self._listed)
        return df.where(f"{key} IN ({key_literals})").selectExpr(
            "*", *map(build_lookup_expr, self._names)
        )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows that match the single-column DataFrame ``ids``.

    A short ID list becomes a filter that is pushed down to Parquet; a long one uses a semi-join.
    """
    (id_column,) = ids.columns
    id_values = [row[0] for row in ids.take(MOST_IDS_IN_A_FILTER + 1)]
    if len(id_values) <= MOST_IDS_IN_A_FILTER:
        return df.where(col(id_column).isin(id_values))
    return df.join(ids, id_column, "left_semi").select(*df.columns)


def with_sums(
    df: DataFrame,
    amounts_df: DataFrame,
    keys: Sequence[str],
    amount: str,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda combined: combined,
) -> DataFrame:
    """Add the per-key sum of ``amount`` in ``amounts_df``, or 0, to ``df`` (one row per key).

    Uses one aggregation over the union; aggregating and then joining would shuffle twice and sort.
    ``repartition_fn`` may partition the union by some of the keys so later steps reuse the shuffle.
    """
    flagged = df.selectExpr("*", "true AS _is_row")
    passthrough_aggs = (
        first(name, True).alias(name) for name in flagged.columns if name not in keys
    )
    combined = repartition_fn(
        flagged.unionByName(amounts_df.select(*keys, amount), allowMissingColumns=True)
    )
    aggregated = combined.groupBy(*keys).agg(
        expr(f"nvl(sum({amount}), 0) AS {amount}"), *passthrough_aggs
    )
    return aggregated.where("_is_row").select(*df.columns, amount)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    counted_by: str | None = None,
    row_bytes: str | None = None,
) -> DataFrame:
    """Join to a lookup ``table`` of any size with one row per key. The join key must not be null.

    Lookup rows for the ``MOST_HOT_KEYS`` most frequent keys are broadcast, so no shuffled key
    holds more than a thousandth of the rows. If ``table`` already has the row count per key,
    pass that column as ``counted_by``. If ``row_bytes`` is given and the table is within the
    broadcast limit, the whole table is broadcast.
    """
    if row_bytes and is_small(table, row_bytes):
        return df.join(broadcast(table), key, how)
    if counted_by:
        counts = table.select(key, col(counted_by).alias("count"))
    else:
        counts = df.groupBy(key).count()
    hot_keys = _find_hot_keys(counts).collect()
    if not hot_keys:
        return df.join(table, key, how)
    is_hot = col(key).isin([row[key] for row in hot_keys])
    hot_joined = df.where(is_hot).join(broadcast(table.where(is_hot)), key, how)
    return hot_joined.unionByName(df.where(~is_hot).join(table, key, how))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the top ``MOST_HOT_KEYS`` keys by ``count`` that meet the hot key threshold."""
    hot_keys = counts.where(col("count") >= _get_hot_key_threshold(counts))
    return hot_keys.orderBy(desc("count")).limit(MOST_HOT_KEYS)
