"""Row numbers and running aggregates within groups of any size.

A window function processes a whole group in one task. That is the best plan for small groups, so
it is used when the largest group is within the size limit. Otherwise, rows are range-partitioned
by group and sort order, which splits a large group into consecutive slices. Each slice is
processed independently and then combined with the aggregate of the preceding slices.

Group keys must not be null, and ``order`` must break any ties that would affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from regweave.execution import (
    MAX_TASKS,
    repartition_by_keys,
    materialize,
    estimate_task_count,
)
from regweave.figures import get_known_row_count, measure
from regweave.operators.joins import make_salted_joiner

GROUP_LIMIT_SETTING = "spark.regweave.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 250_000
ROWS_PER_SORT = 2_000_000

SortOrder = Sequence[Column | str]

# How the aggregate of earlier slices combines with that of earlier rows in the same slice.
_MERGE_EXPRS = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def get_max_value(df: DataFrame, count_expr: str) -> int:
    """Return the maximum of ``count_expr``, or 0 if there are no rows."""
    return measure(df, f"max({count_expr})") or 0


def get_group_size_bound(df: DataFrame, keys: Sequence[str]) -> int:
    """Return a group size bound: the row count if known to be small, else the max group size."""
    n_rows = get_known_row_count(df)
    if n_rows is not None and (2 * n_rows <= get_group_limit(df) or not keys):
        return n_rows
    largest = (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS _size"))
        .orderBy(desc("_size"))
        .first()
    )
    return largest["_size"] if largest else 0


def fits_one_task(df: DataFrame, keys: Sequence[str], bound: int | None = None) -> bool:
    """Return whether every group is within the size limit, computing ``bound`` if omitted."""
    return (
        get_group_size_bound(df, keys) if bound is None else bound
    ) <= get_group_limit(df)


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups within the size limit, and those of oversized groups or None."""
    if fits_one_task(df, keys):
        return df, None
    sizes = df.groupBy(*keys).agg(F.expr("count(*) AS _size"))
    salted_join = make_salted_joiner(
        materialize(sizes.where(col("_size") > get_group_limit(df))), "256"
    )
    joined = salted_join(df, keys, struct(*df.columns), "left")
    small = joined.where("_size IS NULL")
    large = joined.where("_size IS NOT NULL")
    return small.select(*df.columns), large.select(*df.columns)


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def estimate_sort_partitions(df: DataFrame, n_rows: int) -> int:
    """Estimate the partitions needed to sort or group about ``n_rows`` rows in memory."""
    return max(estimate_task_count(df), min(n_rows // ROWS_PER_SORT, MAX_TASKS))


def sort_rows(df: DataFrame, order: SortOrder, n_rows: int) -> DataFrame:
    """Sort like ``orderBy``, with extra partitions if the estimated ``n_rows`` requires them."""
    if n_rows <= ROWS_PER_SORT * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return df.orderBy(*order)
    partitioned = df.repartitionByRange(estimate_sort_partitions(df, n_rows), *order)
    return partitioned.sortWithinPartitions(*order)


def repartition_if_groups_fit(
    df: DataFrame, keys: Sequence[str], bound: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` if all groups are within the size limit, else return ``df`` as is.

    All later windows and aggregations within those groups then share that one shuffle.
    """
    return repartition_by_keys(df, *keys) if fits_one_task(df, keys, bound) else df


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    bound: int | None = None,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the 0-based row number within each group as the bigint column ``name``.

    ``bound`` is a known upper bound on group size; it is computed if omitted.
    ``drop_columns`` are only needed for sorting, so they are dropped before materializing.
    """
    if fits_one_task(df, keys, bound):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, row_number - F.expr("1L")).drop(*drop_columns)
    return number_presorted_rows(
        _range_partition(df, keys, order, drop_columns), keys, name
    )


def with_radix_row_number(
    df: DataFrame,
    keys: Sequence[str],
    digit: str,
    order: SortOrder,
    name: str,
    n_rows: int,
) -> DataFrame:
    """Like :func:`with_row_number`, using a radix sort on about ``n_rows`` rows without nulls.

    The column ``digit`` must be non-decreasing along ``order``. Rows are hash-partitioned by group
    and digit, and sorted within those buckets. Offsets come from bucket counts that reuse the same
    shuffle, so ``df`` is computed once, with no sampling or materialization.
    """
    bucket_keys = [*keys, "_digit"]
    columns = [column for column in df.columns if column != digit]
    n_partitions = estimate_sort_partitions(df, n_rows)
    partitioned = df.selectExpr(*columns, f"nvl({digit}, 0) AS _digit").repartition(
        n_partitions, *bucket_keys
    )
    # Count over all columns so both branches have an identical shuffle that Spark can reuse.
    sizes = partitioned.groupBy(*bucket_keys).agg(
        F.expr(f"count({', '.join(columns)}) AS _size")
    )
    rows_before = coalesce(
        F.sum("_size").over(_preceding_rows_window(keys, ["_digit"])), lit(0)
    )
    offsets = sizes.select(*bucket_keys, rows_before.alias("_before")).repartition(
        n_partitions, *bucket_keys
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*order)
    )
    numbered = partitioned.withColumn("_within", bucket_row_number).join(
        offsets.hint("merge"), bucket_keys
    )
    return numbered.selectExpr(*columns, f"_before + _within - 1 AS {name}")


def number_presorted_rows(
    sliced: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 0, given rows that are already sorted within slices.

    ``_slice`` orders a group's slices, and ``_row`` is consecutive within each. Only the
    per-slice row counts need sorting.
    """
    slice_stats = sliced.groupBy(*keys, "_slice").agg(
        F.expr("count(*) AS _size"), F.expr("min(_row) AS _first")
    )
    rows_before = coalesce(
        F.sum("_size").over(_preceding_rows_window(keys, ["_slice"])), lit(0)
    )
    offset = (rows_before - col("_first")).alias("_shift")
    offsets = materialize(slice_stats.select(*keys, "_slice", offset))
    columns = [column for column in sliced.columns if column not in ("_slice", "_row")]
    return sliced.join(offsets, [*keys, "_slice"]).selectExpr(
        *columns, f"_row + _shift AS {name}"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    bound: int | None = None,
    inclusive: bool = False,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    Each keyword names a new column and gives ``(function, expression)``, where the function is
    ``sum``, ``max`` or ``min``. Over an empty window, ``sum`` is 0 and the others are null. If
    ``inclusive``, the window also includes the current row and its ties.
    """
    agg_exprs = {
        name: f"{function}({value})" for name, (function, value) in aggregates.items()
    }

    def apply_window(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_keys).orderBy(*order)
            if inclusive
            else _preceding_rows_window(partition_keys, order)
        )
        return input_df.withColumns(
            {name: F.expr(expr).over(window) for name, expr in agg_exprs.items()}
        )

    if fits_one_task(df, keys, bound):
        partial, prefix_exprs = apply_window(df, keys), dict.fromkeys(agg_exprs, "NULL")
    else:
        sliced = _range_partition(df, keys, order)
        prefix_exprs = {name: f"_carried_{name}" for name in agg_exprs}
        slice_totals = sliced.groupBy(*keys, "_slice").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
        )
        prefix_columns = (
            F.expr(f"{function}({name})")
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias(prefix_exprs[name])
            for name, (function, _) in aggregates.items()
        )
        prefix_totals = materialize(
            slice_totals.select(*keys, "_slice", *prefix_columns)
        )
        partial = apply_window(sliced, [*keys, "_slice"]).join(
            prefix_totals, [*keys, "_slice"]
        )
    merged_exprs = [
        f"{_MERGE_EXPRS[function].format(name, prefix_exprs[name])} AS {name}"
        for name, (function, _) in aggregates.items()
    ]
    return partial.selectExpr(*df.columns, *merged_exprs)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], bound: int | None = None, **aggregates: str
) -> DataFrame:
    """Add SQL ``aggregates`` over each row's whole group, named by their keywords."""
    if fits_one_task(df, keys, bound):
        over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
        return df.selectExpr(
            "*", *(f"{sql} {over_clause} {name}" for name, sql in aggregates.items())
        )
    materialized = materialize(df)
    agg_exprs = (f"{sql} AS {name}" for name, sql in aggregates.items())
    salted_join = make_salted_joiner(
        materialize(materialized.groupBy(*keys).agg(*map(F.expr, agg_exprs))), "256"
    )
    return salted_join(materialized, keys, struct(*df.columns)).select(
        *df.columns, *aggregates
    )


def count_smaller(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    name: str,
    bound: int | None = None,
) -> DataFrame:
    """Add ``name``, the number of rows in the group with a strictly smaller ``value_expr``."""
    if fits_one_task(df, keys, bound):
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {value_expr}"
        return df.selectExpr("*", f"rank() OVER ({window}) - 1L AS {name}")
    with_values = materialize(df.selectExpr("*", f"{value_expr} AS _value"))
    value_counts = with_values.groupBy(*keys, "_value").agg(F.expr("count(*) AS _ties"))
    ranks = with_running_aggregates(
        value_counts, keys, ["_value"], bound, **{name: ("sum", "_ties")}
    )
    return with_values.join(ranks.hint("merge"), [*keys, "_value"]).select(
        *df.columns, name
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Sort rows, adding a ``_slice`` partition id and a ``_row`` id that is consecutive within it.

    Range boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        sorted_df.drop(*drop_columns).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
