"""Seeded sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from regweave.execution import materialize, materialize_narrowly
from regweave.figures import measure
from regweave.operators.ordering import with_row_number
from regweave.operators.tiling import Axis, build_grid_except

IS_LAST_SAMPLED = "position = wanted - 1"


def sample_from_pool(
    requests: DataFrame,
    pool: DataFrame,
    excluded: DataFrame,
    *,
    keys: Sequence[str],
    request: str,
    item: str,
    order: Column,
    margin: float = 7.0,
) -> DataFrame:
    """Sample the first ``wanted`` items of each request's pool, in a per-request hash order.

    ``requests`` has ``keys``, the ``request`` ID, ``wanted`` and ``available`` (the pool size
    without the request's ``excluded`` items). ``pool`` has ``keys`` and the ``item`` ID.
    ``order`` is a hexadecimal hash of request and item. Returns the request's columns with
    each sampled item and its 0-based ``position``.

    Hashes are uniform, so the largest sampled hash can be estimated. Items more than ``margin``
    standard deviations above it are filtered out as the pool is unpacked. Requests left with
    too few items are resampled from their full pool, so the result is always exact.
    """
    request_keys = [*keys, request]
    capped = requests.withColumn("wanted", expr("least(wanted, available)"))
    requests = materialize_narrowly(capped.where("wanted > 0"))

    def get_candidates(pending_requests: DataFrame, fraction: str) -> DataFrame:
        hash_limit = f"if({fraction} >= 1, NULL, lpad(lower(hex(ceil({fraction} * {16**8 - 1}))), 8, '0'))"
        with_limit = pending_requests.selectExpr("*", f"{hash_limit} AS _limit")
        axes = Axis(with_limit, [request], band=64), Axis(pool, [item], band=2048)
        pairs = build_grid_except(*axes, excluded, keys)
        return pairs.where(col("_limit").isNull() | (order < col("_limit"))).drop(
            "_limit"
        )

    def take_sample(numbered: DataFrame) -> DataFrame:
        return numbered.where("position < wanted").select(
            *requests.columns, item, "position"
        )

    candidates = get_candidates(
        requests, f"((wanted + {margin} * (sqrt(wanted) + 3)) / available)"
    )
    # Keep the hash out of the shuffle: it is larger than the rest of the row and incompressible.
    candidates = candidates.repartition(*request_keys)
    position = row_number().over(
        Window.partitionBy(*request_keys).orderBy(order)
    ) - expr("1L")
    n_fulfilled = f"count_if({IS_LAST_SAMPLED})"
    sampled = materialize(
        take_sample(candidates.withColumn("position", position)),
        observing=[n_fulfilled],
    )
    if measure(sampled, n_fulfilled) == measure(requests):
        return sampled
    unfulfilled = requests.join(
        sampled.where(IS_LAST_SAMPLED), request_keys, "left_anti"
    )
    resampled = take_sample(
        with_row_number(
            get_candidates(unfulfilled, "1D"), request_keys, [order], "position"
        )
    )
    return sampled.join(unfulfilled, request_keys, "left_anti").unionByName(resampled)
