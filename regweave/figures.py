"""Table metrics (counts, sizes, minimums and maximums) collected during writes.

Jobs use these metrics to decide whether a join side can be broadcast or a group fits in one task.
Computing each separately would cost a Spark job and a scan. Instead, an ``Observation`` is attached
to the write, and :func:`measure` returns its results.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

N_ROWS = "count(*)"

# Observations arrive as listener events, which a very busy driver may delay or drop.
OBSERVATION_TIMEOUT_SECONDS = 10.0

_observers: WeakKeyDictionary[DataFrame, MetricsObserver] = WeakKeyDictionary()


@dataclass
class MetricsObserver:
    """Collects the row count and the given SQL ``aggregates`` during a single write."""

    aggregates: Sequence[str] = ()
    _observation: Observation = field(default_factory=Observation)
    _values: dict[str, Any] | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Write the result once, with no further shuffle.

        Spark counts each final-stage task only once, even if it is retried.
        """
        metric_cols = (
            F.expr(expr).alias(f"_{i}")
            for i, expr in enumerate((N_ROWS, *self.aggregates))
        )
        return df.observe(self._observation, *metric_cols)

    def vouch_for(self, materialized_df: DataFrame) -> DataFrame:
        """Register the metrics for :func:`measure` on a DataFrame that reads the written rows."""
        _observers[materialized_df] = self
        return materialized_df

    def values(self) -> dict[str, Any]:
        """Return metrics keyed by aggregate, or an empty dict if they do not arrive in time."""
        if self._values is None:
            future = self._observation._jo.future()
            deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
            while not future.isCompleted() and time.monotonic() < deadline:
                time.sleep(0.002)
            has_metrics = (
                future.isCompleted() and self._observation._jo.getRow().length() > 0
            )
            metric_values = self._observation.get.values() if has_metrics else ()
            self._values = dict(zip((N_ROWS, *self.aggregates), metric_values))
        return self._values


def measure(df: DataFrame, aggregate: str = N_ROWS) -> Any:
    """Return a SQL ``aggregate`` over ``df``, running a job only if it wasn't observed on write."""
    observer = _observers.get(df)
    if observer and aggregate in (metrics := observer.values()):
        return metrics[aggregate]
    return df.selectExpr(aggregate).first()[0]


def with_metrics_from(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reuse the metrics of ``source_df`` for ``target_df``, which must contain the same rows."""
    return _observers[source_df].vouch_for(target_df)


def with_row_count(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Register a previously recorded row count, if any, for use by :func:`measure`."""
    return (
        df
        if n_rows is None
        else MetricsObserver(_values={N_ROWS: n_rows}).vouch_for(df)
    )


def get_known_row_count(df: DataFrame) -> int | None:
    """Return the row count if it is available without running a Spark job, otherwise None."""
    observer = _observers.get(df)
    return observer.values().get(N_ROWS) if observer else None
