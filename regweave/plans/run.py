"""Execution context for a job run: inputs, settings, output directory and cached results."""

from __future__ import annotations

import copy
import hashlib
import logging
import threading
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from functools import partial, wraps
from operator import attrgetter
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from regweave import execution
from regweave.errors import MissingInputError
from regweave.settings import PERMISSIVE, Settings
from regweave.sources.store import PARQUET, TSV, Store, Version
from regweave.sources.tables import COUNT_TABLES, SAMPLE_TABLES, SCHEMAS, Tables

INFERENCE_TABLES = (
    *SAMPLE_TABLES,
    "gene_annotations",
    "bed_records",
    "motif_scores",
    "motif_annotations",
)
# Additional tables read when the motif database is rescored on the peaks of all samples.
SCORING_TABLES = ("motif_files", "genome_chunks")

log = logging.getLogger(__name__)
Result = TypeVar("Result")


class Run:
    """Execution context built from the options that every job accepts.

    All job output is written to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Existing products there are reused unless their inputs or settings
    have changed. A product partitioned by sample is rebuilt incrementally, only for the samples
    whose rows changed. ``product_names`` overrides the names that products are stored under, and
    ``tables`` overrides input tables with DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings = PERMISSIVE,
        product_names: Mapping[str, str] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.tables = Tables(spark, data_dir, tables)
        self.store = Store(
            spark, output_dir or execution.new_shared_path(spark, "output")
        )
        self.product_names = dict(product_names or {})
        self.reused: set[str] = set()
        self.built_samples: set[int] = set()
        self.whole = self
        self._by_sample: set[str] = set()
        self._all_by_sample = False
        self._switched_off: set[str] = set()
        self._has_stale_input = False
        self._table_states = self.tables.states() if output_dir else {}
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def overriding(self, **overrides: Any) -> Run:
        """Apply job-specific setting overrides. Call this before running any step."""
        self.settings = self.settings.updated(**overrides)
        return self

    def split_by_sample(self, *products: Callable) -> Run:
        """Partition the given products by sample on write."""
        self._by_sample.update(product.__name__ for product in products)
        return self

    def split_all_by_sample(self) -> Run:
        """Partition every product that has a ``sample_id`` column by sample on write."""
        self._all_by_sample = True
        return self

    def switch_off(self, *products: Callable) -> Run:
        """Disable building these products: reuse an earlier run's output, or fail if missing."""
        self._switched_off.update(product.__name__ for product in products)
        return self

    def only(self, samples: Collection[int]) -> Run:
        """Return a view of this run with its tables and products filtered to ``samples``."""

        def build_filtered_run() -> Run:
            filtered_run = self._with_no_results()
            filtered_run.tables = self.tables.only(samples)
            return filtered_run

        return self.once(frozenset(samples), build_filtered_run)

    def variant(self, name: str, step_results: Mapping[Callable, Any]) -> Run:
        """Return a run in a new directory under ``name``, with ``step_results`` already cached."""
        clone = self._with_no_results()
        clone.whole, clone.store = clone, Store(
            self.spark, self.store.unused_folder(name)
        )
        clone._table_states, clone._all_by_sample, clone._by_sample = {}, False, set()
        clone._results = {
            (step.__wrapped__, ()): result for step, result in step_results.items()
        }
        return clone

    def _with_no_results(self) -> Run:
        clone = copy.copy(self)
        clone._results, clone._locks = {}, {}
        return clone

    def together(self, *steps: Callable[[Run], Any]) -> list:
        """Run the given steps concurrently and return their results."""
        return execution.together(self.spark, *(partial(step, self) for step in steps))

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def fingerprint(self, *inputs: str) -> str:
        """Hash the state of the given tables and settings, defaulting to all inference inputs."""
        names = inputs or (*INFERENCE_TABLES, *SCORING_TABLES, *vars(self.settings))
        return _hash_state(self._described(names, self._table_states.get))

    def sample_states(self, *inputs: str) -> dict[int, str]:
        """Return a hash like :meth:`fingerprint` for each sample, based on table contents.

        Each hash covers the sample's own rows, the tables shared by all samples, and the settings.
        The result is empty without an ``output_dir``, since no later run will reuse the output.
        """
        if not self._table_states:
            return {}
        names = self._or_all(inputs)
        tables = [name for name in names if name in SCHEMAS]
        digests = dict(
            zip(tables, self.together(*(partial(_digests, name=n) for n in tables)))
        )
        sample_digests = [digests[name] for name in tables if name in SAMPLE_TABLES]
        shared_inputs = [
            n
            for n in names
            if n not in SAMPLE_TABLES or set(SCORING_TABLES) <= set(names)
        ]
        shared_hash = _hash_state(
            self._described(shared_inputs, lambda name: sorted(digests[name].items()))
        )
        samples = {sample for name in COUNT_TABLES for sample in digests.get(name, ())}
        return {
            s: _hash_state([shared_hash, *(table.get(s) for table in sample_digests)])
            for s in samples
        }

    def settled(self, states: dict[int, str]) -> dict[int, str]:
        """Return the states to persist: none if an input was stale, so output isn't marked fresh."""
        return {} if self._has_stale_input else states

    def _or_all(self, inputs: Sequence[str]) -> Sequence[str]:
        scoring_tables = (
            SCORING_TABLES if self.settings.regulons.motif_database == "peaks" else ()
        )
        return inputs or (*INFERENCE_TABLES, *scoring_tables, *vars(self.settings))

    def _described(
        self, inputs: Sequence[str], get_table_state: Callable[[str], Any]
    ) -> list:
        return [
            get_table_state(n) if n in SCHEMAS else attrgetter(n)(self.settings)
            for n in inputs
        ]

    def has_product(self, name: str) -> bool:
        return self.store.latest(self.product_names.get(name, name)) is not None

    def product(
        self,
        build: Callable[[Run], DataFrame],
        inputs: Sequence[str],
        folders: Sequence[str] = (),
        grouped: bool = False,
    ) -> DataFrame:
        """Read a product, first building any parts that are missing, incomplete or stale."""
        name = build.__name__
        stored_name = self.product_names.get(name, name)
        tag = self.fingerprint(*inputs)
        latest = self.store.latest(stored_name)
        states = {}
        base_version = None
        if latest and (latest.tag == tag or name in self._switched_off):
            log.info("reusing %s", latest.path)
            self.reused.add(name)
            if latest.tag != tag and not self._is_current(latest, inputs):
                log.warning(
                    "%s is out of date, but its step is switched off", latest.path
                )
                self._has_stale_input, tag = True, latest.tag
            df = latest.read()
            if set(self._folders(name, df)) <= set(latest.partition_by):
                return df
            states = self.sample_states(*inputs)
        elif name in self._switched_off:
            raise MissingInputError(
                f"{stored_name} is needed, but its step is switched off"
            )
        else:
            if folders or self._all_by_sample or name in self._by_sample:
                states = self.sample_states(*inputs)
            stale_samples = find_stale_samples(states, latest)
            base_version = latest if len(stale_samples) < len(states) else None
            if base_version and not stale_samples:
                self.reused.add(name)
                df = latest.read().limit(0)
            else:
                df = build(self.only(stale_samples) if base_version else self)
                self.built_samples.update(stale_samples)
            tag = "" if self._has_stale_input else tag
        folders = folders or self._folders(name, df)
        options = (
            {"states": self.settled(states), "keeping": base_version} if folders else {}
        )
        options |= {
            "partition_by": folders,
            "tag": tag,
            "counting": True,
            "grouped": grouped,
        }
        return self.write(stored_name, df, **options).read()

    def _is_current(self, version: Version, inputs: Sequence[str]) -> bool:
        return bool(version.samples) and version.sample_states == self.sample_states(
            *inputs
        )

    def _folders(self, name: str, df: DataFrame) -> list[str]:
        should_partition = self._all_by_sample or name in self._by_sample
        return ["sample_id"] if should_partition and "sample_id" in df.columns else []

    def write(
        self, name: str, df: DataFrame, layout: Mapping = PARQUET, **options
    ) -> Version:
        version = self.store.write(name, df, layout, **options)
        log.info("wrote %s", version.path)
        return version

    def write_by_sample(
        self, name: str, df: DataFrame, layout: Mapping = PARQUET
    ) -> Version:
        return self.write(name, df, layout, partition_by=["sample_id"])

    def report(self, name: str, df: DataFrame, **options) -> Version:
        """Write a human-readable TSV report under ``reports``."""
        return self.write(f"reports/{name}", df, TSV, **options)

    def quarantine(self, name: str, df: DataFrame) -> Version:
        """Write rejected input rows under ``quarantine`` for inspection."""
        return self.write(f"quarantine/{name}", df)


def find_stale_samples(states: Mapping[int, str], version: Version | None) -> set[int]:
    """Return the samples that are missing from ``version`` or whose state has since changed."""
    stored_states = version.sample_states if version else {}
    return {
        sample for sample, state in states.items() if stored_states.get(sample) != state
    }


def _hash_state(state: list) -> str:
    return hashlib.sha256(repr(state).encode()).hexdigest()[:32]


def _digests(run: Run, name: str) -> dict:
    return run.once((Tables.digests, name), lambda: run.tables.digests(name))


def shared(step: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize ``step(run, ...)`` so it is computed once per run and set of arguments."""

    @wraps(step)
    def wrapper(run: Run, *args: Hashable) -> Result:
        return run.once((step, args), lambda: step(run, *args))

    return wrapper


def product(
    *inputs: str, folders: Sequence[str] = (), grouped: bool = False
) -> Callable:
    """Memoize a step like :func:`shared`, and persist its result under its name for later runs.

    ``inputs`` names the tables and settings whose changes invalidate the product (default: all).
    ``folders`` lists partition columns that always apply, and must begin with ``sample_id``. Set
    ``grouped`` if the step's output is already clustered by sample, to avoid a shuffle on write.
    """

    def decorator(step: Callable[[Run], DataFrame]) -> Callable[[Run], DataFrame]:
        @wraps(step)
        def wrapper(run: Run) -> DataFrame:
            if run is run.whole:
                return run.product(step, inputs, folders, grouped)
            return run.tables.restrict(memoized_step(run.whole))

        memoized_step = shared(wrapper)
        return memoized_step

    return decorator
