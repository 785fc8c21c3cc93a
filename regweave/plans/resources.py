"""Jobs that report the resource usage of past runs from their step logs."""

from pyspark.sql import DataFrame, SparkSession

from regweave.execution import materialize
from regweave.operators import resources
from regweave.plans.run import Run
from regweave.sources.store import TSV


def step_resource_metrics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract time, CPU and memory usage for every step of every run."""
    return resources.get_step_metrics(
        Run(spark, data_dir, **options).tables.read("run_logs")
    )


def resource_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate time, CPU and memory usage per run, and write the sorted summary."""
    run = Run(spark, data_dir, **options)
    step_metrics = resources.get_step_metrics(run.tables.read("run_logs"))
    summary = materialize(resources.summarize_runs(step_metrics))
    run.write("resource_summary", summary, TSV, sort_by=["log_dir"])
    return summary


def resource_totals_per_cpu(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare runs by user and system time, normalized by each step's CPU share."""
    return resources.compute_run_totals_per_cpu(
        step_resource_metrics(spark, data_dir, **options)
    )
