"""Time, CPU and memory usage of past runs, parsed from ``time -v`` reports in their step logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

STEP_KEYS = ["log_dir", "step"]
KILOBYTES_PER_GB = 1024**2
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def _number_after_last_colon(unit: str = "") -> str:
    pattern = rf":\s*({_NUMBER_PATTERN}){unit}\s*\z"
    return f"try_cast(regexp_extract(line_text, r'{pattern}') AS double)"


def _elapsed_seconds() -> str:
    pattern = (
        rf"\):\s*(?:({_NUMBER_PATTERN}):)?({_NUMBER_PATTERN}):({_NUMBER_PATTERN})\s*\z"
    )
    hours, minutes, seconds = (
        f"try_cast(regexp_extract(line_text, r'{pattern}', {n}) AS double)"
        for n in (1, 2, 3)
    )
    return f"coalesce({hours}, 0) * 3600 + {minutes} * 60 + {seconds}"


# Metric name -> (label identifying its report line, SQL expression that parses the value).
METRICS = {
    "user_time": ("User time", _number_after_last_colon()),
    "system_time": ("System time", _number_after_last_colon()),
    "percent_cpu": ("Percent of CPU", _number_after_last_colon(r"\s*%?")),
    "wall_clock": ("wall clock", _elapsed_seconds()),
    "max_ram_gb": (
        "Maximum resident set size",
        f"{_number_after_last_colon()} / {KILOBYTES_PER_GB}",
    ),
}


def parse_file_metrics(lines: DataFrame) -> DataFrame:
    """Parse each metric from its last matching line per step log, or 0 if missing or malformed.

    This single aggregation is insensitive to order and duplicates, so it also works on streams.
    """
    metric_exprs = (
        expr(
            f"coalesce(max(if(contains(line_text, '{label}'), "
            f"struct(line_no, {value_expr} AS reading), NULL)).reading, 0) AS {metric}"
        )
        for metric, (label, value_expr) in METRICS.items()
    )
    return (
        lines.where("file_name LIKE '%.log' AND file_name ILIKE '%step%'")
        .groupBy(
            "log_dir", expr("substring_index(file_name, '.', 1) AS step"), "file_name"
        )
        .agg(*metric_exprs, expr("max(logged_at) AS last_logged_at"))
    )


def get_step_metrics(lines: DataFrame) -> DataFrame:
    """Return metrics per run and step from the last log file by name (the retry, if any)."""
    last_file = expr(f"max(struct(file_name, {', '.join(METRICS)})) AS last")
    steps = parse_file_metrics(lines).groupBy(*STEP_KEYS).agg(last_file)
    return steps.selectExpr(
        *STEP_KEYS,
        *(f"last.{metric}" for metric in METRICS),
        "try_divide(last.user_time, last.percent_cpu) AS user_per_cpu",
        "try_divide(last.system_time, last.percent_cpu) AS system_per_cpu",
    )


def summarize_runs(steps: DataFrame) -> DataFrame:
    """Compute total times, mean CPU percentage and peak memory per run.

    Metrics are rounded to 2 decimals. Summing whole hundredths is exact and order-independent.
    """

    def to_hundredths(metric: str) -> str:
        return f"rint(100 * bround({metric}, 2))"

    return steps.groupBy("log_dir").agg(
        expr("int(count(*)) AS n_steps"),
        expr(f"sum({to_hundredths('user_time')}) / 100 AS user_time"),
        expr(f"sum({to_hundredths('system_time')}) / 100 AS system_time"),
        expr(f"rint(avg({to_hundredths('percent_cpu')})) / 100 AS percent_cpu"),
        expr(f"sum({to_hundredths('wall_clock')}) / 100 AS wall_clock"),
        expr("max(bround(max_ram_gb, 2)) AS max_ram_gb"),
    )


def compute_run_totals_per_cpu(steps: DataFrame) -> DataFrame:
    """Sum each run's times per percent of CPU. Steps with 0% CPU are counted but not summed."""
    return steps.groupBy("log_dir").agg(
        expr("int(count(*)) AS n_steps"),
        expr("int(count_if(percent_cpu = 0)) AS n_skipped"),
        expr("sum(user_per_cpu) AS user_per_cpu"),
        expr("sum(system_per_cpu) AS system_per_cpu"),
    )
