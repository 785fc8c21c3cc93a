"""Detect secrets in text, using owner counts to distinguish them from published examples.

A value shared by many owners is assumed to be copied from documentation. A value with a single
owner, in however many of their repositories, is probably theirs and may be live. Only
hashes of the values are stored or shuffled, and everything runs as Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from regweave.execution import materialize
from regweave.llm.corpus import doc_id, text_or_empty
from regweave.operators.joins import lookup_join


class SecretPattern(NamedTuple):
    """A regex whose only capture group is the secret value, at the end of the match.

    Base kinds are always reported; the others only when their verdict is ``live``.
    """

    name: str
    pattern: str
    min_length: int
    is_base: bool


_NAMES = "password|passwd|secret|token|api_?key"
_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[rs]k_live_|AIza"
_BASE64 = "[A-Za-z0-9+/]"
_MIXED = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "a-z", "A-Z")
)

KINDS = (
    SecretPattern(
        "assign",
        rf"""(?i)(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})", 20, True),
    SecretPattern("hex", "([0-9a-f]{24,})", 24, True),
    SecretPattern(
        "vendor", rf"(?<![\w-])((?:{_VENDOR_PREFIXES})[\w-]{{16,}})", 20, False
    ),
    SecretPattern(
        "jwt", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})", 29, False
    ),
    SecretPattern("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 6, False),
    SecretPattern(
        "random", rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED}({_BASE64}+)", 32, False
    ),
)
BASE_KINDS = [kind.name for kind in KINDS if kind.is_base]

# Keywords and filler sequences that mark a value as a placeholder.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|123456|(.)\1{5}"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and thresholds for classifying a value as an example."""

    owner: str = "owner"
    repository: str = "repository"
    example_owners: int = 3
    # A value in this many repositories is also an example, provided it has at least two owners.
    example_repositories: int = 20


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    with_names: bool = False,
) -> DataFrame:
    """Return doc_id and ``findings`` (sorted by start, then kind) for each row of ``docs``.

    A finding has the value's code point range [``start``, ``end``), its ``kind``, its corpus-wide
    ``n_owners`` and ``n_repositories``, and a ``verdict``: ``example``, ``placeholder`` or
    ``live``. ``with_names`` extends an assignment's span to the full match, including the name.
    Ownership is counted on the value either way.

    Null text has no findings. A null owner or repository counts like any other. Duplicate rows
    each get a result but don't increase the counts. Every text, however long, is loaded in full by
    one task. Ids are only passed through. Empty input gives empty output, and other columns are
    ignored.
    """
    ownership_cols = {"owner": ownership.owner, "repository": ownership.repository}
    scanned = materialize(
        docs.select(
            doc_id(),
            monotonically_increasing_id().alias("row"),
            *(xxhash64(column).alias(name) for name, column in ownership_cols.items()),
            concat(*(_extract_matches(kind, with_names) for kind in KINDS)).alias(
                "matches"
            ),
        )
    )
    candidates = materialize(_explode_candidates(scanned))
    owner_counts = materialize(_count_owners(candidates))
    enriched = lookup_join(candidates, owner_counts, "value", counted_by="n_uses")
    is_example = (col("n_owners") >= ownership.example_owners) | (
        (col("n_owners") > 1)
        & (col("n_repositories") >= ownership.example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("stand_in"), "placeholder")
        .otherwise("live")
    )
    kind_name = array(*(lit(kind.name) for kind in KINDS))[col("rank")]
    reported = enriched.withColumns({"kind": kind_name, "verdict": verdict}).where(
        col("kind").isin(BASE_KINDS) | (col("verdict") == "live")
    )
    finding = struct(
        "start", "rank", "end", "kind", "n_owners", "n_repositories", "verdict"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda f: f.dropFields("rank")
    )
    findings_by_row = reported.groupBy("row").agg(sorted_findings.alias("findings"))
    findings = coalesce("findings", array()).alias("findings")
    return (
        scanned.select("doc_id", "row")
        .join(findings_by_row, "row", "left")
        .select("doc_id", findings)
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans."""
    spans = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(spans, ",")


def _extract_matches(kind: SecretPattern, with_names: bool) -> Column:
    """Extract a text's matches in order. ``step`` is the distance between successive match ends."""
    text = text_or_empty()
    pattern = lit(kind.pattern)
    span_field = "match" if with_names and kind.is_base else "value"
    parts = arrays_zip(
        split(text, kind.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match_struct(part: Column) -> Column:
        return struct(
            lit(KINDS.index(kind)).alias("rank"),
            (length(part["gap"]) + length(part["match"])).alias("step"),
            length(part[span_field]).alias("length"),
            (length(part["value"]) >= kind.min_length).alias("long_enough"),
            unhex(sha2(part["value"], 256)).alias("value"),
            part["value"].rlike(PLACEHOLDER).alias("stand_in"),
        )

    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(kind.pattern), matches).otherwise(array())


def _explode_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match that meets the minimum length, with its start and end offsets."""
    id_cols = ["row", "owner", "repository"]
    matches = scanned.select(*id_cols, posexplode("matches")).select(
        *id_cols, "pos", "col.*"
    )
    end = F.sum("step").over(Window.partitionBy("row", "rank").orderBy("pos"))
    candidates = matches.withColumn("end", end).where("long_enough")
    return candidates.selectExpr(
        *id_cols, "rank", "end - length AS start", "end", "value", "stand_in"
    )


def _count_owners(candidates: DataFrame) -> DataFrame:
    """Count the uses, repositories and owners of each value.

    Each aggregation rolls up the previous one, so no group is ever collected in full.
    """
    total_uses = F.sum("n_uses").alias("n_uses")
    by_repository = candidates.groupBy("value", "owner", "repository")
    by_owner = by_repository.agg(expr("count(*) AS n_uses")).groupBy("value", "owner")
    by_value = by_owner.agg(total_uses, expr("count(*) AS n_repositories")).groupBy(
        "value"
    )
    return by_value.agg(
        total_uses,
        F.sum("n_repositories").alias("n_repositories"),
        expr("count(*) AS n_owners"),
    )
