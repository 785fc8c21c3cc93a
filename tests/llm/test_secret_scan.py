import hashlib
import random
import re

from regweave.llm.queries import secrets_by_ownership
from regweave.llm.secret_scan import OwnershipConfig, scan_secrets
from tests.llm.texts import documents, edge_case_rows, with_clashing_columns
from tests.support import collect_sorted

# All credentials in this file are fake test values.
HEX_SECRET = "9f8e7d6c5b4a39281706f5e4d3c2"
UNIQUE_TOKEN = "ghp_q7Zr2LmX9vTb4KpW8sYd"
COPIED_TOKEN = "ghp_h3Nc6JfU1gAe5RwB7oQi"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_base_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_brute_force(spark, tmp_path):
    texts = [
        f'😀é token = "{HEX_SECRET}" and {HEX_SECRET}0 AKIA{"Q7" * 8} AKIA{"Q7" * 7}',
        "token:token:abcdefg PassWord'  =abcdef secret=abc API_KEY:x1.y2/z3",
        f"{HEX_SECRET} {HEX_SECRET[:23]} {HEX_SECRET}",
        f"pad passwd={HEX_SECRET[:8]} " * 5000,
    ]
    rows = [
        *enumerate(texts, 10),
        (10, texts[0]),
        (None, texts[2], None, None),
        *edge_case_rows(),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = secrets_by_ownership(spark, str(tmp_path))
    expected = sorted(reference_base_scan(row[1]) for row in rows)
    assert (
        collect_sorted(result, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_assignment_spans_full_match_but_is_classified_by_value(spark, tmp_path):
    texts = [
        f'😀 token = "{HEX_SECRET}"',
        f"secret:{HEX_SECRET}",
        f"passwd={HEX_SECRET}",
        "password=abcde",
    ]
    docs = documents(
        spark, [(k, text, "en", f"owner{k}") for k, text in enumerate(texts)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(
        secrets_by_ownership(spark, str(tmp_path)), "doc_id", "spans", "n_example"
    ) == [
        (0, "assign:2:39,hex:11:39", 2),
        (1, "assign:0:35,hex:7:35", 2),
        (2, "assign:0:35,hex:7:35", 2),
        (3, "", 0),
    ]


def test_ownership_separates_examples_from_live_values(spark, as_if_large):
    rows = [
        *((k, f"use {UNIQUE_TOKEN} here", "ann", f"r{k}") for k in range(30)),
        *(
            (40 + k, f"{COPIED_TOKEN} token={HEX_SECRET}", owner, "r")
            for k, owner in enumerate(["a", "b", None])
        ),
        (50, "password=changeme1", "ann", None),
        (51, "db://admin:s3cr3tPw@host", "bob", "r"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, owner string, repository string"
    )
    result = {
        row.doc_id: [tuple(f) for f in row.findings]
        for row in scan_secrets(docs).collect()
    }
    assert result[0] == [(4, 28, "vendor", 1, 30, "live")]
    assert result[42] == [(31, 59, kind, 3, 3, "example") for kind in ("assign", "hex")]
    assert result[50] == [(9, 18, "assign", 1, 1, "placeholder")]
    assert result[51] == [(11, 19, "url", 1, 1, "live")]


def test_empty_input_produces_no_rows(no_docs):
    assert scan_secrets(no_docs, OwnershipConfig("source", "doc_id")).count() == 0


def test_ownership_counts_match_brute_force(spark):
    rng = random.Random(0)
    usages = [
        (n, f"o{rng.randrange(3)}", rng.randrange(3), rng.randrange(25))
        for n in range(80)
    ]
    rows = [
        (n, owner, repository, f"{HEX_SECRET}{value}")
        for n, owner, repository, value in usages
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, owner string, repository int, text string"
    )
    expected = []
    for n, *_, value in usages:
        repositories = {usage[1:3] for usage in usages if usage[3] == value}
        n_owners = len({owner for owner, _ in repositories})
        is_example = n_owners == 3 or n_owners == 2 and len(repositories) >= 3
        expected.append(
            (n, n_owners, len(repositories), "example" if is_example else "live")
        )
    scanned = scan_secrets(docs, OwnershipConfig(example_repositories=3))
    findings = scanned.selectExpr("doc_id", "inline(findings)")
    assert (
        collect_sorted(findings, "doc_id", "n_owners", "n_repositories", "verdict")
        == expected
    )
