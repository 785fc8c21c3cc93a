"""Build a prefix trie of conversation turns and compute the savings from prefix sharing.

Each prefix is identified by a hash of its turns, derived from a running sum of per-turn hashes that
include the depth. This needs no trie traversal, and no text is shuffled. Identical prefixes are
counted in a single aggregation, and subtree totals are computed by ``tree_contraction``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, regexp_count

from regweave.execution import (
    repartition_by_keys,
    materialize,
    materialize_narrowly,
    register_pickle_by_value,
)
from regweave.llm.corpus import WORD, text_or_empty
from regweave.llm.tree_contraction import compute_subtree_totals
from regweave.operators.joins import lookup_join
from regweave.operators.ordering import (
    get_group_size_bound,
    with_row_number,
    with_running_aggregates,
)

register_pickle_by_value(__name__)

TURN_DIGEST = "unhex(md5(md5(role) || text)) AS turn_digest"
IDS_PER_STRETCH = 4096
DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix, including the empty prefix at ``depth`` 0:

    ``node``, ``parent``      hashes of the prefix with and without its last turn
    ``conv_id``, ``n_convs``  minimum id and count of the conversations with this prefix
    ``parent_conv_id``        the parent's conv_id; null for the root
    ``n_children``, ``n_leaves``  number of children, and of leaves in the subtree
    ``saved_tokens``          words saved in the subtree by storing each prefix only once
    ``turn_digest``           hash of the last turn (see ``with_last_turns``)

    ``ends`` maps each ``conv_id`` to the ``node`` where it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text), ordered by ``turn``, nulls first.

    ``conversations`` may list additional conv_ids; those without turns end at the root. A null role
    or text is treated as empty. Rows with a null conv_id are dropped. Every other row counts as a
    turn, including duplicates, and ties are broken by a hash of role and text. Texts may be of any
    length. With no conversations the trie is empty, without even a root. Other columns are ignored.
    """
    hashed_df = materialize(_compute_prefix_hashes(turns))
    input_ids_df = (turns if conversations is None else conversations).selectExpr(
        "bigint(conv_id)"
    )
    conv_ids_df = (
        input_ids_df.toDF("conv_id")
        .union(hashed_df.select("conv_id"))
        .dropna()
        .distinct()
    )
    roots_df = conv_ids_df.selectExpr(
        "*", "0L AS depth", f"{_node_hash_sql('0', '0', '0')} AS node", "0L AS words"
    )
    prefixes_df = hashed_df.unionByName(materialize(roots_df), allowMissingColumns=True)
    ends_df = prefixes_df.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))

    grouped = prefixes_df.groupBy("node", "parent", "depth", "words", "turn_digest")
    distinct_df = grouped.agg(
        expr("min(conv_id) AS conv_id"), expr("count(*) AS n_convs")
    )
    distinct_df = materialize_narrowly(distinct_df)
    degrees_df = distinct_df.groupBy(col("parent").alias("node")).agg(
        expr("count(*) AS degree")
    )
    tree_df = materialize_narrowly(
        distinct_df.join(degrees_df, "node", "left").fillna(0, "degree")
    )
    metrics_df = tree_df.selectExpr(
        "*", "int(degree = 0) AS n_leaves", "(n_convs - 1) * words AS saved_tokens"
    )
    totals_df = compute_subtree_totals(metrics_df, ["n_leaves", "saved_tokens"])
    parents_df = tree_df.where("degree > 0").selectExpr(
        "hex(node) AS link", "conv_id AS parent_conv_id", "degree AS n_siblings"
    )
    children_df = tree_df.join(totals_df, "node").withColumn(
        "link", expr("nvl(hex(parent), '')")
    )
    nodes_df = lookup_join(
        children_df, parents_df, "link", "left", counted_by="n_siblings"
    ).selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "degree AS n_children",
            "n_leaves",
        ),
        *("saved_tokens", "node", "parent", "turn_digest"),
    )
    return PrefixTrie(nodes_df, ends_df)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each node's last ``role`` and ``text`` (null for the root), the only content to store."""
    content_df = turns.select(text_or_empty("role"), text_or_empty()).selectExpr(
        "*", TURN_DIGEST
    )
    content_df = content_df.selectExpr(
        "role", "text", "hex(turn_digest) AS link"
    ).distinct()
    keyed_df = nodes.withColumn("link", expr("nvl(hex(turn_digest), '')"))
    return lookup_join(keyed_df, content_df, "link", "left").select(
        *nodes.columns, "role", "text"
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations ending at each node.

    The digest is the SHA-256 of their comma-separated ids in ascending order. Id ranges are
    concatenated in parallel and streamed through the hash, so no task holds all of a node's ids.
    """
    id_range = expr(f"conv_id DIV {IDS_PER_STRETCH} AS stretch")
    ids_sql = "array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    chunks_df = trie.ends.groupBy("node", id_range).agg(expr(ids_sql))
    sorted_df = repartition_by_keys(chunks_df, "node").sortWithinPartitions(
        "node", "stretch"
    )
    digests_df = sorted_df.mapInArrow(
        _compute_end_digests, "node binary, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests_df, "node", "left").fillna(
        empty_digest, "ends_sha256"
    )


def _node_hash_sql(depth: str, high: str, low: str) -> str:
    return f"unhex(md5(concat_ws(',', {depth}, {high}, {low})))"


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``depth`` and the conversation's prefix hashes before and after it."""
    valid_df = turns.select(
        col("conv_id").cast("long"), "turn", text_or_empty("role"), text_or_empty()
    ).where("conv_id IS NOT NULL")
    word_count = regexp_count("text", lit(WORD)).cast("long").alias("words")
    digests_df = materialize(
        valid_df.select("conv_id", "turn", expr(TURN_DIGEST), word_count)
    )
    max_turns = get_group_size_bound(digests_df, ["conv_id"])
    ranked_df = with_row_number(
        digests_df, ["conv_id"], ["turn", "turn_digest"], "place", max_turns
    )
    hash_sql = "md5(concat(place, ',', hex(turn_digest)))"
    halves = {"high": f"left({hash_sql}, 16)", "low": f"right({hash_sql}, 16)"}
    hash_exprs = (
        f"cast(conv({half}, 16, 10) AS decimal(20)) AS {name}"
        for name, half in halves.items()
    )
    sums = {f"{name}s": ("sum", name) for name in halves}
    summed_df = with_running_aggregates(
        ranked_df.selectExpr("*", *hash_exprs),
        ["conv_id"],
        ["place"],
        max_turns,
        **sums,
    )
    return summed_df.selectExpr(
        "conv_id",
        "place + 1 AS depth",
        f"{_node_hash_sql('place + 1', 'highs + high', 'lows + low')} AS node",
        f"{_node_hash_sql('place', 'highs', 'lows')} AS parent",
        "words",
        "turn_digest",
    )


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in batch.select(["node", "ids"]).to_pylist()
        )
        for node, chunks in groupby(rows, itemgetter("node")):
            digest = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digests = iter_node_digests()
    while records := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(records)
