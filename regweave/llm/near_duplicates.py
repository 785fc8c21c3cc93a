"""Cluster near-duplicate documents, using Order MinHash for candidates and alignment to verify.

1. Exact duplicates are reduced to a single text.
2. Texts that share a sketch are assigned a *hub*: the one that shares the most sketches with
   others. Texts with the same hub form a group, so each is shuffled once per hub, not per sketch.
3. Each group is split into blocks of bounded size. Texts in a block are aligned with the hub, and
   with each other if they share a sketch. This resolves small groups, and connects a very large
   group of near duplicates in linear time.
4. In a multi-block group, texts outside the largest class are compared with the texts in all other
   blocks that share a sketch with them. Each task handles one pair of blocks (a *tile*).

Every pair that shares a sketch is resolved, regardless of bucket size. A passage common to many
texts produces many such pairs, mostly false positives. For large groups, step 4 therefore first runs
on compact word bitmaps, which rule out most texts. Full text is shuffled only for the rest.

Tasks return only spanning edges, never all matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    octet_length,
    to_json,
    when,
)

from regweave.execution import (
    repartition_by_keys,
    materialize,
    materialize_narrowly,
    register_pickle_by_value,
)
from regweave.figures import measure
from regweave.llm.components import connected_components
from regweave.llm.corpus import (
    doc_id,
    document_key,
    to_keyed_rows,
    text_digest,
    text_or_empty,
)
from regweave.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bound,
    sketch_texts,
    find_spanning_edges,
    word_bitmaps,
)
from regweave.operators.arrays import to_lists
from regweave.operators.joins import broadcast_if_small, lookup_join

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20
# Bytes added to each text's size to bound the number of texts per block.
TEXT_OVERHEAD = 2048
BITMAP_WEIGHT = f"length(bitmap) + {TEXT_OVERHEAD}"
COMPARISON_COLUMNS = ["group", "node", "n_words", "shared", "text"]


def find_near_duplicate_classes(
    docs: DataFrame,
    config: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, ``class_id``, ``kept`` and ``key`` for each row of ``docs`` (doc_id, text).

    A class is a connected component of near-duplicate pairs. Its id is its smallest doc_id, and
    exactly one row with that id is kept. Null ids sort last, and ties are broken by row hash. Null
    and empty texts are duplicates of each other, as are repeated rows. Each text, however long, is
    loaded in full by one task. Empty input gives empty output, and other columns are ignored.
    ``block_bytes`` controls task size and does not affect the result.
    """
    sketched_df = _sketch_documents(docs, config)
    first_row = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, key, row)) AS first"
    )
    texts_df = sketched_df.groupBy("digest", "size", "n_words").agg(
        first_row, expr("count(*) AS copies")
    )
    texts_df = materialize(texts_df.withColumn("node", col("first.row")))
    members_df = _join_member_texts(
        docs, _build_candidate_groups(sketched_df, texts_df), block_bytes
    )
    classes_df = _compute_verified_classes(members_df, config, block_bytes)

    duplicates_df = texts_df.join(broadcast_if_small(classes_df), "node", "left")
    columns = "digest", "copies", "first", "nvl(root, node) AS root"
    duplicates_df = materialize_narrowly(
        duplicates_df.where("root >= 0 OR copies > 1").selectExpr(*columns)
    )
    canonical_df = materialize(
        duplicates_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    labelled_df = lookup_join(
        duplicates_df, canonical_df, "root", row_bytes="160"
    ).select("digest", "copies", "leader")
    labelled_df = lookup_join(
        sketched_df.drop("sketches"),
        materialize(labelled_df),
        "digest",
        "left",
        "copies",
        "200",
    )
    return labelled_df.selectExpr(
        "doc_id",
        "if(leader IS NULL, doc_id, leader.doc_id) AS class_id",
        "leader IS NULL OR row = leader.row AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the row that ``find_near_duplicate_classes`` keeps for each class, unchanged."""
    keep_flags = find_near_duplicate_classes(docs, config).groupBy("key")
    keep_flags = keep_flags.agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("one")
    )
    duplicate_keys_df = materialize(keep_flags.where(~col("all")).select("key", "one"))
    keyed_df = to_keyed_rows(docs)
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    )
    keep_one_df = duplicate_keys_df.where("one")
    if not keep_one_df.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(to_json("row"))
        )
        repeated_df = keyed_df.join(broadcast_if_small(keep_one_df), "key", "left_semi")
        deduped_df = deduped_df.unionByName(
            repeated_df.withColumn("place", row_number).where("place = 1").drop("place")
        )
    return deduped_df.select("row.*")


def _sketch_documents(docs: DataFrame, config: OrderMinHash) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches, n_words = sketch_texts(texts, config)
        return pa.StructArray.from_arrays(
            [to_lists(sketches), n_words], ["sketches", "n_words"]
        )

    sketched_df = docs.select(
        doc_id(),
        document_key(),
        text_digest(),
        octet_length(text_or_empty()).alias("size"),
        arrow_udf(compute_sketches, "sketches array<long>, n_words long")(
            text_or_empty()
        ).alias("found"),
    )
    columns = "* EXCEPT (found)", "found.*", "monotonically_increasing_id() AS row"
    return materialize(sketched_df.selectExpr(*columns))


def _find_shared_sketches(sketched_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return texts that share sketches, listing each ``sketch`` and its ``number`` in ``shares``."""
    sketches_df = sketched_df.selectExpr("row AS node", "sketches")
    repeated_texts_df = materialize(
        texts_df.where("copies > 1").select("digest", "node", "copies")
    )
    duplicates_df = lookup_join(
        sketched_df, repeated_texts_df, "digest", counted_by="copies", row_bytes="100"
    )
    redundant_df = materialize(
        duplicates_df.where("row != node").selectExpr("row AS node")
    )
    entries_df = sketches_df.join(
        broadcast_if_small(redundant_df, "24"), "node", "left_anti"
    )
    entries_df = entries_df.selectExpr(
        "node", "posexplode(sketches) AS (number, sketch)"
    )
    buckets_df = (
        entries_df.groupBy("sketch")
        .agg(expr("count(*) AS holders"))
        .where("holders > 1")
    )
    shared_df = lookup_join(
        entries_df,
        materialize(buckets_df),
        "sketch",
        counted_by="holders",
        row_bytes="64",
    )
    shared_df = shared_df.groupBy("node")
    shared_df = shared_df.agg(expr("collect_list(struct(sketch, number)) AS shares"))
    columns = "first.key", "n_words", f"size + {TEXT_OVERHEAD} AS weight"
    enriched_df = shared_df.join(texts_df, "node").selectExpr(
        "node", "shares", *columns
    )
    return materialize_narrowly(enriched_df)


def _build_candidate_groups(sketched_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` and hub, with the hub as ``group``.

    ``shared`` is a bitmask of the sketches used to match the node with others in that group.
    """
    entries_df = _find_shared_sketches(sketched_df, texts_df).selectExpr(
        "*", "size(shares) AS n_shared"
    )
    entries_df = entries_df.selectExpr("* EXCEPT (shares)", "inline(shares)")
    hub = expr("max(struct(n_shared, -n_words, key, node, n_words)) AS hub")
    hubs_df = materialize(entries_df.groupBy("sketch").agg(hub, expr("count(*) AS n")))
    members_df = lookup_join(
        entries_df, hubs_df, "sketch", counted_by="n", row_bytes="160"
    )
    members_df = members_df.groupBy("hub", "node", "key", "n_words", "weight")
    members_df = members_df.agg(expr("bit_or(shiftleft(1L, number)) AS shared"))
    return materialize_narrowly(
        members_df.selectExpr("hub.node AS group", "* EXCEPT (hub)")
    )


def _join_member_texts(
    docs: DataFrame, groups_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Join each group member to its text and to its group's ``blocks`` and ``n_texts`` counts."""
    n_blocks = expr(f"ceil(sum(weight) / {block_bytes}) AS blocks")
    sizes_df = groups_df.groupBy("group").agg(n_blocks, expr("count(*) AS n_texts"))
    memberships_df = lookup_join(
        groups_df, materialize(sizes_df), "group", row_bytes="64"
    )
    memberships_df = memberships_df.groupBy("key", "node", "n_words", "weight")
    memberships_df = memberships_df.agg(
        expr("collect_list(struct(group, shared, blocks, n_texts)) AS seats")
    )
    lookup_df = broadcast_if_small(
        materialize(memberships_df), "100 + 48 * size(seats)"
    )
    joined_df = (
        docs.select(document_key(), text_or_empty())
        .join(lookup_df, "key")
        .drop("key")
        .distinct()
    )
    return materialize(joined_df).selectExpr("* EXCEPT (seats)", "inline(seats)")


def _compute_verified_classes(
    members_df: DataFrame, config: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return the ``node`` of every text that has a near duplicate, with its class as ``root``."""
    blocks_sql = "if(node = group, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tiles_df = members_df.selectExpr(
        *COMPARISON_COLUMNS, f"explode({blocks_sql}) AS tile", "node AS class", "0 side"
    )
    classes_df = connected_components(_compare_tiles(tiles_df, config))
    multi_block_df = members_df.where("blocks > 1 AND node != group")
    unresolved_df = _filter_unresolved_members(
        multi_block_df, classes_df, config, block_bytes
    )
    if not measure(unresolved_df):
        return classes_df
    assignments = _build_remaining_tiles(unresolved_df, block_bytes).groupBy(
        "group", "node"
    )
    assignments = assignments.agg(
        expr("collect_list(struct(tile, class, side)) AS seats")
    )
    assignments = broadcast_if_small(materialize(assignments), "60 + 40 * size(seats)")
    tiles_df = multi_block_df.join(assignments, ["group", "node"]).selectExpr(
        *COMPARISON_COLUMNS, "inline(seats)"
    )
    new_edges_df = materialize(_compare_tiles(tiles_df, config))
    return (
        connected_components(classes_df.union(new_edges_df))
        if measure(new_edges_df)
        else classes_df
    )


def _filter_unresolved_members(
    members_df: DataFrame, classes_df: DataFrame, config: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Add each member's ``class`` and drop large-group members that cannot match another class."""

    def filter_by_bitmap(tile: pa.Table) -> pa.Table:
        pairs = _find_candidate_pairs(tile, config)
        max_edits = config.allowed_edits(tile["n_words"].to_numpy()[pairs].max(axis=1))
        viable_pairs = pairs[
            edit_distance_lower_bound(tile["bitmap"].to_pylist(), pairs) <= max_edits
        ]
        return tile.select(columns).take(np.unique(viable_pairs))

    columns = ["group", "node", "class", "weight"]
    in_large_group = col("n_texts") > config.crowd
    text = when(in_large_group, col("text")).otherwise("")
    bitmaps_df = members_df.withColumn(
        "bitmap", arrow_udf(word_bitmaps, "binary")(text)
    ).drop("text")
    labelled_df = bitmaps_df.join(broadcast_if_small(classes_df), "node", "left")
    labelled_df = materialize_narrowly(
        labelled_df.withColumn("class", coalesce("root", "node"))
    )
    if not measure(labelled_df):
        return labelled_df
    tiles_df = _build_remaining_tiles(
        labelled_df.where(in_large_group), block_bytes, BITMAP_WEIGHT
    )
    grouped = repartition_by_keys(tiles_df, "group", "tile").groupBy("group", "tile")
    candidates_df = grouped.applyInArrow(
        filter_by_bitmap, labelled_df.select(*columns).schema
    ).distinct()
    return materialize_narrowly(
        candidates_df.union(labelled_df.where(~in_large_group).select(*columns))
    )


def _build_remaining_tiles(
    members_df: DataFrame, block_bytes: int, weight_sql: str = "weight"
) -> DataFrame:
    """Build tiles that pair every text outside its group's largest class with the whole group."""
    classes_df = members_df.groupBy("group", "class").agg(
        expr(f"sum({weight_sql}) AS weight")
    )
    groups_df = classes_df.groupBy("group").agg(
        expr("max(struct(weight, class)).class AS largest"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_bytes}) AS open"),
        expr(f"ceil(max(weight) / {block_bytes}) AS settled"),
    )
    block_sql = "if(class = largest, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open))"
    joined_df = lookup_join(
        members_df, materialize(groups_df.where("open > 0")), "group", row_bytes="80"
    )
    partners_sql = (
        "explode(sequence(0L, open - 1 + if(block < open, settled, 0))) AS partner"
    )
    paired_df = joined_df.withColumn("block", expr(block_sql)).selectExpr(
        "*", partners_sql
    )
    tile_sql = (
        "least(block, partner) * (open + settled) + greatest(block, partner) AS tile"
    )
    side_sql = "int(sign(block - partner)) AS side"
    return paired_df.selectExpr(*members_df.columns, tile_sql, side_sql)


def _compare_tiles(tiles_df: DataFrame, config: OrderMinHash) -> DataFrame:
    """Return verified edges between each tile's negative and positive ``side``; 0 counts as both."""

    def find_edges(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        classes = tile["class"].to_numpy()
        edges = find_spanning_edges(
            texts, classes, _find_candidate_pairs(tile, config), config
        )
        endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "root": endpoints[:, 1]})

    grouped = repartition_by_keys(tiles_df, "group", "tile").groupBy("group", "tile")
    return grouped.applyInArrow(find_edges, "node long, root long")


def _find_candidate_pairs(tile: pa.Table, config: OrderMinHash) -> np.ndarray:
    """Return a tile's row pairs that share a sketch, have similar lengths and differ in class."""
    columns = "group", "node", "class", "side", "shared", "n_words"
    group, nodes, classes, sides, sketch_masks, n_words = (
        tile[name].to_numpy() for name in columns
    )
    is_ordered_pair = np.less.outer(sides, sides) | (sides == 0) & np.less.outer(
        nodes, nodes
    )
    is_hub = nodes == group
    shares_sketch = (
        np.bitwise_and.outer(sketch_masks, sketch_masks) != 0
    ) | np.logical_or.outer(is_hub, is_hub)
    max_edits = config.allowed_edits(np.maximum.outer(n_words, n_words))
    has_similar_length = np.abs(np.subtract.outer(n_words, n_words)) <= max_edits
    return np.argwhere(
        is_ordered_pair
        & shares_sketch
        & has_similar_length
        & np.not_equal.outer(classes, classes)
    )
