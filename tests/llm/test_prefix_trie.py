import random
from collections import Counter, defaultdict
from hashlib import sha256

from regweave.llm import prefix_trie, tree_contraction
from regweave.llm.prefix_trie import build_prefix_trie, with_last_turns
from regweave.llm.queries import describe_prefixes
from tests.llm.texts import generate_prose, with_clashing_columns
from tests.support import collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_stats(conversations):
    """Compute per-node statistics from a conv_id-to-turns mapping by enumerating every subtree."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    stats = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].split()) for n in subtree if n
        )
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (
            len(conv_ids),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
        )
        digest = sha256(terminal_ids.encode()).hexdigest()
        stats.append((conv_ids[0], len(prefix), parent, *counts, saved_tokens, digest))
    return sorted(stats)


def test_subtree_totals_converge_in_few_rounds_on_deep_forest(spark, monkeypatch):
    rng = random.Random(0)
    parents = {0: None, 900: None, 901: None, 902: 901}
    parents |= {node: node - 1 for node in range(1, 70)}
    parents |= {node: rng.randrange(node - 6, node) for node in range(70, 130)}
    parents |= {node: 30 for node in range(130, 200)}
    weights = {node: rng.randint(-5, 50) for node in parents}
    sizes, totals = Counter(), Counter()
    for node, weight in weights.items():
        while node is not None:
            sizes[node], totals[node] = sizes[node] + 1, totals[node] + weight
            node = parents[node]
    degrees = Counter(parents.values())
    rounds = []
    rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction, "_rake", lambda *args: rounds.append(1) or rake(*args)
    )
    nodes = spark.createDataFrame(
        [(node, parents[node], degrees[node], 1, weights[node]) for node in parents],
        "node long, parent long, degree long, size int, weight long",
    )
    actual = collect_sorted(
        tree_contraction.compute_subtree_totals(nodes.coalesce(2), ["size", "weight"])
    )
    assert actual == [(node, sizes[node], totals[node]) for node in sorted(parents)]
    assert len(rounds) < 15


def test_trie_matches_brute_force(spark, as_if_large, tiny_groups, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_STRETCH", 7)
    # Synthetic conversation turns.
    rng = random.Random(1)
    turn_pool = [("user", "hi there"), ("bot", "hi there"), ("user", "go on")]
    conversations = {
        c: rng.choices(turn_pool, [6, 1, 2], k=rng.randrange(5))
        for c in range(-30, 120)
    }
    rows = [
        (c, 3 * k, *turn)
        for c, turns in conversations.items()
        for k, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), TURNS_SCHEMA
    ).coalesce(2)
    conv_ids_df = spark.range(-30, 120, numPartitions=1).toDF("conv_id")
    assert collect_sorted(
        describe_prefixes(turns_df, conv_ids_df)
    ) == reference_trie_stats(conversations)


def test_trie_handles_edge_case_turns(spark):
    long_text = generate_prose(1, 40_000)
    rows = [
        (1, None, None, long_text),
        (1, 0, "a", None),
        (1, 0, "a", None),
        (None, 0, "x", "y"),
    ]
    rows += [
        (2, -7, "", long_text),
        (2, 9, "a", ""),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    rows += [(5, 0, "p", "q"), (5, 0, "r", "s"), (6, 1, "r", "s"), (6, 1, "p", "q")]
    turns = with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2))
    nodes = with_last_turns(build_prefix_trie(turns).nodes, turns)
    rows = collect_sorted(
        nodes, "conv_id", "depth", "n_convs", "saved_tokens", "role", "text"
    )
    assert rows[:6] == [
        (1, 0, 6, 40_002, None, None),
        (1, 1, 2, 40_000, "", long_text),
        (1, 2, 2, 0, "a", ""),
        (1, 3, 1, 0, "a", ""),
        (3, 1, 1, 0, "ab", "c"),
        (4, 1, 1, 0, "a", "bc"),
    ]
    assert [row[:4] for row in rows[6:]] == [(5, 1, 2, 2), (5, 2, 2, 1)]
    assert describe_prefixes(turns.limit(0)).count() == 0
