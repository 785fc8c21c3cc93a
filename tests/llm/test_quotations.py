import random

from regweave.llm.quotations import link_replies, render_chats, split_quotes
from tests.llm.texts import generate_prose, with_clashing_columns
from tests.support import collect_sorted

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

# Synthetic test messages.
FORUM_MESSAGES = [
    (1, 0, "ann", "Which oven is best? Mine is broken."),
    (1, 1, "bob", "Ann wrote:\n> WHICH oven\n> is best?\nA stone one."),
    (1, 2, "cy", "An unrelated matter."),
    (
        1,
        3,
        "ann",
        "Too heavy.\n\n> > Which oven is best? Mine is broken.\n> A stone one.",
    ),
    (1, 4, "dee", "> Mine is broken.\nMend it.\n> Never said here.\nOr not."),
    (1, 5, "bob", ">> Too heavy.\n> A lost message.\nIt has wheels."),
    (2, 0, "eve", "> A stone one.\n> Said only later.\nWhat?"),
    (2, 1, "fay", "Said only later."),
]


def test_split_quotes_parses_levels_and_drops_attributions():
    text = (
        "On Monday, Bo wrote:\r\n\r\n> Al wrote:\n> > one\n>>two\n> three\nfour > five"
    )
    actual = [(segment.level, segment.text) for segment in split_quotes(text)]
    assert actual == [(2, "one\ntwo"), (1, "three"), (0, "four > five")]


def test_replies_are_threaded_by_their_quotes(spark, as_if_large):
    threads = link_replies(spark.createDataFrame(FORUM_MESSAGES[::-1], MESSAGES_SCHEMA))
    assert collect_sorted(
        threads, "conv_id", "first_turn", "position", "turn", "parent_turn", "depth"
    ) == [
        (1, 0, 0, 0, None, 0),
        (1, 0, 1, 1, 0, 1),
        (1, 0, 2, 3, 1, 2),
        (1, 0, 3, 5, 3, 3),
        (1, 0, 4, 4, 0, 1),
        (1, 2, 0, 2, None, 0),
        (2, 0, 0, 0, None, 0),
        (2, 1, 0, 1, None, 0),
    ]
    parts = render_chats(threads, turns_per_part=3).where("conv_id = 1 AND part = 1")
    expected_chat = (
        "<|bob|>\nIt has wheels.<|end|>\n<|dee|>\nMend it.\nOr not.<|end|>\n"
    )
    assert collect_sorted(parts, "turns", "parent_turns", "chat") == [
        ([5, 4], [3, 0], expected_chat)
    ]


def test_reconstructs_reply_trees_from_repeated_partial_and_branching_quotes(spark):
    def quote_lines(text, prefix):
        return "".join(f"{prefix} {line}\n" for line in text.split("\n"))

    def traverse_preorder(parents, turn):
        replies = (reply for reply, parent in enumerate(parents) if parent == turn)
        return [
            turn,
            *(node for reply in replies for node in traverse_preorder(parents, reply)),
        ]

    rng, messages, expected = random.Random(0), [], []
    for conv_id in range(12):
        parents, texts = [None], [generate_prose(conv_id, 30)]
        messages.append((conv_id, 0, "user", texts[0]))
        for turn in range(1, 9):
            parent = turn - 1 if conv_id < 3 else rng.randrange(turn)
            is_boilerplate = texts[parent] != "Continue." and parent not in parents
            code = f"\n```\n>>> print({turn})\n> {turn}\n```\n>= {turn} is fine" * (
                turn % 3 == 0
            )
            texts.append(
                "Continue."
                if is_boilerplate
                else generate_prose(100 * conv_id + turn + 20, 20) + code
            )
            parents.append(parent)
            if texts[parent] == "Continue.":
                quote = quote_lines(texts[parents[parent]], "> >") + "> Continue.\n"
            else:
                quote = quote_lines(
                    texts[parent] if is_boilerplate else texts[parent].split(".")[1],
                    ">",
                )
            messages.append((conv_id, turn, "user", quote + texts[turn]))
        order = enumerate(traverse_preorder(parents, 0))
        expected += [
            (conv_id, pos, turn, parents[turn], texts[turn]) for pos, turn in order
        ]
    threads = link_replies(spark.createDataFrame(messages, MESSAGES_SCHEMA).coalesce(2))
    assert (
        collect_sorted(threads, "conv_id", "position", "turn", "parent_turn", "text")
        == expected
    )


def test_quote_links_to_latest_match_and_ambiguous_quote_requires_match(spark):
    texts = ["Go on.", "Go on!", "> Go on.\nYes.", ">>> Yes.\nGood.", ">>> exit()"]
    messages = spark.createDataFrame(
        [(1, k, "a", text) for k, text in enumerate(texts)], MESSAGES_SCHEMA
    )
    actual = collect_sorted(link_replies(messages), "turn", "parent_turn", "text")
    assert actual[2:] == [(2, 1, "Yes."), (3, 2, "Good."), (4, None, ">>> exit()")]


def test_long_reply_chain_preserves_order(spark):
    chain = [
        (1, k, "user", f"> {generate_prose(k - 1, 10)}\n{generate_prose(k, 10)}")
        for k in range(21)
    ]
    threads = link_replies(spark.createDataFrame(chain, MESSAGES_SCHEMA))
    actual = collect_sorted(threads, "depth", "first_turn", "text")
    assert actual == [(k, 0, generate_prose(k, 10)) for k in range(21)]


def test_links_and_renders_edge_case_messages(spark):
    long_text = generate_prose(1, 40_000)
    rows = [(None, 0, None, long_text)] * 2 + [
        (None, None, "b", f"> {long_text}\nYes.")
    ]
    rows += [(3, 0, "a", None), (3, 0, "b", "")]
    messages = with_clashing_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert collect_sorted(render_chats(link_replies(messages)), "conv_id", "chat") == [
        (3, "<|a|>\n<|end|>\n"),
        (3, "<|b|>\n<|end|>\n"),
        (None, f"<|unknown|>\n{long_text}<|end|>\n<|b|>\nYes.<|end|>\n"),
    ]
    assert render_chats(link_replies(messages.limit(0))).count() == 0
