import random

import pytest

from regweave.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.texts import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} at noon and then {} walks {} at dusk, so is {} ahead of {} or is {} behind {}?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3.5 miles", "Ann", "4 miles", "Tom", "Ann", "Tom", "Ann"
)
PASSAGE = generate_prose(50, 60)

CASES = {
    "verbatim": (QUESTION, True),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Bo", "1,200 km", "Eve", "7 km", "Bo", "Eve", "Bo", "Eve"
        ),
        True,
    ),
    "inconsistent": (
        QUESTION_TEMPLATE.format("Bo", "5 km", "Eve", "7 kg", "Al", "Jo", "Max", "Sue"),
        False,
    ),
    "shouted": (PASSAGE.upper().replace(" ", "!!\n"), True),
    "excerpt": (" ".join(PASSAGE.split()[21:37]), True),
    "a mere phrase": (" ".join(PASSAGE.split()[21:30]), False),
    "short item": ("Who painted the blue horses in 1911?", True),
    "an item of three words": ("what is it", True),
    "a table": ("9 8 7 6 5 4 3 2 1 0 9 8 7 6 5 4", False),
}


@pytest.fixture
def benchmark(spark):
    items = [
        QUESTION,
        PASSAGE,
        "who painted the blue horses in 1950",
        "what is it",
        "1 " * 16,
    ]
    rows = [*enumerate(items), (9, None), (0, QUESTION), (None, "")]
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.fixture
def planted(spark):
    texts = (
        f"{generate_prose(k)} {text} {generate_prose(k + 20)}"
        for k, (text, _) in enumerate(CASES.values())
    )
    return documents(spark, list(enumerate(texts, 100)))


def test_templates_match_only_consistent_variants(planted, benchmark):
    result = dict(
        zip(CASES, flag_contaminated(planted, benchmark).orderBy("doc_id").collect())
    )
    assert {name: row.contaminated for name, row in result.items()} == {
        name: is_contaminated for name, (_, is_contaminated) in CASES.items()
    }
    match_details = [
        (result[n].item_id, result[n].coverage, result[n].changed_slots) for n in CASES
    ]
    assert match_details[:2] == [(0, 1.0, 0), (0, 1.0, 10)]


def test_scores_each_variant_in_a_document_independently(spark, benchmark):
    variants = [
        QUESTION_TEMPLATE.format(a, "2 km", b, "9 km", a, b, a, b)
        for a, b in ("AB", "CD", "EF", "GH")
    ]
    result_df = flag_contaminated(
        documents(spark, [(1, " ".join(variants))]), benchmark
    )
    assert collect_sorted(result_df, "contaminated", "coverage") == [(True, 1.0)]


def test_drop_contaminated_preserves_edge_case_rows(
    spark, odd_docs, benchmark, as_if_large
):
    contaminated_df = documents(
        spark, [*[(6, QUESTION)] * 2, (None, f"{generate_prose(1, 30_000)} {PASSAGE}")]
    )
    assert collect_sorted(
        drop_contaminated(odd_docs.unionByName(contaminated_df, True), benchmark)
    ) == collect_sorted(odd_docs)


def test_empty_tables_flag_nothing(odd_docs, no_docs, benchmark):
    assert flag_contaminated(no_docs, benchmark).count() == 0
    flags = collect_sorted(
        flag_contaminated(odd_docs, benchmark.limit(0)), "contaminated"
    )
    assert flags == [(False,)] * len(edge_case_rows())


def find_matches(spark, items, texts):
    """Embed each text in filler prose and return its ``(item_id, matched_tokens)``."""
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    rows = [
        (k, f"{generate_prose(k)} {text} {generate_prose(k + 20)}")
        for k, text in enumerate(texts)
    ]
    result_df = flag_contaminated(documents(spark, rows), benchmark_df)
    return [
        row[1:]
        for row in collect_sorted(result_df, "doc_id", "item_id", "matched_tokens")
    ]


def test_matches_copies_of_mostly_numeric_items(spark):
    # These questions are synthetic test data.
    items = [
        "What is 12 + 7 * 3 - 4 / 2?",
        "Find the median of 12, 15, 18, 22, 25, 27, 31, 35, 40, 44, 48, 52.",
    ]
    unrelated_numbers = " ".join(map(str, range(60, 90)))
    actual = find_matches(spark, items, [*items, items[0].upper(), unrelated_numbers])
    assert actual == [(0, 7), (1, 16), (0, 7), (None, 0)]


def test_matches_copy_despite_off_by_one_list_alignment(spark):
    # These questions are synthetic test data.
    template = (
        "In five games this season {} scored {} points, {} points, {} points, {} points, "
        "{} points. What was her average score over all of the games that she played?"
    )
    item = template.format("Maria", 85, 90, 78, 92, 88)
    list_passage = f"{generate_prose(60, 20)} 1 figs and 2 figs and 3 figs and 4 figs and 5 figs {generate_prose(61, 20)}"
    cases = {
        item: (0, 30),
        template.format("Ida", 11, 12, 13, 14, 15): (0, 30),
        item.replace("What was", "Question: What was"): (0, 30),
        template.format("Ida", 11, 11, 11, 11, 11): (None, 0),
        "6 figs and 7 figs and 8 figs and 9 figs": (None, 0),
    }
    assert find_matches(spark, [item, list_passage], cases) == list(cases.values())


def test_matches_short_cjk_and_reworded_items(spark):
    # These questions are synthetic test data.
    template = "{} has {} apples and {} has {}. How many apples do they have together?"
    items = [
        "Who wrote Paradise Lost?",
        "小明有3个苹果，小红有5个苹果，他们一共有几个？",
        "Find the median of 12, 15, 18, 22, 25, 27, 31, 35, 40, 44, 48, 52.",
        template.format("Tom", 3, "Ann", 5),
        "Paris",
        "Who wrote Paradise Lost",
    ]
    cases = {
        items[0]: 5,
        "Who wrote Moby Dick?": None,
        f"请回答{items[1].replace('3', '14')}谢谢": 1,
        "Find the median of 3 kg, 1 kg, 4 kg, 1 kg, 5 kg, 9 kg, 2 kg, 6.": 2,
        "Totals of 3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9.": None,
        template.format("Mary Jane", "three", "Bob Lee", "twenty-five"): 3,
        "We went to Paris.": None,
    }
    assert [item_id for item_id, _ in find_matches(spark, items, cases)] == list(
        cases.values()
    )
    benchmark_df = spark.createDataFrame([(0, "Paris")], "item_id long, text string")
    assert (
        flag_contaminated(documents(spark, [(1, "paris!")]), benchmark_df)
        .first()
        .contaminated
    )


def test_full_matches_agree_with_sliding_window_reference(spark):
    def normalize_token(token):
        return "#" if token.isdigit() else "@" if token.istitle() else token

    def contains_item(text, item):
        for start in range(len(text) - len(item) + 1):
            pairs = set(zip(item, text[start:]))
            is_one_to_one = all(len(set(side)) == len(pairs) for side in zip(*pairs))
            if is_one_to_one and all(
                normalize_token(a) == normalize_token(b) for a, b in pairs
            ):
                return True
        return False

    def generate_phrases(count):
        slots = rng.choices(["Al", "Bo", "Cy", "7", "42"], k=count)
        return [token for slot in slots for token in (rng.choice(["has", "met"]), slot)]

    rng = random.Random(0)
    items = [generate_phrases(count) for count in (3, 4, 4)]
    texts = [generate_phrases(40) for _ in range(100)]
    benchmark_df = spark.createDataFrame(
        enumerate(map(" ".join, items)), "item_id long, text string"
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    result_df = flag_contaminated(
        docs_df, benchmark_df, MatchConfig(min_coverage=1, min_consistency=1)
    )
    expected = [any(contains_item(text, item) for item in items) for text in texts]
    assert collect_sorted(result_df, "doc_id", "contaminated") == list(
        enumerate(expected)
    )
    assert 10 < sum(expected) < 90
