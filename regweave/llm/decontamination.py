"""Detect benchmark items in documents, even when names, numbers and units have been substituted.

Texts are converted to templates with typed placeholders in those slots, and template windows are
joined on their hash. A match requires consistent slots: equal values in the item must map to equal
values in the document, and distinct values to distinct values. A window of mostly placeholders
would match any table, so it is joined on its literal tokens instead.

Each text is tokenized twice, as recorded in the ``reading`` column. The *coarse* tokenization
collapses a run of capitalized words or a list of numbers into one slot, so their length does not
affect the template. Because a copy may be capitalized differently, the *fine* tokenization treats
names as ordinary words and each number as a separate token. Scripts written without spaces use one
token per character. Everything runs as Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from regweave.execution import materialize
from regweave.figures import measure
from regweave.llm.corpus import doc_id, document_key, to_keyed_rows, text_or_empty
from regweave.operators.joins import (
    broadcast_if_small,
    is_small,
    salted_join,
    total_bytes_expr,
)

# Placeholders are punctuation characters, so they cannot collide with tokens.
NUMBER, NAME, UNIT = "#", "@", "~"
JOINER = "_"

# English words treated as numbers.
DIGIT_WORDS = "one|two|three|four|five|six|seven|eight|nine"
NUMBER_WORDS = (
    f"zero|{DIGIT_WORDS}|ten|eleven|twelve|(?:thir|four|fif|six|seven|eigh|nine)teen|"
    f"(?:twen|thir|for|fif|six|seven|eigh|nine)ty(?:{DIGIT_WORDS})?|hundred|thousand|million"
)

# Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
UNSPACED_SCRIPT_CHAR = (
    r"[\u0E00-\x{323AF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]]"
)

# Words treated as units when they directly follow a number.
UNITS = (
    "mm|cm|m|km|(?:milli|centi|kilo)?met(?:er|re)s?|inch(?:es)?|ft|foot|feet|yards?|miles?|mph|"
    "mg|g|kg|(?:milli|kilo)?grams?|oz|ounces?|lbs?|pounds?|tons?|"
    "ml|l|(?:milli)?lit(?:er|re)s?|cups?|pints?|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
    "dollars?|cents?|euros?|yen|percent|degrees?"
)

# Maximum size of the bitmap filter in 64-bit words, regardless of benchmark size.
BITMAP_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item. All lengths are in tokens."""

    window: int = 8
    # An item shorter than a window must match in full. To avoid false positives, it must also match
    # literally below min_template_tokens, and span the entire document below min_embedded_tokens.
    min_template_tokens: int = 5
    min_embedded_tokens: int = 3
    # An occurrence must match this many tokens, or this fraction of the item's tokens.
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.75
    # Windows whose alignments differ by at most this many tokens belong to the same occurrence.
    max_drift: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find occurrences of ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    Each result has the document ``key``, the ``item_id``, the ``matched_tokens`` count, the item
    ``coverage``, the slot ``consistency`` and the number of ``changed_slots``. An occurrence
    produces one row per tokenization and alignment that meets the thresholds.
    """
    row_bytes = "100 + 20 * width + octet_length(concat_ws('', item_values))"
    metrics = "collect_set(width)", total_bytes_expr(row_bytes)
    item_windows = materialize(
        _build_benchmark_windows(benchmark, config), observing=metrics
    )
    widths = sorted(measure(item_windows, metrics[0])) or [config.window]
    doc_windows = _build_windows(
        _build_templates(docs, document_key()), ["key"], widths, config
    )
    candidates = doc_windows.join(
        broadcast(_build_bitmap_filter(item_windows)),
        _passes_bitmap_filter(),
        "left_semi",
    )
    if not is_small(item_windows, row_bytes):
        candidates = materialize(candidates)
    matches = salted_join(candidates, item_windows, "window", col("key"), row_bytes)
    has_min_overlap = (col("matched_tokens") >= config.min_tokens) | (
        col("coverage") >= config.min_coverage
    )
    is_consistent = col("consistency") >= config.min_consistency
    return _aggregate_occurrences(matches, config).where(
        has_min_overlap & is_consistent
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the doc_id, a ``contaminated`` flag and the best match for each row of ``docs``.

    Null texts, empty texts and an empty benchmark produce no matches. Rows with null or duplicate
    ids are each evaluated on their own text. Matches are ranked by matched tokens and coverage,
    with ties broken by fewest changed slots, then greatest item_id. Even a very long text is loaded
    in full by a single task. Empty input gives empty output, and other columns are ignored.
    """
    match = struct("matched_tokens", "coverage", -col("changed_slots"), "item_id")
    best_matches = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(F.max(match).alias("best"))
    )
    joined = docs.select(doc_id(), document_key()).join(best_matches, "key", "left")
    return joined.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(best.matched_tokens, 0) AS matched_tokens",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(-best.col3, 0) AS changed_slots",
        "best.item_id AS item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows flagged by ``flag_contaminated``. Other rows are unchanged, including duplicates."""
    leaked_keys = materialize(
        find_leaks(docs, benchmark, config).select("key").distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(leaked_keys), "key", "left_anti")
        .select("row.*")
    )


def _build_templates(texts: DataFrame, *id_cols: Column) -> DataFrame:
    """Build coarse and fine ``tokens`` for each text, and a ``template`` with an entry per token."""
    number_separator = rf"[.,-](?:(?<=\d[.,])(?=\d)|(?<=ty-)(?=(?:{DIGIT_WORDS})\b))"
    text = regexp_replace(
        replace(text_or_empty(), lit(JOINER), lit("-")), number_separator, ""
    )
    text = regexp_replace(text, UNSPACED_SCRIPT_CHAR, " $0 ")
    text = regexp_replace(
        text, r"(\p{Lu}(?<![\p{L}\d].)\p{L}*+) (?=\p{Lu})", f"$1{JOINER}"
    )
    spaced = trim(regexp_replace(text, rf"[^\p{{L}}\p{{M}}\p{{N}}{JOINER}]+", " "))
    normalized = texts.select(*id_cols, spaced.alias("spaced"))
    key_cols = [*normalized.columns[:-1], "reading"]
    coarse = regexp_replace(
        "spaced", rf"(\d) (?:((?i:{UNITS})) )?(?=\d)", f"$1$2{JOINER}"
    )
    fine = replace("spaced", lit(JOINER), lit(" "))
    lines = normalized.select(
        *key_cols[:-1], posexplode(array(coarse, fine)).alias("reading", "line")
    )
    # A two-letter lookahead rejects most words without trying the full alternation.
    number_pattern = (
        rf" (?:\d[^ ]*|(?i:(?=[efhmnostz][ehilnouw])(?:{NUMBER_WORDS}))(?![^ ]))"
    )
    masked = regexp_replace(concat(lit(" "), "line"), number_pattern, f" {NUMBER}")
    masked = regexp_replace(
        masked, f"{NUMBER} (?i:{UNITS})(?![^ ])", f"{NUMBER} {UNIT}"
    )
    lines = lines.select(
        *key_cols, split("line", " ").alias("tokens"), ltrim(masked).alias("typed")
    )
    names_masked = regexp_replace("typed", r"\p{Lu}(?<![^ ].)[^ ]*", NAME)
    template = lower(when(col("reading") == 0, names_masked).otherwise(col("typed")))
    return lines.select(*key_cols, "tokens", split(template, " ").alias("template"))


def _build_windows(
    templates: DataFrame,
    passthrough_cols: list[str],
    widths: list[int],
    config: MatchConfig,
) -> DataFrame:
    """Build all sliding windows of the given widths with their hash, ``start``, ``shape`` and tokens."""

    def build_offset_exprs(sql_format: str) -> list[str]:
        """Return one expression per offset, null beyond the window width. Hashing skips nulls."""
        exprs = [
            sql_format.format(f"start + {offset}") for offset in range(max(widths))
        ]
        return [
            e if k < min(widths) else f"if({k} < width, {e}, NULL)"
            for k, e in enumerate(exprs)
        ]

    entries = build_offset_exprs("template[{}]")
    tokens = build_offset_exprs("lower(tokens[{}])")
    slot_count = " + ".join(
        f"if({entry} IN {NUMBER, NAME, UNIT}, 1, 0)" for entry in entries
    )
    is_literal = (
        f"width < {config.min_template_tokens} OR 3 * ({slot_count}) > 2 * width"
    )
    length_key = f"if(width < {config.min_embedded_tokens}, size(template), 0)"
    masked_hash, literal_hash = (
        f"xxhash64(reading, {', '.join(p)})" for p in (entries, [length_key, *tokens])
    )
    starts = "if(size(template) < width, array(), sequence(0, size(template) - width))"
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    with_width = templates.withColumn("width", width)
    return with_width.selectExpr("*", f"explode({starts}) AS start").selectExpr(
        *passthrough_cols,
        "reading",
        "start",
        f"if({is_literal}, {literal_hash}, {masked_hash}) AS window",
        "slice(template, start + 1, width) AS shape",
        "slice(tokens, start + 1, width) AS values",
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows. An item shorter than a window gets one window of its own length."""
    items = benchmark.select("item_id", text_or_empty()).distinct()
    templates = _build_templates(
        items, col("item_id"), xxhash64("item_id", "text").alias("item")
    )
    templates = materialize(templates.withColumn("item_tokens", size("tokens")))
    item_cols = ["item_id", "item", "item_tokens"]
    widths = list(range(1, config.window + 1))
    windows = _build_windows(
        templates.where("tokens[0] != ''"), item_cols, widths, config
    ).select(
        "window",
        "item_id",
        "item",
        "item_tokens",
        size("shape").alias("width"),
        col("start").alias("item_start"),
        col("values").alias("item_values"),
        transform("shape", lambda entry: entry.isin(NUMBER, NAME, UNIT)).alias(
            "is_slot"
        ),
    )
    return windows.where(f"width = least(item_tokens, {config.window})")


def _build_bitmap_filter(item_windows: DataFrame) -> DataFrame:
    """Build a bitmap of benchmark hashes to filter out most document windows before the shuffle."""
    bits = F.expr("bit_or(shiftleft(1L, int(shiftrightunsigned(window, 58)))) AS bits")
    return item_windows.groupBy(
        F.expr(f"window & {BITMAP_FILTER_WORDS - 1} AS word")
    ).agg(bits)


def _passes_bitmap_filter() -> Column:
    return F.expr(
        f"word = window & {BITMAP_FILTER_WORDS - 1} "
        "AND getbit(bits, int(shiftrightunsigned(window, 58))) = 1"
    )


def _aggregate_occurrences(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Group matched windows into occurrences of an item, and score coverage and slot consistency.

    A list also matches its copy at an offset of one entry, which pairs the wrong slots, so each
    shift is scored as a separate alignment. Nearby shifts are also merged into one extra alignment
    to handle copies with inserted or deleted words.
    """
    pair_cols = ["key", "item", "item_id", "item_tokens", "reading"]
    aligned = F.expr(
        "transform(values, (value, k) -> struct(item_start + k AS place, is_slot[k] AS is_slot, "
        "lower(item_values[k]) AS asked, lower(value) AS found))"
    )
    with_shift = matches.select(
        *pair_cols, F.expr("start - item_start AS shift"), aligned.alias("tokens")
    )
    by_shift = Window.partitionBy(*pair_cols).orderBy("shift")
    drift = col("shift") - lag("shift").over(by_shift)
    with_gaps = with_shift.distinct().withColumn("apart", drift > config.max_drift)
    with_occurrence = with_gaps.withColumn(
        "occurrence", count_if("apart").over(by_shift)
    )
    occurrence_cols = [*pair_cols, "occurrence"]
    tokens = with_occurrence.select(
        *occurrence_cols, "shift", inline("tokens")
    ).distinct()

    def count_distinct_slots(expr: str) -> str:
        return f"size(collect_set(if(is_slot, {expr}, NULL)))"

    counts = (
        _build_alignments(tokens, occurrence_cols)
        .groupBy(*occurrence_cols, "alignment")
        .agg(
            F.expr("size(collect_set(place)) AS matched_tokens"),
            F.expr(f"{count_distinct_slots('place')} AS slots"),
            F.expr(
                f"{count_distinct_slots('if(asked != found, place, NULL)')} AS changed_slots"
            ),
            F.expr(f"{count_distinct_slots('struct(asked, found)')} AS mappings"),
            F.expr(
                f"least({count_distinct_slots('asked')}, {count_distinct_slots('found')}) AS one_to_one"
            ),
        )
    )
    return counts.selectExpr(
        "key",
        "item_id",
        "matched_tokens",
        "matched_tokens / item_tokens AS coverage",
        "greatest(1 - (mappings - one_to_one) / greatest(slots, 1), 0) AS consistency",
        "changed_slots",
    )


def _build_alignments(tokens: DataFrame, occurrence_cols: list[str]) -> DataFrame:
    """Label each matched token with its shift as ``alignment``, and add a merged alignment as null.

    The merged alignment uses each item and document position at most once. Conflicts are resolved
    in favor of the shift with the most matched tokens.
    """

    def is_top_ranked(*position_cols: str | Column) -> Column:
        window_spec = Window.partitionBy(*occurrence_cols, *position_cols).orderBy(
            desc("length"), "shift"
        )
        return row_number().over(window_spec) == 1

    with_length = tokens.withColumn(
        "length", count("*").over(Window.partitionBy(*occurrence_cols, "shift"))
    )
    ranked = with_length.withColumn("has_place", is_top_ranked("place"))
    is_merged = col("has_place") & is_top_ranked("has_place", F.expr("place + shift"))
    alignment = "explode(if(pooled, array(shift, NULL), array(shift))) AS alignment"
    return ranked.withColumn("pooled", is_merged).selectExpr("*", alignment)
