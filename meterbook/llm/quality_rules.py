"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterbook.llm.expressions import (
    WORD_PATTERN,
    map_sliding_windows,
    joined,
    let,
    split_words,
)
from meterbook.llm.frames import with_struct_fields

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for on as was by this are at
    der die das und zu den von mit ist des sich nicht auf ein eine für im dem
    le la les de un une et du en que qui dans pour est au sur par
    el los las y del se por con para una es al su no
    """.split())


class Rule(NamedTuple):
    """A threshold rule that passes when ``measure``, divided by ``per`` if set, is within the bounds.

    A document also passes if the denominator is zero or it has fewer than ``from_words`` words.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0

    def fails(self, metrics: Column) -> Column:
        value = (
            try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        is_out_of_bounds = coalesce(
            ~value.between(self.at_least, self.at_most), lit(False)
        )
        return is_out_of_bounds & (metrics["n_words"] >= self.from_words)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.25),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.01, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics for each ``text``, the names of its ``failed_rules`` and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_repeat_words`` (words
    covered by 8-grams that occur more than once), ``n_lines``, ``n_dup_lines``, ``n_bullet_lines`` and
    ``n_ellipsis_lines``. Line metrics exclude blank lines.

    Requires no shuffle or Python UDFs. All metrics are zero for null text. Rows are evaluated independently,
    including duplicates, and the added columns replace any with the same names.
    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _build_quality_expr(rules, stop_words))


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `apply_rules` marks as ``kept``, with their columns unchanged."""
    return docs.filter(_build_quality_expr(rules, stop_words)["kept"])


def _build_quality_expr(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """Build one expression for metrics and rule results, so each text is split once even after filter pushdown."""
    text = coalesce(col("text"), lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines,
            lambda lines: _evaluate_rules(
                _compute_metrics(text, words, lines, stop_words), rules
            ),
        ),
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }


def _evaluate_rules(metrics: dict[str, Column], rules: Sequence[Rule]) -> Column:
    if unknown := {
        name for rule in rules for name in (rule.measure, rule.per) if name
    } - set(metrics):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(metrics)}"
        )

    def with_rule_results(values: Column) -> Column:
        failures = array(*[when(rule.fails(values), rule.name) for rule in rules]).cast(
            "array<string>"
        )
        failed_rules = array_compact(failures)
        fields = [values[name].alias(name) for name in metrics]
        return struct(
            *fields,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return let(
        struct(*[value.cast("long").alias(name) for name, value in metrics.items()]),
        with_rule_results,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the string sort when all n-gram hashes are distinct."""
    hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda h: map_sliding_windows(h, REPEAT_WINDOW, xxhash64),
    )
    has_duplicate_hashes = size(array_distinct(hashes)) < size(words) - (
        REPEAT_WINDOW - 1
    )
    windows = transform(
        map_sliding_windows(words, REPEAT_WINDOW, joined),
        lambda text, i: struct(text.alias("text"), i.alias("start")),
    )
    return when(
        has_duplicate_hashes,
        let(let(sort_array(windows), _duplicate_window_starts), _count_covered_words),
    ).otherwise(0)


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets of duplicate windows in ascending order. ``windows`` must be sorted by text."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (get(windows, i - 1)["text"] == window["text"]) | (
            get(windows, i + 1)["text"] == window["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
