from collections import Counter

import pytest

from meterbook.llm import queries
from meterbook.llm.quality_rules import Rule, apply_rules, filter_by_quality_rules
from tests.comparison import assert_equals_sql
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    passage = generate_text(7, 9)
    rows = [
        *make_edge_case_rows(),
        (100, f"{passage} x y {passage} z"),
        (101, "a\n\n \na\na \n \na\r\na"),
        (102, "w " * 9),
    ]
    actual_df = apply_rules(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", *MEASURES
    )
    assert_same_rows(actual_df, [(doc_id, *measure(text)) for doc_id, text in rows])


def test_sample_metrics_match_sql_reference(spark, sample_dir):
    result_df = queries.quality_rule_results(spark, sample_dir)
    assert_equals_sql(
        result_df.drop("kept", "failed_rules"), queries.RULE_MEASURES_SQL, sample_dir
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 7).replace("\n", " ") for seed in range(12)]
    # Each text deliberately violates only the rule named by its key.
    texts = {
        "": generate_text(1),
        "too_short": generate_text(1, 19),
        "repeated_passages": generate_text(1, 60).replace("\n", " ") * 2,
        "word_length": " ".join(f"the {i:030d}" for i in range(30)),
        "symbols": generate_text(1).replace(" ", " #", 80),
        "few_stop_words": " ".join(f"w{i}" for i in range(60)),
        "repeated_lines": "".join(f"{line}\nhome\nmenu\n" for line in lines),
        "bullet_lines": "".join(f"- {line}\n" for line in lines),
        "ellipsis_lines": "".join(f"{line}...\n" for line in lines),
    }
    actual = (
        apply_rules(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in actual] == list(texts)
    assert [row.doc_id for row in actual if row.kept] == [0]


def test_custom_rules_filter_without_modifying_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (2, "a b c"), (3, None)])
    )
    filtered_df = filter_by_quality_rules(
        docs_df, [Rule("two_words", "n_words", at_least=2, at_most=2)]
    )
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    assert filter_by_quality_rules(docs_df, []).count() == 4
    assert filter_by_quality_rules(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="unknown measures"):
        apply_rules(docs_df, [Rule("odd", "n_vowels")])


def test_plan_avoids_python_udfs_shuffles_and_redundant_word_splits(spark, sample_dir):
    plan = (
        queries.quality_rule_results(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "Generate"))
    assert plan.count("regexp_extract_all(coalesce(text") <= 2
