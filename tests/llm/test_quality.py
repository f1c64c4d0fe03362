"""Test that quality metrics are exact and rule order affects cost, not which rows are kept."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyworks.llm import jobs
from tallyworks.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    RuleProfile,
    drop_low_quality,
    find_first_failed_rules,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from tallyworks.llm.quality_measures import Measures
from tallyworks.llm.rows import load_corpus_table
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, generate_text, split_on_whitespace

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 9),
    "repeated_phrases": "aa bb cc dd ee " + generate_text(1, 39) + " aa bb cc dd ee",
    "repeated_lines": "\n".join(
        ["yes", "no", "yes", "yes", "no", "no", "yes", generate_text(2, 12)]
    ),
    "many_symbols": generate_text(3, 40).replace(" ", "# "),
    "mostly_capitals": generate_text(4, 40).upper(),
    "few_lettered_words": " ".join(map(str, range(100, 140))),
    "odd_word_length": " ".join("abcdefghijklmnop"),
}
ROWS = [
    *EDGE_CASE_DOCS,
    *enumerate(LOW_QUALITY_TEXTS.values()),
    (20, generate_text(5, 10)),
    (21, "aa bb cc dd ee " + generate_text(1, 40) + " aa bb cc dd ee"),
    (22, generate_text(6, 500_000)),
    *((n, generate_text(n, n, vocabulary=3)) for n in range(30, 70)),
]


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_cascade_matches_exhaustive_rule_evaluation(cluttered):
    measures = Measures(pa.array([text for _, text in ROWS]))
    keep_mask = ~np.any([rule.rejects(measures) for rule in DEFAULT_RULES], axis=0)
    assert {20, 21, 22} <= {
        doc_id for (doc_id, _), keep in zip(ROWS, keep_mask) if keep
    }
    docs_df = cluttered(ROWS)
    assert_rows(
        evaluate_quality(docs_df, report=METRIC_COLUMNS).drop("rejected_by"),
        [
            (n, *compute_expected_metrics(text), keep)
            for (n, text), keep in zip(ROWS, keep_mask.tolist())
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [r for r, keep in zip(ROWS, keep_mask) if keep],
    )


def test_each_rule_rejects_its_sample_regardless_of_order():
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        measures = Measures(
            pa.array([*LOW_QUALITY_TEXTS.values(), generate_text(9, 100)])
        )
        assert find_first_failed_rules(measures, rules).to_pylist() == [
            *LOW_QUALITY_TEXTS,
            None,
        ]


def test_later_rules_skip_rejected_rows():
    evaluated_texts = []

    def spy_rule(measures):
        evaluated_texts.extend(measures.texts.to_pylist())
        return measures.n_words > 100

    rules = [
        QualityRule("short", lambda measures: measures.n_words < 2),
        QualityRule("watch", spy_rule),
    ]
    find_first_failed_rules(Measures(pa.array(["a", "b c", None])), rules)
    assert evaluated_texts == ["b c"]


def test_rules_are_ordered_by_new_rejections_per_second():
    profiles = {
        "costly": RuleProfile(10.0, np.array([1, 1, 1, 1, 0], bool)),
        "redundant": RuleProfile(1.5, np.array([1, 1, 0, 0, 0], bool)),
        "cheap": RuleProfile(1.0, np.array([1, 1, 0, 0, 0], bool)),
        "rare": RuleProfile(2.0, np.array([0, 0, 0, 0, 1], bool)),
    }
    ordered_rules = order_rules(
        [QualityRule(name, None) for name in profiles], profiles
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "rare",
        "costly",
        "redundant",
    ]


def test_profiling_estimates_selectivity_from_a_bounded_sample(cluttered):
    docs_df = cluttered(
        [(n, generate_text(n, 5 if n % 4 == 0 else 20)) for n in range(2000)]
    )
    seconds, rejected = profile_rules(docs_df, DEFAULT_RULES, sample_rows=400)[
        "too_few_words"
    ]
    assert seconds > 0 and 300 < len(rejected) < 500 and 0.15 < rejected.mean() < 0.35


def test_empty_table(cluttered):
    assert evaluate_quality(cluttered([]), report=METRIC_COLUMNS).collect() == []
    assert drop_low_quality(cluttered([])).collect() == []


def test_quality_results_match_labels(spark, sample_dir):
    labels_df = load_corpus_table(spark, sample_dir, "labels")
    results = (
        jobs.evaluate_document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.kept != row.base_failed for row in results if row.quality == 1)
    assert np.mean([row.kept for row in results if row.quality == 0]) < 0.1
