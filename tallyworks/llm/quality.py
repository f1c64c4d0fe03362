"""Document quality filtering with short-circuit rule evaluation.

A document is kept if no rule rejects it, so rule order affects only the cost, not the outcome.
Rules are profiled on a sample and ordered by rejections per second. Each rule is evaluated only
on the documents that passed the previous ones.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    Batches,
    Columns,
    make_arrow_udf,
    slice_batches,
    map_batches,
    slice_bounds,
)
from tallyworks.llm.quality_measures import Measures
from tallyworks.llm.rows import select_id_and_text

SAMPLE_ROWS = 2000

_ROWS_PER_PROFILE = 500


class QualityRule(NamedTuple):
    """A named predicate that returns a boolean mask of the texts to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


class RuleProfile(NamedTuple):
    """A rule's CPU time and rejection mask on the sampled documents."""

    seconds: float
    rejected: np.ndarray


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

DEFAULT_RULES = (
    QualityRule("too_few_words", lambda m: m.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    QualityRule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    QualityRule("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    QualityRule("mostly_capitals", lambda m: 2 * m.n_capitals > m.n_letters),
    QualityRule("few_lettered_words", lambda m: 2 * m.n_lettered_words < m.n_words),
    QualityRule(
        "odd_word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    ),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> dict[str, RuleProfile]:
    """Profile each rule independently on a uniform sample of about ``sample_rows`` documents."""

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            for rule in rules:
                start_time = time.thread_time()
                rejected = rule.rejects(Measures(batch["text"]))
                yield [rule.name], [time.thread_time() - start_time], [rejected]

    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample_df = docs.select(F.col("text").cast("string")).sample(fraction, seed=0)
    # Avoid tiny batches, where per-call overhead would dominate the timings.
    sample_df = sample_df.repartition(max(sample_rows // _ROWS_PER_PROFILE, 1))
    stats_df = map_batches(
        sample_df,
        profile_batches,
        "rule string, seconds double, rejected array<boolean>",
    )
    profiles = {rule.name: RuleProfile(0.0, np.zeros(0, bool)) for rule in rules}
    for name, seconds, rejected in stats_df.collect():
        acc = profiles[name]
        profiles[name] = RuleProfile(
            acc.seconds + seconds, np.append(acc.rejected, rejected)
        )
    return profiles


def order_rules(
    rules: Sequence[QualityRule], profiles: Mapping[str, RuleProfile]
) -> list[QualityRule]:
    """Order rules greedily by additional rejections per second, breaking ties by lowest cost."""
    pending, ordered_rules = list(rules), []
    remaining = np.True_

    def score_rule(rule: QualityRule) -> tuple[float, float]:
        seconds, rejected = profiles[rule.name]
        return np.count_nonzero(rejected & remaining) / max(seconds, 1e-9), -seconds

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered_rules.append(best)
        remaining = remaining & ~profiles[best.name].rejected
    return ordered_rules


def find_first_failed_rules(
    measures: Measures, rules: Sequence[QualityRule]
) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null if none does."""
    names = np.full(len(measures.texts), None, object)
    remaining = np.arange(len(names))
    for rule in rules:
        if len(remaining) and (rejected := rule.rejects(measures)).any():
            names[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
            measures = measures.only(~rejected)
    return pa.array(names, pa.string())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``Measures`` in ``report``, ``rejected_by`` and ``kept``.

    Reported metrics are computed for all documents, the others only when a rule needs them. If
    several rules fail, ``rejected_by`` depends on the profiled rule order; ``kept`` does not.

    A null or empty text has no words, so the default rules reject it. Rows with a null or duplicate
    ``doc_id`` are evaluated like any other. Empty input returns no rows. Other columns are ignored.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))

    def evaluate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            measures = Measures(batch["text"])
            metrics = [getattr(measures, name) for name in report]
            rejected_by = find_first_failed_rules(measures, ordered_rules)
            yield batch["doc_id"], *metrics, rejected_by, rejected_by.is_null()

    long_fields = ", ".join(f"{name} long" for name in ["doc_id", *report])
    return map_batches(
        select_id_and_text(docs),
        evaluate_batches,
        f"{long_fields}, rejected_by string, kept boolean",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` keeps, with all columns and no shuffle."""
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))

    def passes_rules(texts: pa.Array) -> pa.Array:
        chunks = (Measures(texts[start:end]) for start, end in slice_bounds(texts))
        return pa.concat_arrays(
            [
                find_first_failed_rules(chunk, ordered_rules).is_null()
                for chunk in chunks
            ]
        )

    passes_rules_udf = make_arrow_udf(docs.sparkSession, passes_rules, "boolean")
    return docs.filter(passes_rules_udf(F.col("text").cast("string")))
