"""Test the prefix-filtered join against a brute-force n-gram search."""

import re

from tallyworks.llm import decontamination
from tallyworks.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, lower_ascii, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
# These benchmark items are synthetic.
QUESTION = generate_text(50, 30).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:]) + " and more"),
    (3, "Two WORDS"),
    (4, "one"),
    (5, "five words in this item"),
    (5, "the same id again"),
    (6, "ha " * 20),
    (7, generate_text(51, 60, vocabulary=2)),
    (8, None),
    (9, "?!"),
    (None, "an item without id"),
]
ROWS = [
    *EDGE_CASE_DOCS,
    (1, " ".join(QUESTION[:13])),
    (2, " ".join(QUESTION[:12])),
    (3, generate_text(1, 20) + " " + ",\n".join(QUESTION).upper() + "_tail"),
    (4, generate_text(2, 247) + " " + " ".join(QUESTION[17:])),
    (5, generate_text(2, 248) + " " + " ".join(QUESTION[17:])),
    (6, " ".join(QUESTION[:12] + ["gap"] + QUESTION[12:24])),
    (7, "five words in this; five words in this item, the same id again"),
    (8, "ha " * 30_000),
    (9, generate_text(3, 200_000) + " an item without id"),
    (None, "one"),
    *[(11, "one two words")] * 2,
    (11, "clean"),
    *((n, generate_text(n, 150, vocabulary=2)) for n in range(100, 130)),
]


def extract_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_expected_result(doc_id, text):
    ngram_index = {}
    for item_id, words in (
        (item_id, extract_words(item_text)) for item_id, item_text in ITEMS
    ):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


def test_contamination_matches_brute_force_search(cluttered, many_partitions):
    expected = [compute_expected_result(*row) for row in ROWS]
    assert [row[-1] for row in expected if row[0] in (4, 5)] == [True, False]
    assert_rows(
        find_contamination(cluttered(ROWS), cluttered(ITEMS, BENCHMARK_SCHEMA)),
        expected,
    )


def test_drops_only_contaminated_rows_when_filters_are_saturated(
    cluttered, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BYTES", 32)
    docs_df = cluttered(ROWS)
    clean_df = drop_contaminated(docs_df, cluttered(ITEMS, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in ROWS if not compute_expected_result(*row)[-1]],
    )


def test_empty_tables(cluttered):
    result_df = find_contamination(
        cluttered([(1, "one")]), cluttered([], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df, [(1, 1, 0, [], False)])
    assert (
        find_contamination(cluttered([]), cluttered(ITEMS, BENCHMARK_SCHEMA)).collect()
        == []
    )
