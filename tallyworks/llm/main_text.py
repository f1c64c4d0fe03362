"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Labelled pages are used to estimate the probability that each kind of word or tag belongs to the
article. Words score that probability (positive) and tags score its logarithm (negative). A single
linear scan then finds the contiguous region with the highest sum.

A token's kind includes its zone: inside or outside the most likely article container. The
container is identified from semantic markup, falling back to text density.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    rows_to_columns,
)
from tallyworks.llm.html_tokens import (
    BLOCK_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    Token,
    tokenize_page,
)
from tallyworks.llm.rows import select_page_columns

MAX_TRAINING_PAGES = 10_000

# (zone, is_word, category of the tag or enclosing element). There are fewer than 500 kinds.
TokenKind = tuple[str, bool, str]

_PRIOR_STRENGTH = 20
_MIN_TAG_PROBABILITY = 0.02
_HEADLINE_BONUS = 2
_MAX_SCORED_ANCESTORS = 3
_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


def _prior_probability(kind: TokenKind) -> float:
    """Return the prior probability that a token of this kind belongs to the article."""
    zone, is_word, name = kind
    if zone.startswith("inside"):
        return 0.95
    if zone == "outside marked":
        return 0.001 if is_word else 0.1
    if name == "h1":
        return 0.8
    if is_word:
        return 0.01 if name == "link" else 0.04
    return {"inline": 0.7, "p": 0.3}.get(name, 0.1)


def find_marked_article(page: Page) -> Element | None:
    """Return the element that semantic markup identifies as the article or main content, if any."""
    candidates = [
        e for e in page.elements if not e.is_furniture and e.end - e.first > 2
    ]
    for name, hint in (("article", "itemprop=articlebody"), ("main", "role=main")):
        if matches := [e for e in candidates if e.name == name or hint in e.hints]:
            return max(
                matches, key=lambda element: (element.has_headline, element.plain_words)
            )
    return None


def _find_densest_element(page: Page) -> Element:
    """Return the element with the highest depth-weighted word count, boosting ``h1`` parents."""
    scores: Counter[Element] = Counter({page.elements[0]: 0})
    for token in page.tokens:
        if token.words and not token.in_link and not token.element.is_furniture:
            block = token.element.block
            ancestor = block.parent if block.name in PARAGRAPH_TAGS else block
            for distance in range(1, _MAX_SCORED_ANCESTORS + 1):
                if ancestor:
                    scores[ancestor] += token.words / distance
                    ancestor = ancestor.parent
    for headline_parent in {
        element.parent for element in page.elements if element.name == "h1"
    }:
        scores[headline_parent] *= _HEADLINE_BONUS
    return max(scores, key=scores.get)


def _classify_tokens(
    page: Page, article: Element | None
) -> Iterator[tuple[int, TokenKind, int]]:
    """Yield (index, kind, count) per scored token. Boilerplate counts as one tag with no words."""
    container, method = (
        (article, "marked") if article else (_find_densest_element(page), "dense")
    )
    zones = f"outside {method}", f"inside {method}"
    for index, token in enumerate(page.tokens):
        element = token.element
        zone = zones[container.first <= index < container.end]
        if element.is_furniture:
            if index == element.first and not element.parent.is_furniture:
                yield index, (zone, False, "furniture"), 1
        elif token.text is None:
            yield index, (
                zone,
                False,
                element.name if element.name in BLOCK_TAGS else "inline",
            ), 1
        elif token.words:
            yield index, (
                zone,
                True,
                "link" if token.in_link else element.block.name,
            ), token.words


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum-sum subarray; empty if no score is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_range = running_sum, (start, end)
    return best_range


def _render_text(tokens: Sequence[Token]) -> str:
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.text is None:
            if token.element.name in BLOCK_TAGS:
                blocks.append([])
        elif not token.element.is_furniture:
            blocks[-1].append(token.text)
    lines = (
        _WHITESPACE_PATTERN.sub(" ", "".join(block)).strip()
        for block in blocks
        if block
    )
    return "\n".join(filter(None, lines))


def extract_article_text(
    html: str | None, token_probs: Mapping[TokenKind, float]
) -> str:
    """Return the text of a page's highest-scoring region."""
    page = tokenize_page(html)
    scores = [0.0] * len(page.tokens)
    for index, kind, count in _classify_tokens(page, find_marked_article(page)):
        prob = token_probs.get(kind) or _prior_probability(kind)
        is_word = kind[1]
        scores[index] = (
            count * prob if is_word else math.log(max(prob, _MIN_TAG_PROBABILITY))
        )
    start, end = find_max_subarray(scores)
    return _render_text(page.tokens[start:end])


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Label a sample of about ``max_pages`` pages for ``estimate_token_probabilities``.

    Labels come from each page's article markup; pages without it are dropped.
    """

    def label_pages(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "html"):
            for html in batch["html"].to_pylist():
                page = tokenize_page(html)
                if article := find_marked_article(page):
                    first_token = page.tokens[article.first]
                    last_token = page.tokens[article.end - 1]
                    yield html, first_token.position, last_token.position + 1

    sample_df = select_page_columns(pages).sample(
        min(max_pages / max(pages.count(), 1), 1.0), seed=0
    )
    schema = "html string, article_start long, article_end long"
    return map_batches(
        sample_df, lambda batches: rows_to_columns(label_pages(batches)), schema
    )


def estimate_token_probabilities(labelled_df: DataFrame) -> dict[TokenKind, float]:
    """Estimate the probability that each token kind belongs to the article.

    ``labelled_df`` has ``html`` and the article's character range, from ``article_start`` to
    ``article_end`` (exclusive); rows with nulls are dropped. Pages with article markup are also
    counted using the text density fallback, to learn weights for pages without such markup.
    """

    def count_token_kinds(batches: Batches) -> Iterator[Columns]:
        counts: Counter[tuple] = Counter()
        for batch in slice_batches(batches, "html"):
            for html, start, end in zip(*batch.to_pydict().values()):
                page = tokenize_page(html)
                for article in {find_marked_article(page), None}:
                    for index, kind, count in _classify_tokens(page, article):
                        counts[
                            *kind, start <= page.tokens[index].position < end
                        ] += count
        yield from rows_to_columns((*key, total) for key, total in counts.items())

    valid_df = labelled_df.select("html", "article_start", "article_end").dropna()
    schema = "zone string, is_word boolean, name string, in_article boolean, count long"
    totals_df = (
        map_batches(valid_df, count_token_kinds, schema)
        .groupBy("zone", "is_word", "name")
        .agg(F.expr("sum(if(in_article, count, 0))"), F.sum("count"))
    )
    return {
        tuple(kind): (n_in_article + _PRIOR_STRENGTH * _prior_probability(kind))
        / (total + _PRIOR_STRENGTH)
        for *kind, n_in_article, total in totals_df.collect()
    }


def extract_main_text(
    pages: DataFrame, token_probs: Mapping[TokenKind, float]
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` (in code points) for each row.

    Menus, ads, forms and comments inside the highest-scoring region are removed. Character
    references are decoded, ASCII whitespace in a block is collapsed to one space, and the trimmed
    blocks are joined with newlines; ``<br>`` ends a block. Ties go to the first region.

    Null HTML and pages without an article yield empty text. Unclosed and unmatched tags are
    tolerated, and runtime is linear in page size. Null and duplicate ids and URLs pass through,
    empty input returns no rows, and other columns are ignored.
    """

    def extract_texts(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_article_text(html, token_probs)
                for html in batch["html"].to_pylist()
            ]
            yield batch["page_id"], batch["url"], texts, list(map(len, texts))

    schema = "page_id long, url string, text string, n_chars long"
    return map_batches(select_page_columns(pages), extract_texts, schema)
