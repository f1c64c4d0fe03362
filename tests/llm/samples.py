"""Synthetic test texts and pure-Python reference implementations of the shared helpers."""

import random
import re
import string
import struct

DOCS = "doc_id long, text string"
PAGES = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    kept n_words component_id node text_key wanted_id wanted_key start length ids pool content
    payload original host path rule verdict word row token score tree fingerprint contaminated
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a line break after every twelfth word."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    words = (
        "".join("aeioustrnl"[int(digit)] for digit in f"{n:04d}") for n in word_ids
    )
    return "".join(
        word + " \n"[index % 12 == 11] for index, word in enumerate(words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "É é ß İ 東京 🙂 no break　wide   x\u0085y \x1c z",
    "a\x00b c\x00 it's 'll we'Re 12,345.6 end.\n\n\nNext!  ?",
    "before <|endoftext|> after<|endoftext|>",
    "line\nline\n \n \nline\r\nline",
    "x" * 3000,
    " " * 500 + "y",
]

EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (None, generate_text(1, 40)),
    (None, None),
    (-5, generate_text(2, 30)),
    (2**62, generate_text(3, 30)),
    (9100, generate_text(4, 50)),
    (9100, generate_text(4, 50)),
    (9100, generate_text(5, 20)),
]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))
