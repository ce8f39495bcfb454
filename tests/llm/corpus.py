"""Small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc id content lines line size score kept rate copies topic pool ids fingerprint root "
    "matches n_tokens n_words held_out sketch language list_no rank first removed"
).split()

_STOP_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich für".split(),
}
_SYLLABLES = {
    "en": "th er on an re he ing ed nd ly".split(),
    "de": "sch ung keit ein ge ber lich ä ü ö".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words\n",
    "ÀÉ İ ß K 漢字 😀 a b c \x1c\x85 nul\x00byte",
    "we'll see, they're  \n\n done <|endoftext|> x<|endoftext|><|endof 12,5 !!",
    "x" * 5000,
    "Long text. " * 30_000,
]


def generate_prose(
    seed: int, n_words: int = 120, lang: str = "en", line_words: int = 30
) -> str:
    """Generate deterministic sentences from synthetic words and real stop words."""
    rng = random.Random(f"{lang}{seed}")
    words = []
    for position in range(1, n_words + 1):
        if rng.random() < 0.35:
            word = rng.choices(_STOP_WORDS[lang], [1 / rank for rank in range(1, 11)])[
                0
            ]
        else:
            word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = word.capitalize() if position % 10 == 1 else word
        words.append(
            word + "." * (position % 10 == 0) + " \n"[position % line_words == 0]
        )
    return "".join(words).strip()


def make_document_rows(texts, lang: str = "en", source: str = "web") -> list[tuple]:
    """Build rows matching ``DOCUMENTS_SCHEMA``, with sequential IDs starting at 0."""
    return [
        (n, text, lang, source, text and len(text) or 0) for n, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a duplicate row, a reused ID and nulls in every column."""
    duplicate_row = (100, generate_prose(100), "en", "web", 1)
    return [
        *make_document_rows(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (101, generate_prose(101), "en", "web", 1),
        (101, generate_prose(102), "de", None, 1),
        (None, generate_prose(103), None, "web", None),
        (None, None, None, None, None),
    ]


def random_texts(
    fragments, count: int, max_fragments: int, separator: str = ""
) -> list[str]:
    """Generate texts by joining random fragments, using a fixed seed for reproducibility."""
    rng = random.Random(0)
    sizes = (rng.randint(0, max_fragments) for _ in range(count))
    return [separator.join(rng.choices(fragments, k=size)) for size in sizes]
