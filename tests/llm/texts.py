"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "ONE two",
    "É é Straße ΣΟΦΟΣ İstanbul 東京 🙂 a\N{NO-BREAK SPACE}b",
    "nul\0byte, _under_score_ and\x1cseparators\x7f!",
    "same " * 300,
]


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeghiklmnorstué", k=rng.randint(2, 9)))
        for _ in range(size)
    ]


def generate_text(
    rng: random.Random, num_words: int, vocab: list[str] = vocabulary(3_000)
) -> str:
    return " ".join(rng.choices(vocab, k=num_words))


def sort_by_repr(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by repr so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
