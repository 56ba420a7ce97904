"""Small made-up tables for the corpus tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Columns that operations use inside; a table may bring its own of that name.
EXTRA = "score double, block int, spans string, component_id bigint, ids string"


def documents(spark, texts, extra: bool = False):
    """Rows of (doc_id, text), with or without columns of clashing names."""
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]
    if extra:
        return spark.createDataFrame([(*r, 0.5, 1, "x", 7, "y") for r in rows], f"{DOCUMENTS}, {EXTRA}")
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int) -> str:
    """Invented words, a line break after every twelfth."""
    pick = random.Random(seed)
    syllables = ["ra", "to", "mi", "ne", "su", "lo", "ke", "va", "di", "po", "é", "ß"]
    made = ["".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if i % 12 == 11 else " ") for i, w in enumerate(made)).strip()


# NULL and empty texts, white space of all kinds, rows without an id, repeated
# rows, and one very long text.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b "),
    (4, "one"),
    (5, "one"),
    (6, "ONE two"),
    (None, prose(1, 40)),
    (None, None),
    (7, prose(1, 40)),
    (7, prose(1, 40)),
    (8, "a " * 3000),
    (9, prose(2, 20000)),
    (10, "x" * 5000 + " " + "é" * 300),
]
