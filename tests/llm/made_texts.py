"""Made-up prose for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    vocabulary = [a + b for a in "ba do ke li mu na".split() for b in "r st x yë zo".split()] + ["The", "of", "a"]
    return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", ", ", ". "]) for _ in range(words))
