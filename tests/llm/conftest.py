"""Small documents for the tests of the text operators. All texts here are
made up for the tests."""

from __future__ import annotations

import random

import pytest
from made_texts import SCHEMA, prose

@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """NULL, empty, blank and very long texts, repeats, ties and plain prose."""
    rng = random.Random(3)
    passage = prose(rng, 70)
    plain = [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    return [None, "", " \n\t ", "one", "a b", "same words " * 4000, "x" * 30000, *plain, plain[3], plain[3], plain[5] + " more",
            passage, plain[7] + passage + plain[8], passage[5:] + "\n" + passage, "\n".join(["same line here", "other"] * 9),
            "\x00 \x1c\x1dodd\x85bytes    ", "end\n", "Ä ä ẞ",
            "It's <|endoftext|>x, \"He,'LL go…\" A1b2,3.4 -- e\u0301, İI\u0307 K. <|ENDOFTEXT|>"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    rows = [(i * 7 % 61, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(odd_texts)]
    assert len({r[0] for r in rows}) == len(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
