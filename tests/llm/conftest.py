"""Small tables that the corpus tests build, odd rows included."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: ``prose(seed, words)`` gives the same words for the same seed."""
    syllables = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()

    def make(seed: int, words: int = 80) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """NULL, empty and blank texts, one word, repeated rows, a long text, and letters outside ASCII."""
    return [None, "", " \t\n", "word", prose(1), prose(1), prose(2, 30_000), "Ünïcode ça va bien " * 15]
