"""Small corpora for the tests, with odd rows and columns whose names clash with internal ones."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "über", "grass", "wind", "mill", "copper", "lantern", "ash", "oak", "tide", "hollow", "fern",
         "gravel", "harbour", "kiln", "meadow", "north", "pebble", "quarry", "reed", "saddle", "thistle", "valley"]
SCHEMA = "doc_id long, text string, source string, size long, row string, bits int, doc string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


def corpus(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], 7, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Copies, near copies, shared passages, a long text, blanks and nulls."""
    rng = random.Random(seed)
    base, shared = prose(rng, 120), prose(rng, 40)
    texts = [base, base, base.replace("river", "RIVER"), base[:300] + "changed" + base[300:], None, "", " \n\t", "ash",
             prose(rng, 30) + shared, shared + prose(rng, 25), shared, "oak " * 200, prose(rng, 4000), "\x00a" * 90, None]
    return texts + [prose(rng, rng.randint(1, 80)) for _ in range(12)]
