"""Synthetic posts with a known signal for a model to learn."""

import math

WORD_VECTORS = [
    ("good", 0, [4.0, 0.0]),
    ("bad", 1, [-4.0, 1.0]),
    ("news", 2, [0.0, 3.0]),
    ("unused", 3, [1.0, 1.0]),
]


def planted_post(i: int) -> tuple:
    """Return a synthetic post whose score depends only on the author and one title word."""
    title = ("Good news", "Bad news!", "")[i % 3]
    author = {0: None, 1: "[UNK]"}.get(i % 10, f"author{i % 10}")
    score = int(math.expm1(1 + 2 * (i % 10 > 5) + (i % 3 == 0)))
    return (
        i,
        title,
        f"site{i % 7}.example",
        score,
        1_600_000_000 + i * 9973 if i else None,
        0,
        author,
    )
