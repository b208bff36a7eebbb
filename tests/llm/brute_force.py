"""Brute-force reference implementations of operators, shared by several tests."""

from hashlib import sha256

import numpy as np


def find_runs_brute_force(
    words: list[bytes], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of every run by comparing the text with itself at every offset."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def summarize_runs(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = find_runs_brute_force(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    return (
        len(runs),
        *(
            [*longest_run, 1000 * longest_run[1] // longest_run[2]]
            if runs
            else [None] * 4
        ),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        sha256(
            b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)
        ).hexdigest(),
    )
