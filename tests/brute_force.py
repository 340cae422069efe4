"""Brute-force reference implementations of metrics, used to verify results in tests."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def area_under_roc(scores: Sequence[float], labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative (ties count as half)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
