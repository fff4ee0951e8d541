"""Brute-force reference implementations for checking the library's Spark logic."""

import string

import numpy as np


def compute_clipping_stats(values) -> list:
    """Return the input count, retained count, number of 3-sigma clipping rounds, and the mean before and after."""
    retained = np.array(values, dtype=float)
    n_rounds = 0
    while retained.min() < retained.max():
        is_inlier = np.abs(retained - retained.mean()) <= 3 * retained.std(ddof=1)
        if is_inlier.all():
            break
        retained = retained[is_inlier]
        n_rounds = n_rounds + 1
    return [len(values), len(retained), n_rounds, np.mean(values), retained.mean()]


def edit_distance(source: str, target: str) -> int:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source.translate(lowercase_map), start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target.translate(lowercase_map)):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


def find_nearest_label(label: str, known, max_distance: int = 2) -> tuple:
    distance, suggestion = min(
        (edit_distance(label, candidate), candidate) for candidate in known
    )
    return (suggestion, distance) if distance <= max_distance else (None, None)


def split_line(line: str) -> list[str] | None:
    """Split a CSV line into fields character by character. Return ``None`` if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields
