"""Language-independent text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from seamline.llm.ragged import Ragged
from seamline.llm.shingles import hash_words, shingle_sets

# Byte categories. Each produces one signal: its byte count per word.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]",
    "symbols": b"#*$%&@^~",
    "separators": b"|/\\_-",
    "markup": b"<>{}=+`",
    "line_ends": b"\n",
    "controls": bytes([*range(9), *range(14, 32), 127]),
}

# Word n-gram sizes. Each produces one signal: the fraction of n-grams that duplicate an earlier one.
REPEAT_WIDTHS = (1, 2, 5)

# Byte category signals, repetition signals and the word count.
N_SIGNALS = len(BYTE_KINDS) + len(REPEAT_WIDTHS) + 1

_KIND_OF_BYTE = np.array(
    [[byte in category for category in BYTE_KINDS.values()] for byte in range(256)],
    float,
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. The first column is ``log1p`` of the word count."""
    words = hash_words(texts)
    text_bytes = Ragged.from_binary(texts)
    n_words = words.lengths
    category_counts = (
        np.array(
            [
                np.bincount(text_bytes[row], minlength=256)
                for row in range(len(text_bytes))
            ]
        )
        @ _KIND_OF_BYTE
    )
    repeat_ratios = [
        1 - shingle_sets(words, width).lengths / np.maximum(n_words - width + 1, 1)
        for width in REPEAT_WIDTHS
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(category_counts / np.maximum(n_words, 1)[:, None]),
            *repeat_ratios,
        ]
    )
