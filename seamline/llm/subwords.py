"""Lossless batch subword encoding, for models that need an open vocabulary but not a specific tokenization."""

import string

import numpy as np
import pyarrow as pa

from seamline.llm.byte_pairs import MAX_SHORT_PIECE_BYTES, Vocabulary
from seamline.llm.ragged import Ragged, run_start_mask, ranges

# Character class of each byte. Unlisted bytes, including those of non-ASCII characters, count as letters.
_LETTER, _SPACE = 0, 1
_CHAR_CLASSES = [
    " ",
    string.digits,
    string.punctuation,
    bytes([*range(32), 127]).decode(),
]
_BYTE_CLASS_TABLE = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES, _SPACE) if chr(byte) in chars),
        _LETTER,
    )
    for byte in range(256)
)


def encode_subwords(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode each text as token ids that decode back to exactly that text.

    Texts are pre-tokenized into runs of one character class, including any leading spaces. This approximates the
    tokenizer's own pre-tokenization without a regular expression. Very long runs are encoded in chunks.
    """
    text_bytes = Ragged.from_binary(texts)
    byte_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[1:] &= byte_classes != _SPACE
    is_boundary[text_bytes.offsets] = True
    boundaries = _split_long_runs(np.flatnonzero(is_boundary))
    ids = vocabulary.encode(Ragged(text_bytes.values, boundaries).to_binary())
    return Ragged(
        ids.values.astype(id_type(vocabulary.size)),
        ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
    )


def id_type(n_tokens: int) -> np.dtype:
    """Return the smallest dtype that fits every token id plus one extra id."""
    return np.min_scalar_type(n_tokens)


def _split_long_runs(boundaries: np.ndarray) -> np.ndarray:
    long_runs = np.flatnonzero(np.diff(boundaries) > MAX_SHORT_PIECE_BYTES)
    n_splits = (
        boundaries[long_runs + 1] - boundaries[long_runs] - 1
    ) // MAX_SHORT_PIECE_BYTES
    run_ids = np.repeat(long_runs, n_splits)
    return np.insert(
        boundaries,
        run_ids + 1,
        boundaries[run_ids]
        + MAX_SHORT_PIECE_BYTES * ranges(np.ones_like(long_runs), n_splits),
    )
