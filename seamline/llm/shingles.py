"""Compute 64-bit hashes of the words and word n-grams (shingles) in a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from seamline.llm.ragged import Ragged, ranges

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_each(strings: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def hash_words(
    texts: pa.Array, hash_fn: Callable[[pa.BinaryArray], np.ndarray] = hash_each
) -> Ragged:
    """Hash each text's words after ASCII lowercasing. ``hash_fn`` receives each distinct word in the batch once."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    indices = Ragged.of(encoded.indices.to_numpy(), tokens.value_lengths().to_numpy())
    indices = indices.where(indices.values != encoded.dictionary.index(b"").as_py())
    return Ragged(hash_fn(encoded.dictionary)[indices.values], indices.offsets)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter non-empty text yields one shingle."""
    padded_words, starts = words.padded(width - 1, 0)
    n_windows = len(padded_words) - width + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += padded_words[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    lengths = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged.of(hashes[ranges(starts, lengths)], lengths).distinct()
