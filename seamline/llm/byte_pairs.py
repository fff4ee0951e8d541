"""A byte-level BPE vocabulary with batch encoding and decoding."""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from seamline.llm.ragged import Ragged

# Pieces up to this many bytes use vectorized merging, one merge per iteration. Longer pieces each use a heap.
MAX_SHORT_PIECE_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Token-to-rank mapping. Within a piece, the adjacent pair with the lowest rank merges first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.size = max(ranks.values()) + 1

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.StringArray) -> Ragged:
        """Return the token IDs of each piece. Duplicate pieces are encoded only once."""
        distinct = pieces.dictionary_encode()
        piece_bytes = Ragged.from_binary(distinct.dictionary)
        ids = np.full(len(piece_bytes.values), -1, np.int32)
        self._merge_short(piece_bytes, ids)
        for piece_index in np.flatnonzero(piece_bytes.lengths > MAX_SHORT_PIECE_BYTES):
            merged_ids = self._merge_long(piece_bytes[piece_index].tobytes())
            ids[piece_bytes.offsets[piece_index] :][: len(merged_ids)] = merged_ids
        return (
            Ragged(ids, piece_bytes.offsets)
            .where(ids >= 0)
            .take(distinct.indices.to_numpy())
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated token bytes of each list, or null if it contains a null or unknown ID."""
        flat_ids = Ragged.of(
            ids.flatten().fill_null(-1).to_numpy(),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        token_indices = np.where(
            (flat_ids.values >= 0) & (flat_ids.values < self.size),
            flat_ids.values,
            self.size,
        )
        tokens = Ragged.from_binary(self._tokens.take(token_indices))
        decoded = Ragged(tokens.values, tokens.offsets[flat_ids.offsets]).to_binary()
        return decoded.take(
            pa.array(np.arange(len(ids)), mask=flat_ids.sums(tokens.lengths == 0) > 0)
        )

    def _merge_short(self, piece_bytes: Ragged, result: np.ndarray) -> None:
        """Encode short pieces into ``result``, batched by descending length. A merge moves a piece to the next batch.

        Every row of ``ids`` ends in a sentinel ID that never merges. Index -1 wraps around to the same sentinel.
        """
        lengths = piece_bytes.lengths
        max_length = lengths[lengths <= MAX_SHORT_PIECE_BYTES].max(initial=0)
        starts, ids, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length + 1), np.int32
        )
        for length in range(max_length, 0, -1):
            new_starts = piece_bytes.offsets[:-1][lengths == length]
            new_ids = np.full((len(new_starts), length + 1), self.size, np.int32)
            new_ids[:, :-1] = self._byte_ids[
                piece_bytes.values[new_starts[:, None] + np.arange(length)]
            ]
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._merged(new_ids, np.roll(new_ids, -1, axis=1))]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_MERGE
            result[starts[done, None] + np.arange(length)] = ids[done, :-1]

            keep_mask = ~done[:, None] & (
                np.arange(length + 1) != merge_pos[:, None] + 1
            )
            ids = ids[keep_mask].reshape(-1, length)
            ranks = ranks[keep_mask].reshape(-1, length)
            starts = starts[~done]
            merge_pos = merge_pos[~done]
            min_ranks = min_ranks[~done]
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._merged(min_ranks, ids[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._merged(
                ids[rows, merge_pos - 1], min_ranks
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a piece using a linked list of tokens indexed by byte offset. Skip stale heap entries on pop."""
        length = len(piece)
        next_start = list(range(1, length + 2))
        prev_start = list(range(-1, length))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_start[start] < length:
                stop = next_start[next_start[start]]
                if (rank := self.ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop))

        for start in range(length):
            push_candidate(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self.ranks[piece[start:stop]]
            for start, stop in enumerate(next_start[:length])
            if stop
        ]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair of tokens, or ``_NO_MERGE``."""
        pairs, merged_ids = self._merges
        return merged_ids[
            pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        merges = {
            self.ranks[token[:split_pos]] << 32 | self.ranks[token[split_pos:]]: rank
            for token, rank in self.ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in self.ranks and token[split_pos:] in self.ranks
        }
        return pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), _NO_MERGE], np.int32
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.size + 1)],
            pa.binary(),
        )
