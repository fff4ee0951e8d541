"""Filter and verify candidate pairs between two size-bounded cells of shingle sets, without emitting the pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seamline.llm.prefixes import SimilarityConfig
from seamline.llm.ragged import Ragged, runs
from seamline.tasks import Batches

LINKS_SCHEMA = "digest binary, node long, root long, n_links long"

# Shingles shared by more than this fraction of a tile's pairs are counted by matrix product instead of pair by pair.
DENSITY_THRESHOLD = 1 / 256
CHUNK_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class Cell:
    """A block of distinct shingle sets. Each set's ``node`` is the smallest document id among its ``copies``."""

    digests: pa.Array
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    prefixes: np.ndarray
    shingles: Ragged

    @classmethod
    def of(cls, members: pa.StructArray) -> Cell:
        numeric_fields = (
            members.field(name).to_numpy()
            for name in ("node", "copies", "n_shingles", "prefix")
        )
        return cls(
            members.field("digest"),
            *numeric_fields,
            Ragged.from_lists(members.field("shingles")),
        )


def compare_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield one row per tile and linked set, with its number of linked documents and its smallest reachable node.

    A tile compares the cell ``ours`` with ``theirs``, or with itself if ``theirs`` is null.
    """
    for batch in batches:
        link_batches = []
        for left_members, right_members in zip(batch["ours"], batch["theirs"]):
            left = Cell.of(left_members.values)
            right = Cell.of(right_members.values) if right_members.is_valid else left
            link_batches += _summarize_links(
                left, right, _verify_candidate_pairs(left, right, similarity)
            )
        if link_batches:
            yield pa.concat_batches(link_batches)


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the values that each row of ``left`` shares with each row of ``right``, using posting lists."""
    left_postings, right_postings = _build_posting_lists(left, right)
    n_pairs = left_postings.lengths * right_postings.lengths
    is_dense = n_pairs > DENSITY_THRESHOLD * len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    for chunk in _chunk_by_cost(
        np.flatnonzero(is_dense), np.full(is_dense.sum(), len(left) + len(right))
    ):
        product = _build_indicator_matrix(
            left_postings.take(chunk), len(left)
        ).T @ _build_indicator_matrix(right_postings.take(chunk), len(right))
        counts += product.astype(np.int64)
    sparse_indices = np.flatnonzero(~is_dense & (n_pairs > 0))
    for chunk in _chunk_by_cost(sparse_indices, n_pairs[sparse_indices]):
        left_rows = left_postings.take(chunk)
        right_rows = right_postings.take(chunk[left_rows.rows])
        pair_indices = (
            np.repeat(left_rows.values, right_rows.lengths) * len(right)
            + right_rows.values
        )
        counts += np.bincount(pair_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def _verify_candidate_pairs(
    left: Cell, right: Cell, similarity: SimilarityConfig
) -> np.ndarray:
    """Verify the pairs that pass the prefix filter and return a boolean matrix of matches.

    Any shared shingle missing from either prefix sorts after the prefix that ends first. The prefix overlap must
    therefore reach the required overlap minus the longer suffix, and extending the prefixes raises that bound equally.
    """
    min_overlap = similarity.needed_overlap(left.sizes[:, None], right.sizes)
    left_lengths = left.shingles.lengths[:, None]
    right_lengths = right.shingles.lengths
    max_suffix_length = np.maximum(
        left_lengths - left.prefixes[:, None], right_lengths - right.prefixes
    )
    prefix_overlap = count_overlaps(
        *(
            cell.shingles.take(np.arange(len(cell.nodes)), cell.prefixes)
            for cell in (left, right)
        )
    )
    linked = (prefix_overlap >= min_overlap - max_suffix_length) & (
        np.minimum(left_lengths, right_lengths) >= min_overlap
    )
    if left is right:
        np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    if len(rows):
        candidates = np.ix_(rows, columns)
        linked[candidates] &= (
            count_overlaps(left.shingles.take(rows), right.shingles.take(columns))
            >= min_overlap[candidates]
        )
    return linked


def _summarize_links(
    left: Cell, right: Cell, linked: np.ndarray
) -> list[pa.RecordBatch]:
    if not linked.any():
        return []
    sentinel = np.iinfo(np.int64).max
    left_roots = left.nodes
    right_roots = right.nodes
    previous_roots = None
    while not np.array_equal(right_roots, previous_roots):
        previous_roots = right_roots
        left_roots = np.minimum(
            left_roots, np.where(linked, right_roots, sentinel).min(axis=1)
        )
        right_roots = np.minimum(
            right_roots, np.where(linked, left_roots[:, None], sentinel).min(axis=0)
        )
    sides = [
        (left, left_roots, linked @ right.copies),
        (right, right_roots, left.copies @ linked),
    ]
    return [
        pa.record_batch(
            {"digest": cell.digests, "node": cell.nodes, "root": roots, "n_links": n}
        ).filter(n > 0)
        for cell, roots, n in sides[: 1 if left is right else 2]
    ]


def _build_posting_lists(left: Ragged, right: Ragged) -> tuple[Ragged, Ragged]:
    """Build an inverted index per side, mapping each distinct value of ``left`` to the rows that contain it."""
    distinct_values = pa.array(runs(np.sort(left.values))[0])

    def build_inverted_index(side: Ragged) -> Ragged:
        value_ids = pc.index_in(side.values, distinct_values).fill_null(-1).to_numpy()
        rows = side.rows[value_ids >= 0]
        value_ids = value_ids[value_ids >= 0]
        return Ragged.of(
            rows[np.argsort(value_ids)],
            np.bincount(value_ids, minlength=len(distinct_values)),
        )

    return build_inverted_index(left), build_inverted_index(right)


def _build_indicator_matrix(postings: Ragged, n_rows: int) -> np.ndarray:
    matrix = np.zeros((len(postings), n_rows), np.float32)
    matrix[postings.rows, postings.values] = 1
    return matrix


def _chunk_by_cost(values: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into chunks whose intermediate arrays hold roughly ``CHUNK_ELEMENTS`` elements."""
    return (
        np.split(
            values, np.flatnonzero(np.diff(np.cumsum(costs) // CHUNK_ELEMENTS)) + 1
        )
        if len(values)
        else []
    )
