"""Aggregate corpus-wide shingle frequencies from blocks of texts and return them to each block.

Each block sends its packed local counts to the shingles' hash buckets. There are as many buckets as blocks, so a
bucket is about the size of a block. Responses include only shingles that occur at least twice.

With very many blocks, each block-to-bucket request would be tiny, and a bucket would receive a count for a common
shingle from every block. Counts are then pre-aggregated by *relays*, each of which merges the requests from a span of
blocks to a span of buckets. The span is the square root of the block count, and roughly bounds the rows per group.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from seamline.llm.ragged import Ragged, runs

MAX_DIRECT_BLOCKS = 4096

# A shingle's *level* is its log2 frequency times this factor, rounded. The fine resolution keeps a passage's shingles
# adjacent in sort order, so a prefix covers a text's rarest passages rather than fragments of every passage.
LEVELS_PER_DOUBLING = 1024

# ``figures`` holds counts in a request and levels in a response.
_PACKED_SCHEMA = "asker long, owner long, keys binary, figures binary"


@dataclass(frozen=True)
class ShingleCounter:
    """Distributed shingle counter. Uses relays above ``max_direct`` blocks, which does not affect the results."""

    n_blocks: int
    max_direct: int = MAX_DIRECT_BLOCKS

    @property
    def span(self) -> int:
        return 1 if self.n_blocks <= self.max_direct else math.isqrt(self.n_blocks)

    def answers(
        self, blocks: GroupedData, get_shingles: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Return the frequency responses that ``levels`` needs, grouped by block to match ``blocks``."""

        def build_block_requests(block: pa.Table) -> pa.Table:
            return _build_requests(
                block["block"][0].as_py(),
                *runs(np.sort(self._keys(get_shingles(block)))),
                self.span,
            )

        requests = blocks.applyInArrow(build_block_requests, _PACKED_SCHEMA)
        return (
            _count_direct(requests)
            if self.span == 1
            else _count_via_relays(requests, self.span)
        ).groupBy("asker")

    def levels(self, shingles: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the frequency levels of a block's shingles. Shingles that occur once have level 0."""
        return _lookup_levels(self._keys(shingles), responses, self.span)

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket ID and low 32 hash bits into a key. Collisions only overestimate frequency."""
        return (
            (shingles >> 32) * np.uint64(self.n_blocks) >> 32 << 32
            | shingles & 0xFFFFFFFF
        ).view(np.int64)


def _count_direct(requests: DataFrame) -> DataFrame:
    return requests.groupBy("owner").applyInArrow(
        lambda bucket: _count_bucket(bucket), _PACKED_SCHEMA
    )


def _count_via_relays(requests: DataFrame, span: int) -> DataFrame:
    def merge_requests(relay_requests: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            _unpack_keys(relay_requests, span).values, return_inverse=True
        )
        counts = np.bincount(
            inverse, Ragged.from_binary(relay_requests["figures"], np.uint32).values
        )
        return _build_requests(relay_requests["askers"][0].as_py(), keys, counts, 1)

    def route_responses(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        keys = _unpack_keys(relay_requests, span)
        return _build_responses(
            relay_requests, keys, _lookup_levels(keys.values, relay_responses, 1)
        )

    relays = requests.selectExpr(
        "*", f"asker DIV {span} AS askers", "owner AS owners"
    ).groupBy("askers", "owners")
    responses = _count_direct(
        relays.applyInArrow(merge_requests, _PACKED_SCHEMA)
    ).selectExpr("*", f"owner DIV {span} AS owners")
    return relays.cogroup(responses.groupBy("asker", "owners")).applyInArrow(
        route_responses, _PACKED_SCHEMA
    )


def _build_requests(
    requester_id: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted ``keys`` and their counts into one row per span of buckets. If ``span`` is 1, keys omit the bucket ID."""
    owners, lengths = runs((keys >> 32) // span)
    packed = [keys.astype(np.uint32) if span == 1 else keys, counts.astype(np.uint32)]
    columns = [
        np.full(len(owners), requester_id),
        owners,
        *(Ragged.of(values, lengths).to_binary() for values in packed),
    ]
    return pa.table(columns, ["asker", "owner", "keys", "figures"])


def _unpack_keys(table: pa.Table, span: int) -> Ragged:
    if span > 1:
        return Ragged.from_binary(table["keys"], np.int64)
    keys = Ragged.from_binary(table["keys"], np.uint32)
    return Ragged(
        np.repeat(table["owner"].to_numpy(), keys.lengths) << 32 | keys.values,
        keys.offsets,
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    keys = Ragged.from_binary(bucket["keys"], np.uint32)
    counts = Ragged.from_binary(bucket["figures"], np.uint32).values
    sorted_entries = np.sort(
        keys.values.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
    )
    indices, (_, lengths) = sorted_entries.astype(np.uint32), runs(sorted_entries >> 32)
    frequencies = Ragged.of(indices, lengths).sums(counts[indices])
    levels = np.empty(len(counts), np.uint16)
    levels[indices] = np.repeat(
        np.rint(LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint16), lengths
    )
    return _build_responses(bucket, keys, levels)


def _build_responses(requests: pa.Table, keys: Ragged, levels: np.ndarray) -> pa.Table:
    repeated_keys = keys.where(levels > 0)
    responses = requests.select(["asker", "owner"]).append_column(
        "keys", repeated_keys.to_binary()
    )
    return responses.append_column(
        "figures", Ragged(levels[levels > 0], repeated_keys.offsets).to_binary()
    )


def _lookup_levels(keys: np.ndarray, responses: pa.Table, span: int) -> np.ndarray:
    indices = pc.index_in(
        keys, pa.array(_unpack_keys(responses, span).values, pa.int64())
    ).fill_null(-1)
    return np.append(
        Ragged.from_binary(responses["figures"], np.uint16).values, np.uint16(0)
    )[indices.to_numpy()]
