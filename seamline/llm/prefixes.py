"""Adaptive prefix filtering: sort each document's shingles by corpus frequency and choose its prefix length.

Two sufficiently similar sets must overlap in their rarest few shingles, their *prefixes*. Extending both
prefixes by ``k`` guarantees ``k`` more matches. A longer prefix means more postings to scan but fewer
candidate pairs to verify, so the trade-off is made per document.

Frequencies cover all documents. Texts are partitioned into blocks, and ``shingle_counts`` counts their shingles.
Shingles that occur once cannot be shared, so only their count is kept. This prunes most documents before pairing.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from seamline.llm.documents import with_row_keys
from seamline.llm.ragged import Ragged
from seamline.llm.shingle_counts import (
    MAX_DIRECT_BLOCKS,
    LEVELS_PER_DOUBLING,
    ShingleCounter,
)
from seamline.llm.shingles import hash_words, shingle_sets
from seamline.scratch import stage, staged_for_block
from seamline.tasks import ship_library

BLOCK_BYTES = 4 << 20
ROW_BYTES = 128
SKETCH_SIZE = 16

_PREFIX_ENTRY_TYPE = pa.struct(
    {
        "shingles": pa.list_(pa.int64()),
        "prefix": pa.int32(),
        "prefix_levels": pa.list_(pa.int32()),
        "matches": pa.int32(),
        "anchor": pa.int64(),
        "sketch": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if their ``width``-word shingle sets reach a Jaccard similarity of ``percent``.

    ``max_matches`` caps the prefix matches that a document can require. It affects performance, never results.
    """

    width: int = 5
    percent: int = 75
    max_matches: int = 16

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"unusable settings: {self}")

    def least_overlap(self, size):
        """Return the minimum number of shingles that a set of this size shares with any near-duplicate."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size, other_size):
        """Return the exact minimum overlap at which sets of these sizes meet the similarity threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def needed_overlap_sql(self, size: str, other_size: str) -> str:
        return f"(({self.percent}L * ({size} + {other_size}) + {99 + self.percent}) DIV {100 + self.percent})"

    def largest_partner_sql(self) -> str:
        """Return SQL for the largest set size that can match a set of ``n_shingles``, assuming all ``n_shared`` overlap."""
        return f"({100 + self.percent}L * n_shared DIV {self.percent} - n_shingles)"


def build_shingle_profiles(
    docs: DataFrame,
    config: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
    max_direct_blocks: int = MAX_DIRECT_BLOCKS,
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``n_shingles``, a shingle set ``digest`` and a nullable ``offer`` per row.

    ``offer`` is the prefix index entry, set on one row per block for each distinct set that could have a
    near-duplicate. It holds the potentially shared ``shingles`` (rarest first), the ``prefix`` length and the
    number of ``matches`` that prefix guarantees. Its ``sketch`` holds the smallest hashes in the log2 frequency
    bucket where the prefix ends, and its ``anchor`` comes from the first of them, so sets that would overload
    the same posting lists usually share an anchor. The result is staged.
    """
    ship_library(docs.sparkSession)
    with _assign_blocks(with_row_keys(docs), block_bytes) as (texts, n_blocks):
        return stage(
            _profile_blocks(
                texts.groupBy("block"),
                config,
                ShingleCounter(n_blocks, max_direct_blocks),
            )
        )


@contextmanager
def _assign_blocks(
    texts: DataFrame, block_bytes: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows with a ``block`` id that is stable across reads, along with the number of blocks.

    Hashing the row key avoids materializing a copy. If a row has enough duplicates to overflow its block,
    rows are assigned by position instead, and staged because positions may change between reads.
    """
    n_bytes = F.octet_length("text").cast("long") + ROW_BYTES
    bytes_by_key = texts.groupBy("row_key").agg(
        F.sum(n_bytes).alias("n_bytes"), F.max(n_bytes).alias("once")
    )
    total_bytes, max_duplicate_bytes = bytes_by_key.selectExpr(
        "nvl(sum(n_bytes), 1)", "nvl(max(n_bytes - once), 0)"
    ).first()
    n_blocks = math.ceil(total_bytes / block_bytes)

    def with_block_id(key: Column) -> DataFrame:
        return texts.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks)))

    if max_duplicate_bytes <= block_bytes:
        yield with_block_id(F.col("row_key")), n_blocks
    else:
        with staged_for_block(
            with_block_id(F.monotonically_increasing_id())
        ) as staged_texts:
            yield staged_texts, n_blocks


def _profile_blocks(
    blocks: GroupedData, config: SimilarityConfig, counter: ShingleCounter
) -> DataFrame:
    frequency_levels = counter.answers(
        blocks, lambda block: _build_shingle_sets(block, config.width).values
    )
    return blocks.cogroup(frequency_levels).applyInArrow(
        lambda block, block_levels: _profile_block(
            block, block_levels, config, counter
        ),
        "row_key string, doc_id long, n_shingles long, digest binary,"
        f"offer {from_arrow_type(_PREFIX_ENTRY_TYPE).simpleString()}",
    )


def choose_matches(
    frequencies: np.ndarray, basic_prefix: int, size: int, max_matches: int
) -> int:
    """Return the number of prefix matches ``m`` with the lowest estimated cost. The prefix grows by ``m - 1``.

    The filtering cost is the number of postings in the prefix. A candidate must appear in ``m`` of those
    posting lists, so there are at most ``postings / m`` candidates. Each costs ``size`` to verify.
    """
    postings = np.cumsum(frequencies[: basic_prefix + max_matches - 1] - 1)[
        basic_prefix - 1 :
    ]
    candidates = np.minimum.accumulate(postings / np.arange(1, len(postings) + 1))
    return int(np.argmin(postings + size * candidates)) + 1


def _build_shingle_sets(block: pa.Table, width: int) -> Ragged:
    return shingle_sets(hash_words(block["text"].combine_chunks()), width)


def _profile_block(
    block: pa.Table,
    block_levels: pa.Table,
    config: SimilarityConfig,
    counter: ShingleCounter,
) -> pa.Table:
    sets = _build_shingle_sets(block, config.width)
    sizes = sets.lengths
    levels = Ragged(counter.levels(sets.values, block_levels), sets.offsets)
    is_candidate = (sizes > 0) & (
        levels.sums(levels.values > 0) >= config.least_overlap(sizes)
    )
    is_candidate &= block["doc_id"].is_valid().to_numpy()

    digests = [xxh3_128_digest(sets[row]) for row in range(len(sets))]
    prefix_entries = [None] * len(sets)
    for row in {digests[row]: row for row in np.flatnonzero(is_candidate)}.values():
        prefix_entries[row] = _build_prefix_entry(sets[row], levels[row], config)
    return pa.table(
        {
            "row_key": block["row_key"],
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "offer": pa.array(prefix_entries, _PREFIX_ENTRY_TYPE),
        }
    )


def _build_prefix_entry(
    shingles: np.ndarray, levels: np.ndarray, config: SimilarityConfig
) -> dict:
    size = len(shingles)
    order = np.argsort(levels, kind="stable")[np.count_nonzero(levels == 0) :]
    basic_prefix = len(order) - config.least_overlap(size) + 1
    n_matches = choose_matches(
        np.exp2(levels[order] / LEVELS_PER_DOUBLING),
        basic_prefix,
        size,
        config.max_matches,
    )
    prefix_length = basic_prefix + n_matches - 1
    frequency_buckets = np.ceil(levels / LEVELS_PER_DOUBLING)
    sketch = shingles[frequency_buckets == frequency_buckets[order[prefix_length - 1]]][
        :SKETCH_SIZE
    ]
    return {
        "shingles": shingles[order].view(np.int64),
        "prefix": prefix_length,
        "prefix_levels": levels[order[:prefix_length]].astype(np.int32),
        "matches": n_matches,
        "anchor": int(sketch[0] >> 1),
        "sketch": sketch.view(np.int64),
    }
