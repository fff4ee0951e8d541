"""Detect license notices with an exact set-similarity join between text blocks and templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so line breaks, comment
markers and punctuation do not affect matching. A *token* is a word bigram. Each text is split into *blocks* that
overlap by half, where a half is at least as long as any template, so a notice always fits entirely in some block.
A block matches a template if it contains enough of the template's distinct tokens.

1. A single pass reduces each block to the tokens that occur in a template. No other token can add to an overlap.
2. Tokens are ranked by the number of blocks in the corpus that contain them, rarest first.
3. A block is a candidate for a template only if their prefixes in that order share a token, it has enough tokens,
   and enough of them follow the shared one. These prefix, length and positional filters have no false negatives.
4. Candidates are verified by computing their intersection.

The templates are the broadcast side of the join, so a notice present in every document does not create a hot key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.functions.names import literals
from seamline.llm.documents import whole_text
from seamline.llm.license_templates import STANDARD_TEMPLATES, Template
from seamline.llm.ragged import Ragged, run_start_mask
from seamline.llm.shingles import hash_words
from seamline.llm.tasks import map_slices
from seamline.scratch import stage, stage_and_clean_up

# Limits the size of the broadcast templates. This is enough for the notices of roughly a thousand licenses.
MAX_TEMPLATE_WORDS = 100_000

# Translation table for UTF-8 bytes: lowercases word bytes and maps all others to a space.
_PLAIN = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())

_BLOCKS = "doc_id long, n_words long, blocks array<struct<block: long, tokens: array<int>, places: array<int>>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Matching settings. A block must contain at least ``percent`` of a template's tokens.

    A new block starts every ``stride`` words. The stride is raised to the longest template's length if needed.
    """

    percent: int = 80
    stride: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.stride < 1:
            raise ValueError(f"unusable settings: {self}")


def normalize_words(text: str) -> list[bytes]:
    """Split a template's text into the normalized UTF-8 words used for matching."""
    return text.encode().translate(_PLAIN).split()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, a summary of verbatim matches, all ``labels`` and a ``score`` for each row.

    ``n_base`` counts occurrences of verbatim templates, including overlapping ones. ``first_word`` and ``last_word``
    are the zero-based positions of the first and last, or null if there are none, and ``base_labels`` are their labels.
    Labels are deduplicated, sorted and comma-separated. ``score`` is the highest containment of any match, or 0.

    The containment threshold is inclusive, and tied templates in a family all count. Null texts and texts without
    words have zero words and no labels. Ids may be null or duplicated, and duplicate rows each get a result. Texts are
    never truncated. Other columns are ignored, and empty input gives an empty result. The result is staged.
    """
    return stage_and_clean_up(
        partial(_summarize_matches, docs, _TemplateIndex.of(templates, containment))
    )


def match_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per matching block and template, including all matches within a template family.

    The columns are ``doc_id``, the block's word range from ``start`` to ``stop`` (exclusive), the ``template`` id, its
    ``label``, the ``containment``, and ``word_for_word``, the positions of exact matches in the block's first half.
    A verbatim template must be fully contained. Edge cases are handled as in ``scan_licenses``.
    """
    catalogue = _TemplateIndex.of(templates, containment)
    span = (
        f"block * {catalogue.stride} AS start",
        f"least((block + 2) * {catalogue.stride}, n_words) AS stop",
    )
    columns = "doc_id", *span, "template", "label", "containment", "word_for_word"
    return stage_and_clean_up(
        lambda: _match_templates(
            _split_into_blocks(docs, catalogue), catalogue
        ).selectExpr(*columns)
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Integer-encoded templates, with each one's token sequence (``spellings``) and minimum overlap (``needed``)."""

    templates: Sequence[Template]
    words: pa.BinaryArray
    pairs: pa.Int64Array
    spellings: list[list[int]]
    needed: list[int]
    stride: int

    @classmethod
    def of(
        cls, templates: Sequence[Template], containment: ContainmentConfig
    ) -> _TemplateIndex:
        template_words = [normalize_words(template.text) for template in templates]
        lengths = list(map(len, template_words))
        if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates need two words or more each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        word_ids, bigram_ids = {}, {}
        encoded = [
            [word_ids.setdefault(word, len(word_ids)) for word in words]
            for words in template_words
        ]
        token_sequences = [
            [
                bigram_ids.setdefault(a << 32 | b, len(bigram_ids))
                for a, b in pairwise(ids)
            ]
            for ids in encoded
        ]
        percents = [
            100 if template.verbatim else containment.percent for template in templates
        ]
        min_overlaps = [
            -(-percent * len(set(tokens)) // 100)
            for percent, tokens in zip(percents, token_sequences)
        ]
        stride = max(containment.stride, *lengths)
        return cls(
            templates,
            pa.array(list(word_ids)),
            pa.array(list(bigram_ids)),
            token_sequences,
            min_overlaps,
            stride,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                template_id,
                template.label,
                template.family or template.label,
                template.verbatim,
                tokens,
                len(set(tokens)),
            )
            for template_id, (template, tokens) in enumerate(
                zip(self.templates, self.spellings)
            )
        ]
        schema = "template int, label string, family string, verbatim boolean, spelling array<int>, size int"
        return F.broadcast(spark.createDataFrame(rows, schema))

    def prefixes(self, spark: SparkSession, ranks: list[int]) -> DataFrame:
        """Return each template's prefix token ranks. A block with none of them cannot reach the minimum overlap."""
        rows = [
            (rank, template_id, min_overlap)
            for template_id, (tokens, min_overlap) in enumerate(
                zip(map(set, self.spellings), self.needed)
            )
            for rank in sorted(ranks[token] for token in tokens)[
                : len(tokens) - min_overlap + 1
            ]
        ]
        return F.broadcast(
            spark.createDataFrame(rows, "rank int, template int, needed int")
        )


def _split_into_blocks(docs: DataFrame, catalogue: _TemplateIndex) -> DataFrame:
    """Split each text into blocks, staging the result to keep the generated ``row`` ids stable."""
    texts = docs.select(F.col("doc_id").cast("long"), whole_text())
    doc_blocks = map_slices(texts, partial(_split_batch, catalogue), _BLOCKS)
    return stage(doc_blocks.withColumn("row", F.monotonically_increasing_id()))


def _split_batch(catalogue: _TemplateIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
    text_bytes = Ragged.from_binary(batch["text"])
    normalized = Ragged(
        np.frombuffer(text_bytes.values.tobytes().translate(_PLAIN), np.uint8),
        text_bytes.offsets,
    )
    word_ids = hash_words(
        normalized.to_binary().view(pa.string()),
        partial(_lookup_indices, known=catalogue.words),
    )
    padded_ids, row_starts = word_ids.padded(1, -1)
    token_ids = _lookup_indices(
        padded_ids[:-1].astype(np.int64) << 32 | padded_ids[1:], catalogue.pairs
    )

    match_indices = np.flatnonzero(token_ids >= 0)
    rows = np.searchsorted(row_starts, match_indices, side="right") - 1
    positions = (match_indices - row_starts[rows]).astype(np.int32)
    # A token belongs to the block whose first half it starts in, and to the previous block if it ends inside that one.
    in_previous_block = np.flatnonzero(
        (positions >= catalogue.stride) & ((positions + 1) % catalogue.stride > 0)
    )
    hits = np.concatenate([np.arange(len(match_indices)), in_previous_block])
    keys = rows[hits] << 32 | positions[hits] // catalogue.stride - (
        np.arange(len(hits)) >= len(match_indices)
    )
    order = np.argsort(keys, kind="stable")
    hits, keys = hits[order], keys[order]

    block_starts = np.flatnonzero(run_start_mask(keys))
    list_arrays = (
        Ragged(values[hits], np.append(block_starts, len(hits))).to_lists()
        for values in (token_ids[match_indices], positions)
    )
    blocks = pa.StructArray.from_arrays(
        [keys[block_starts] & 0xFFFFFFFF, *list_arrays], ["block", "tokens", "places"]
    )
    row_offsets = pa.array(
        np.searchsorted(keys[block_starts] >> 32, np.arange(len(word_ids) + 1)),
        pa.int32(),
    )
    columns = [
        batch["doc_id"],
        word_ids.lengths,
        pa.ListArray.from_arrays(row_offsets, blocks),
    ]
    return pa.record_batch(columns, ["doc_id", "n_words", "blocks"])


def _lookup_indices(values: pa.Array | np.ndarray, known: pa.Array) -> np.ndarray:
    return pc.index_in(values, known).fill_null(-1).to_numpy()


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank tokens by ascending corpus frequency. Collects one count per template token to the driver."""
    block_tokens = blocks.select(F.explode(F.array_distinct("tokens")).alias("token"))
    counts = dict(block_tokens.groupBy("token").count().collect())
    return np.argsort(
        sorted(range(n_tokens), key=lambda token: counts.get(token, 0))
    ).tolist()


def _candidates(blocks: DataFrame, catalogue: _TemplateIndex) -> DataFrame:
    ranks = _rank_tokens_by_frequency(blocks, len(catalogue.pairs))
    min_overlap = min(catalogue.needed)
    ranked_sql = f"array_sort(transform(array_distinct(tokens), token -> array({literals(ranks)})[token]))"
    length_filter = "size(ranked) >= needed"
    positional_filter = "size(ranked) - position >= needed"
    return (
        blocks.where(F.size("tokens") >= min_overlap)
        .selectExpr("*", f"{ranked_sql} AS ranked")
        .selectExpr(
            "*",
            f"posexplode(slice(ranked, 1, greatest(size(ranked) - {min_overlap} + 1, 0))) AS (position, rank)",
        )
        .join(catalogue.prefixes(blocks.sparkSession, ranks), "rank")
        .where(f"{length_filter} AND {positional_filter}")
        .select(*blocks.columns, "template", "needed")
        .distinct()
    )


def _match_templates(doc_blocks: DataFrame, catalogue: _TemplateIndex) -> DataFrame:
    blocks = doc_blocks.selectExpr("row", "doc_id", "n_words", "inline(blocks)")
    exact_match_sql = f"""place < (block + 1) * {catalogue.stride}
        AND get(places, i + size(spelling) - 1) = place + size(spelling) - 1
        AND slice(tokens, i + 1, size(spelling)) = spelling"""
    return (
        _candidates(blocks, catalogue)
        .join(catalogue.table(doc_blocks.sparkSession), "template")
        .withColumn("overlap", F.size(F.array_intersect("spelling", "tokens")))
        .where("overlap >= needed")
        .withColumn("containment", F.expr("overlap / size"))
        .withColumn(
            "word_for_word", F.expr(f"filter(places, (place, i) -> {exact_match_sql})")
        )
    )


def _summarize_matches(docs: DataFrame, catalogue: _TemplateIndex) -> DataFrame:
    doc_blocks = _split_into_blocks(docs, catalogue)
    # A notice truncated by a block boundary matches others in its family equally well, so check adjacent blocks too.
    adjacent_window = (
        Window.partitionBy("row", "family", "verbatim")
        .orderBy("block")
        .rangeBetween(-1, 1)
    )
    summary = (
        _match_templates(doc_blocks, catalogue)
        .where("NOT verbatim OR size(word_for_word) > 0")
        .repartition("row")
        .withColumn("best", F.max("containment").over(adjacent_window))
        .where("containment = best")
        .groupBy("row")
        .agg(
            F.expr("sum(size(word_for_word)) FILTER (WHERE verbatim) AS n_base"),
            F.expr(
                "bigint(min(array_min(word_for_word)) FILTER (WHERE verbatim)) AS first_word"
            ),
            F.expr(
                "bigint(max(array_max(word_for_word)) FILTER (WHERE verbatim)) AS last_word"
            ),
            F.expr(
                "array_join(array_sort(collect_set(label) FILTER (WHERE verbatim)), ',') AS base_labels"
            ),
            F.expr("array_join(array_sort(collect_set(label)), ',') AS labels"),
            F.expr("max(containment) AS score"),
        )
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        doc_blocks.drop("blocks")
        .join(summary, "row", "left")
        .drop("row")
        .fillna(defaults)
    )
