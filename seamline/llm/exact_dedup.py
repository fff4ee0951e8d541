"""Exact deduplication using Patricia tries, which compare full texts and are unaffected by hash collisions.

1. Each task pre-aggregates the duplicates within every slice of its input in a trie. Even a text that makes
   up a third of the corpus is therefore shuffled once per slice rather than once per row.
2. The remaining texts are partitioned by length and content hash. Each partition's trie stores the
   smallest sort key and the row count in each text's terminal node.
3. A trie that exceeds its memory budget spills subtrees to the shared directory. They are repartitioned
   in further passes until none remain.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.documents import WHITE_SPACE, with_row_keys, row_key, with_copies
from seamline.llm.ragged import lengths_to_offsets
from seamline.llm.tasks import BATCH_BYTES, iter_slices
from seamline.llm.trie import OVERHEAD_BYTES, Entry, Terminal, Trie
from seamline.operators.joins import get_shuffle_partitions, union_by_name
from seamline.scratch import release, stage, stage_with_metrics
from seamline.tasks import Batches, map_partitions

TRIE_BYTES = 128 << 20
SLICE_BYTES = 16 << 20

# A *report* is one slice's partial aggregate for one text. The row to keep is identified by its length, id and report.
_ENTRY_SCHEMA = "content binary, n_chars long, keep_id long, report long, n_rows long, reports array<long>"
_TOTAL_BYTES_SQL = f"nvl(sum(length(content) + {OVERHEAD_BYTES}), 0)"


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are duplicates if they match after removing ASCII whitespace, and the digest is of that normalized form.
    In each group, the row with the most code points is kept; ties go to the smallest id, nulls last.
    Null, empty and blank texts form one group. Identical rows are counted individually, and exactly one row
    per group is ``kept``. A text longer than ``trie_bytes`` is still held in memory in full. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _compute_dedup_results(docs, trie_bytes).drop("row_key")


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return with_copies(
        docs,
        row_key(),
        partial(_compute_dedup_results, docs, trie_bytes),
        F.count_if("kept"),
    )


def _compute_dedup_results(docs: DataFrame, trie_bytes: int) -> DataFrame:
    schema = f"{_ENTRY_SCHEMA}, members array<struct<row_key: string, doc_id: long>>"
    preaggregated, metrics = stage_with_metrics(
        map_partitions(with_row_keys(docs), _preaggregate_texts, schema),
        weight=_TOTAL_BYTES_SQL,
    )
    pass_results = []
    pending = preaggregated.drop("members")
    while not pass_results or metrics["weight"]:
        n_partitions = max(
            get_shuffle_partitions(docs),
            math.ceil(2 * metrics["weight"] / max(trie_bytes, BATCH_BYTES)),
        )
        partitioned = pending.repartition(
            n_partitions,
            F.length("content"),
            F.xxhash64(F.lit(len(pass_results)), "content"),
        )
        merged = map_partitions(
            partitioned,
            partial(_merge_duplicates, trie_bytes),
            f"{_ENTRY_SCHEMA}, text_sha256 string",
        )
        merged, metrics = stage_with_metrics(merged, weight=_TOTAL_BYTES_SQL)
        pass_results.append(merged)
        pending = merged.where("content IS NOT NULL")

    groups = union_by_name(*pass_results).where("text_sha256 IS NOT NULL")
    group_lookup = groups.selectExpr(
        "explode(reports) AS report",
        "report AS best",
        "keep_id",
        "n_rows",
        "text_sha256",
    )
    members = (
        preaggregated.select("report", "members")
        .join(group_lookup, "report")
        .selectExpr("*", "posexplode(members)")
    )
    kept_expr = "report = best AND pos = 0 AS kept"
    results = stage(
        members.selectExpr(
            "col.*", "keep_id", "n_rows AS group_size", kept_expr, "text_sha256"
        )
    )
    release(preaggregated, *pass_results)
    return results


def _dedup_sort_key(n_chars: int, doc_id: int | None, tiebreaker: int) -> tuple:
    """Return a sort key that orders the row to keep first."""
    return -n_chars, doc_id is None, doc_id or 0, tiebreaker


def _preaggregate_texts(batches: Batches) -> Batches:
    """Emit one row per slice and distinct text, listing its member rows with the best candidate to keep first."""
    report_ids = count(TaskContext.get().partitionId() << 36)
    for batch in iter_slices(batches, size=SLICE_BYTES):
        trie = Trie()
        for row_index, (doc_id, text) in enumerate(
            zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        ):
            sort_key = _dedup_sort_key(len(text), doc_id, row_index)
            trie.insert(
                text.encode().translate(None, WHITE_SPACE.encode()),
                Terminal(sort_key, 1, [sort_key]),
            )
        entries = list(trie.entries())
        row_indices = [
            sort_key[-1]
            for _, terminal in entries
            for sort_key in sorted(terminal.reporters)
        ]
        offsets = pa.array(
            lengths_to_offsets([terminal.n_rows for _, terminal in entries]), pa.int32()
        )
        members = (
            batch.select(["row_key", "doc_id"]).take(row_indices).to_struct_array()
        )
        for (_, terminal), report_id in zip(entries, report_ids):
            terminal.owner, terminal.reporters = (*terminal.owner[:-1], report_id), [
                report_id
            ]
        yield _to_batch(entries).append_column(
            "members", pa.ListArray.from_arrays(offsets, members)
        )


def _merge_duplicates(trie_bytes: int, batches: Batches) -> Batches:
    """Merge a partition's duplicates. Spilled entries keep their content; finalized ones have a digest instead."""
    trie = Trie()
    for batch in iter_slices(batches, "content"):
        spilled = []
        for content, n_chars, keep_id, report_id, n_rows, report_ids, *_ in zip(
            *batch.to_pydict().values()
        ):
            terminal = Terminal(
                _dedup_sort_key(n_chars, keep_id, report_id), n_rows, report_ids
            )
            if not trie.insert(content, terminal):
                spilled.append((content, terminal))
            while trie.weight > trie_bytes and (subtree := trie.spill()):
                spilled += subtree
        for entries in _chunk_entries(spilled):
            yield _to_batch(entries).append_column(
                "text_sha256", pa.nulls(len(entries), pa.string())
            )
    for entries in _chunk_entries(trie.entries()):
        digests = pa.array(
            [hashlib.sha256(content).hexdigest() for content, _ in entries]
        )
        yield _to_batch([(None, terminal) for _, terminal in entries]).append_column(
            "text_sha256", digests
        )


def _chunk_entries(entries: Iterable[Entry]) -> Iterator[list[Entry]]:
    chunk, chunk_bytes = [], 0
    for entry in entries:
        chunk.append(entry)
        chunk_bytes += len(entry[0]) + OVERHEAD_BYTES
        if chunk_bytes >= BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _to_batch(entries: list[Entry]) -> pa.RecordBatch:
    contents, terminals = zip(*entries)
    negated_lengths, null_id_mask, doc_ids, report_ids = zip(
        *(terminal.owner for terminal in terminals)
    )
    return pa.record_batch(
        {
            "content": pa.array(contents, pa.binary()),
            "n_chars": [-length for length in negated_lengths],
            "keep_id": pa.array(doc_ids, pa.int64(), mask=null_id_mask),
            "report": report_ids,
            "n_rows": [terminal.n_rows for terminal in terminals],
            "reports": [terminal.reporters for terminal in terminals],
        }
    )
